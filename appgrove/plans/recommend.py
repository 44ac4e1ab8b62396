"""Recommendation jobs: neighbours, ranked lists for every user, per-vertical models and
request serving."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appgrove.config import RecommenderConfig
from appgrove.functions.metrics import precision, recall
from appgrove.operators import engagement as E
from appgrove.operators import evaluation as EV
from appgrove.operators.cleaning import explode_verticals
from appgrove.operators.features import FEATURES
from appgrove.operators.lists import apps_per_user, fresh_lists, full_lists
from appgrove.operators.neighbours import QUERY, attach_queries
from appgrove.operators.serving import answer_requests, rejection_reason
from appgrove.plans.training import KEYS, FeaturePipeline, TrainingJob, fit_model, prepare_snapshots
from appgrove.sources.tables import RawTables

DEFAULT = RecommenderConfig()


def _computed_model(spark: SparkSession, tables_dir: str, cfg: RecommenderConfig = DEFAULT):
    """The entertainment model computed from the raw tables, bypassing the store."""
    features, codes = FeaturePipeline(RawTables(spark, tables_dir), cfg).build()
    # Materialized once: the index and the seeds are both built from it.
    features = features.drop(*KEYS).checkpoint(eager=True)
    return fit_model(features, codes.drop(*KEYS), cfg, []).check()


def _stored_model(spark: SparkSession, tables_dir: str):
    """The stored entertainment model for these inputs and parameters, fitted if absent."""
    return TrainingJob(spark, tables_dir).load_model().check()


def knn_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every seeded entertainment user, the 25 nearest index points (exact)."""
    model = _stored_model(spark, tables_dir)
    return model.neighbour_rows(model.seeds, ["USER_ID"]).select("USER_ID", "neighbour_rank", "ITEM_ID", "sq_distance")


def top_n_items(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Each user's distinct neighbour apps, nearest first, up to ``n`` (never beyond the 25 points)."""
    model = _stored_model(spark, tables_dir)
    return model.recommend(model.seeds, ["USER_ID"], n).select("USER_ID", "rank", "ITEM_ID", "first_rank")


def recommend_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six apps for every entertainment user from the stored model; stored as a table by user."""
    job = TrainingJob(spark, tables_dir)
    job.store.write("recommendations", job.recommendations().repartitionByRange("USER_ID").sortWithinPartitions("USER_ID", "rank"), tag=job.tag)
    return job.store.read("recommendations", job.tag)


def _fresh_recommendations(spark: SparkSession, tables_dir: str, owned: DataFrame) -> DataFrame:
    """(USER_ID, apps): the stored model's six nearest apps that aren't in the user's list in ``owned``."""
    model = _stored_model(spark, tables_dir)
    ranked = model.ranked_items(model.seeds, None)
    lists = ranked.groupBy(*QUERY).agg(F.sort_array(F.collect_list(F.struct("first_rank", "ITEM_ID"))).alias("found"))
    lists = lists.select(*QUERY, F.col("found.ITEM_ID").alias("found"))
    # Users meet their own apps first: so the lists of up to 25 apps needn't be moved once more.
    seeds = model.seeds.join(owned, "USER_ID", "left")
    return fresh_lists(attach_queries(seeds, lists, ["USER_ID", "owned"]), DEFAULT.n)


def recommend_excluding_owned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As recommend_all_users, but apps the user already has are removed before the cut."""
    clean = FeaturePipeline(RawTables(spark, tables_dir), DEFAULT).clean_interactions
    pairs = clean.where(F.col("USER_ID").isNotNull() & F.col("ITEM_ID").isNotNull()).select("USER_ID", "ITEM_ID").distinct()
    lists = _fresh_recommendations(spark, tables_dir, apps_per_user(pairs))
    rows = lists.select("USER_ID", F.posexplode("apps").alias("place", "ITEM_ID"))
    return rows.select("USER_ID", (F.col("place") + 1).cast("bigint").alias("rank"), "ITEM_ID")


def per_vertical_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recommender fitted and applied within every vertical; too-small verticals give no rows."""
    cfg = DEFAULT
    features, codes = FeaturePipeline(RawTables(spark, tables_dir), cfg, per_vertical=True).build()
    model = fit_model(features.checkpoint(eager=True), codes, cfg, KEYS)
    recs = model.recommend(model.seeds, [*KEYS, "USER_ID"], cfg.n)
    return recs.select("VERTICALS", "USER_ID", "rank", "ITEM_ID")


def recommend_for_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six apps for every distinct user id named in the request log (exact match)."""
    model = _stored_model(spark, tables_dir)
    requests = RawTables(spark, tables_dir).rec_requests
    ids = requests.where(F.col("USER_ID").isNotNull() & (F.col("USER_ID") != "")).select("USER_ID")
    return model.recommend_users(ids, DEFAULT.n)


def recommend_for_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six apps for every distinct well-formed feature vector sent in the request log."""
    model = _stored_model(spark, tables_dir)
    requests = RawTables(spark, tables_dir).rec_requests
    sent = requests.where(F.col("features").isNotNull() & rejection_reason().isNull())
    vectors = sent.select(*[F.element_at("features", i + 1).alias(f) for i, f in enumerate(FEATURES)]).distinct()
    return model.recommend(vectors, FEATURES, DEFAULT.n).select(*FEATURES, "rank", "ITEM_ID")


def serve_recommendation_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every request from the stored model; store answers and quarantined requests."""
    job = TrainingJob(spark, tables_dir)
    model = job.load_model()
    requests = RawTables(spark, tables_dir).rec_requests
    answers, quarantined = answer_requests(requests, model)
    job.store.write("request_quarantine", quarantined, tag=job.tag)
    job.store.write("request_answers", answers, tag=job.tag)
    return job.store.read("request_answers", job.tag)


def recommendation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogue app: how often it is recommended, and the share of apps recommended at all."""
    counts = recommend_all_users(spark, tables_dir).groupBy("ITEM_ID").agg(F.count(F.lit(1)).alias("recommendations"))
    apps = RawTables(spark, tables_dir).apps.select("ITEM_ID").distinct().join(counts, on="ITEM_ID", how="left")
    apps = apps.select("ITEM_ID", F.coalesce("recommendations", F.lit(0)).alias("recommendations")).checkpoint()
    is_recommended = (F.col("recommendations") > 0).cast("double")
    totals = apps.agg(F.sum("recommendations").alias("total"), F.avg(is_recommended).alias("coverage"))
    # The totals are a single row. Without any recommendations, shares are null.
    shares = apps.crossJoin(F.broadcast(totals)).withColumn("share", F.try_divide("recommendations", "total"))
    return shares.select("ITEM_ID", "recommendations", "share", "coverage")


def full_recommendation_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six apps for every user that they don't have yet: from the model, their verticals, then overall."""
    pipe = FeaturePipeline(RawTables(spark, tables_dir), DEFAULT)
    clean, apps, tags = pipe.clean_interactions, pipe.raw.apps, explode_verticals(pipe.clean_users)
    usage = E.usage_per_user(clean).checkpoint()
    owned = apps_per_user(usage.where(F.col("ITEM_ID").isNotNull()).select("USER_ID", "ITEM_ID")).checkpoint()
    top = E.top_items_per_vertical(E.vertical_item_counts(E.tagged_usage(clean, tags, usage)), apps, DEFAULT.n)
    popular = E.item_popularity(clean).join(apps.select("ITEM_ID").distinct(), "ITEM_ID", "left_semi")
    users = pipe.raw.users.where(F.col("USER_ID").isNotNull()).select("USER_ID").distinct()
    model = _fresh_recommendations(spark, tables_dir, owned)
    return full_lists(users, model, owned, tags, top, popular, DEFAULT.n)


def tune_neighbours(spark: SparkSession, tables_dir: str, ks: tuple[int, ...] = (25, 50, 100, 200, 400)) -> DataFrame:
    """Length, precision and recall of the model's lists on all held-out users, per number of neighbours.

    One search at the largest k serves all: the lists of a smaller k are made of the apps
    first met within k neighbours.
    """
    job = TrainingJob(spark, tables_dir)
    model = job.load_model()
    points = model.index.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    ks = tuple(k for k in ks if k <= points)
    cohort = EV.evaluation_cohort(job.features(), job.cfg)
    cases = EV.evaluation_cases(EV.relevant_items(cohort), cohort).checkpoint()
    schema = "k bigint, users bigint, mean_apps double, mean_precision double, mean_recall double"
    if not ks:
        return spark.createDataFrame([], schema)
    found = replace(model, cfg=replace(job.cfg, k=max(ks))).recommend(cases, ["USER_ID"], job.cfg.n)
    found = found.groupBy("USER_ID").agg(F.sort_array(F.collect_list(F.struct("first_rank", "ITEM_ID"))).alias("found"))
    lists = cases.select("USER_ID", "relevant_apps").join(found, "USER_ID", "left")

    def scores(k: int) -> Column:
        near = F.filter("found", lambda e: e["first_rank"] <= k)
        apps = F.coalesce(F.transform(near, lambda e: e["ITEM_ID"]), F.array().cast("array<string>"))
        means = (F.avg(x) for x in (F.size(apps), precision(apps, F.col("relevant_apps")), recall(apps, F.col("relevant_apps"))))
        return F.struct(F.lit(k), F.count(F.lit(1)), *means).cast(f"struct<{schema.replace(' ', ':').replace(',:', ',')}>")

    return lists.agg(F.array(*map(scores, ks)).alias("scores")).select(F.inline("scores"))


def model_drift(spark: SparkSession, tables_dir: str, loaded_before: str = "2022-10-15 00:00:00+00:00") -> DataFrame:
    """Per catalogue app, how its share of recommendations differs between two stored models.

    One model is fitted on the interactions loaded before an instant, the other on all.
    Both stay stored, each under its own parameters. One pass over the log serves both.
    """
    raw = RawTables(spark, tables_dir)
    before, after = (TrainingJob(spark, tables_dir, cfg, raw=raw) for cfg in (replace(DEFAULT, loaded_before=loaded_before), DEFAULT))
    prepare_snapshots([before, after])
    shares = raw.apps.select("ITEM_ID").distinct()
    for name, job in (("share_before", before), ("share_after", after)):
        counts = job.recommendations().groupBy("ITEM_ID").agg(F.count(F.lit(1)).alias("n")).checkpoint()
        total = counts.agg(F.sum("n")).first()[0] or 1
        share = counts.select("ITEM_ID", (F.col("n") / F.lit(total)).alias(name))
        shares = shares.join(share, "ITEM_ID", "left").fillna(0.0, [name])
    return shares.withColumn("change", F.col("share_after") - F.col("share_before"))
