"""Preparation, fitting and evaluation of the recommender, as restartable stored stages.

Stages and what they store (under the data set's folder of the shared checkpoint
location, see ``appgrove.session``):

* prepare: ``features`` (partitioned by tier, so one write holds the full table and
  every tier table) and ``prepare_report`` (rows per tier, rows with an app missing
  from the catalogue);
* fit: ``index``, ``seeds``, ``category_codes`` and finally ``params``, whose commit
  marks the model complete;
* evaluate: ``scores``.

Each stored table carries a tag derived from the input files and the parameters, so a
rerun after a stop resumes from the last completed stage and a change of data or
parameters starts over.
"""

from __future__ import annotations

import hashlib
import json
import logging
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appgrove.config import RecommenderConfig
from appgrove.operators import cleaning as C
from appgrove.operators import evaluation as EV
from appgrove.operators import features as FT
from appgrove.operators import neighbours as NB
from appgrove.operators.ordering import dense_positions
from appgrove.operators.recommender import RecommenderModel
from appgrove.operators.skew import broadcast_if_small, salted_join
from appgrove.session import dataset_root
from appgrove.sources.storage import TableStore
from appgrove.sources.tables import RawTables

log = logging.getLogger(__name__)
DEFAULT = RecommenderConfig()
KEYS = ["VERTICALS"]


def is_loaded_before(instant: str | None) -> Column:
    """Whether an interaction belongs to the snapshot of an instant; all do if it is None."""
    return F.lit(True) if instant is None else F.col("INGESTED_AT") < F.lit(instant).cast("timestamp")


class FeaturePipeline:
    """Feature rows of one vertical, or of every non-empty vertical with ``per_vertical``.

    Rows keep a VERTICALS column so that every step is keyed by vertical.
    """

    def __init__(self, raw: RawTables, cfg: RecommenderConfig = DEFAULT, per_vertical: bool = False):
        self.raw = raw
        self.cfg = cfg
        self.per_vertical = per_vertical

    @property
    def clean_interactions(self) -> DataFrame:
        log = self.raw.interactions
        if self.cfg.loaded_before is not None:
            log = log.where(is_loaded_before(self.cfg.loaded_before))
        return C.clean_interactions(log, self.cfg.sentinel)

    @property
    def clean_users(self) -> DataFrame:
        return C.clean_users(self.raw.users, self.cfg.sentinel)

    def tags(self) -> DataFrame:
        tags = C.explode_verticals(self.clean_users)
        if self.per_vertical:
            return tags.where(F.col("VERTICALS").isNotNull() & (F.col("VERTICALS") != ""))
        return tags.where(F.col("VERTICALS") == F.lit(self.cfg.vertical))

    @property
    def apps_dated(self) -> DataFrame:
        return C.creation_dates(self.raw.apps)

    # Row-level steps: every segment row, repeats kept.

    def segment(self) -> DataFrame:
        return salted_join(self.clean_interactions, self.tags(), "USER_ID", how="inner")

    def with_breadth(self) -> DataFrame:
        seg = self.segment()
        breadth = FT.segment_user_breadth(seg, KEYS)
        if self.per_vertical:
            return FT.attach_user_breadth(seg, breadth, KEYS)
        return FT.attach_user_breadth(seg.drop(*KEYS), breadth.drop(*KEYS)).withColumn(
            "VERTICALS", F.lit(self.cfg.vertical)
        )

    def with_items(self) -> DataFrame:
        return FT.attach_item_attributes(self.with_breadth(), self.apps_dated)

    def with_ages(self) -> DataFrame:
        return FT.age_in_months(self.with_items(), self.cfg.as_of)

    # Wide rows and the feature table, built from de-duplicated inputs.

    def distinct_segment(self, log: DataFrame, tags: DataFrame) -> DataFrame:
        """The distinct segment rows, from one shuffle of the log: repeats meet where the log meets the tags."""
        return salted_join(log, tags.distinct(), "USER_ID", then=FT.dedup_feature_rows)

    def counted_segments(self, *snapshots: str | None) -> list[DataFrame]:
        """Per snapshot of the log, the segment's users and apps with their number of distinct rows (``copies``).

        A snapshot holds the rows loaded before an instant, or all if it is None. Whether a row
        belongs to one follows from the row, so one shuffle of the log serves them all.
        """
        columns = [*KEYS, "USER_ID", "ITEM_ID", "user_created_date"]
        counts = {f"copies_{i}": is_loaded_before(instant) for i, instant in enumerate(snapshots)}

        def counted(rows: DataFrame) -> DataFrame:
            return FT.count_equal_rows(FT.dedup_feature_rows(rows), [*columns, "_salt"], **counts)

        seg = salted_join(self.clean_interactions, self.tags().distinct(), "USER_ID", then=counted, hashed=True)
        seg = seg.checkpoint(eager=True)
        return [seg.where(F.col(c) > 0).select(*columns, F.col(c).alias("copies")) for c in counts]

    def coded(self, seg: DataFrame, apps: DataFrame, copies: str | None = None) -> tuple[DataFrame, DataFrame]:
        """(``seg`` with breadth, catalogue columns, ages and category code, category dictionary).

        Codes reach the rows with the app's other attributes, so the rows meet one small table.
        """
        used = seg.where(F.col("ITEM_ID").isNotNull()).select(*KEYS, "ITEM_ID").distinct()
        catalogue, codes = FT.coded_catalogue(used, apps, KEYS)
        rows = FT.attach_user_breadth(seg, FT.segment_user_breadth(seg, KEYS), KEYS, copies)
        rows = rows.join(broadcast_if_small(catalogue), [*KEYS, "ITEM_ID"], "left")
        return FT.age_in_months(rows.fillna(-1, ["PRODUCT_CATEGORY_mapping"]), self.cfg.as_of), codes

    def deduped(self) -> DataFrame:
        """The distinct rows of the declared columns with breadth, catalogue columns, ages and category code.

        Each input is made distinct before the joins. Every further column is a function of
        these rows, so the joined rows are distinct too.
        """
        log = self.clean_interactions.select(*C.INTERACTION_COLUMNS)
        seg = self.distinct_segment(log, self.tags().select("USER_ID", "user_created_date", *KEYS)).checkpoint(eager=True)
        apps = self.apps_dated.select("ITEM_ID", "PRODUCT_CATEGORY", "TIMESTAMP", "app_created_date")
        return self.coded(seg, apps.distinct())[0]

    def build(self, seg: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        """(feature rows with tier and VERTICALS, category dictionary), from one pass over the log.

        Rows that differ in any column of the inputs stay apart, also where the feature
        columns are equal. Until the end they are only counted, per user and app: the rows,
        the breadth and the dictionary all derive from these counts, which are stored once.
        ``seg`` holds them if they are known already (see ``counted_segments``).
        """
        if seg is None:
            [seg] = self.counted_segments(self.cfg.loaded_before)
        rows, codes = self.coded(seg, self.apps_dated.distinct(), "copies")
        return FT.training_features(FT.repeat_rows(rows, "copies"), self.cfg, KEYS), codes

    def features(self) -> DataFrame:
        """The de-duplicated feature rows with tier (and VERTICALS)."""
        return self.build()[0]

    def category_codes(self) -> DataFrame:
        """The category dictionary of the segment (per vertical)."""
        return self.build()[1]


def fit_model(features: DataFrame, codes: DataFrame, cfg: RecommenderConfig, keys: list[str]) -> RecommenderModel:
    """Index (weighted first-tier points) and seeds (one vector per user) from feature rows."""
    index = NB.build_index(FT.feature_vectors(features, keys), keys)
    seeds = FT.user_seeds(features, keys)
    return RecommenderModel(index=index, seeds=seeds, codes=codes, cfg=cfg, keys=tuple(keys))


# --- stored stages ----------------------------------------------------------------------


#: Raised when a change to the code changes what a stored stage holds.
STAGE_VERSION = 2


def stage_tag(raw: RawTables, cfg: RecommenderConfig) -> str:
    """Identifies the inputs and the parameters a stored stage came from.

    The inputs are identified by every file's path, length and modification time, so a
    table rewritten in place gets a new tag and its stages are rebuilt.
    """
    blob = json.dumps({"files": raw.fingerprint(), "params": asdict(cfg), "version": STAGE_VERSION}, sort_keys=True, default=str)
    return hashlib.sha1(blob.encode()).hexdigest()[:20]


class TrainingJob:
    """The three stages over one data set, storing into the data set's table store."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        cfg: RecommenderConfig = DEFAULT,
        store: TableStore | None = None,
        raw: RawTables | None = None,
    ):
        self.spark = spark
        self.raw = raw or RawTables(spark, tables_dir)
        self.cfg = cfg
        self.store = store or TableStore(spark, dataset_root(spark, tables_dir))
        self.tag = stage_tag(self.raw, cfg)

    # prepare

    def is_prepared(self) -> bool:
        return self.store.has("features", self.tag) and self.store.has("prepared_category_codes", self.tag)

    def prepare(self, seg: DataFrame | None = None) -> DataFrame:
        """Build and store the feature table, from ``seg`` if given; returns the stored rows."""
        features, codes = FeaturePipeline(self.raw, self.cfg).build(seg)
        self.store.write("features", features.drop(*KEYS), tag=self.tag, partition_by=["tier"])
        stored = self.store.read("features", self.tag)
        report = stored.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("app_created_date").isNull() & F.col("ITEM_ID").isNotNull(), 1)).alias("uncatalogued_rows"),
            *[F.count(F.when(F.col("tier") == t, 1)).alias(f"{t}_rows") for t in (*FT.TIERS, "unassigned")],
        )
        self.store.write("prepare_report", report.coalesce(1), tag=self.tag)
        # Written last: its commit marks the stage complete.
        self.store.write("prepared_category_codes", codes.drop(*KEYS).coalesce(1), tag=self.tag)
        r = self.store.read("prepare_report", self.tag).first()
        log.info("feature rows %s, with an app missing from the catalogue %s", r["rows"], r["uncatalogued_rows"])
        return stored

    def features(self) -> DataFrame:
        if not self.is_prepared():
            self.prepare()
        return self.store.read("features", self.tag)

    # fit

    def fit(self) -> RecommenderModel:
        """Fit from the stored features and store the model; fails if the index is too small."""
        features = self.features()
        codes = self.store.read("prepared_category_codes", self.tag)
        model = fit_model(features, codes, self.cfg, []).check()
        self.store.write("index", model.index, tag=self.tag)
        self.store.write("seeds", model.seeds.repartitionByRange("USER_ID").sortWithinPartitions("USER_ID"), tag=self.tag)
        self.store.write("category_codes", codes.coalesce(1), tag=self.tag)
        params = self.spark.createDataFrame(sorted(self.cfg.params().items()), "name string, value string")
        self.store.write("params", params.coalesce(1), tag=self.tag)
        return self.load_model()

    def load_model(self) -> RecommenderModel:
        """The stored model of this data set and parameters (fitting it first if absent)."""
        if not self.store.has("params", self.tag):
            return self.fit()
        return RecommenderModel(
            index=self.store.read("index", self.tag),
            seeds=self.store.read("seeds", self.tag),
            codes=self.store.read("category_codes", self.tag),
            cfg=self.cfg,
        )

    def recommendations(self) -> DataFrame:
        """The stored model's apps for every user with a seed: USER_ID, rank, ITEM_ID."""
        model = self.load_model().check()
        return model.recommend(model.seeds, ["USER_ID"], self.cfg.n).select("USER_ID", "rank", "ITEM_ID")

    # evaluate

    def scored_cases(self, model: RecommenderModel) -> DataFrame:
        cohort = EV.evaluation_cohort(self.features(), self.cfg)
        cases = EV.first_cases(EV.evaluation_cases(EV.relevant_items(cohort), cohort), self.cfg.evaluation_users)
        cases = cases.checkpoint(eager=True)
        recommended = model.recommend(cases, ["USER_ID"], self.cfg.n).select("USER_ID", "rank", "ITEM_ID")
        return EV.predictions_with_truth(cases, recommended, self.cfg)

    def evaluate(self) -> DataFrame:
        """Score the stored model and the baseline; store and return the two rows."""
        per_user = EV.precision_recall_at_k(self.scored_cases(self.load_model()))
        self.store.write("scores", EV.mean_scores(per_user).coalesce(1), tag=self.tag)
        return self.store.read("scores", self.tag)

    def run(self) -> DataFrame:
        """prepare -> fit -> evaluate, skipping every stage already stored for these inputs."""
        if not self.store.has("prepared_category_codes", self.tag):
            self.prepare()
        if not self.store.has("params", self.tag):
            self.fit()
        if not self.store.has("scores", self.tag):
            self.evaluate()
        return self.store.read("scores", self.tag)


def prepare_snapshots(jobs: list[TrainingJob]) -> None:
    """Store the feature tables that jobs lack, from one pass over the log.

    The jobs share their tables and parameters, except for ``loaded_before``.
    """
    jobs = [job for job in jobs if not job.is_prepared()]
    if jobs:
        pipe = FeaturePipeline(jobs[0].raw, replace(jobs[0].cfg, loaded_before=None))
        for job, seg in zip(jobs, pipe.counted_segments(*(job.cfg.loaded_before for job in jobs))):
            job.prepare(seg)


# --- query functions ----------------------------------------------------------------------


def _pipe(spark: SparkSession, tables_dir: str) -> FeaturePipeline:
    return FeaturePipeline(RawTables(spark, tables_dir), DEFAULT)


def attach_user_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entertainment rows with their user's distinct-app count."""
    return _pipe(spark, tables_dir).with_breadth().select(*C.INTERACTION_COLUMNS, "user_created_date", "VERTICALS", "count_per_user_app")


def attach_item_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entertainment rows with the catalogue's category and creation time."""
    cols = [*C.INTERACTION_COLUMNS, "user_created_date", "VERTICALS", "count_per_user_app", "PRODUCT_CATEGORY", "TIMESTAMP", "app_created_date"]
    return _pipe(spark, tables_dir).with_items().select(*cols)


def age_in_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entertainment rows with app and user age in calendar months."""
    cols = [*C.INTERACTION_COLUMNS, "user_created_date", "VERTICALS", "count_per_user_app", "PRODUCT_CATEGORY", "TIMESTAMP", "app_created_date", "months_apps", "months_linker"]
    return _pipe(spark, tables_dir).with_ages().select(*cols)


def category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category dictionary of the entertainment model."""
    return _pipe(spark, tables_dir).category_codes().select("PRODUCT_CATEGORY", "code")


def dedup_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entertainment feature rows with exact repeats collapsed."""
    cols = [*C.INTERACTION_COLUMNS, "user_created_date", "VERTICALS", "count_per_user_app", "PRODUCT_CATEGORY", "TIMESTAMP", "app_created_date", "months_apps", "months_linker", "PRODUCT_CATEGORY_mapping"]
    return _pipe(spark, tables_dir).deduped().select(*cols)


def prepared_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entertainment feature table with tier: the stored one for these inputs, built if absent."""
    return TrainingJob(spark, tables_dir).features().select(*FT.FEATURE_COLUMNS, "tier")


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-tier feature points of the index, one per feature row."""
    return FT.feature_vectors(prepared_features(spark, tables_dir))


def user_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One query vector per entertainment user."""
    return FT.user_seeds(prepared_features(spark, tables_dir))


def seeded_shuffle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tier rows in a repeatable pseudo-random order, numbered per tier."""
    return _shuffled(prepared_features(spark, tables_dir).where(F.col("tier").isin(*FT.TIERS)))


def _shuffled(rows: DataFrame) -> DataFrame:
    ordered = dense_positions(rows, FT.shuffle_order(DEFAULT, FT.FEATURE_COLUMNS), group_by=["tier"])
    return ordered.select("tier", "position", *FT.FEATURE_COLUMNS)


def probe_row(spark: SparkSession, tables_dir: str, position: int = 17) -> DataFrame:
    """A third-tier row taken by its shuffled position, with that row's recommendations.

    Position 17 (the seventeenth row) by default; fewer rows than that give nothing.
    """
    rows = prepared_features(spark, tables_dir).where(F.col("tier") == "third")
    # The rows up to the position are found in one pass; only they are numbered.
    first = rows.orderBy(*FT.shuffle_order(DEFAULT, FT.FEATURE_COLUMNS)).limit(position)
    shuffled = _shuffled(first).where(F.col("position") == position)
    model = TrainingJob(spark, tables_dir).load_model()
    probe = shuffled.withColumn("probe_id", F.col("position"))
    recs = model.recommend(probe, ["probe_id"], DEFAULT.n).select("probe_id", "rank", F.col("ITEM_ID").alias("recommended"))
    lists = recs.groupBy("probe_id").agg(F.array_sort(F.collect_list(F.struct("rank", "recommended"))).alias("r"))
    lists = lists.select("probe_id", F.transform("r", lambda e: e["recommended"]).alias("recommendations"))
    return probe.join(lists, on="probe_id", how="left").drop("probe_id")


def prepare_training_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the entertainment feature table and its tiers; return the stored rows."""
    return TrainingJob(spark, tables_dir).prepare().select(*FT.FEATURE_COLUMNS, "tier")


def fit_recommender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and store the recommender from the stored features; return its weighted index."""
    model = TrainingJob(spark, tables_dir).fit()
    return model.index.select(*FT.FEATURES, "ITEM_ID", "weight")


def evaluate_recommender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean precision and recall of the stored model and of the fixed baseline."""
    return TrainingJob(spark, tables_dir).evaluate().select("method", "users", "mean_precision", "mean_recall")


def retrain_recommender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepare, fit and evaluate as one job that resumes after a stop."""
    return TrainingJob(spark, tables_dir).run().select("method", "users", "mean_precision", "mean_recall")


def experience_tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and rows per tier of the stored feature table, and rows with an uncatalogued app."""
    features = TrainingJob(spark, tables_dir).features()
    return features.groupBy("tier").agg(
        F.count_distinct("USER_ID").alias("users"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("app_created_date").isNull() & F.col("ITEM_ID").isNotNull(), 1)).alias("uncatalogued_rows"),
    )


# --- evaluation steps ------------------------------------------------------------------------


def _cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.evaluation_cohort(prepared_features(spark, tables_dir), DEFAULT)


def evaluation_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows of the held-out evaluation users."""
    return _cohort(spark, tables_dir)


def ordered_item_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per evaluation user, their apps in seed order, repeats kept."""
    return EV.ordered_item_history(_cohort(spark, tables_dir))


def relevant_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per evaluation user, the ground-truth apps."""
    return EV.relevant_items(_cohort(spark, tables_dir))


def evaluation_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ground truth beside each evaluation user's seed vector."""
    cohort = _cohort(spark, tables_dir)
    return EV.evaluation_cases(EV.relevant_items(cohort), cohort)


def evaluation_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 100 evaluation cases in USER_ID order: ground truth and seed vector."""
    cohort = _cohort(spark, tables_dir)
    return EV.first_cases(EV.evaluation_cases(EV.relevant_items(cohort), cohort), DEFAULT.evaluation_users)


def predictions_with_truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For the first 100 evaluation users: truth, model list and baseline list."""
    job = TrainingJob(spark, tables_dir)
    return job.scored_cases(job.load_model())


def precision_recall_at_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits, precision and recall per evaluation user, for the model and the baseline."""
    return EV.precision_recall_at_k(predictions_with_truth(spark, tables_dir))
