"""Held-out evaluation: ground truth from second-tier users, precision and recall.

Evaluation users are second-tier users with exactly the evaluation breadth (8). Each
user's history is ordered like the seeds (earliest-created app first); the first row
is the seed, and the distinct apps of the remaining rows are the ground truth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgrove.config import RecommenderConfig
from appgrove.functions.metrics import hits, precision, recall
from appgrove.operators.features import FEATURE_COLUMNS, FEATURES, first_rows

_ORDER = ["app_created_date", "ITEM_ID", "months_linker", "PRODUCT_CATEGORY_mapping", "months_apps"]


def evaluation_cohort(features: DataFrame, cfg: RecommenderConfig) -> DataFrame:
    """Second-tier feature rows of users with at least (so exactly) the evaluation breadth."""
    rows = features.where((F.col("tier") == "second") & (F.col("count_per_user_app") >= cfg.evaluation_breadth))
    return rows.select(*FEATURE_COLUMNS)


def _sort_key() -> Column:
    parts = []
    for c in _ORDER:
        parts += [F.col(c).isNull().alias(f"n_{c}"), F.col(c).alias(f"v_{c}")]
    return F.struct(*parts)


def ordered_item_history(cohort: DataFrame) -> DataFrame:
    """Per user, ITEM_ID of every row in seed order, repeats and nulls kept.

    Identical rows are counted before collecting, so a group holds one entry per
    distinct (order key, app), not one per row; the list is expanded at the end.
    """
    counted = cohort.groupBy("USER_ID", *_ORDER).agg(F.count(F.lit(1)).alias("copies"))
    entries = F.collect_list(F.struct(_sort_key().alias("k"), F.col("ITEM_ID").alias("item"), F.col("copies").alias("c")))
    per_user = counted.groupBy("USER_ID").agg(F.array_sort(entries).alias("entries"))
    expanded = F.flatten(F.transform("entries", lambda e: F.array_repeat(e["item"], e["c"].cast("int"))))
    return per_user.select("USER_ID", expanded.alias("all_relevant_apps"))


def relevant_items(cohort: DataFrame) -> DataFrame:
    """Per user, the distinct apps of their history after its first row, sorted, null last.

    Only one row is removed, so the seed app stays relevant when the user has it on
    another row. Computed from per-app row counts rather than the full ordered list.
    """
    seed = first_rows(cohort, ["USER_ID"], ["ITEM_ID"]).withColumnRenamed("ITEM_ID", "seed_item")
    per_app = cohort.groupBy("USER_ID", "ITEM_ID").agg(F.count(F.lit(1)).alias("rows"))
    marked = per_app.join(seed, on="USER_ID", how="inner")
    keep = ~(F.col("ITEM_ID").eqNullSafe(F.col("seed_item")) & (F.col("rows") == 1))
    # Structs keep a null app as an element (collect_list drops bare nulls).
    kept = F.collect_list(F.when(keep, F.struct(F.col("ITEM_ID").alias("item"))))
    per_user = marked.groupBy("USER_ID").agg(kept.alias("kept"))
    apps = F.array_sort(F.transform("kept", lambda e: e["item"]))
    return per_user.select("USER_ID", apps.alias("relevant_apps"))


def relevant_from_history(history: DataFrame) -> DataFrame:
    """The same ground truth computed from an ordered history list (for small inputs)."""
    tail = F.slice("all_relevant_apps", 2, F.greatest(F.size("all_relevant_apps") - 1, F.lit(0)))
    return history.select("USER_ID", F.array_sort(F.array_distinct(tail)).alias("relevant_apps"))


def evaluation_cases(relevant: DataFrame, cohort: DataFrame) -> DataFrame:
    """Each evaluation user's ground truth beside the seed vector of their evaluation rows."""
    seeds = first_rows(cohort, ["USER_ID"], FEATURES)
    return relevant.join(seeds, on="USER_ID", how="left").select("USER_ID", "relevant_apps", *FEATURES)


def first_cases(cases: DataFrame, limit: int | None) -> DataFrame:
    """The first ``limit`` cases in USER_ID order (a top-k, not a full sort); all if None."""
    if limit is None:
        return cases
    return cases.orderBy("USER_ID").limit(limit)


def predictions_with_truth(cases: DataFrame, recommended: DataFrame, cfg: RecommenderConfig) -> DataFrame:
    """Relevant apps beside the model's ranked list (empty when none) and the fixed baseline.

    ``recommended``: USER_ID, rank, ITEM_ID for the cases' seed vectors.
    """
    lists = recommended.groupBy("USER_ID").agg(F.array_sort(F.collect_list(F.struct("rank", "ITEM_ID"))).alias("r"))
    lists = lists.select("USER_ID", F.transform("r", lambda e: e["ITEM_ID"]).alias("predictions_rec_model"))
    out = cases.select("USER_ID", "relevant_apps").join(lists, on="USER_ID", how="left")
    baseline = F.array(*[F.lit(a) for a in cfg.baseline])
    return out.select(
        "USER_ID",
        "relevant_apps",
        F.coalesce(F.col("predictions_rec_model"), F.array().cast("array<string>")).alias("predictions_rec_model"),
        baseline.alias("baseline"),
    )


def precision_recall_at_k(scored: DataFrame) -> DataFrame:
    """Two rows per user, for the model and the baseline: hits, precision, recall."""

    def method(name: str, col: str) -> Column:
        p, r = F.col(col), F.col("relevant_apps")
        return F.struct(
            F.lit(name).alias("method"),
            hits(p, r).alias("hits"),
            precision(p, r).alias("precision"),
            recall(p, r).alias("recall"),
        )

    both = F.array(method("model", "predictions_rec_model"), method("baseline", "baseline"))
    return scored.select("USER_ID", F.inline(both))


def mean_scores(per_user: DataFrame) -> DataFrame:
    """Users scored and unweighted mean precision and recall per method; always both rows."""

    def stats(name: str) -> Column:
        mine = F.col("method") == name
        return F.struct(
            F.lit(name).alias("method"),
            F.count(F.when(mine, F.lit(1))).cast("bigint").alias("users"),
            F.avg(F.when(mine, F.col("precision"))).alias("mean_precision"),
            F.avg(F.when(mine, F.col("recall"))).alias("mean_recall"),
        )

    return per_user.agg(F.array(stats("model"), stats("baseline")).alias("m")).select(F.inline("m"))
