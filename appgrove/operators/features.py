"""Per-user features of one vertical (or of every vertical at once).

The feature rows carry a ``VERTICALS`` column throughout, so the same steps build the
entertainment model and one model per vertical: every grouping, window and join key
includes the vertical.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appgrove.config import RecommenderConfig
from appgrove.functions.dates import months_since
from appgrove.operators.skew import salted_join

FEATURES = ["PRODUCT_CATEGORY_mapping", "months_apps", "months_linker"]
FEATURE_COLUMNS = [
    "USER_ID",
    "ITEM_ID",
    "PRODUCT_CATEGORY_mapping",
    "count_per_user_app",
    "months_apps",
    "months_linker",
    "app_created_date",
]
TIERS = ("first", "second", "third")


def segment_user_breadth(segment: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Distinct non-null apps per segment user (``count_per_user_app``).

    The pairs are made distinct first: that shuffle is keyed by user *and* app, so a
    very active user is spread over many tasks and reduced map-side before the count.
    """
    keys = keys or []
    pairs = segment.where(F.col("ITEM_ID").isNotNull() & F.col("USER_ID").isNotNull()).select(
        *keys, "USER_ID", "ITEM_ID"
    ).distinct()
    return pairs.groupBy(*keys, "USER_ID").agg(F.count(F.lit(1)).alias("count_per_user_app"))


def attach_user_breadth(
    segment: DataFrame, breadth: DataFrame, keys: list[str] | None = None, copies: str | None = None
) -> DataFrame:
    """Every segment row with its user's breadth (null when the user has none).

    The rows of a very active user are spread over many tasks. ``copies`` names the column
    with the number of rows that each stands for, if they are counted.
    """
    return salted_join(segment, breadth, [*(keys or []), "USER_ID"], how="left", copies=copies, hashed=copies is not None)


def attach_item_attributes(rows: DataFrame, apps_dated: DataFrame) -> DataFrame:
    """Add the catalogue category, epoch and creation date by exact ITEM_ID.

    The catalogue is small, so Spark broadcasts it when its measured size is under the
    broadcast threshold and falls back to a shuffle join otherwise.
    """
    return rows.join(
        apps_dated.select("ITEM_ID", "PRODUCT_CATEGORY", "TIMESTAMP", "app_created_date"), on="ITEM_ID", how="left"
    ).select(*rows.columns, "PRODUCT_CATEGORY", "TIMESTAMP", "app_created_date")


def age_in_months(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """App and user age in calendar months at ``as_of`` (day of month ignored)."""
    return rows.withColumns(
        {
            "months_apps": months_since(F.col("app_created_date"), as_of),
            "months_linker": months_since(F.col("user_created_date"), as_of),
        }
    )


def category_codes(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Category dictionary: zero-based code in code-point order of the distinct categories.

    The window runs over the distinct categories only (one row per category), so it
    is tiny whatever the size of ``rows``.
    """
    keys = keys or []
    cats = rows.where(F.col("PRODUCT_CATEGORY").isNotNull()).select(*keys, "PRODUCT_CATEGORY").distinct()
    w = Window.partitionBy(*keys).orderBy(F.col("PRODUCT_CATEGORY").asc())
    return cats.withColumn("code", (F.dense_rank().over(w) - 1).cast("bigint"))


def apply_category_codes(rows: DataFrame, codes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add PRODUCT_CATEGORY_mapping: the category's code, or -1 for a null or unknown category."""
    keys = keys or []
    coded = rows.join(codes, on=[*keys, "PRODUCT_CATEGORY"], how="left")
    return coded.select(*rows.columns, F.coalesce(F.col("code"), F.lit(-1)).cast("bigint").alias("PRODUCT_CATEGORY_mapping"))


def coded_catalogue(used: DataFrame, apps_dated: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The catalogue rows of the apps in ``used`` (keys, ITEM_ID) with their category's code, and the dictionary.

    Codes depend on the categories in use, so they are attached here, to a row per app,
    and reach the feature rows with the app's other attributes.
    """
    catalogue = used.join(apps_dated, "ITEM_ID").select(*keys, *apps_dated.columns)
    codes = category_codes(catalogue, keys)
    return apply_category_codes(catalogue, codes, keys), codes


def dedup_feature_rows(rows: DataFrame) -> DataFrame:
    """Collapse rows equal in every column (nulls equal)."""
    return rows.dropDuplicates()


def count_equal_rows(rows: DataFrame, columns: list[str], **counts: Column) -> DataFrame:
    """One row per distinct ``columns``, with how many rows it stands for, by each condition in ``counts``."""
    return rows.groupBy(*columns).agg(*[F.count_if(condition).alias(name) for name, condition in counts.items()])


def repeat_rows(rows: DataFrame, copies: str) -> DataFrame:
    """Every row as many times as its column ``copies`` says, without that column."""
    return rows.withColumn(copies, F.explode(F.sequence(F.lit(1).cast("bigint"), copies))).drop(copies)


def tier_of(breadth: Column, cfg: RecommenderConfig) -> Column:
    """Experience tier by distinct apps: first, second, third or unassigned."""
    return (
        F.when(breadth > cfg.first_tier_above, "first")
        .when(breadth.between(cfg.second_tier_from, cfg.second_tier_to), "second")
        .when(breadth <= cfg.third_tier_to, "third")
        .otherwise("unassigned")
    )


def training_features(deduped: DataFrame, cfg: RecommenderConfig, keys: list[str] | None = None) -> DataFrame:
    """The seven feature columns plus ``tier``; identical rows stay identical, none merged."""
    keys = keys or []
    return deduped.select(*keys, *FEATURE_COLUMNS, tier_of(F.col("count_per_user_app"), cfg).alias("tier"))


def feature_vectors(features: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """First-tier rows with complete features: the points of the neighbour index."""
    keys = keys or []
    complete = F.col("PRODUCT_CATEGORY_mapping").isNotNull() & F.col("months_apps").isNotNull() & F.col(
        "months_linker"
    ).isNotNull()
    return features.where((F.col("tier") == "first") & complete).select(*keys, "ITEM_ID", *FEATURES)


def _seed_order() -> list[Column]:
    # Earliest-created app first, ties by ITEM_ID then the features; nulls last in each.
    cols = ["app_created_date", "ITEM_ID", "months_linker", "PRODUCT_CATEGORY_mapping", "months_apps"]
    out: list[Column] = []
    for c in cols:
        out += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(f"_{c}")]
    return out


def first_rows(rows: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Per ``keys``, the ``payload`` of the first row in seed order.

    A min over a struct is an ordinary partial aggregate, so even a user with
    millions of rows is reduced map-side; no group is sorted in one task.
    """
    best = F.min(F.struct(*_seed_order(), *[F.col(p).alias(p) for p in payload])).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def user_seeds(features: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One query vector per user: the features of their earliest-created app's row."""
    keys = keys or []
    return first_rows(features, [*keys, "USER_ID"], FEATURES)


def shuffle_order(cfg: RecommenderConfig, columns: list[str]) -> list[Column]:
    """A repeatable pseudo-random total order: a seeded hash of the row, then the row itself."""
    row = [F.col(c) for c in columns]
    return [F.xxhash64(F.lit(cfg.shuffle_seed), *row).asc()] + [c.asc_nulls_first() for c in row]
