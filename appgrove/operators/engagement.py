"""Exploration reports: data quality, popularity, breadth, verticals and sign-up cohorts.

Medians and quantiles interpolate linearly between order statistics (Spark's exact
``percentile``, which keeps one counter per distinct value and aggregates partially);
the ``approx_*`` variants use Spark's bounded-error quantile sketch instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appgrove.config import RecommenderConfig
from appgrove.operators.ordering import dense_positions

BREADTH_QUANTILES = (0.95, 0.7, 0.5)


def distinct_used_items(raw_interactions: DataFrame) -> DataFrame:
    """Every distinct app id of the raw log, the null marker and a null included."""
    return raw_interactions.select("ITEM_ID").distinct()


def item_popularity(clean: DataFrame) -> DataFrame:
    """Clean interactions per non-null app id."""
    return clean.where(F.col("ITEM_ID").isNotNull()).groupBy("ITEM_ID").agg(F.count(F.lit(1)).alias("count"))


def rank_by_count(popularity: DataFrame) -> DataFrame:
    """Popularity ordered by count descending then ITEM_ID, with a dense rank 1..N."""
    ranked = dense_positions(popularity, [F.col("count").desc(), F.col("ITEM_ID").asc()], name="rank")
    return ranked.select("rank", "ITEM_ID", "count")


def user_item_counts(clean: DataFrame) -> DataFrame:
    """Uses of each app by each user (``count_per_guest``), both ids non-null."""
    return (
        clean.where(F.col("ITEM_ID").isNotNull() & F.col("USER_ID").isNotNull())
        .groupBy("ITEM_ID", "USER_ID")
        .agg(F.count(F.lit(1)).alias("count_per_guest"))
    )


def item_median_usage(counts: DataFrame) -> DataFrame:
    """Per app, the median of its per-user use counts."""
    return counts.groupBy("ITEM_ID").agg(F.median("count_per_guest").cast("double").alias("median_usage"))


def approx_item_median_usage(counts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per app, a median of its per-user use counts with rank error at most 1/accuracy."""
    return counts.groupBy("ITEM_ID").agg(
        F.percentile_approx("count_per_guest", 0.5, accuracy).cast("bigint").alias("approx_median_usage")
    )


def user_breadth(clean: DataFrame) -> DataFrame:
    """Distinct non-null apps per non-null user, over all verticals."""
    pairs = clean.where(F.col("ITEM_ID").isNotNull() & F.col("USER_ID").isNotNull()).select("USER_ID", "ITEM_ID")
    return pairs.distinct().groupBy("USER_ID").agg(F.count(F.lit(1)).alias("breadth"))


def users_per_vertical(user_tags: DataFrame) -> DataFrame:
    """Exploded user rows per non-null vertical."""
    return user_tags.where(F.col("VERTICALS").isNotNull()).groupBy("VERTICALS").agg(F.count(F.lit(1)).alias("count"))


def usage_per_user(clean: DataFrame) -> DataFrame:
    """Per user and app (null apps too): ``rows``, the interaction rows; null users are left out."""
    return clean.where(F.col("USER_ID").isNotNull()).groupBy("USER_ID", "ITEM_ID").agg(F.count(F.lit(1)).alias("rows"))


def tagged_usage(clean: DataFrame, user_tags: DataFrame, usage: DataFrame | None = None) -> DataFrame:
    """Per vertical, user and app: ``count``, the interaction rows, once for each time the user has the tag.

    A user's counts are the same under each tag, so the log is reduced to one row per user
    and app before it meets the tags. A null app is a group like others; null users and
    null tags are left out. ``usage`` is the log so reduced, where a caller has it already.
    """
    usage = usage_per_user(clean) if usage is None else usage
    tags = user_tags.where(F.col("VERTICALS").isNotNull()).groupBy("USER_ID", "VERTICALS").agg(F.count(F.lit(1)).alias("times"))
    return usage.join(tags, "USER_ID").select("VERTICALS", "USER_ID", "ITEM_ID", (F.col("rows") * F.col("times")).alias("count"))


def interactions_per_vertical(usage: DataFrame) -> DataFrame:
    """Interaction rows per vertical, from ``tagged_usage``; each counts under every tag of its user."""
    return usage.groupBy("VERTICALS").agg(F.sum("count").alias("count"))


def vertical_item_counts(usage: DataFrame) -> DataFrame:
    """Interaction rows per vertical and non-null app, from ``tagged_usage``."""
    return usage.where(F.col("ITEM_ID").isNotNull()).groupBy("VERTICALS", "ITEM_ID").agg(F.sum("count").alias("count"))


def vertical_breadth(usage: DataFrame) -> DataFrame:
    """Distinct non-null apps per vertical, from ``tagged_usage``."""
    pairs = usage.where(F.col("ITEM_ID").isNotNull()).select("VERTICALS", "ITEM_ID").distinct()
    return pairs.groupBy("VERTICALS").agg(F.count(F.lit(1)).alias("breadth"))


def segment_user_item_counts(usage: DataFrame) -> DataFrame:
    """Interaction rows per user and non-null app of one vertical, from its ``tagged_usage``."""
    return usage.where(F.col("ITEM_ID").isNotNull()).select("USER_ID", "ITEM_ID", F.col("count").alias("count_per_guest"))


def segment_user_breadth(usage: DataFrame) -> DataFrame:
    """Distinct non-null apps per user of one vertical, from its ``tagged_usage``."""
    return usage.where(F.col("ITEM_ID").isNotNull()).groupBy("USER_ID").agg(F.count(F.lit(1)).alias("count_per_user_app"))


def inactive_users(raw_users: DataFrame, clean: DataFrame) -> DataFrame:
    """Distinct raw user ids with no clean interaction at all.

    The active ids are made distinct before the anti-join, so a very active user is
    reduced to one row per map task instead of shuffling all of its rows.
    """
    active = clean.where(F.col("USER_ID").isNotNull()).select("USER_ID").distinct()
    return raw_users.select("USER_ID").distinct().join(active, on="USER_ID", how="left_anti")


def breadth_with_signup(breadth: DataFrame, cleaned_users: DataFrame) -> DataFrame:
    """Each segment user's breadth beside every sign-up date their clean user rows carry."""
    return breadth.join(cleaned_users.select("USER_ID", "user_created_date"), on="USER_ID", how="inner").select(
        "USER_ID", "count_per_user_app", "user_created_date"
    )


def users_by_signup(with_signup: DataFrame) -> DataFrame:
    """Segment users newest first (nulls last), then by id and breadth, ranked 1..N."""
    order = [F.col("user_created_date").desc_nulls_last(), F.col("USER_ID").asc(), F.col("count_per_user_app").asc()]
    return dense_positions(with_signup, order, name="rank").select(
        "rank", "USER_ID", "count_per_user_app", "user_created_date"
    )


def signup_cohorts(with_signup: DataFrame, cfg: RecommenderConfig) -> DataFrame:
    """Rows signed up strictly before the first cohort date or strictly after the second."""
    d = F.col("user_created_date")
    label = F.when(d < F.lit(cfg.cohort_before).cast("timestamp_ntz"), F.lit("before_2021")).when(
        d > F.lit(cfg.cohort_after).cast("timestamp_ntz"), F.lit("after_2022")
    )
    return with_signup.withColumn("cohort", label).where(F.col("cohort").isNotNull())


def experienced_users(with_signup: DataFrame, cfg: RecommenderConfig) -> DataFrame:
    return with_signup.where(F.col("count_per_user_app") >= cfg.experienced_from)


def novice_users(with_signup: DataFrame, cfg: RecommenderConfig) -> DataFrame:
    return with_signup.where(F.col("count_per_user_app") <= cfg.novice_to)


def approx_breadth_quantiles(with_signup: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quantiles 0.5, 0.7 and 0.95 of breadth from Spark's bounded-error sketch; no rows if empty."""
    qs = [0.5, 0.7, 0.95]
    sketch = with_signup.agg(
        F.percentile_approx("count_per_user_app", F.array(*[F.lit(q) for q in qs]), accuracy).alias("v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q).cast("double") for q in qs]).alias("quantile"), F.col("v").alias("value"))
    return (
        sketch.where(F.col("v").isNotNull())
        .select(F.inline(pairs))
        .select(F.col("quantile").cast("double"), F.col("value").cast("bigint"))
    )


def breadth_quantiles(with_signup: DataFrame) -> DataFrame:
    """Exact quantiles 0.5, 0.7 and 0.95 of breadth (linear interpolation); no rows if empty."""
    qs = [0.5, 0.7, 0.95]
    exact = with_signup.agg(F.percentile("count_per_user_app", F.array(*[F.lit(q) for q in qs])).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q).cast("double") for q in qs]).alias("quantile"), F.col("v").alias("value"))
    return (
        exact.where(F.col("v").isNotNull())
        .select(F.inline(pairs))
        .select(F.col("quantile").cast("double"), F.col("value").cast("double"))
    )


def growth_headroom_per_vertical(usage: DataFrame) -> DataFrame:
    """Per vertical, the 95th percentile of user breadth minus its median, from ``tagged_usage``."""
    used = usage.where(F.col("ITEM_ID").isNotNull())
    per_user = used.groupBy("VERTICALS", "USER_ID").agg(F.count(F.lit(1)).alias("breadth"))
    out = per_user.groupBy("VERTICALS").agg(
        F.count(F.lit(1)).alias("users"),
        F.percentile("breadth", 0.5).cast("double").alias("median_breadth"),
        F.percentile("breadth", 0.95).cast("double").alias("p95_breadth"),
    )
    return out.withColumn("headroom", F.col("p95_breadth") - F.col("median_breadth"))


def top_items_per_vertical(counts: DataFrame, apps: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` most used catalogue apps of each vertical (ties by ITEM_ID)."""
    catalogued = counts.join(apps.select("ITEM_ID").distinct(), on="ITEM_ID", how="left_semi")
    w = Window.partitionBy("VERTICALS").orderBy(F.col("count").desc(), F.col("ITEM_ID").asc())
    ranked = catalogued.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= n)
    return ranked.select("VERTICALS", "rank", "ITEM_ID", "count")


def uncatalogued_items(clean: DataFrame, apps: DataFrame) -> DataFrame:
    """Non-null app ids of the clean log absent from the catalogue, with rows and users."""
    missing = clean.where(F.col("ITEM_ID").isNotNull()).join(
        apps.select("ITEM_ID").distinct(), on="ITEM_ID", how="left_anti"
    )
    return missing.groupBy("ITEM_ID").agg(
        F.count(F.lit(1)).alias("interactions"), F.count_distinct("USER_ID").alias("users")
    )


def most_used_catalogue_apps(popularity: DataFrame, apps: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` most used apps that are in the catalogue, ranked 1..n."""
    catalogued = popularity.join(apps.select("ITEM_ID").distinct(), on="ITEM_ID", how="left_semi")
    w = Window.orderBy(F.col("count").desc(), F.col("ITEM_ID").asc())
    # The window input is one row per app and the group limit keeps n, so this stays tiny.
    return catalogued.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= n)


def cold_start_recommendations(inactive: DataFrame, popularity: DataFrame, apps: DataFrame, n: int = 6) -> DataFrame:
    """The same list of the ``n`` most used catalogue apps for every user without history.

    The list has at most ``n`` entries, so it is fetched once and attached to each user
    as a literal array; no join with the (large) user side is needed.
    """
    top = most_used_catalogue_apps(popularity, apps, n).orderBy("rank").select("rank", "ITEM_ID").collect()
    entries = F.array(*[F.struct(F.lit(r["rank"]).cast("bigint").alias("rank"), F.lit(r["ITEM_ID"]).alias("ITEM_ID")) for r in top])
    if not top:
        entries = F.array().cast("array<struct<rank:bigint,ITEM_ID:string>>")
    return inactive.select("USER_ID", F.inline(entries))


def summary_row(metrics: dict[str, DataFrame], types: dict[str, str]) -> DataFrame:
    """Combine one-value DataFrames (column ``value``) into one row, by a pivot over their union.

    Each input is a single aggregate; a union and one grouping avoid joining them.
    """
    parts = [df.select(F.lit(name).alias("metric"), F.col("value").cast("double").alias("value")) for name, df in metrics.items()]
    allm = parts[0]
    for p in parts[1:]:
        allm = allm.unionByName(p)
    return allm.agg(
        *[F.max(F.when(F.col("metric") == name, F.col("value"))).cast(types[name]).alias(name) for name in metrics]
    )
