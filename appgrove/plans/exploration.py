"""Cleaning and exploration jobs: what the raw exports hold and how users engage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgrove.config import RecommenderConfig
from appgrove.operators import audit
from appgrove.operators import cleaning as C
from appgrove.operators import engagement as E
from appgrove.operators import related
from appgrove.sources.tables import RawTables

DEFAULT = RecommenderConfig()


class Exploration:
    """The cleaned inputs of one data set, built lazily and shared by the reports."""

    def __init__(self, spark: SparkSession, tables_dir: str, cfg: RecommenderConfig = DEFAULT):
        self.raw = RawTables(spark, tables_dir)
        self.cfg = cfg

    @property
    def clean_interactions(self) -> DataFrame:
        return C.clean_interactions(self.raw.interactions, self.cfg.sentinel)

    @property
    def clean_users(self) -> DataFrame:
        return C.clean_users(self.raw.users, self.cfg.sentinel)

    @property
    def user_tags(self) -> DataFrame:
        return C.explode_verticals(self.clean_users)

    @property
    def interactions_with_users(self) -> DataFrame:
        return C.interactions_with_users(self.clean_interactions, self.user_tags)

    @property
    def segment(self) -> DataFrame:
        return C.segment_interactions(self.clean_interactions, self.user_tags, self.cfg.vertical)

    @property
    def tagged_usage(self) -> DataFrame:
        return E.tagged_usage(self.clean_interactions, self.user_tags)

    @property
    def segment_usage(self) -> DataFrame:
        return E.tagged_usage(self.clean_interactions, self.user_tags.where(F.col("VERTICALS") == F.lit(self.cfg.vertical)))

    @property
    def segment_breadth(self) -> DataFrame:
        return E.segment_user_breadth(self.segment_usage)

    @property
    def breadth_with_signup(self) -> DataFrame:
        return E.breadth_with_signup(self.segment_breadth, self.clean_users)


# --- reading the exports ----------------------------------------------------------------


def scan_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw interaction log, checked against its declared columns."""
    return RawTables(spark, tables_dir).interactions


def scan_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw user export, checked against its declared columns."""
    return RawTables(spark, tables_dir).users


def scan_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw app catalogue, checked against its declared columns."""
    return RawTables(spark, tables_dir).apps


def audit_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file of the log: rows that are reloaded, noise or unmatched."""
    raw = RawTables(spark, tables_dir)
    return audit.audit_exports(raw.interactions, raw.users, raw.apps, DEFAULT.sentinel)


# --- cleaning -----------------------------------------------------------------------


def sentinel_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw interaction rows whose app id is the export's null marker."""
    x = Exploration(spark, tables_dir)
    return C.sentinel_interactions(x.raw.interactions, x.cfg.sentinel).select(*C.INTERACTION_COLUMNS)


def clean_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interaction log without null-marker rows; real nulls and repeats stay."""
    return Exploration(spark, tables_dir).clean_interactions.select(*C.INTERACTION_COLUMNS)


def clean_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users without a null-marker sign-up, with a parsed sign-up date and a tag list."""
    return Exploration(spark, tables_dir).clean_users


def creation_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows with their creation time as a calendar timestamp."""
    return C.creation_dates(RawTables(spark, tables_dir).apps)


def split_verticals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw user row's vertical text as a list of tags."""
    return C.split_verticals(RawTables(spark, tables_dir).users)


def explode_verticals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per cleaned user row and tag."""
    return Exploration(spark, tables_dir).user_tags


def interactions_with_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean interactions with their user's sign-up date, once per tag."""
    return Exploration(spark, tables_dir).interactions_with_users


def segment_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean interactions of the entertainment vertical."""
    return Exploration(spark, tables_dir).segment


def lookup_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean interaction history of every user named in a recommendation request."""
    x = Exploration(spark, tables_dir)
    return C.lookup_users(x.clean_interactions, x.raw.rec_requests).select(*C.INTERACTION_COLUMNS)


def user_distinct_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For requested users, the first loaded interaction row of each app they used."""
    x = Exploration(spark, tables_dir)
    return C.user_distinct_history(C.lookup_users(x.clean_interactions, x.raw.rec_requests))


# --- popularity and breadth -----------------------------------------------------------


def distinct_used_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct app id of the raw log, null marker included."""
    return E.distinct_used_items(RawTables(spark, tables_dir).interactions)


def item_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean interactions per app."""
    return E.item_popularity(Exploration(spark, tables_dir).clean_interactions)


def rank_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apps ranked from most to least used."""
    return E.rank_by_count(item_popularity(spark, tables_dir))


def user_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses of each app by each user."""
    return E.user_item_counts(Exploration(spark, tables_dir).clean_interactions)


def item_median_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app, the median number of uses among its users."""
    return E.item_median_usage(user_item_counts(spark, tables_dir))


def approx_item_median_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app, an approximate median of uses per user (rank error at most 1e-4)."""
    return E.approx_item_median_usage(user_item_counts(spark, tables_dir))


def user_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct apps per user over all verticals."""
    return E.user_breadth(Exploration(spark, tables_dir).clean_interactions)


def inactive_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of the export with no clean interaction: the cold-start population."""
    x = Exploration(spark, tables_dir)
    return E.inactive_users(x.raw.users, x.clean_interactions)


def uncatalogued_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App ids used in the clean log but missing from the catalogue."""
    x = Exploration(spark, tables_dir)
    return E.uncatalogued_items(x.clean_interactions, x.raw.apps)


def cold_start_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six most used catalogue apps for every user without interactions."""
    x = Exploration(spark, tables_dir)
    inactive = E.inactive_users(x.raw.users, x.clean_interactions)
    return E.cold_start_recommendations(inactive, E.item_popularity(x.clean_interactions), x.raw.apps, x.cfg.n)


def related_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of apps that the same users have, with lift."""
    return related.related_apps(Exploration(spark, tables_dir).clean_interactions)


# --- verticals ------------------------------------------------------------------------


def users_per_vertical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned user rows per vertical tag."""
    return E.users_per_vertical(Exploration(spark, tables_dir).user_tags)


def interactions_per_vertical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean interactions per vertical, counted under every tag of the user."""
    return E.interactions_per_vertical(Exploration(spark, tables_dir).tagged_usage)


def vertical_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean interactions per vertical and app."""
    return E.vertical_item_counts(Exploration(spark, tables_dir).tagged_usage)


def vertical_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct apps used within each vertical."""
    return E.vertical_breadth(Exploration(spark, tables_dir).tagged_usage)


def growth_headroom_per_vertical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vertical, the 95th percentile of user breadth above the median."""
    return E.growth_headroom_per_vertical(Exploration(spark, tables_dir).tagged_usage)


def top_items_per_vertical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six most used catalogue apps of each vertical."""
    x = Exploration(spark, tables_dir)
    return E.top_items_per_vertical(E.vertical_item_counts(x.tagged_usage), x.raw.apps, x.cfg.n)


# --- the segment ----------------------------------------------------------------------


def segment_user_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entertainment rows per user and app."""
    return E.segment_user_item_counts(Exploration(spark, tables_dir).segment_usage)


def segment_user_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct apps per entertainment user."""
    return Exploration(spark, tables_dir).segment_breadth


def breadth_with_signup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entertainment users' breadth beside their sign-up date."""
    return Exploration(spark, tables_dir).breadth_with_signup


def users_by_signup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entertainment users, newest sign-up first, ranked."""
    return E.users_by_signup(Exploration(spark, tables_dir).breadth_with_signup)


def signup_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entertainment users signed up before 2021 or after the start of 2022."""
    x = Exploration(spark, tables_dir)
    return E.signup_cohorts(x.breadth_with_signup, x.cfg)


def experienced_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entertainment users with at least eight distinct apps."""
    x = Exploration(spark, tables_dir)
    return E.experienced_users(x.breadth_with_signup, x.cfg)


def novice_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entertainment users with at most three distinct apps."""
    x = Exploration(spark, tables_dir)
    return E.novice_users(x.breadth_with_signup, x.cfg)


def breadth_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quantiles 0.5, 0.7 and 0.95 of entertainment user breadth."""
    return E.breadth_quantiles(Exploration(spark, tables_dir).breadth_with_signup)


def approx_breadth_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quantiles 0.5, 0.7 and 0.95 of entertainment user breadth."""
    return E.approx_breadth_quantiles(Exploration(spark, tables_dir).breadth_with_signup)


def engagement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exploration's headline figures as one row.

    The interaction log is scanned once, into row counts per (USER_ID, ITEM_ID) pair
    (null marker included), which is materialized and far smaller than the log; every
    figure that needs interactions is derived from it.
    """
    x = Exploration(spark, tables_dir)
    cfg = x.cfg
    raw_pairs = (
        x.raw.interactions.groupBy("USER_ID", "ITEM_ID").agg(F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    )
    clean_pairs = C.clean_interactions(raw_pairs, cfg.sentinel)
    known = clean_pairs.where(F.col("USER_ID").isNotNull() & F.col("ITEM_ID").isNotNull())
    tags = x.user_tags
    tagged_items = known.select("USER_ID", "ITEM_ID").join(
        tags.where(F.col("VERTICALS").isNotNull()).select("USER_ID", "VERTICALS").distinct(), on="USER_ID", how="inner"
    )
    segment_breadth = (
        tagged_items.where(F.col("VERTICALS") == F.lit(cfg.vertical))
        .groupBy("USER_ID")
        .agg(F.count(F.lit(1)).alias("count_per_user_app"))
    )
    bws = E.breadth_with_signup(segment_breadth, x.clean_users)
    cohorts = E.signup_cohorts(bws, cfg)
    medians = known.groupBy("ITEM_ID").agg(F.median("rows").alias("median_usage"))
    breadth = known.groupBy("USER_ID").agg(F.count(F.lit(1)).alias("breadth"))
    vertical_breadth = tagged_items.select("VERTICALS", "ITEM_ID").distinct().groupBy("VERTICALS").agg(
        F.count(F.lit(1)).alias("breadth")
    )
    active = clean_pairs.where(F.col("USER_ID").isNotNull()).select("USER_ID").distinct()
    inactive = x.raw.users.select("USER_ID").distinct().join(active, on="USER_ID", how="left_anti")

    def one(df: DataFrame, expr) -> DataFrame:
        return df.agg(expr.alias("value"))

    def cohort(label: str) -> DataFrame:
        return one(cohorts.where(F.col("cohort") == label), F.percentile("count_per_user_app", 0.5))

    metrics = {
        "distinct_used_items": one(raw_pairs.select("ITEM_ID").distinct(), F.count(F.lit(1))),
        "catalogue_items": one(x.raw.apps.select("ITEM_ID").distinct(), F.count(F.lit(1))),
        "user_count": one(x.raw.users.select("USER_ID").distinct(), F.count(F.lit(1))),
        "inactive_users": one(inactive, F.count(F.lit(1))),
        "median_item_usage": one(medians, F.percentile("median_usage", 0.5)),
        "median_breadth": one(breadth, F.percentile("breadth", 0.5)),
        "max_breadth": one(breadth, F.max("breadth")),
        "median_vertical_breadth": one(vertical_breadth, F.percentile("breadth", 0.5)),
        "cohort_before_2021": cohort("before_2021"),
        "cohort_after_2022": cohort("after_2022"),
    }
    for qv, name in {0.95: "breadth_p95", 0.7: "breadth_p70", 0.5: "breadth_p50"}.items():
        metrics[name] = one(bws, F.percentile("count_per_user_app", qv))
    types = {name: "double" for name in metrics}
    for name in ("distinct_used_items", "catalogue_items", "user_count", "inactive_users", "max_breadth"):
        types[name] = "bigint"
    return E.summary_row(metrics, types)
