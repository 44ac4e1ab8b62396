"""Cleaning the raw exports and joining users onto interactions.

The null marker of the exports is an ordinary three-character string; it is compared
null-safely, so real nulls are kept where the marker is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgrove.config import SENTINEL
from appgrove.functions.dates import epoch_seconds_to_ntz, epoch_text_to_ntz
from appgrove.functions.verticals import split_tags
from appgrove.operators.skew import salted_join
from appgrove.sources.tables import APPS, USERS, TableSpec

INTERACTION_COLUMNS = ["USER_ID", "ITEM_ID", "SOURCE_FILE", "INGESTED_AT"]


def is_sentinel(c, sentinel: str = SENTINEL):
    """True only where ``c`` equals the marker; null is never the marker."""
    return F.coalesce(c == F.lit(sentinel), F.lit(False))


def sentinel_interactions(interactions: DataFrame, sentinel: str = SENTINEL) -> DataFrame:
    """Raw interaction rows whose app id is the null marker, repeats kept."""
    return interactions.where(is_sentinel(F.col("ITEM_ID"), sentinel))


def clean_interactions(interactions: DataFrame, sentinel: str = SENTINEL) -> DataFrame:
    """Every raw interaction row except those whose app id is the marker.

    Real nulls, repeats, null users and uncatalogued apps all stay; together with
    ``sentinel_interactions`` this is exactly the raw table.
    """
    return interactions.where(~is_sentinel(F.col("ITEM_ID"), sentinel))


def _extra_columns(table: DataFrame, spec: TableSpec, name: str) -> list[Column]:
    """The columns a table has beyond the declared ones, as one struct; none if there are none."""
    declared = {f.name for f in spec.required.fields}
    extra = [c for c in table.columns if c not in declared]
    return [F.struct(*extra).alias(name)] if extra else []


def split_verticals(users: DataFrame) -> DataFrame:
    """USER_ID and the vertical text as a list of tags, for every raw user row."""
    return users.select("USER_ID", split_tags(F.col("VERTICALS")).alias("VERTICALS"))


def clean_users(users: DataFrame, sentinel: str = SENTINEL) -> DataFrame:
    """Drop users dated with the marker; parse the sign-up epoch and split the tags.

    Columns beyond the declared ones follow as one struct, ``user_extra``.
    """
    return users.where(~is_sentinel(F.col("TIMESTAMP"), sentinel)).select(
        "USER_ID",
        split_tags(F.col("VERTICALS")).alias("VERTICALS"),
        epoch_text_to_ntz(F.col("TIMESTAMP")).alias("user_created_date"),
        *_extra_columns(users, USERS, "user_extra"),
    )


def creation_dates(apps: DataFrame) -> DataFrame:
    """Every catalogue row with its creation time as a zone-less timestamp.

    An epoch outside the years 1 to 9999 gives null. Columns beyond the declared ones
    follow as one struct, ``app_extra``.
    """
    created = epoch_seconds_to_ntz(F.col("TIMESTAMP")).alias("app_created_date")
    return apps.select("ITEM_ID", "PRODUCT_CATEGORY", "TIMESTAMP", created, *_extra_columns(apps, APPS, "app_extra"))


def explode_verticals(cleaned_users: DataFrame) -> DataFrame:
    """One row per cleaned user row and tag; a user without tags gives one null row."""
    extra = [c for c in cleaned_users.columns if c == "user_extra"]
    return cleaned_users.select("USER_ID", "user_created_date", F.explode_outer("VERTICALS").alias("VERTICALS"), *extra)


def interactions_with_users(clean: DataFrame, user_tags: DataFrame) -> DataFrame:
    """Every clean interaction with its user's sign-up date, once per tag of the user.

    A left equi-join: repeated user rows and tags multiply rows, unmatched rows stay
    once with nulls, and null ids never match. A very active user's rows are spread
    over many tasks (see ``skew.salted_join``).
    """
    return salted_join(clean, user_tags, "USER_ID", how="left").select(
        *INTERACTION_COLUMNS, "user_created_date", "VERTICALS"
    )


def segment_interactions(clean: DataFrame, user_tags: DataFrame, vertical: str) -> DataFrame:
    """The interaction rows of one vertical, compared exactly.

    The tag filter is applied to the exploded users before the join, so only the
    vertical's users are shuffled and joined, and the join can be an inner join: a
    row with no user or another vertical could never pass the filter.
    """
    tagged = user_tags.where(F.col("VERTICALS") == F.lit(vertical))
    return salted_join(clean, tagged, "USER_ID", how="inner").select(
        *INTERACTION_COLUMNS, "user_created_date", "VERTICALS"
    )


def lookup_users(clean: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Clean interaction rows of the users named in ``user_ids`` (exact match, each row once).

    A left-semi join never repeats a row however often its user is named.
    """
    ids = user_ids.select("USER_ID").where(F.col("USER_ID").isNotNull() & (F.col("USER_ID") != "")).distinct()
    return salted_join(clean, ids, "USER_ID", how="left_semi")


def user_distinct_history(history: DataFrame) -> DataFrame:
    """One row per (USER_ID, ITEM_ID): the earliest loaded, then the smallest file.

    A min over a struct is a partial aggregate, so a user with a huge history is
    reduced on the map side rather than sorted in one task.
    """
    first = F.min(F.struct("INGESTED_AT", "SOURCE_FILE")).alias("first")
    return history.groupBy("USER_ID", "ITEM_ID").agg(first).select(
        "USER_ID", "ITEM_ID", "first.SOURCE_FILE", "first.INGESTED_AT"
    )
