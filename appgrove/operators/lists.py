"""Recommendation lists filled from several sources, in order of preference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgrove.operators.skew import broadcast_if_small


def apps_per_user(pairs: DataFrame) -> DataFrame:
    """(USER_ID, owned): the apps of distinct (USER_ID, ITEM_ID) as one list per user.

    The pairs are dealt out by user first, since lists built before that would save nothing.
    """
    return pairs.repartition("USER_ID").groupBy("USER_ID").agg(F.collect_list("ITEM_ID").alias("owned"))


def _or_empty(apps: str) -> Column:
    return F.coalesce(F.col(apps), F.array().cast("array<string>"))


def fresh_lists(candidates: DataFrame, n: int) -> DataFrame:
    """(USER_ID, apps): the first ``n`` apps of ``found`` that aren't in ``owned``, from (USER_ID, owned, found)."""
    return candidates.select("USER_ID", F.slice(F.array_except("found", _or_empty("owned")), 1, n).alias("apps"))


def _offered_in_verticals(user_tags: DataFrame, top: DataFrame) -> DataFrame:
    """(USER_ID, offered): the apps in ``top`` of the user's verticals, most used first."""
    lists = top.groupBy("VERTICALS").agg(F.collect_list(F.struct((-F.col("count")).alias("order"), "ITEM_ID")).alias("top"))
    # The tags of a user stay in one task from here on.
    tags = user_tags.select("USER_ID", "VERTICALS").repartition("USER_ID").distinct()
    offered = tags.join(broadcast_if_small(lists), "VERTICALS").groupBy("USER_ID").agg(F.sort_array(F.flatten(F.collect_list("top"))).alias("top"))
    return offered.select("USER_ID", F.array_distinct("top.ITEM_ID").alias("offered"))


def _most_used(popular: DataFrame, owned: DataFrame, n: int) -> DataFrame:
    """One row, ``popular``: the most used apps, most used first.

    A user with t apps, and up to ``n`` more on their list, finds ``n`` others among the
    first 2n + t, so no more are kept.
    """
    most = owned.agg(F.max(F.size("owned"))).first()[0] or 0
    first = popular.orderBy(F.desc("count"), "ITEM_ID").limit(2 * n + most)
    first = first.agg(F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("order"), "ITEM_ID"))).alias("popular"))
    return first.select(F.col("popular.ITEM_ID").alias("popular"))


def full_lists(
    users: DataFrame, recommended: DataFrame, owned: DataFrame, user_tags: DataFrame, top_per_vertical: DataFrame, popular: DataFrame, n: int
) -> DataFrame:
    """Up to ``n`` apps for every user of ``users`` (distinct USER_ID) that they don't have yet.

    Apps come from ``recommended`` (USER_ID, apps: at most ``n``, none of them owned), then from
    the user's verticals, then from all. ``owned`` has a list per user (see ``apps_per_user``),
    ``popular`` (ITEM_ID, count). What belongs to a user is brought together once, in one row.
    """
    found = users.join(recommended, "USER_ID", "left").join(owned, "USER_ID", "left")
    found = found.join(_offered_in_verticals(user_tags, top_per_vertical), "USER_ID", "left")
    found = found.select("USER_ID", _or_empty("apps").alias("model"), _or_empty("owned").alias("owned"), _or_empty("offered").alias("offered"))
    new = F.array_except("offered", F.concat("owned", "model"))
    found = found.withColumn("vertical", F.slice(new, 1, F.lit(n) - F.size("model")))
    found = found.withColumn("short", F.lit(n) - F.size("model") - F.size("vertical"))
    others = F.slice(F.array_except("popular", F.concat("owned", "model", "vertical")), 1, F.col("short"))
    found = found.join(F.broadcast(_most_used(popular, owned, n)))
    found = found.withColumn("popular", F.when(F.col("short") > 0, others).otherwise(F.array().cast("array<string>")))

    def entries(source: str) -> Column:
        return F.transform(source, lambda app: F.struct(app.alias("ITEM_ID"), F.lit(source).alias("source")))

    rows = found.select("USER_ID", F.posexplode(F.concat(*map(entries, ("model", "vertical", "popular")))).alias("place", "app"))
    return rows.select("USER_ID", (F.col("place") + 1).cast("bigint").alias("rank"), "app.ITEM_ID", "app.source")
