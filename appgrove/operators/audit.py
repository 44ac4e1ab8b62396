"""What is wrong with each export file of the interaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgrove.config import SENTINEL


def audit_exports(interactions: DataFrame, users: DataFrame, apps: DataFrame, sentinel: str = SENTINEL) -> DataFrame:
    """Per SOURCE_FILE: its rows, and how many are reloaded, noise or unmatched.

    Whether a row's app and user are known is found by joins with distinct ids, which
    never multiply rows. The log is scanned once and reduced to a row per file, load and
    user before users are looked up, so a very active user is a few rows by then.
    """
    known_apps = apps.select("ITEM_ID").distinct().withColumn("_known_app", F.lit(True))
    known_users = users.select("USER_ID").where(F.col("USER_ID").isNotNull()).distinct().withColumn("_known_user", F.lit(True))
    item = F.col("ITEM_ID")
    rows = interactions.join(known_apps, "ITEM_ID", "left").groupBy("SOURCE_FILE", "INGESTED_AT", "USER_ID").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(item == F.lit(sentinel)).alias("sentinel_items"),
        F.count_if(item.isNull()).alias("null_items"),
        F.count_if((item != F.lit(sentinel)) & F.col("_known_app").isNull()).alias("unknown_items"),
    )
    unmatched = F.col("_known_user").isNull()

    def of_users(condition):
        return F.sum(F.when(condition, F.col("row_count")).otherwise(F.lit(0)))

    loads = rows.join(known_users, "USER_ID", "left").groupBy("SOURCE_FILE", "INGESTED_AT").agg(
        *(F.sum(c).alias(c) for c in ("row_count", "sentinel_items", "null_items", "unknown_items")),
        of_users(F.col("USER_ID").isNull()).alias("null_users"),
        of_users(F.col("USER_ID").isNotNull() & unmatched).alias("unknown_users"),
    )
    timed = F.col("INGESTED_AT").isNotNull()
    first = F.min(F.when(timed, F.struct("INGESTED_AT", "row_count")))["row_count"]
    reloaded = F.coalesce(F.sum(F.when(timed, F.col("row_count"))) - first, F.lit(0))
    counts = ["sentinel_items", "null_items", "unknown_items", "null_users", "unknown_users"]
    return loads.groupBy("SOURCE_FILE").agg(F.sum("row_count").alias("row_count"), reloaded.alias("reloaded"), *(F.sum(c).alias(c) for c in counts))
