"""Apps used together by the same users, counted without listing pairs user by user.

A user's apps are cut into chunks of bounded size. Chunks are paired, equal pairs of
chunks are counted across users, and only then are they expanded to pairs of apps: users
with the same few apps are expanded once, and a user with very many apps is expanded by
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_APPS = 32


def pair_counts(used: DataFrame, chunk_apps: int = CHUNK_APPS) -> DataFrame:
    """(item_a, item_b, users_both), item_a < item_b, from distinct (USER_ID, ITEM_ID)."""
    chunks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("USER_ID")) / chunk_apps)
    dealt = used.withColumn("_chunks", chunks)
    dealt = dealt.groupBy("USER_ID", "_chunks", F.pmod(F.xxhash64("ITEM_ID"), F.col("_chunks")).alias("_chunk"))
    dealt = dealt.agg(F.sort_array(F.collect_list("ITEM_ID")).alias("apps")).checkpoint(eager=True)
    within = dealt.select(F.col("apps").alias("left"), F.col("apps").alias("right"))
    several = dealt.where(F.col("_chunks") > 1)
    others = several.select("USER_ID", F.col("_chunk").alias("_other"), F.col("apps").alias("right"))
    across = several.join(others, "USER_ID").where("_chunk < _other").select(F.col("apps").alias("left"), "right")
    counted = within.unionAll(across).groupBy("left", "right").agg(F.count(F.lit(1)).alias("users"))
    pairs = counted.select("users", "right", F.col("left") == F.col("right"), F.explode("left").alias("a")).toDF("users", "right", "same", "a")
    pairs = pairs.select("users", "same", "a", F.explode("right").alias("b")).where(~F.col("same") | (F.col("a") < F.col("b")))
    return pairs.groupBy(F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias("item_b")).agg(F.sum("users").alias("users_both"))


def related_apps(clean: DataFrame) -> DataFrame:
    """Every pair of apps that some user has both of, with their users and lift.

    ``lift`` is above 1 for apps used together more often than by chance. Rows with a
    null user or app are left out, and repeats change nothing.
    """
    used = clean.where(F.col("USER_ID").isNotNull() & F.col("ITEM_ID").isNotNull()).select("USER_ID", "ITEM_ID").distinct()
    used = used.checkpoint(eager=True)
    users = used.select("USER_ID").distinct().count()
    each = used.groupBy("ITEM_ID").agg(F.count(F.lit(1)).alias("users"))
    pairs = pair_counts(used)
    pairs = pairs.join(each.toDF("item_a", "users_a"), "item_a").join(each.toDF("item_b", "users_b"), "item_b")
    lift = F.col("users_both") * F.lit(float(users)) / (F.col("users_a") * F.col("users_b"))
    return pairs.select("item_a", "item_b", "users_a", "users_b", "users_both", lift.alias("lift"))
