"""Connected components of a table of links, by alternating star contractions.

Every step rewires links towards the smallest neighbour, so chains of any length collapse
in a number of steps that grows with the logarithm of their length. Links stay in Spark;
the driver only sees counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgrove.session import work_root


def _rewired(links: DataFrame, both_ways: bool) -> DataFrame:
    """Connect the larger neighbours (``both_ways``) or the smaller ones to the smallest."""
    pairs = links.select("a", "b")  # a > b
    if both_ways:
        pairs = pairs.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = pairs.join(smallest, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            smallest.select("a", F.col("least").alias("b"))
        )
    return moved.where("a <> b").distinct()


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.col("b").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: bigint); component is its smallest node.

    Links count in both directions; repeats and links of a node to itself change nothing.
    Links with a null end are left out.
    """
    work_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    state = _state(links)
    while state[0]:
        links = _rewired(_rewired(links, both_ways=True), both_ways=False).checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
