"""Dense 1..N positions over a large table without a single-task window.

``row_number()`` over a window with no (or a coarse) partition key puts every row of a
group into one task. Here the table is range-partitioned and sorted by Spark, each row
gets its index within its sorted partition, and a small table of per-partition counts
(one row per partition and group) turns those into global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def dense_positions(
    df: DataFrame, order_by: list[Column], group_by: list[str] | None = None, name: str = "position"
) -> DataFrame:
    """Add ``name`` = 1..N in ``order_by`` order, restarting for every ``group_by`` value.

    ``order_by`` should make the order total (ties only between identical rows), so
    that positions are the same on every run and for any input partitioning.
    """
    group_by = group_by or []
    # A per-row tiebreak lets range partitioning split a large group of identical rows;
    # identical rows are interchangeable, so the positions they take do not matter.
    keys = [F.col(g).asc_nulls_first() for g in group_by] + order_by + [F.col("_tie").asc()]
    sorted_df = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .orderBy(*keys)
        .drop("_tie")
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    # The ids are only stable for one evaluation of the sort, so materialize it once.
    sorted_df = sorted_df.checkpoint(eager=True)
    spans = sorted_df.groupBy(*group_by, "_part").agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    joined = sorted_df.join(spans.select(*group_by, "_part", "_first", "_offset"), on=[*group_by, "_part"], how="inner")
    out = joined.withColumn(name, (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("bigint"))
    return out.drop("_mid", "_part", "_local", "_first", "_offset")
