"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task. ``salted_join`` divides the rows of
a key into parts of bounded size, each joined on its own, and repeats the key's rows of
the small side once per part. The join still compares the real key columns, so the result
is the same multiset of rows as that of the plain join.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_PART = 1_000_000
#: Keys are counted by groups of their hashes, so that a count takes little memory and traffic for any number of keys.
KEY_GROUPS = 1 << 16
#: Up to so many rows a table is broadcast, whatever Spark estimates its size at.
BROADCAST_ROWS = 20_000


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table``, stored and, if it has at most ``rows`` rows, marked for a broadcast.

    Spark overestimates small results of joins and aggregates, and would shuffle the large
    side of a join with them.
    """
    table = table.checkpoint(eager=True)
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def _key_group(keys: list[str]) -> Column:
    # Never null to Spark either: else it would test the keys for nulls ahead of the filters of their table.
    return F.xxhash64(*keys).bitwiseAND(F.lit(KEY_GROUPS - 1))


def key_parts(big: DataFrame, keys: list[str], rows_per_part: int = ROWS_PER_PART, copies: str | None = None) -> DataFrame:
    """(_key, _parts) for groups of keys with more than ``rows_per_part`` rows; ``_key`` is the group's number.

    A key with so many rows makes its group one of these; the few other keys of the group are divided with it.
    A row counts as many times as its column ``copies`` says, if given.
    """
    known = reduce(and_, (F.col(k).isNotNull() for k in keys))
    rows = F.count(F.lit(1)) if copies is None else F.sum(copies)
    sizes = big.where(known).groupBy(_key_group(keys).alias("_key")).agg(rows.alias("_rows"))
    return sizes.where(F.col("_rows") > rows_per_part).select("_key", F.ceil(F.col("_rows") / rows_per_part).alias("_parts"))


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: str | list[str],
    how: str = "inner",
    rows_per_part: int = ROWS_PER_PART,
    sized_by: DataFrame | None = None,
    then: Callable[[DataFrame], DataFrame] | None = None,
    copies: str | None = None,
    hashed: bool = False,
) -> DataFrame:
    """``big.join(small, keys, how)`` with at most about ``rows_per_part`` rows of a key in one task.

    ``how`` is "inner", "left", "left_semi" or "left_anti": the joins that keep or drop rows
    of ``big``. Null keys never match; their rows are spread over all tasks. Rows are counted
    in ``sized_by``, if given: a cheaper table with no fewer rows per key. ``copies`` names a
    column of ``big`` with the number of rows that a row stands for. With ``hashed``, tasks keep
    their rows of ``small`` in a hash table and needn't sort those of ``big``.

    A row's part follows from its values, so a task that runs again deals rows as before.
    Rows equal in every column share a part. So ``then``, which may drop repeated rows of the
    result, finds them together and needs no further shuffle. Nor does grouping by the keys and
    ``_salt``, the number of a row's part.
    """
    keys = [keys] if isinstance(keys, str) else keys
    parts = F.broadcast(key_parts(big if sized_by is None else sized_by, keys, rows_per_part, copies))
    key, count = _key_group(keys), F.coalesce("_parts", F.lit(1))
    row = F.xxhash64(*big.columns)
    known = reduce(and_, (F.col(k).isNotNull() for k in keys))
    salted = big.withColumn("_key", key).join(parts, "_key", "left")
    salted = salted.withColumn("_salt", F.when(known, F.pmod(row, count)).otherwise(row)).drop("_key", "_parts")
    repeated = small.withColumn("_key", key).join(parts, "_key", "left")
    repeated = repeated.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1))).drop("_key", "_parts")
    if hashed:
        repeated = repeated.hint("shuffle_hash")
    joined = salted.join(repeated, on=[*keys, "_salt"], how=how)
    return (then(joined) if then else joined).drop("_salt")
