"""Exact k-nearest-neighbour join of query vectors against a weighted point index.

Spark has no exact kNN join and a cross join grows with queries x points, so the join
is composed from equi-joins on grid cells:

1. The index is collapsed to distinct (features, ITEM_ID) points with a weight (the
   number of identical index rows), and the queries to distinct vectors. Both are
   bounded by distinct feature combinations, not by the number of users or rows.
2. Round one buckets points into cubic cells of width 2^L, and joins a query to the 27
   cells around its own: every point within distance 2^L of the query is among those
   candidates. A query whose candidates within that distance weigh at least k is
   answered exactly from them.
3. The others, wherever they lie, search a pyramid: cells of growing width, each with
   the weight of its points and the box around them. From the widest cells down, a query
   keeps only cells that can hold one of its k nearest points: those no farther than the
   distance within which other cells are sure to hold k. Only points of the last cells are
   compared, so no query meets the whole index.
4. Candidates are ordered by (squared distance, ITEM_ID, features); a running sum of
   weights gives each point its first neighbour rank and how many of the k slots it
   fills.

Distances are exact integers; one that doesn't fit a bigint is null, though its point is
ranked like others. Ties at equal distance go to the smaller ITEM_ID;
points equal in distance and ITEM_ID are interchangeable.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appgrove.operators.features import FEATURES
from appgrove.operators.skew import salted_join

QUERY = ["q_" + f for f in FEATURES]
#: Levels between the cell widths of the pyramid: 2^STEP cells a feature in one of the next wider.
STEP = 4


class IndexTooSmallError(ValueError):
    """The index holds fewer points than the number of neighbours asked for."""


def build_index(points: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Collapse index rows into weighted points: one row per distinct (features, ITEM_ID)."""
    keys = keys or []
    return points.groupBy(*keys, *FEATURES, "ITEM_ID").agg(F.count(F.lit(1)).alias("weight"))


def index_sizes(index: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or []
    return index.groupBy(*keys).agg(F.sum("weight").alias("points"))


def check_index_size(index: DataFrame, k: int) -> None:
    """Fail when a single index holds fewer than ``k`` points."""
    points = index.agg(F.coalesce(F.sum("weight"), F.lit(0)).alias("p")).first()["p"]
    if points < k:
        raise IndexTooSmallError(f"the index holds {points} points, fewer than k = {k}")


def query_vectors(queries: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Distinct complete query vectors, as q_* columns."""
    keys = keys or []
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    return queries.where(complete).select(*keys, *[F.col(f).alias(q) for f, q in zip(FEATURES, QUERY)]).distinct()


def _sq_distance() -> Column:
    """The squared distance of a candidate point; null if it doesn't fit a bigint."""
    total = F.lit(0).cast("bigint")
    for f, q in zip(FEATURES, QUERY):
        apart = F.try_subtract(F.col(f), F.col(q))
        total = F.try_add(total, F.try_multiply(apart, apart))
    return total


def _offset(value: Column, q: str) -> Column:
    """One feature's part of the squared distance to ``value``, less the query's own square.

    Leaving out the same amount for all points keeps their order and the numbers small,
    however far the query is.
    """
    exact = value.cast("decimal(18,0)")
    return (exact * exact - exact * F.col(q).cast("decimal(19,0)") * 2).cast("decimal(38,0)")


def _total(parts: list[Column]) -> Column:
    return reduce(lambda x, y: (x + y).cast("decimal(38,0)"), parts)


def _cells(columns: list[str], level: int) -> list[Column]:
    """The coordinates of the cells of width 2^level that values lie in."""
    return [F.shiftright(c, level).alias(f"_c{i}") for i, c in enumerate(columns)]


CELL = [f"_c{i}" for i in range(len(FEATURES))]


def _candidates(index: DataFrame, queries: DataFrame, level: int, keys: list[str]) -> DataFrame:
    """Join queries to the index points in their 27 cells of width 2^level."""
    around = queries.select("*", *_cells(QUERY, level))
    for c in CELL:
        around = around.withColumn(c, F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)))
    found = around.join(index.select("*", *_cells(FEATURES, level)), on=[*keys, *CELL], how="inner")
    return found.drop(*CELL).withColumn("sq_distance", _sq_distance())


def _top_level(index: DataFrame, lowest: int) -> int:
    """The level to start from, a number of steps above the lowest: at most 2^STEP + 1 cells a feature hold the index."""
    row = index.agg(*[(F.max(f) - F.min(f)).alias(f) for f in FEATURES]).first()
    wanted = max((row[f] or 0) for f in FEATURES).bit_length()
    return lowest + STEP * max(0, math.ceil((wanted - lowest) / STEP) - 1)


def _search_pyramid(index: DataFrame, queries: DataFrame, k: int, keys: list[str], lowest: int) -> DataFrame:
    """The k nearest points of each query, in the form of ``_rank``, by narrowing down cells."""
    qkey = [*keys, *QUERY]
    low, high = [f"_low{i}" for i in range(len(FEATURES))], [f"_high{i}" for i in range(len(FEATURES))]
    box = [F.min(f).alias(c) for f, c in zip(FEATURES, low)] + [F.max(f).alias(c) for f, c in zip(FEATURES, high)]
    top = _top_level(index, lowest)
    kept = queries.withColumn("_top", F.lit(0))
    for level in range(top, lowest - 1, -STEP):
        cells = index.groupBy(*keys, *_cells(FEATURES, level)).agg(F.sum("weight").alias("_weight"), *box)
        if level == top:
            met = kept.join(cells.withColumn("_top", F.lit(0)), [*keys, "_top"]).drop("_top")
        else:
            parents = [F.shiftright(c, STEP).alias(f"_p{i}") for i, c in enumerate(CELL)]
            above = kept.select(*qkey, *(F.col(c).alias(f"_p{i}") for i, c in enumerate(CELL)))
            met = above.join(cells.select("*", *parents), [*keys, *(f"_p{i}" for i in range(len(CELL)))])
        nearest = [_offset(F.least(F.greatest(F.col(q), F.col(a)), F.col(b)), q) for q, a, b in zip(QUERY, low, high)]
        farthest = [F.greatest(_offset(F.col(a), q), _offset(F.col(b), q)) for q, a, b in zip(QUERY, low, high)]
        met = met.select(*qkey, *CELL, "_weight", _total(nearest).alias("_nearest"), _total(farthest).alias("_farthest"))
        outwards = Window.partitionBy(*qkey).orderBy("_farthest", *CELL).rowsBetween(Window.unboundedPreceding, 0)
        sure = F.when(F.sum("_weight").over(outwards) >= F.lit(k), F.col("_farthest"))
        met = met.withColumn("_sure", sure).withColumn("_reach", F.min("_sure").over(Window.partitionBy(*qkey)))
        kept = met.where(F.col("_nearest") <= F.col("_reach")).select(*qkey, *CELL)
    found = kept.join(index.select("*", *_cells(FEATURES, lowest)), [*keys, *CELL]).withColumn("sq_distance", _sq_distance())
    order = _total([_offset(F.col(f), q) for f, q in zip(FEATURES, QUERY)])
    return _rank(found.withColumn("_order", order), k, keys, "_order")


def _rank(cand: DataFrame, k: int, keys: list[str], by: str = "sq_distance") -> DataFrame:
    """Neighbour ranks of candidates that hold each query's k nearest points."""
    qkey = [*keys, *QUERY]
    order = (
        Window.partitionBy(*qkey)
        .orderBy(F.col(by).asc(), F.col("ITEM_ID").asc(), *[F.col(f).asc() for f in FEATURES])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = cand.withColumn("_before", F.sum("weight").over(order) - F.col("weight"))
    return ranked.where(F.col("_before") < F.lit(k)).select(
        *qkey,
        "ITEM_ID",
        "sq_distance",
        (F.col("_before") + 1).cast("bigint").alias("first_rank"),
        F.least(F.col("weight"), F.lit(k) - F.col("_before")).cast("bigint").alias("slots"),
    )


def knn_points(
    index: DataFrame, vectors: DataFrame, k: int, keys: list[str] | None = None, first_level: int = 3
) -> DataFrame:
    """The k nearest weighted points of every query vector, in compact form.

    ``index``: keys, features, ITEM_ID, weight. ``vectors``: keys and q_* columns,
    distinct. Output: keys, q_*, ITEM_ID, sq_distance, first_rank (the neighbour rank
    of the point's first copy) and slots (how many consecutive ranks it fills).
    Queries whose key has fewer than ``k`` index points are not answered; callers
    that need a hard failure call ``check_index_size`` first.

    Round one takes one join and one aggregate; only queries that it leaves open, far from
    most points, search the pyramid.
    """
    keys = keys or []
    if keys:
        sizes = index_sizes(index, keys).where(F.col("points") >= F.lit(k)).select(*keys)
        vectors = vectors.join(sizes, on=keys, how="left_semi")
        index = index.join(sizes, on=keys, how="left_semi")
    index = index.checkpoint(eager=True)
    vectors = vectors.checkpoint(eager=True)
    qkey = [*keys, *QUERY]
    inside = _candidates(index, vectors, first_level, keys).where(F.col("sq_distance") <= F.lit(4**first_level))
    enough = inside.groupBy(*qkey).agg(F.sum("weight").alias("_near")).where(F.col("_near") >= F.lit(k)).select(*qkey)
    enough = enough.checkpoint(eager=True)
    done = _rank(inside.join(enough, on=qkey, how="left_semi"), k, keys)
    rest = vectors.join(enough, on=qkey, how="left_anti").checkpoint(eager=True)
    if not rest.isEmpty():
        done = done.unionByName(_search_pyramid(index, rest, k, keys, first_level))
    return done.checkpoint(eager=True)


def neighbour_rows(compact: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Expand compact neighbours to one row per neighbour rank 1..k."""
    keys = keys or []
    return compact.select(
        *keys,
        *QUERY,
        F.explode(F.sequence(F.col("first_rank"), F.col("first_rank") + F.col("slots") - 1)).alias("neighbour_rank"),
        "ITEM_ID",
        "sq_distance",
    ).withColumn("neighbour_rank", F.col("neighbour_rank").cast("bigint"))


def top_items(compact: DataFrame, n: int | None, keys: list[str] | None = None) -> DataFrame:
    """Distinct apps of each query's neighbours, nearest first: rank 1..min(n, apps).

    ``n=None`` keeps every distinct app (at most k). Each group holds at most k rows.
    """
    keys = keys or []
    qkey = [*keys, *QUERY]
    items = compact.groupBy(*qkey, "ITEM_ID").agg(F.min("first_rank").alias("first_rank"))
    w = Window.partitionBy(*qkey).orderBy(F.col("first_rank").asc())
    ranked = items.withColumn("rank", F.row_number().over(w).cast("bigint"))
    if n is not None:
        ranked = ranked.where(F.col("rank") <= F.lit(n))
    return ranked


def attach_queries(queries: DataFrame, per_vector: DataFrame, id_cols: list[str], keys: list[str] | None = None) -> DataFrame:
    """Join per-vector answers back to the queries (users or requests) holding each vector.

    Many users can share one vector; the rows of a vector held by a large share of
    the queries are spread over several tasks (``skew.salted_join``). Spark
    broadcasts the answers instead when their measured size is small.
    """
    keys = keys or []
    q = queries.select(*keys, *id_cols, *[F.col(f).alias(c) for f, c in zip(FEATURES, QUERY)])
    return salted_join(q, per_vector, [*keys, *QUERY], how="inner")
