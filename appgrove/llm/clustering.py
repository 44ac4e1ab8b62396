"""Clusters of vectors around centroids, with nearest centroids found by Orchard's search.

Each centroid has a list of the others, nearest first. The search for a vector's nearest
centroid walks the list of the best one so far, and changes to another's list as soon as
that one is nearer. It ends where the list goes strictly beyond twice the distance at hand:
by the triangle inequality no centroid from there on can be as near. Vectors are integers,
so distances, means and ties are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgrove.session import work_root

SCALE = 1024
_LARGEST = 1 << 27  # of a component: distances then fit in 64 bits


def _neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per centroid, all centroids by their distance from it (itself first), and these squared distances."""
    squared = np.stack([((centroids - c) ** 2).sum(axis=1) for c in centroids])
    squared[np.diag_indices(len(centroids))] = -1
    order = np.argsort(squared, axis=1, kind="stable")
    return order, np.maximum(np.take_along_axis(squared, order, axis=1), 0)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, the smaller one of equals, and the squared distance."""
    lists, gaps = _neighbour_lists(centroids)
    best = np.zeros(len(vectors), np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(vectors), len(centroids)), bool)
    visited[:, 0] = True
    place = np.ones(len(vectors), np.int64)
    active = np.arange(len(vectors))
    while True:
        active = active[place[active] < len(centroids)]
        # Squares: beyond twice the distance is beyond four times its square.
        active = active[gaps[best[active], place[active]] // 4 + (gaps[best[active], place[active]] % 4 > 0) <= distance[active]]
        if not len(active):
            return best, distance
        met = lists[best[active], place[active]]
        place[active] += 1
        new = ~visited[active, met]
        rows, met = active[new], met[new]
        visited[rows, met] = True
        squared = ((vectors[rows] - centroids[met]) ** 2).sum(axis=1)
        nearer = (squared < distance[rows]) | ((squared == distance[rows]) & (met < best[rows]))
        rows = rows[nearer]
        best[rows], distance[rows], place[rows] = met[nearer], squared[nearer], 1


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    data = b"".join(value.as_py() for value in column)
    return np.frombuffer(data, "<i4").reshape(-1, size).astype(np.int64)


def _as_integers(scale: int):
    @F.arrow_udf("binary")
    def scaled(vectors: pa.Array) -> pa.Array:
        """floor(scale * x) of each component, as little-endian integers of four bytes."""
        values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
        if len(values) and np.abs(values).max() > _LARGEST:
            raise ValueError(f"components beyond {_LARGEST / scale:g} have no exact distances in 64 bits")
        data = values.astype("<i4").tobytes()
        size = len(data) // max(len(vectors), 1)
        return pa.array([data[i * size : (i + 1) * size] for i in range(len(vectors))], pa.binary())

    return scaled


def _first_centroids(vectors: DataFrame, clusters: int, size: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; those with a null id come last."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(hashed.asc_nulls_last(), "vector").limit(clusters).collect()
    return np.array([np.frombuffer(row.vector, "<i4") for row in rows], np.int64).reshape(-1, size)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of the mean of its vectors; one without vectors stays."""
    clusters, size = centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((clusters, size), np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            values = _vectors(batch.column(0), size)
            best, _ = nearest_centroids(values, centroids)
            for cluster in np.unique(best):
                members = values[best == cluster]
                sums[cluster] += members.sum(axis=0)
                counts[cluster] += len(members)
        used = np.flatnonzero(counts)
        totals = np.column_stack([counts, sums])[used]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals.tolist(), pa.list_(pa.int64()))], names=["cluster", "totals"])

    parts = vectors.select("vector").mapInArrow(summed, "cluster bigint, totals array<bigint>")
    totals = parts.select("cluster", F.posexplode("totals")).groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38, 0)")).alias("total"))
    found = {(row.cluster, row.pos): int(row.total) for row in totals.collect()}  # one number per component of a centroid
    moved = centroids.copy()
    for cluster in {cluster for cluster, _ in found}:
        moved[cluster] = [found[cluster, i + 1] // found[cluster, 0] for i in range(size)]
    return moved


def clustered(embeddings: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, seed: int = 3) -> DataFrame:
    """Lloyd's clustering of ``embeddings`` (vec_id, embedding), one row per vector of ``size`` components.

    Columns: vec_id, cluster, distance (squared, to its centroid), cluster_inertia and
    inertia (distances summed over the cluster and over all), centroid_sha256 (of the
    centroid's components, joined by commas). Components count as floor(1024 * x).

    Vectors that are null, of another size, or hold null or non-finite components are left
    out. Repeated rows count as often as they occur, and may start as equal centroids, of
    which the first gets all vectors. With fewer vectors than clusters, each starts one.
    A vector with a null id is clustered like others. No vectors give no rows.
    """
    work_root(embeddings.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.coalesce((F.size("embedding") == size) & finite, F.lit(False))
    vectors = embeddings.where(whole).select("vec_id", _as_integers(SCALE)("embedding").alias("vector")).checkpoint()
    centroids = _first_centroids(vectors, clusters, size, seed)
    names = "cluster int, distance bigint"
    if not len(centroids):
        return vectors.selectExpr("vec_id", "0 as cluster", *(f"0L as {c}" for c in ("distance", "cluster_inertia", "inertia")), "'' as centroid_sha256")
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)

    @F.arrow_udf(names)
    def assigned(values: pa.Array) -> pa.Array:
        best, distance = nearest_centroids(_vectors(values, size), centroids)
        return pa.StructArray.from_arrays([pa.array(best.astype(np.int32)), pa.array(distance)], ["cluster", "distance"])

    members = vectors.select("vec_id", assigned("vector").alias("at")).select("vec_id", "at.*").checkpoint()
    inertia = {row.cluster: row.total for row in members.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    hashes = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    rows = [(cluster, total, sum(inertia.values()), hashes[cluster]) for cluster, total in inertia.items()]
    summary = members.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return members.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
