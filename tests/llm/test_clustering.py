import hashlib
import math

import numpy as np
import pytest

from appgrove.llm import clustering


def _reference(rows, clusters=8, rounds=10, size=64):
    """The same clusters in plain integers."""
    kept = [
        (i, [math.floor(1024 * float(np.float32(x))) for x in v])
        for i, v in rows
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    ]
    ranked = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest()))
    centroids = [v for _, v in ranked[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    found = [(i, *nearest(v)) for i, v in kept]
    whole = sum(d for _, d, _ in found)
    of = {n: sum(d for _, d, m in found if m == n) for n in range(len(centroids))}
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, n, d, of[n], whole, hashes[n]) for i, d, n in found), key=str)


def _table(spark, rows):
    return spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id bigint, embedding array<float>, cluster int")


def test_equals_plain_clustering(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=64) + 3 * (i % 5 == 0)).tolist()) for i in range(150)]
    rows += rows[:20] + [(None, rows[3][1]), (900, None), (901, [1.0] * 63), (902, []), (903, [0.0] * 64)]
    rows += [(904 + i, [bad] + [0.5] * 63) for i, bad in enumerate([None, math.nan, math.inf, -math.inf])]
    found = sorted(map(tuple, clustering.clustered(_table(spark, rows)).collect()), key=str)
    assert found == _reference(rows)


@pytest.mark.parametrize("count", [0, 1, 5])
def test_few_vectors(spark, count):
    rows = [(i, [float(i // 2)] * 64) for i in range(count)]
    table = _table(spark, [*rows, (99, None)])
    assert sorted(map(tuple, clustering.clustered(table).collect()), key=str) == _reference(rows)


def test_search_equals_comparing_all():
    rng = np.random.default_rng(2)
    for clusters in (1, 2, 40, 200):
        centroids = rng.integers(-6, 6, (clusters, 3))  # with repeats and many ties
        vectors = rng.integers(-8, 8, (3000, 3))
        squared = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        best, distance = clustering.nearest_centroids(vectors, centroids)
        assert (best == squared.argmin(axis=1)).all() and (distance == squared.min(axis=1)).all()


def test_vectors_too_large_for_exact_distances(spark):
    with pytest.raises(Exception, match="no exact distances"):
        clustering.clustered(_table(spark, [(1, [3e30] * 64)]))
