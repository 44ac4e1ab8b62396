"""The grid join returns exactly what an exhaustive search returns."""

from __future__ import annotations

import random

import pytest

from appgrove.config import RecommenderConfig
from appgrove.operators import neighbours as NB
from appgrove.operators.recommender import RecommenderModel

POINT_SCHEMA = "VERTICALS string, ITEM_ID string, PRODUCT_CATEGORY_mapping bigint, months_apps bigint, months_linker bigint"
SEED_SCHEMA = "VERTICALS string, USER_ID string, PRODUCT_CATEGORY_mapping bigint, months_apps bigint, months_linker bigint"


def brute_force(points, query, k):
    """Every point with its squared distance, ordered by (distance, ITEM_ID), first k."""
    scored = sorted(
        ((sum((a - b) ** 2 for a, b in zip(p[2:], query)), p[1]) for p in points), key=lambda t: (t[0], t[1])
    )
    return scored[:k]


def top_apps(neighbours, n):
    out = []
    for _, item in neighbours:
        if item not in out:
            out.append(item)
    return out[:n]


def _random_case(seed: int):
    rng = random.Random(seed)
    items = [f"APP_{i:02d}" for i in range(12)]
    points = []
    for vertical in ("v1", "v2"):
        for _ in range(rng.randint(30, 120)):
            # Clustered values with repeats and ties, plus far outliers and negatives.
            f = (rng.randint(-1, 4), rng.randint(0, 30), rng.choice([rng.randint(0, 40), rng.randint(300, 700), -12]))
            points.append((vertical, rng.choice(items), *f))
    seeds = []
    for u in range(60):
        vertical = rng.choice(("v1", "v2", "v3"))
        f = (rng.randint(-1, 4), rng.randint(0, 30), rng.choice([rng.randint(0, 40), 650, -500]))
        seeds.append((vertical, f"user{u}", *f))
    return points, seeds


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_grid_join_equals_exhaustive_search(spark, seed):
    points, seeds = _random_case(seed)
    k = 25
    pts = spark.createDataFrame(points, POINT_SCHEMA).repartition(3)
    sds = spark.createDataFrame(seeds, SEED_SCHEMA)
    model = RecommenderModel(
        index=NB.build_index(pts, ["VERTICALS"]), seeds=sds, codes=None, cfg=RecommenderConfig(k=k), keys=("VERTICALS",)
    )
    got = model.neighbour_rows(sds, ["VERTICALS", "USER_ID"]).collect()
    by_user = {}
    for r in got:
        by_user.setdefault(r["USER_ID"], []).append((r["neighbour_rank"], r["sq_distance"], r["ITEM_ID"]))
    for vertical, user, *q in seeds:
        vpoints = [p for p in points if p[0] == vertical]
        if len(vpoints) < k:
            assert user not in by_user  # a too-small vertical answers nothing
            continue
        expected = brute_force(vpoints, q, k)
        mine = [(d, i) for _, d, i in sorted(by_user[user])]
        assert mine == expected, user
        assert [rank for rank, _, _ in sorted(by_user[user])] == list(range(1, k + 1))


def test_top_items_follow_nearest_first(spark):
    points, seeds = _random_case(7)
    pts = spark.createDataFrame(points, POINT_SCHEMA)
    sds = spark.createDataFrame(seeds, SEED_SCHEMA)
    model = RecommenderModel(
        index=NB.build_index(pts, ["VERTICALS"]), seeds=sds, codes=None, cfg=RecommenderConfig(), keys=("VERTICALS",)
    )
    recs = model.recommend(sds, ["VERTICALS", "USER_ID"], 6).collect()
    lists = {}
    for r in sorted(recs, key=lambda r: r["rank"]):
        lists.setdefault(r["USER_ID"], []).append(r["ITEM_ID"])
    for vertical, user, *q in seeds:
        vpoints = [p for p in points if p[0] == vertical]
        if len(vpoints) >= 25:
            assert lists[user] == top_apps(brute_force(vpoints, q, 25), 6)


# Index rows around the query (0, 10, 5): A twice, B, C and a far D.
SMALL_INDEX = [
    ("e", "A", 0, 10, 5),
    ("e", "A", 0, 10, 6),
    ("e", "B", 1, 10, 5),
    ("e", "C", 0, 12, 5),
    ("e", "D", 2, 20, 9),
]


@pytest.mark.parametrize(
    "k,n,expected",
    [(2, 6, ["A"]), (3, 6, ["A", "B"]), (4, 2, ["A", "B"]), (4, 100, ["A", "B", "C"])],
)
def test_small_index_examples(spark, k, n, expected):
    pts = spark.createDataFrame(SMALL_INDEX, POINT_SCHEMA).drop("VERTICALS")
    query = spark.createDataFrame([("u", 0, 10, 5)], "USER_ID string, PRODUCT_CATEGORY_mapping bigint, months_apps bigint, months_linker bigint")
    model = RecommenderModel(index=NB.build_index(pts), seeds=query, codes=None, cfg=RecommenderConfig(k=k))
    rows = model.recommend(query, ["USER_ID"], n).orderBy("rank").collect()
    assert [r["ITEM_ID"] for r in rows] == expected


def test_index_smaller_than_k_fails(spark):
    pts = spark.createDataFrame(SMALL_INDEX, POINT_SCHEMA).drop("VERTICALS")
    model = RecommenderModel(index=NB.build_index(pts), seeds=None, codes=None, cfg=RecommenderConfig(k=6))
    with pytest.raises(NB.IndexTooSmallError):
        model.check()


def test_result_does_not_depend_on_partitioning(spark):
    points, seeds = _random_case(11)
    base = None
    for parts in (1, 5):
        pts = spark.createDataFrame(points, POINT_SCHEMA).repartition(parts)
        sds = spark.createDataFrame(seeds, SEED_SCHEMA).repartition(parts)
        model = RecommenderModel(
            index=NB.build_index(pts, ["VERTICALS"]), seeds=sds, codes=None, cfg=RecommenderConfig(), keys=("VERTICALS",)
        )
        rows = sorted(tuple(r) for r in model.recommend(sds, ["USER_ID"], 6).select("USER_ID", "rank", "ITEM_ID").collect())
        base = base or rows
        assert rows == base


def test_unknown_or_incomplete_seed_gets_nothing(spark):
    pts = spark.createDataFrame(SMALL_INDEX * 6, POINT_SCHEMA).drop("VERTICALS")
    seeds = spark.createDataFrame(
        [("u", 0, 10, 5), ("half", None, 10, 5)],
        "USER_ID string, PRODUCT_CATEGORY_mapping bigint, months_apps bigint, months_linker bigint",
    )
    model = RecommenderModel(index=NB.build_index(pts), seeds=seeds, codes=None, cfg=RecommenderConfig())
    assert model.generate_user_recs("nobody") == []
    assert model.generate_user_recs("") == []
    assert model.generate_user_recs("half") == []
    assert model.generate_user_recs("u") == ["A", "B", "C", "D"]
    assert len(model.generate_user_recs("u", n=2)) == 2


def test_queries_anywhere_meet_few_points(spark, monkeypatch):
    """Queries far outside the index, up to the ends of a bigint, are exact without meeting all of it."""
    rng = random.Random(5)
    points = [(f"APP_{rng.randint(0, 9)}", rng.randint(-1, 9), rng.randint(0, 90), rng.randint(-12, 400)) for _ in range(3000)]
    largest = (1 << 63) - 1
    queries = [(0, 0, 0), (10**6, 50, 50), (-(10**12), 7, 10**12), (largest, -largest - 1, 5), (3, 45, -largest - 1), (4, 2000, 200)]
    pts = spark.createDataFrame(points, "ITEM_ID string, PRODUCT_CATEGORY_mapping bigint, months_apps bigint, months_linker bigint")
    vectors = spark.createDataFrame(queries, "q_PRODUCT_CATEGORY_mapping bigint, q_months_apps bigint, q_months_linker bigint")
    met, rank = [], NB._rank

    def counted(cand, *args):
        met.append(cand.count())
        return rank(cand, *args)

    monkeypatch.setattr(NB, "_rank", counted)
    compact = NB.knn_points(NB.build_index(pts), vectors, 25)
    assert sum(met) < len(points) * len(queries) / 4
    found = {}
    for r in NB.neighbour_rows(compact).collect():
        found.setdefault(tuple(r[q] for q in NB.QUERY), []).append((r.neighbour_rank, r.sq_distance, r.ITEM_ID))
    for query in queries:
        expected = brute_force([("", *p) for p in points], query, 25)
        fits = [(d if d <= largest else None, i) for d, i in expected]
        assert [(d, i) for _, d, i in sorted(found[query], key=lambda r: r[0])] == fits, query
