"""Request serving and history lookups on small made-up requests."""

from __future__ import annotations

import datetime as dt

from appgrove.config import RecommenderConfig
from appgrove.operators import cleaning as C
from appgrove.operators import neighbours as NB
from appgrove.operators.recommender import RecommenderModel
from appgrove.operators.serving import answer_requests

REQUESTS = "request_id long, USER_ID string, top_n int, features array<long>, requested_at timestamp, received_at timestamp"
T0 = dt.datetime(2022, 11, 15, 10, 0)


def _model(spark):
    # Made-up index: app A near the origin, B a little further, C far away; 30 points in all.
    points = [("A", 0, 10, 5)] * 10 + [("B", 1, 10, 5)] * 10 + [("C", 5, 40, 30)] * 10
    pts = spark.createDataFrame(points, "ITEM_ID string, PRODUCT_CATEGORY_mapping long, months_apps long, months_linker long")
    seeds = spark.createDataFrame(
        [("abc", 0, 10, 5), ("far", 5, 40, 30), ("half", None, 10, 5)],
        "USER_ID string, PRODUCT_CATEGORY_mapping long, months_apps long, months_linker long",
    )
    return RecommenderModel(index=NB.build_index(pts), seeds=seeds, codes=None, cfg=RecommenderConfig())


def test_requests_are_validated_deduplicated_and_answered(spark):
    later = T0 + dt.timedelta(minutes=5)
    rows = [
        (1, "abc", 6, None, T0, T0),
        (1, "abc", 6, None, T0, later),  # a retried delivery
        (2, " abc", 6, None, T0, T0),  # leading space: not the same user
        (3, "ABC", 6, None, T0, T0),
        (4, "", None, None, T0, T0),
        (5, None, None, None, T0, T0),
        (6, "half", 6, None, T0, T0),  # seed with a null feature
        (7, None, 1, [5, 40, 30], T0, T0),  # a sent vector
        (8, None, 6, [1, 2], T0, T0),  # malformed: two features
        (9, None, 6, [1, None, 3], T0, T0),  # malformed: null feature
        (10, "abc", -1, None, T0, T0),  # malformed: negative length
        (11, "abc", 0, None, T0, T0),
        (12, "far", None, None, T0, T0),  # default length
    ]
    answers, quarantined = answer_requests(spark.createDataFrame(rows, REQUESTS), _model(spark))
    got = {}
    for r in answers.orderBy("request_id", "rank").collect():
        got.setdefault(r.request_id, []).append(r.ITEM_ID)
    # 25 neighbours of (0, 10, 5): ten A, ten B, five C. From (5, 40, 30) B (1541) is nearer than A (1550).
    assert got == {1: ["A", "B", "C"], 7: ["C"], 12: ["C", "B", "A"]}
    assert answers.where("request_id = 1").count() == 3
    reasons = {r.request_id: r.reason for r in quarantined.collect()}
    assert set(reasons) == {8, 9, 10}
    assert reasons[10] == "negative top_n"


def test_lookups_match_ids_exactly(spark):
    clean = spark.createDataFrame(
        [("abc", "A", "f", T0), ("abc", "A", "f", T0), ("ABC", "B", "f", T0), (" abc", "C", "f", T0), ("", "D", "f", T0)],
        "USER_ID string, ITEM_ID string, SOURCE_FILE string, INGESTED_AT timestamp",
    )
    requested = spark.createDataFrame([("abc",), ("abc",), ("",), (None,)], "USER_ID string")
    rows = C.lookup_users(clean, requested).collect()
    assert sorted((r.USER_ID, r.ITEM_ID) for r in rows) == [("abc", "A"), ("abc", "A")]
    first = C.user_distinct_history(C.lookup_users(clean, requested)).collect()
    assert [(r.USER_ID, r.ITEM_ID) for r in first] == [("abc", "A")]
