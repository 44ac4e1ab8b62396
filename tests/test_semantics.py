"""Edge cases of cleaning, features, evaluation and metrics on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from appgrove.config import SENTINEL, RecommenderConfig
from appgrove.functions.dates import epoch_text_to_ntz, months_since
from appgrove.functions.metrics import precision, recall
from appgrove.operators import cleaning as C
from appgrove.operators import engagement as E
from appgrove.operators import evaluation as EV
from appgrove.operators import features as FT
from appgrove.operators.ordering import dense_positions
from appgrove.plans.training import FeaturePipeline
from appgrove.sources.tables import RawTables

TWO_CHAR = chr(92) + "N"
INTER = "USER_ID string, ITEM_ID string, SOURCE_FILE string, INGESTED_AT timestamp"
TS = dt.datetime(2022, 9, 1)


def test_only_the_three_character_marker_is_dropped(spark):
    rows = [("u", "A", "f", TS), ("u", SENTINEL, "f", TS), ("u", TWO_CHAR, "f", TS), ("u", None, "f", TS)]
    raw = spark.createDataFrame(rows, INTER)
    kept = sorted((r.ITEM_ID or "") for r in C.clean_interactions(raw).collect())
    dropped = [r.ITEM_ID for r in C.sentinel_interactions(raw).collect()]
    assert kept == ["", "A", TWO_CHAR]
    assert dropped == [SENTINEL]


def test_tags_split_exactly_and_explode_outer(spark):
    users = spark.createDataFrame(
        [("u1", "1", "a|b"), ("u2", "1", "a|a"), ("u3", "1", None), ("u4", "1", ""), ("u5", "1", "x||y|")],
        "USER_ID string, TIMESTAMP string, VERTICALS string",
    )
    split = {r.USER_ID: r.VERTICALS for r in C.split_verticals(users).collect()}
    assert split == {"u1": ["a", "b"], "u2": ["a", "a"], "u3": [], "u4": [], "u5": ["x", "", "y", ""]}
    tags = C.explode_verticals(C.clean_users(users))
    per_user = {}
    for r in tags.collect():
        per_user.setdefault(r.USER_ID, []).append(r.VERTICALS)
    assert per_user["u3"] == [None] and per_user["u4"] == [None]
    counts = {r.VERTICALS: r["count"] for r in E.users_per_vertical(tags).collect()}
    assert counts["a"] == 3 and counts["b"] == 1


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_epoch_text_is_zone_independent(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [("1609459200",), ("-1",), ("1.6e9",), ("n/a",), ("",), (None,), (" 5",), ("99999999999999999999",)], "t string"
        )
        got = [r.d for r in df.select(epoch_text_to_ntz(F.col("t")).alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got[0] == dt.datetime(2021, 1, 1) and got[1] == dt.datetime(1969, 12, 31, 23, 59, 59)
    assert got[2:] == [None] * 6


def test_sentinel_dated_users_are_dropped_but_counted_raw(spark):
    users = spark.createDataFrame(
        [("u1", SENTINEL, "e"), ("u2", "1609459200", "e")], "USER_ID string, TIMESTAMP string, VERTICALS string"
    )
    assert [r.USER_ID for r in C.clean_users(users).collect()] == ["u2"]
    clean = spark.createDataFrame([("u1", "A", "f", TS)], INTER)
    assert [r.USER_ID for r in E.inactive_users(users, clean).collect()] == ["u2"]


def test_month_age_ignores_the_day(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 1, 31),), (dt.datetime(2022, 1, 1),), (dt.datetime(2023, 1, 1),), (None,)], "d timestamp_ntz")
    assert [r.m for r in df.select(months_since(F.col("d"), dt.date(2022, 2, 1)).alias("m")).collect()][:2] == [1, 1]
    got = [r.m for r in df.select(months_since(F.col("d"), dt.date(2022, 11, 15)).alias("m")).collect()]
    assert got == [10, 10, -2, None]
    one = spark.createDataFrame([(dt.datetime(2022, 1, 1),)], "d timestamp_ntz")
    assert one.select(months_since(F.col("d"), dt.date(2022, 1, 31)).alias("m")).first().m == 0


def test_category_codes_follow_code_point_order(spark):
    rows = spark.createDataFrame([("video",), ("music",), (None,), ("video",), ("Zed",)], "PRODUCT_CATEGORY string")
    codes = {r.PRODUCT_CATEGORY: r.code for r in FT.category_codes(rows).collect()}
    assert codes == {"Zed": 0, "music": 1, "video": 2}
    applied = [r.PRODUCT_CATEGORY_mapping for r in FT.apply_category_codes(rows, FT.category_codes(rows)).collect()]
    assert sorted(applied) == [-1, 0, 1, 2, 2]


def test_tiers(spark):
    df = spark.createDataFrame([(3,), (4,), (5,), (8,), (9,), (None,)], "b long")
    cfg = RecommenderConfig()
    assert [r.t for r in df.select(FT.tier_of(F.col("b"), cfg).alias("t")).collect()] == [
        "third", "unassigned", "second", "second", "first", "unassigned",
    ]


def _feature_rows(spark, rows):
    return spark.createDataFrame(
        rows,
        "USER_ID string, ITEM_ID string, PRODUCT_CATEGORY_mapping long, count_per_user_app long, months_apps long, "
        "months_linker long, app_created_date timestamp_ntz",
    )


def test_seed_is_earliest_created_then_smallest_id(spark):
    d = dt.datetime(2020, 1, 1)
    rows = _feature_rows(spark, [("u", "B", 1, 3, 10, 5, d), ("u", "A", 2, 3, 11, 5, d), ("u", "C", 0, 3, None, 5, None)])
    seed = FT.user_seeds(rows).first()
    assert (seed.PRODUCT_CATEGORY_mapping, seed.months_apps) == (2, 11)


def test_ground_truth_drops_only_the_first_row(spark):
    d = [dt.datetime(2020, 1, m) for m in (1, 2, 3)]
    rows = _feature_rows(
        spark,
        [
            ("u1", "A", 0, 8, 1, 1, d[0]), ("u1", "B", 0, 8, 1, 1, d[1]), ("u1", "C", 0, 8, 1, 1, d[2]),
            ("u2", "A", 0, 8, 1, 1, d[0]), ("u2", "A", 0, 8, 1, 1, d[0]), ("u2", "B", 0, 8, 1, 1, d[1]),
            ("u3", "A", 0, 8, 1, 1, d[0]),
            ("u4", "B", 0, 8, 1, 1, d[1]), ("u4", None, 0, 8, 1, 1, None), ("u4", "A", 0, 8, 1, 1, d[0]),
        ],
    )
    truth = {r.USER_ID: r.relevant_apps for r in EV.relevant_items(rows).collect()}
    assert truth == {"u1": ["B", "C"], "u2": ["A", "B"], "u3": [], "u4": ["B", None]}
    history = {r.USER_ID: r.all_relevant_apps for r in EV.ordered_item_history(rows).collect()}
    assert history["u2"] == ["A", "A", "B"] and history["u4"] == ["A", "B", None]
    again = {r.USER_ID: r.relevant_apps for r in EV.relevant_from_history(EV.ordered_item_history(rows)).collect()}
    assert again == truth


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "count_per_user_app long")
    got = df.agg(*[F.percentile("count_per_user_app", q).alias(str(q)) for q in (0.5, 0.7, 0.95)]).first()
    assert [round(x, 6) for x in got] == [2.5, 3.7, 8.95]


def test_sketch_quantiles_are_input_values_within_the_rank_error(spark):
    values = [1] * 50 + [2] * 30 + [3] * 15 + [40] * 5
    df = spark.createDataFrame([(v,) for v in values], "count_per_user_app long")
    got = {r.quantile: r.value for r in E.approx_breadth_quantiles(df).collect()}
    n = len(values)
    for q, v in got.items():
        assert v in values
        assert sum(x < v for x in values) / n <= q + 0.01 and sum(x <= v for x in values) / n >= q - 0.01
    assert E.approx_breadth_quantiles(df.where("false")).count() == 0


def test_precision_and_recall(spark):
    df = spark.createDataFrame(
        [(["A", "B"], ["A", "C", "D"]), ([], ["A"]), (["A"], [])], "p array<string>, r array<string>"
    )
    got = [(round(x.pr, 6), round(x.rc, 6)) for x in df.select(precision(F.col("p"), F.col("r")).alias("pr"), recall(F.col("p"), F.col("r")).alias("rc")).collect()]
    assert got == [(0.5, round(1 / 3, 6)), (0.0, 0.0), (0.0, 0.0)]


def test_mean_scores_always_give_both_methods(spark):
    empty = spark.createDataFrame([], "USER_ID string, method string, hits long, precision double, recall double")
    rows = {r.method: (r.users, r.mean_precision) for r in EV.mean_scores(empty).collect()}
    assert rows == {"model": (0, None), "baseline": (0, None)}


def test_positions_do_not_depend_on_partitioning(spark):
    rows = [(i % 3, f"k{i % 7}", i % 5) for i in range(200)]
    base = None
    for parts in (1, 4):
        df = spark.createDataFrame(rows, "g long, a string, b long").repartition(parts)
        out = dense_positions(df, [F.col("a").asc(), F.col("b").desc()], group_by=["g"])
        got = sorted(tuple(r) for r in out.select("g", "position", "a", "b").collect())
        assert sorted(r[1] for r in got if r[0] == 0) == list(range(1, sum(1 for x in rows if x[0] == 0) + 1))
        base = base or got
        assert got == base


def test_repeated_user_rows_and_tags_multiply_join_rows(spark):
    inter = spark.createDataFrame([("u", "A", "f", TS), (None, "A", "f", TS)], INTER)
    users = spark.createDataFrame(
        [("u", "1", "e|e"), ("u", "1", "m")], "USER_ID string, TIMESTAMP string, VERTICALS string"
    )
    joined = C.interactions_with_users(inter, C.explode_verticals(C.clean_users(users)))
    assert sorted((r.USER_ID or "", r.VERTICALS or "") for r in joined.collect()) == [("", ""), ("u", "e"), ("u", "e"), ("u", "m")]
    segment = C.segment_interactions(inter, C.explode_verticals(C.clean_users(users)), "e")
    assert segment.count() == 2


def test_an_epoch_out_of_range_gives_a_null_date(spark):
    apps = spark.createDataFrame([("A", "x", 1_600_000_000), ("B", "x", 1_600_000_000_000_000), ("C", None, None)], "ITEM_ID string, PRODUCT_CATEGORY string, TIMESTAMP bigint")
    dates = {r.ITEM_ID: r.app_created_date for r in C.creation_dates(apps).collect()}
    assert dates == {"A": dt.datetime(2020, 9, 13, 12, 26, 40), "B": None, "C": None}


def test_rows_that_differ_in_an_extra_column_stay_apart(spark, tmp_path):
    """Columns beyond the declared ones, here of all three tables, count until repeats are removed."""
    log = "'u' USER_ID", "'A' ITEM_ID", "'f' SOURCE_FILE", "timestamp_seconds(0) INGESTED_AT", "id div 2 EXTRA"
    spark.range(4).selectExpr(*log).write.parquet(f"{tmp_path}/interactions.parquet")
    spark.range(4).selectExpr("'u' USER_ID", "'1600000000' TIMESTAMP", "'entertainment' VERTICALS", "id div 2 EXTRA").write.parquet(f"{tmp_path}/users.parquet")
    spark.range(6).selectExpr("'A' ITEM_ID", "'x' PRODUCT_CATEGORY", "1500000000L TIMESTAMP", "id div 2 EXTRA").write.parquet(f"{tmp_path}/apps.parquet")
    rows = FeaturePipeline(RawTables(spark, str(tmp_path))).features().collect()
    assert len(rows) == 2 * 2 * 3 and len(set(rows)) == 1


def test_the_log_is_reduced_before_it_meets_the_tags(spark):
    clean = spark.createDataFrame([("u", "A"), ("u", "A"), ("u", None), (None, "A")], "USER_ID string, ITEM_ID string")
    tags = spark.createDataFrame([("u", "x"), ("u", "x"), ("u", "y"), ("v", "x"), ("u", None)], "USER_ID string, VERTICALS string")
    usage = E.tagged_usage(clean, tags)
    assert sorted(map(tuple, usage.collect()), key=str) == [("x", "u", "A", 4), ("x", "u", None, 2), ("y", "u", "A", 2), ("y", "u", None, 1)]
    plan = usage._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")  # the aggregates lie below the join
