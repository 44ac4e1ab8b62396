"""A salted join returns exactly the plain join's rows, however many rows one key has."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from appgrove.operators.skew import broadcast_if_small, key_parts, salted_join
from tests.support import rows_of_spark

JOINS = ["inner", "left", "left_semi", "left_anti"]


@pytest.mark.parametrize("how", JOINS)
def test_salted_join_equals_plain_join(spark, how):
    # Made-up rows: one key holds most rows (many identical), plus nulls and unmatched keys.
    big_rows = [("hot", "x")] * 300 + [("hot", f"v{i}") for i in range(50)] + [("a", "y"), ("b", "z"), (None, "n"), ("nomatch", "q")]
    small_rows = [("hot", 1), ("hot", 2), ("a", 3), ("b", 4), (None, 5)]
    big = spark.createDataFrame(big_rows, "k string, v string").repartition(4)
    small = spark.createDataFrame(small_rows, "k string, w int")
    salted = salted_join(big, small, "k", how, rows_per_part=40)
    plain = big.join(small, on="k", how=how)
    assert rows_of_spark(salted.select(*plain.columns)) == rows_of_spark(plain)


@pytest.mark.parametrize("how", JOINS)
def test_keys_of_two_columns(spark, how):
    big = spark.createDataFrame([("h", 1, "x")] * 200 + [("h", 2, "y"), ("a", 1, "z"), (None, 1, "n")], "k1 string, k2 int, v string")
    small = spark.createDataFrame([("h", 1), ("a", 1), ("a", 1)], "k1 string, k2 int")
    salted = salted_join(big, small, ["k1", "k2"], how, rows_per_part=30, sized_by=big.select("k1", "k2"))
    assert rows_of_spark(salted) == rows_of_spark(big.join(small, on=["k1", "k2"], how=how))


def test_no_part_holds_many_rows_and_nulls_are_spread(spark, monkeypatch):
    big = spark.range(4000).select(F.when(F.col("id") % 4 > 0, "hot").alias("k"), "id")
    assert [tuple(r)[1] for r in key_parts(big, ["k"], 100).collect()] == [30]
    dealt = {}
    join = type(big).join

    def seen(self, other, on=None, how=None):
        if on == ["k", "_salt"]:
            dealt["rows"] = self.groupBy("k", "_salt").count().groupBy("k").agg(F.max("count")).collect()
        return join(self, other, on, how)

    monkeypatch.setattr(type(big), "join", seen)
    assert salted_join(big, spark.createDataFrame([("hot", 1)], "k string, w int"), "k", "left", 100).count() == 4000
    largest = dict(map(tuple, dealt["rows"]))
    assert largest["hot"] < 200 and largest[None] == 1


def test_repeated_rows_are_dropped_without_a_further_shuffle(spark):
    big = spark.createDataFrame([("hot", "x")] * 300 + [("a", "y"), ("a", "y"), ("b", "z"), (None, "n")], "k string, v string")
    small = spark.createDataFrame([("hot", 1), ("a", 2), (None, 3)], "k string, w int")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined, distinct = (salted_join(big, small, "k", rows_per_part=40, then=then) for then in (None, type(big).dropDuplicates))
        shuffles = [d._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(k") for d in (joined, distinct)]
        assert shuffles[0] == shuffles[1] == 2
        assert rows_of_spark(distinct) == rows_of_spark(joined.distinct())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_small_results_are_broadcast_whatever_their_estimate(spark):
    assert "ResolvedHint" in broadcast_if_small(spark.range(5), 5)._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in broadcast_if_small(spark.range(6), 5)._jdf.queryExecution().analyzed().toString()


def test_rows_that_stand_for_many_divide_their_key(spark):
    counted = spark.createDataFrame([("hot", i, 100) for i in range(40)] + [("cold", 0, 3)], "k string, v int, copies long")
    assert [row["_parts"] for row in key_parts(counted, ["k"], 1000, "copies").collect()] == [4]
    small = spark.createDataFrame([("hot", 1)], "k string, w int")
    salted = salted_join(counted, small, "k", "left", 1000, copies="copies", hashed=True)
    assert sorted(salted.collect(), key=str) == sorted(counted.join(small, "k", "left").collect(), key=str)
