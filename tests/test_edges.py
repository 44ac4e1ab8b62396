"""Late requests, large vectors, odd dates, extra columns and changed parameters."""

import datetime as dt
import os
from dataclasses import replace

from pyspark.sql import functions as F

from appgrove.config import RecommenderConfig
from appgrove.functions.dates import epoch_text_to_ntz
from appgrove.operators import neighbours as NB
from appgrove.operators.features import FEATURES
from appgrove.plans import recommend, streams, training
from appgrove.plans.training import TrainingJob, stage_tag
from appgrove.sources.tables import REC_REQUESTS, RawTables
from appgrove.streaming import jobs as S


def test_epochs_out_of_range_or_with_line_breaks_are_null(spark):
    texts = ["1609459200", "1609459200\n", "1609459200000000", "-1", "253402300799", "253402300800", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", epoch_text_to_ntz(F.col("t")).alias("d"))
    found = {r.i: r.d for r in rows.collect()}
    assert found[0] == dt.datetime(2021, 1, 1) and found[3] == dt.datetime(1969, 12, 31, 23, 59, 59)
    assert found[4].year == 9999 and all(found[i] is None for i in (1, 2, 5, 6))


def test_every_parameter_is_part_of_a_stages_tag(spark, data_root):
    raw, cfg = RawTables(spark, os.path.join(data_root, "sf0.001")), RecommenderConfig()
    assert stage_tag(raw, cfg) == stage_tag(raw, RecommenderConfig())
    assert stage_tag(raw, cfg) != stage_tag(raw, replace(cfg, first_tier_above=9))


def test_vectors_of_any_size_are_answered_in_order_of_distance(spark):
    points = [(i % 7, i % 11, i % 5, f"app{i:02}", 1) for i in range(60)]
    index = spark.createDataFrame(points, ", ".join(f"{f} bigint" for f in FEATURES) + ", ITEM_ID string, weight bigint")
    queries = [(3, 3, 3), (4_000_000_000, 0, 0), (-(1 << 63), (1 << 63) - 1, 5), (0, 0, 1 << 40)]
    vectors = spark.createDataFrame(queries, ", ".join(f"{q} bigint" for q in NB.QUERY))
    found = NB.knn_points(index, vectors, 10).collect()
    for query in queries:
        ranked = sorted(points, key=lambda p: (sum((a - b) ** 2 for a, b in zip(p, query)), p[3], p[:3]))[:10]
        own = sorted((r for r in found if tuple(r[q] for q in NB.QUERY) == query), key=lambda r: r.first_rank)
        assert [r.ITEM_ID for r in own] == [p[3] for p in ranked]


def test_late_first_deliveries_are_answered_once(spark, data_root, tmp_path):
    model = TrainingJob(spark, os.path.join(data_root, "sf0.001")).load_model()
    day = dt.datetime(2022, 11, 1)
    folder, paths = str(tmp_path / "requests"), S.StreamPaths.under(str(tmp_path), "serve")
    # Made-up requests: the second file brings one sent weeks earlier, and a copy of the first.
    for batch in ([(1, day)], [(2, day - dt.timedelta(days=20)), (1, day)]):
        rows = [(i, None, 3, [100, 3, 20], sent, day) for i, sent in batch]
        spark.createDataFrame(rows, REC_REQUESTS.required).coalesce(1).write.mode("append").parquet(folder)
        S.start_serve_requests(spark, folder, paths, model).awaitTermination()
    answers = S.read_served_answers(spark, paths)
    assert {r.request_id: r["count"] for r in answers.groupBy("request_id").count().collect()} == {1: 3, 2: 3}


def test_coverage_adds_up(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    rows = recommend.recommendation_coverage(spark, tables).collect()
    assert sum(r.recommendations for r in rows) == recommend.recommend_all_users(spark, tables).count()
    assert abs(sum(r.share for r in rows) - 1) < 1e-9
    assert {r.coverage for r in rows} == {sum(r.recommendations > 0 for r in rows) / len(rows)}


def test_feature_rows_are_distinct_with_extra_columns(spark, data_root, tmp_path):
    for name in ("interactions", "users", "apps"):
        table = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        if name == "interactions":
            table = table.unionAll(table).withColumn("extra", F.monotonically_increasing_id())
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = training.dedup_feature_rows(spark, str(tmp_path))
    assert rows.count() == rows.distinct().count() > 0


def test_a_rewritten_table_is_streamed_anew(spark, tmp_path):
    path = str(tmp_path / "interactions.parquet")
    for n in (5, 3):
        rows = [(f"u{i}", "APP", "f", dt.datetime(2022, 1, 1)) for i in range(n)]
        table = spark.createDataFrame(rows, "USER_ID string, ITEM_ID string, SOURCE_FILE string, INGESTED_AT timestamp")
        table.toPandas().to_parquet(path, coerce_timestamps="us")
        found = streams.stream_item_popularity(spark, str(tmp_path)).collect()
        assert [r["count"] for r in found] == [n]
