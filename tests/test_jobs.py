"""Stored stages resume after a stop, and streams restarted from their checkpoint equal batch results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from appgrove.config import SENTINEL
from appgrove.operators import cleaning as C
from appgrove.operators import engagement as E
from appgrove.plans import recommend as R
from appgrove.plans import training as T
from appgrove.operators.serving import answer_requests
from appgrove.streaming import jobs as S
from appgrove.sources.tables import RawTables
from tests.support import rows_of_spark


def _smallest(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


def test_training_resumes_from_the_last_completed_stage(spark, data_root, scratch_store):
    tables = _smallest(data_root)
    job = T.TrainingJob(spark, tables, store=scratch_store)
    job.prepare()  # the run stops here
    resumed = sorted(tuple(r) for r in T.TrainingJob(spark, tables, store=scratch_store).run().collect())
    assert [len(scratch_store.runs(name, job.tag)[0]) for name in ("features", "params")] == [1, 1]
    again = sorted(tuple(r) for r in T.TrainingJob(spark, tables, store=scratch_store).run().collect())
    assert again == resumed
    assert len(scratch_store.runs("scores", job.tag)[0]) == 1

    other = T.TrainingJob(spark, tables, store=T.TableStore(spark, tempfile.mkdtemp(prefix="appgrove-store-")))
    fresh = sorted(tuple(r) for r in other.run().collect())
    assert fresh == resumed


def test_reloaded_model_recommends_like_the_computed_one(spark, data_root, scratch_store):
    tables = _smallest(data_root)
    job = T.TrainingJob(spark, tables, store=scratch_store)
    stored = job.fit()
    reloaded = T.TrainingJob(spark, tables, store=scratch_store).load_model()
    computed = R._computed_model(spark, tables)

    def recs(model):
        return sorted(tuple(r) for r in model.recommend(model.seeds, ["USER_ID"], 6).select("USER_ID", "rank", "ITEM_ID").collect())

    assert recs(stored) == recs(reloaded) == recs(computed)
    some_user = computed.seeds.where(F.col("months_apps").isNotNull()).orderBy("USER_ID").first().USER_ID
    assert len(reloaded.generate_user_recs(some_user)) >= 1
    assert reloaded.generate_user_recs("") == []
    assert reloaded.generate_user_recs("not-a-user") == []


def _interaction_files(spark, folder: str, parts: int) -> list:
    """Made-up interaction rows for the test, with repeats, nulls and marker rows, in several files."""
    rows = []
    for i in range(240):
        user = None if i % 37 == 0 else f"u{i % 17}"
        item = SENTINEL if i % 23 == 0 else (None if i % 29 == 0 else f"APP{i % 9}")
        rows.append((user, item, f"export_{i % parts}.csv", dt.datetime(2022, 9, 1 + i % parts)))
    rows += rows[:30]  # a file loaded twice
    df = spark.createDataFrame(rows, "USER_ID string, ITEM_ID string, SOURCE_FILE string, INGESTED_AT timestamp")
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part{p}.parquet")
        df.where(F.col("SOURCE_FILE") == f"export_{p}.csv").coalesce(1).write.parquet(path)
        paths.append(path)
    return df


def _stage(folder: str, landing: str, names: list[str]) -> None:
    for name in names:
        for f in os.listdir(os.path.join(folder, name)):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, name, f), os.path.join(landing, f"{name}-{f}"))


@pytest.mark.parametrize("which", ["clean", "popularity", "breadth"])
def test_stream_restart_equals_batch(spark, which):
    made = tempfile.mkdtemp(prefix="appgrove-made-")
    landing = tempfile.mkdtemp(prefix="appgrove-landing-")
    out = tempfile.mkdtemp(prefix="appgrove-stream-")
    all_rows = _interaction_files(spark, made, 4)
    paths = S.StreamPaths.under(out, which)
    start = {"clean": S.start_clean_interactions, "popularity": S.start_item_popularity, "breadth": S.start_user_breadth}[which]
    # Two files arrive, the job runs and stops; two more arrive and it restarts from its checkpoint.
    _stage(made, landing, ["part0.parquet", "part1.parquet"])
    start(spark, landing, paths, max_files=1).awaitTermination()
    _stage(made, landing, ["part2.parquet", "part3.parquet"])
    start(spark, landing, paths, max_files=1).awaitTermination()
    start(spark, landing, paths, max_files=1).awaitTermination()
    clean = C.clean_interactions(all_rows)
    if which == "clean":
        got, want = S.read_clean_table(spark, paths), clean
    elif which == "popularity":
        got, want = S.read_item_popularity(spark, paths), E.item_popularity(clean)
    else:
        got, want = S.read_user_breadth(spark, paths), E.user_breadth(clean)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_request_stream_answers_each_request_once(spark, data_root, scratch_store):
    tables = _smallest(data_root)
    model = T.TrainingJob(spark, tables, store=scratch_store).load_model()
    requests = RawTables(spark, tables).rec_requests
    made = tempfile.mkdtemp(prefix="appgrove-made-")
    landing = tempfile.mkdtemp(prefix="appgrove-landing-")
    out = tempfile.mkdtemp(prefix="appgrove-stream-")
    ordered = requests.orderBy("received_at", "request_id")
    ordered.limit(40).coalesce(1).write.parquet(os.path.join(made, "a.parquet"))
    ordered.offset(40).coalesce(1).write.parquet(os.path.join(made, "b.parquet"))
    paths = S.StreamPaths.under(out, "serve")
    _stage(made, landing, ["a.parquet"])
    S.start_serve_requests(spark, landing, paths, model).awaitTermination()
    _stage(made, landing, ["b.parquet"])
    S.start_serve_requests(spark, landing, paths, model).awaitTermination()
    want = answer_requests(requests, model)[0]
    assert rows_of_spark(S.read_served_answers(spark, paths)) == rows_of_spark(want)


def test_training_from_csv_exports_equals_parquet(spark, data_root, scratch_store):
    """The same tables landed as folders of CSV shards give the same feature table."""
    tables = _smallest(data_root)
    exports = tempfile.mkdtemp(prefix="appgrove-csv-")
    for name in ("interactions", "users", "apps"):
        df = RawTables(spark, tables).load(name)
        writer = df.repartition(3).write.option("header", "true").option("escape", '"')
        writer = writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        writer.csv(os.path.join(exports, name))
    from_csv = T.TrainingJob(spark, exports, store=scratch_store, raw=RawTables(spark, exports, fmt="csv")).prepare()
    from_parquet = T.FeaturePipeline(RawTables(spark, tables)).features().drop("VERTICALS")
    assert rows_of_spark(from_csv.select(*from_parquet.columns)) == rows_of_spark(from_parquet)
