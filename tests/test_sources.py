"""Raw table readers: declared columns, extra columns, CSV shards and the table store."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from appgrove.config import SENTINEL
from appgrove.sources.storage import TableNotFoundError, TableStore
from appgrove.sources.tables import INTERACTIONS, MissingColumnError, conform, read_csv_export, read_table, refuse_incomplete_files
from appgrove.streaming.jobs import StreamPaths


def test_missing_required_column_is_an_error(spark):
    df = spark.createDataFrame([("u1", "f")], "USER_ID string, SOURCE_FILE string")
    with pytest.raises(MissingColumnError):
        conform(df, INTERACTIONS)


def test_extra_columns_are_kept_after_the_declared_ones(spark):
    folder = tempfile.mkdtemp(prefix="appgrove-src-")
    path = os.path.join(folder, "interactions.parquet")
    df = spark.createDataFrame(
        [("EXTRA", "u1", "A", "f1", "2022-09-01 00:00:00")],
        "EVENT_TYPE string, USER_ID string, ITEM_ID string, SOURCE_FILE string, INGESTED_AT string",
    ).selectExpr("EVENT_TYPE", "USER_ID", "ITEM_ID", "SOURCE_FILE", "CAST(INGESTED_AT AS TIMESTAMP) AS INGESTED_AT")
    df.write.parquet(path)
    out = read_table(spark, path, INTERACTIONS)
    assert out.columns == ["USER_ID", "ITEM_ID", "SOURCE_FILE", "INGESTED_AT", "EVENT_TYPE"]


def _exports(spark, files: dict[str, str]) -> str:
    folder = tempfile.mkdtemp(prefix="appgrove csv-")
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as file:
            file.write(text)
    return folder


def test_csv_files_with_columns_in_any_order(spark):
    # Exports made up for this test: odd text, a mark of byte order, Windows line ends, an extra column, an empty file.
    folder = _exports(
        spark,
        {
            "a.csv": f'USER_ID,ITEM_ID,SOURCE_FILE,INGESTED_AT\nu1,"{SENTINEL}",a,2022-09-01T00:00:00.123456Z\nu1,{SENTINEL},a,\n',
            "b b.csv": '\ufeffINGESTED_AT,ITEM_ID,"USER_ID",SOURCE_FILE\r\n2022-09-02T02:00:00+02:00," VIDEO, ""x""\n\ty ",u2,NA\r\n,null,"",\r\n',
            "c.csv": "ITEM_ID,EXTRA,USER_ID,SOURCE_FILE,INGESTED_AT\n\\N,7,ü,c,\n",
            "d.csv": "",
            "e.csv": "USER_ID,ITEM_ID,SOURCE_FILE,INGESTED_AT\n",
            "notes.txt": "not an export",
        },
    )
    found = read_csv_export(spark, folder, INTERACTIONS)
    assert found.columns == ["USER_ID", "ITEM_ID", "SOURCE_FILE", "INGESTED_AT", "EXTRA"]
    micros = F.unix_micros("INGESTED_AT").alias("INGESTED_AT")
    rows = {tuple(r) for r in found.select("USER_ID", "ITEM_ID", "SOURCE_FILE", micros, "EXTRA").collect()}
    assert rows == {
        ("u1", SENTINEL, "a", 1661990400123456, None),
        ("u1", SENTINEL, "a", None, None),
        ("u2", ' VIDEO, "x"\n\ty ', "NA", 1662076800000000, None),
        (None, "null", None, None, None),
        ("ü", "\\N", "c", None, "7"),
    }
    assert found.count() == 5


def test_a_csv_file_without_a_required_column_is_named(spark):
    header = "USER_ID,ITEM_ID,SOURCE_FILE,INGESTED_AT\n"
    folder = _exports(spark, {"good.csv": header, "bad.csv": "USER_ID,SOURCE_FILE,INGESTED_AT\nu,s,\n"})
    with pytest.raises(MissingColumnError, match="bad.csv lacks ITEM_ID"):
        read_csv_export(spark, folder, INTERACTIONS)
    assert read_csv_export(spark, _exports(spark, {"a.csv": ""}), INTERACTIONS).count() == 0


def _log_files(spark, path: str, columns: list[str]) -> None:
    rows = "string(id) USER_ID", "cast(null as string) ITEM_ID", "'f' SOURCE_FILE", "timestamp_seconds(id) INGESTED_AT"
    spark.range(5).selectExpr(*rows).select(*columns).coalesce(1).write.mode("append").parquet(path)


def test_one_parquet_file_without_a_required_column_is_named(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="appgrove-src-"), "interactions.parquet")
    every = ["USER_ID", "ITEM_ID", "SOURCE_FILE", "INGESTED_AT"]
    for _ in range(3):
        _log_files(spark, path, every)
    assert read_table(spark, path, INTERACTIONS).count() == 15  # columns that hold only nulls are there
    before = set(os.listdir(path))
    _log_files(spark, path, ["USER_ID", "SOURCE_FILE"])
    bad = next(name for name in set(os.listdir(path)) - before if name.endswith(".parquet") and not name.startswith("."))
    with pytest.raises(MissingColumnError, match=f"{bad} lacks ITEM_ID, INGESTED_AT"):
        read_table(spark, path, INTERACTIONS)


def test_a_stream_stops_at_a_file_without_a_required_column(spark):
    root = tempfile.mkdtemp(prefix="appgrove-src-")
    landing, paths = f"{root}/log", StreamPaths.under(root, "popularity")
    _log_files(spark, landing, ["USER_ID", "ITEM_ID", "SOURCE_FILE", "INGESTED_AT"])
    schema, complete = refuse_incomplete_files(spark.read.parquet(landing).schema, INTERACTIONS)
    _log_files(spark, landing, ["ITEM_ID", "SOURCE_FILE", "INGESTED_AT"])
    stream = spark.readStream.schema(schema).parquet(landing).where(complete).select("ITEM_ID")
    query = stream.writeStream.format("noop").option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start()
    with pytest.raises(StreamingQueryException, match="a required column is missing from file:.*parquet"):
        query.awaitTermination()


def test_store_shows_only_complete_runs(spark, scratch_store: TableStore):
    with pytest.raises(TableNotFoundError):
        scratch_store.read("t", "a")
    scratch_store.write("t", spark.createDataFrame([(1,)], "x int"), "a")
    # A stopped job leaves files, but no success marker.
    stopped = scratch_store.runs("t", "a")[1]
    spark.createDataFrame([(99,)], "x int").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(stopped)
    assert [r.x for r in scratch_store.read("t", "a").collect()] == [1]
    scratch_store.write("t", spark.createDataFrame([(2,)], "x int"), "a")
    scratch_store.write("t", spark.createDataFrame([(3,)], "x int"), "b")
    assert [r.x for r in TableStore(spark, scratch_store.root).read("t", "a").collect()] == [2]


def test_two_applications_find_the_same_stored_stages(tmp_path):
    code = (
        "from pyspark.sql import SparkSession; from appgrove.session import work_root; "
        f"s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')"
        f".config('spark.sql.warehouse.dir', '{tmp_path}').getOrCreate(); "
        "print(work_root(s), work_root(s))"
    )
    printed = [subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout.split() for _ in range(2)]
    assert printed[0] == printed[1] and printed[0][0] == printed[0][1]
