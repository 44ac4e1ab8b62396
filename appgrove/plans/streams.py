"""Streaming jobs over a folder of raw tables, drained to completion.

Each job streams one table's files of ``tables_dir`` (the file ``<table>.parquet``),
keeps its checkpoint and output under the data set's shared folder, and returns the
final table. Running a job again resumes from its checkpoint: rows already processed
are neither lost nor counted twice. A ``run_name`` starts a separate stream with its
own checkpoint and output.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from appgrove.plans.training import TrainingJob
from appgrove.session import dataset_root
from appgrove.sources.tables import RawTables, table_path
from appgrove.streaming import jobs as S


def _paths(spark: SparkSession, tables_dir: str, table: str, name: str, run_name: str | None) -> S.StreamPaths:
    """Where one stream keeps its checkpoint and output.

    A table of one file gets a new place when the file is rewritten, since a checkpoint
    would take the file as read. A folder of files is expected to gain files only.
    """
    folder = name if run_name is None else f"{name}-{run_name}"
    if len(spark.read.parquet(table_path(tables_dir, table)).inputFiles()) == 1:
        folder += "-" + hashlib.sha1(RawTables(spark, tables_dir).fingerprint((table,)).encode()).hexdigest()[:12]
    return S.StreamPaths.under(f"{dataset_root(spark, tables_dir)}/streams", folder)


def _source(spark: SparkSession, tables_dir: str, table: str) -> tuple[str, str]:
    """(folder, file pattern) to stream one table, stored as one file or as a folder of files."""
    path = table_path(tables_dir, table)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + os.path.basename(path)):
        return tables_dir, os.path.basename(path)
    return path, "*.parquet"


def stream_clean_interactions(spark: SparkSession, tables_dir: str, run_name: str | None = None) -> DataFrame:
    """Land the interaction log as a stream into a cleaned table (null-marker rows dropped)."""
    paths = _paths(spark, tables_dir, "interactions", "clean_interactions", run_name)
    folder, glob = _source(spark, tables_dir, "interactions")
    S.start_clean_interactions(spark, folder, paths, glob=glob).awaitTermination()
    return S.read_clean_table(spark, paths)


def stream_item_popularity(spark: SparkSession, tables_dir: str, run_name: str | None = None) -> DataFrame:
    """Per-app interaction counts kept up to date while the log is streamed."""
    paths = _paths(spark, tables_dir, "interactions", "item_popularity", run_name)
    folder, glob = _source(spark, tables_dir, "interactions")
    S.start_item_popularity(spark, folder, paths, glob=glob).awaitTermination()
    return S.read_item_popularity(spark, paths)


def stream_user_breadth(spark: SparkSession, tables_dir: str, run_name: str | None = None) -> DataFrame:
    """Per-user distinct-app counts kept up to date while the log is streamed."""
    paths = _paths(spark, tables_dir, "interactions", "user_breadth", run_name)
    folder, glob = _source(spark, tables_dir, "interactions")
    S.start_user_breadth(spark, folder, paths, glob=glob).awaitTermination()
    return S.read_user_breadth(spark, paths)


def stream_serve_requests(spark: SparkSession, tables_dir: str, run_name: str | None = None) -> DataFrame:
    """Answer the request stream from the stored model (fitted first if absent)."""
    model = TrainingJob(spark, tables_dir).load_model()
    paths = _paths(spark, tables_dir, "rec_requests", "serve_requests", run_name)
    folder, glob = _source(spark, tables_dir, "rec_requests")
    S.start_serve_requests(spark, folder, paths, model, glob=glob).awaitTermination()
    return S.read_served_answers(spark, paths)
