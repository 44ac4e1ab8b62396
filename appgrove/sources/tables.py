"""Readers of the four raw tables, each checked against a declared schema.

A raw table is a Parquet file or folder of files (or a folder of CSV exports, see
``read_csv_export``). The declared columns must be present; they are cast to the
declared types. Columns the exports carry beyond those are kept, because the feature
table de-duplicates on whole rows.
"""

from __future__ import annotations

import csv
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    required: T.StructType


INTERACTIONS = TableSpec(
    "interactions",
    T.StructType(
        [
            T.StructField("USER_ID", T.StringType()),
            T.StructField("ITEM_ID", T.StringType()),
            T.StructField("SOURCE_FILE", T.StringType()),
            T.StructField("INGESTED_AT", T.TimestampType()),
        ]
    ),
)

USERS = TableSpec(
    "users",
    T.StructType(
        [
            T.StructField("USER_ID", T.StringType()),
            T.StructField("TIMESTAMP", T.StringType()),
            T.StructField("VERTICALS", T.StringType()),
        ]
    ),
)

APPS = TableSpec(
    "apps",
    T.StructType(
        [
            T.StructField("ITEM_ID", T.StringType()),
            T.StructField("PRODUCT_CATEGORY", T.StringType()),
            T.StructField("TIMESTAMP", T.LongType()),
        ]
    ),
)

REC_REQUESTS = TableSpec(
    "rec_requests",
    T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("USER_ID", T.StringType()),
            T.StructField("top_n", T.IntegerType()),
            T.StructField("features", T.ArrayType(T.LongType())),
            T.StructField("requested_at", T.TimestampType()),
            T.StructField("received_at", T.TimestampType()),
        ]
    ),
)

SPECS = {s.name: s for s in (INTERACTIONS, USERS, APPS, REC_REQUESTS)}


class MissingColumnError(ValueError):
    """A raw table lacks a column its declared schema requires."""


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Check the declared columns, cast them to their declared types, keep the rest.

    Declared columns come first, in declared order; extra columns follow as read.
    """
    present = set(df.columns)
    missing = [f.name for f in spec.required.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{spec.name}: missing required column(s) {missing}")
    declared = {f.name for f in spec.required.fields}
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.required.fields]
    cols += [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


# A value that no column holds, per type: what a row reads as where its file lacks the column. Each lies
# at an end of its type's order, so that files which have the column are passed over by their statistics.
_ABSENT = {
    "string": "'\U0010ffff'",
    "timestamp": "TIMESTAMP'0001-01-01 00:00:00'",
    "timestamp_ntz": "TIMESTAMP_NTZ'0001-01-01 00:00:00'",
    "int": "-2147483648",
    "bigint": "-9223372036854775808L",
    "array<bigint>": "array(-9223372036854775808L)",
}


def _marking_absent(schema: T.StructType, spec: TableSpec) -> tuple[T.StructType, dict[str, Column]]:
    """``schema`` with defaults for absent columns, and per required column whether a row's file lacks it."""
    fields, absent = [], {}
    required = {f.name for f in spec.required.fields}
    for field in schema.fields:
        value = _ABSENT.get(field.dataType.simpleString()) if field.name in required else None
        if value is not None:
            field = T.StructField(field.name, field.dataType, True, {"CURRENT_DEFAULT": value, "EXISTS_DEFAULT": value})
            absent[field.name] = F.col(field.name) == F.expr(value)
        fields.append(field)
    return T.StructType(fields), absent


def check_files(spark: SparkSession, path: str, schema: T.StructType, spec: TableSpec) -> None:
    """Fail if a Parquet file with rows lacks a required column, naming the file and the column.

    The files' footers are read by the tasks of one job. Only row groups of files that
    lack a column are read further.
    """
    marking, absent = _marking_absent(schema, spec)
    rows = spark.read.schema(marking).parquet(path)
    missing = F.array_compact(F.array(*(F.when(is_absent, F.lit(name)) for name, is_absent in absent.items())))
    found = rows.where(reduce(or_, absent.values())).groupBy("_metadata.file_path").agg(F.first(missing).alias("missing"))
    bad = found.orderBy("file_path").limit(10).collect()
    if bad:
        listed = "; ".join(f"{unquote(row.file_path)} lacks {', '.join(row.missing)}" for row in bad)
        raise MissingColumnError(f"{spec.name}: {listed}")


def refuse_incomplete_files(stream_schema: T.StructType, spec: TableSpec) -> tuple[T.StructType, Column]:
    """For streams: a schema to read with, and a condition that fails on rows of a file without a required column."""
    marking, absent = _marking_absent(stream_schema, spec)
    message = F.concat(F.lit(f"{spec.name}: a required column is missing from "), F.col("_metadata.file_path"))
    return marking, F.when(reduce(or_, absent.values()), F.raise_error(message).cast("boolean")).otherwise(True)


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read one raw Parquet table by the union of its files' schemas, checked against ``spec``.

    With one file its footer is the schema. With several, Spark merges every footer (a
    distributed job), and each file must have the required columns: one that lacks a
    column would otherwise read as nulls.
    """
    plain = spark.read.parquet(path)
    if len(plain.inputFiles()) <= 1:
        return conform(plain, spec)
    merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    table = conform(spark.read.schema(merged).parquet(path), spec)
    check_files(spark, path, merged, spec)
    return table


def _first_of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield batch.slice(0, 1)
            return


def csv_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files of a folder by the columns of their header lines.

    One job reads the first line of every file: a session of its own deals each file to
    a partition of its own, and each task stops after one line.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", str(1 << 40))
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    lines = session.read.option("pathGlobFilter", "*.csv").text(path)
    lines = lines.select("value", "_metadata.file_path", "_metadata.file_block_start")
    firsts = lines.mapInArrow(_first_of_partition, lines.schema).where("file_block_start = 0")
    files: dict[tuple[str, ...], list[str]] = {}
    for row in firsts.orderBy("file_path").collect():
        header = next(csv.reader([row.value.removeprefix("\ufeff")]), [])
        files.setdefault(tuple(header), []).append(unquote(row.file_path))
    return files


def read_csv_export(spark: SparkSession, path: str, spec: TableSpec, null_value: str | None = None) -> DataFrame:
    """Read a folder of CSV export files with header lines, whatever their columns' order.

    Columns are matched by name. Files are read by groups of equal headers and appended;
    a column that only some files have is null for the others, but a file without a
    required column is an error that names it. Quotes escape by doubling, so backslashes
    survive as written; spaces around values and line breaks in quotes are kept. An empty
    field is null, and so is ``null_value`` if given. Text is cast to the declared types;
    extra columns are kept as text. Empty files are passed over.
    """
    parts = []
    for header, files in csv_headers(spark, path).items():
        missing = [f.name for f in spec.required.fields if f.name not in header]
        if missing:
            raise MissingColumnError(f"{spec.name}: {', '.join(files[:10])} lacks {', '.join(missing)}")
        reader = spark.read.schema(T.StructType([T.StructField(name, T.StringType()) for name in header]))
        reader = reader.options(header=True, enforceSchema=False, multiLine=True, escape='"', mode="FAILFAST")
        part = reader.options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(files)
        empty = [F.lit(""), *([] if null_value is None else [F.lit(null_value)])]
        parts.append(part.select(*(F.when(~F.col(name).isin(*empty), F.col(name)).alias(name) for name in header)))
    if not parts:
        return spark.createDataFrame([], spec.required)
    return conform(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts), spec)


class RawTables:
    """The raw inputs of one data set, loaded lazily by name (each once per instance).

    ``fmt="parquet"`` reads ``<tables_dir>/<name>.parquet``; ``fmt="csv"`` reads the
    export folders ``<tables_dir>/<name>/`` of CSV shards with a header row.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, fmt: str = "parquet"):
        if fmt not in ("parquet", "csv"):
            raise ValueError(f"unknown table format {fmt!r}")
        self.spark = spark
        self.tables_dir = tables_dir
        self.fmt = fmt
        self._loaded: dict[str, DataFrame] = {}

    def load(self, name: str) -> DataFrame:
        if name not in self._loaded:
            if self.fmt == "csv":
                df = read_csv_export(self.spark, os.path.join(self.tables_dir, name), SPECS[name])
            else:
                df = read_table(self.spark, table_path(self.tables_dir, name), SPECS[name])
            self._loaded[name] = df
        return self._loaded[name]

    @property
    def interactions(self) -> DataFrame:
        return self.load("interactions")

    @property
    def users(self) -> DataFrame:
        return self.load("users")

    @property
    def apps(self) -> DataFrame:
        return self.load("apps")

    @property
    def rec_requests(self) -> DataFrame:
        return self.load("rec_requests")

    def fingerprint(self, names: tuple[str, ...] = ("interactions", "users", "apps")) -> str:
        """Changes when a file of the named tables is added, removed or rewritten.

        Made from every file's path, length and modification time, in one job that reads
        no contents.
        """
        paths = [os.path.join(self.tables_dir, n) if self.fmt == "csv" else table_path(self.tables_dir, n) for n in names]
        files = self.spark.read.format("binaryFile").load(paths)
        stamp = F.xxhash64("path", "length", F.unix_micros("modificationTime"))
        total = files.agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("bytes"), F.bit_xor(stamp).alias("stamp")).first()
        return f"{total.n}-{total.bytes}-{total.stamp}"
