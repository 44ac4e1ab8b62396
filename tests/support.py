"""Helpers: run reference SQL in DuckDB over the same tables and compare multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("interactions", "users", "apps", "rec_requests")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str, columns: list[str]) -> Counter:
    cols = ", ".join(f'"{c}"' for c in columns)
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(f"SELECT {cols} FROM ({sql})").fetchall())


def assert_same(spark_rows: Counter, sql_rows: Counter, label: str = "") -> None:
    if spark_rows == sql_rows:
        return
    only_spark = spark_rows - sql_rows
    only_sql = sql_rows - spark_rows
    raise AssertionError(
        f"{label}: {sum(only_spark.values())} rows only in Spark, {sum(only_sql.values())} only in SQL; "
        f"e.g. spark {list(only_spark)[:3]} sql {list(only_sql)[:3]}"
    )
