"""Helpers comparing a Spark result with rows from DuckDB or hand-written lists."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "invoice_lines",
    "export_files",
    "feature_snapshots",
    "older_snapshots",
    "lookup_requests",
    "top_requests",
    "build_requests",
    "lineitem",
    "orders",
    "part",
    "supplier",
    "nation",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_tuple"):
        return round(float(v), 9)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df: DataFrame, expected_columns: list[str], expected_rows: list[tuple]) -> None:
    assert df.columns == expected_columns, (df.columns, expected_columns)
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}"
    )


def assert_matches_sql(df: DataFrame, tables_dir: str, sql: str) -> None:
    columns, rows = duckdb_rows(tables_dir, sql)
    assert_same_rows(df, columns, rows)
