"""Comparing a Spark result with a DuckDB result, row by row."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = [
    "product_catalog", "sales_ledger", "stock_snapshots", "stored_forecasts", "alert_log", "upload_files",
    "product_rows", "stock_rows", "sale_rows", "export_lines",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def normalise(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    return v


def close(a, b, tol=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def sort_key(row):
    return tuple((x is None, repr(type(x)), x if not isinstance(x, float) else round(x, 4)) for x in row)


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False, tol: float = 1e-6) -> int:
    got_cols = spark_df.columns
    got = [tuple(normalise(v) for v in r) for r in spark_df.collect()]
    rel = con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    want = [tuple(normalise(v) for v in r) for r in rel.fetchall()]
    assert got_cols == want_cols, f"columns differ: {got_cols} vs {want_cols}"
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    if not ordered:
        got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(close(a, b, tol) for a, b in zip(g, w)), f"row differs:\n{g}\n{w}"
    return len(got)
