"""Comparing a Spark result with a DuckDB statement as bags of rows."""

from __future__ import annotations

import datetime
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["reg_lines", "signup_files", "registered_customers", "load_runs", "pair_reviews",
          "int_values", "platform_routes", "output_columns", "job_params", "run_audit", "loaded_rows", "route_changes"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = bag(spark_rows), bag(duck_rows)
    if a == b:
        return ""
    return (f"spark={sum(a.values())} duck={sum(b.values())}\n only spark: {list((a - b).items())[:limit]}"
            f"\n only duck: {list((b - a).items())[:limit]}")
