"""Applying user Python callables to columns, Arrow-batched.

The library's own operators use only built-in expressions.  When a user
step cannot be written that way, these helpers run a plain Python
function over Arrow batches, which moves many rows at once
between the JVM and Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vectorized(fn: Callable, return_type: str) -> Callable[[Column], Column]:
    """A column function applying ``fn`` to each non-null value, in Arrow batches.

    Values arrive as plain Python objects: an integer stays an integer whatever else its batch holds.
    """
    return F.udf(lambda v: None if v is None else fn(v), return_type, useArrow=True)


def map_column(df: DataFrame, col: str, fn: Callable, return_type: str, out: str | None = None) -> DataFrame:
    """Add (or replace) ``out`` with ``fn`` applied to ``col``; NULL stays NULL."""
    return df.withColumn(out or col, vectorized(fn, return_type)(F.col(col)))


def filter_rows(df: DataFrame, col: str, predicate: Callable) -> DataFrame:
    """Keep rows where ``predicate`` of ``col`` is true; NULL values are dropped."""
    return df.where(vectorized(predicate, "boolean")(F.col(col)))


def map_rows(df: DataFrame, fn: Callable[[dict], dict | None], schema: str) -> DataFrame:
    """``fn`` applied to each row as a dictionary; it returns the new row, or None to drop it."""
    # Called non-deterministic so that Spark does not run it once for the filter and again for the result.
    kind = F.udf(lambda row: fn(row.asDict()), f"struct<{schema}>", useArrow=True).asNondeterministic()
    return df.select(kind(F.struct(*df.columns)).alias("_row")).where("_row is not null").select("_row.*")
