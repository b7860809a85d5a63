"""Side inputs: one small value made available to every row.

A side input must be exactly one row.  It is checked with one tiny
aggregate before the main plan runs, and its value then enters the plan
as a literal, so every task gets it without a join or a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SideInputError(ValueError):
    """A side input that is empty, has several rows or lacks a key."""


def singleton_map_value(side: DataFrame, map_col: str, key: str):
    """The value under ``key`` of the only row of ``side``."""
    row = side.agg(F.count(F.lit(1)).alias("n"),
                   F.first(F.map_contains_key(F.col(map_col), F.lit(key))).alias("has"),
                   F.first(F.try_element_at(F.col(map_col), F.lit(key))).alias("v")).first()
    if row["n"] != 1:
        raise SideInputError(f"side input must hold exactly one row, found {row['n']}")
    if not row["has"]:
        raise SideInputError(f"side input lacks the key {key!r}")
    return row["v"]


def singleton_guard(side: DataFrame, group_col: str, map_col: str, key: str) -> DataFrame:
    """Per group: rows, whether it is usable as a singleton holding ``key``, and the value."""
    has = (F.col("n_rows") == 1) & F.coalesce(F.col("_has"), F.lit(False))
    return (side.groupBy(group_col)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.max(F.map_contains_key(F.col(map_col), F.lit(key))).alias("_has"),
                 F.max(F.try_element_at(F.col(map_col), F.lit(key))).alias("_v"))
            .select(group_col, "n_rows", has.alias("has_" + key),
                    F.when(has, F.col("_v")).alias(key), has.alias("usable")))
