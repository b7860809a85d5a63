"""Routing cleansed rows into one branch per known source plus a remainder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordprep.functions.text import format_count

# Branch names that can never be sources.
OTHER = "other"
TOTAL = "total"


def route_config(routes: DataFrame) -> list[tuple[str, str | None]]:
    """Active ``(source, target_table)`` pairs, sources lower-cased.

    The configuration holds one row per target table: it is read once on
    the driver and enters plans as literals.
    """
    rows = (routes.where(F.col("active"))
            .select(F.lower("source").alias("source"), "target_table")
            .where(~F.col("source").isin(OTHER, TOTAL))
            .collect())
    by_source: dict[str, str | None] = {}
    for r in rows:
        by_source.setdefault(r["source"], r["target_table"])
    return sorted(by_source.items())


def active_sources(routes: DataFrame) -> list[str]:
    return [s for s, _ in route_config(routes)]


def route_match(df: DataFrame, source: str, drop: tuple[str, ...] = ("platform", "route")) -> DataFrame:
    """Rows of one source's branch, without the routing columns."""
    return df.where(F.col("route") == F.lit(source)).drop(*drop)


def route_other(df: DataFrame) -> DataFrame:
    """The remainder branch: rows whose platform is not a known source."""
    return df.where(F.col("route") == F.lit(OTHER)).drop("route")


def branch_counts(df: DataFrame, sources: list[str]) -> DataFrame:
    """``(route, n_rows)`` for every source and ``other``, zeros included.

    One global aggregate with conditional counts: each task counts locally,
    so only one row per task crosses the network, and empty branches still
    get a row (a grouped count would omit them).
    """
    branches = [*sources, OTHER]
    counts = df.agg(*[F.count_if(F.col("route") == F.lit(b)).alias(f"b{i}")
                      for i, b in enumerate(branches)])
    rows = [F.struct(F.lit(b).alias("route"), F.col(f"b{i}").alias("n_rows")) for i, b in enumerate(branches)]
    return counts.select(F.inline(F.array(*rows)))


def count_reports(df: DataFrame, sources: list[str]) -> DataFrame:
    """``(label, n, value)``: Total, one capitalized label per source, and other."""
    labels = [("Total", None)] + [(s.capitalize(), s) for s in sources] + [(OTHER, OTHER)]
    aggs = [F.count(F.lit(1)).alias("c0")]
    aggs += [F.count_if(F.col("route") == F.lit(r)).alias(f"c{i}")
             for i, (_, r) in enumerate(labels) if r is not None]
    counts = df.agg(*aggs)
    rows = [F.struct(F.lit(label).alias("label"), F.col(f"c{i}").alias("n")) for i, (label, _) in enumerate(labels)]
    return counts.select(F.inline(F.array(*rows))).withColumn("value", format_count("label", "n"))


def count_rows(df: DataFrame) -> DataFrame:
    """One row ``n``; an empty input gives 0, never an empty result."""
    return df.agg(F.count(F.lit(1)).alias("n"))
