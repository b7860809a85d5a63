"""Connected components of a large graph with DataFrame operations.

Implements the alternating large-star / small-star method (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014).  Every round
is a few aggregations and joins over the edge list, so no node's
neighbourhood is ever gathered into one task: a hub with millions of
edges is reduced by partial aggregation, and its joins are split by
adaptive skew handling.  Each round's edges are written to the shared
folder and read back, which cuts the lineage between rounds.

Nodes are any orderable column (here a struct of two longs); the
component label is the smallest node of the component.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges)
    m = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (d.where(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    leaves = d.join(m, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    centers = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return leaves.unionByName(centers).distinct()


def _converged(edges: DataFrame) -> bool:
    """Star form: every edge points from a leaf to a center that is never a leaf."""
    hi = edges.select(F.greatest("a", "b").alias("n"))
    lo = edges.select(F.least("a", "b").alias("n")).distinct()
    stats = (hi.groupBy("n").agg(F.count(F.lit(1)).alias("deg"))
             .join(lo.withColumn("is_center", F.lit(True)), "n", "left")
             .agg(F.max("deg").alias("max_deg"), F.count_if(F.col("is_center").isNotNull()).alias("bad"))
             .first())
    return stats["max_deg"] is None or (stats["max_deg"] == 1 and stats["bad"] == 0)


def connected_components(nodes: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """``(node, component)`` for every node; ``edges`` has columns ``a`` and ``b``.

    Edges naming nodes outside ``nodes`` must be removed by the caller.
    """
    spark = nodes.sparkSession
    e = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    schema = e.schema
    for i in itertools.count():
        path = f"{work_dir}/round={i}"
        _small_star(_large_star(e)).write.mode("overwrite").parquet(path)
        e = spark.read.schema(schema).parquet(path)
        if _converged(e):
            break
    parent = e.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    return (nodes.select(F.col("node")).join(parent, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
