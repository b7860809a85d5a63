"""Nearest neighbours by inner product, from a graph for each shard of the vectors.

Equal vectors become one point with its smallest ids, as many as an answer can hold.
Points are dealt to shards of bounded size by hash, and every shard builds a robust-pruned
graph.  Each query goes through the graph of every shard, in blocks; exact products of
the original vectors, in double precision, rank what the searches found.

Vectors that are null, zero, empty or hold null or non-finite components take no part,
and neither do rows without an id.  Vectors are compared with those of the same length.
Rows that share an id never answer each other's queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordprep.llm import vamana
from recordprep.llm.staging import staged
from recordprep.sources import read_table

#: Points of a shard and queries of a block, about; width of a search.
SHARD_POINTS, BLOCK_QUERIES, BEAM = 8192, 32768, 96


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten()
    return np.asarray(flat).reshape(len(column), -1)


_POINT = "size int, shard int, point int, start boolean, vec_ids array<long>, vector array<double>, edges array<int>"


def _build(table: pa.Table) -> pa.Table:
    points = vamana.on_sphere(_matrix(table.column("vector")))
    edges, start = vamana.build(points)
    n = table.num_rows
    edges = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * vamana.DEGREE, pa.array(edges.ravel().astype(np.int32)))
    return pa.table({"size": table.column("size"), "shard": table.column("shard"), "point": pa.array(np.arange(n, dtype=np.int32)), "start": np.arange(n) == start,
                     "vec_ids": table.column("vec_ids"), "vector": table.column("vector"), "edges": edges})


def build_index(vectors: DataFrame, most: int) -> DataFrame:
    """A written table of graph points; ``most`` neighbours can be asked for later."""
    known = vectors.distinct().withColumn("n", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))).where(F.col("n") <= most + 1)
    distinct = staged(known.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("vec_ids")), "vectors")
    shards = max(1, -(-distinct.count() // SHARD_POINTS))
    dealt = distinct.select(F.size("vector").alias("size"), F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), "vec_ids", "vector")
    return staged(dealt.groupBy("size", "shard").applyInArrow(_build, _POINT), "graph")


def _search(most: int):
    def run(points: pa.Table, queries: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not points.num_rows or not queries.num_rows:
            return empty
        points = points.sort_by("point")
        exact, asked = _matrix(points.column("vector")), _matrix(queries.column("vector"))
        sphere, edges = vamana.on_sphere(exact), _matrix(points.column("edges"))
        start = int(np.flatnonzero(np.asarray(points.column("start")))[0])
        ids = points.column("vec_ids").combine_chunks()
        first, ids = np.asarray(ids.offsets), np.asarray(ids.flatten())
        first = first - first[0]
        query_ids, out = np.asarray(queries.column("vec_id")), []
        for i in range(0, len(asked), 512):
            some = asked[i:i + 512]
            found, _ = vamana.beam_search(sphere, edges, start, np.column_stack([some, np.zeros(len(some))]).astype(np.float32), BEAM)
            query, point = np.repeat(np.arange(len(some)), BEAM)[found.ravel() >= 0], found[found >= 0]
            score = np.einsum("pd,pd->p", some[query], exact[point])
            size = first[point + 1] - first[point]
            of = np.repeat(np.arange(len(point)), size)
            vec = ids[np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size) + first[point][of]]
            query, score = query[of], score[of]
            other = vec != query_ids[i:i + 512][query]
            query, score, vec = query[other], score[other], vec[other]
            order = np.lexsort((vec, -score, query))
            query, score, vec = query[order], score[order], vec[order]
            near = np.arange(len(query)) - np.searchsorted(query, query) < most
            out.append(pa.table({"query_id": query_ids[i:i + 512][query[near]], "vec_id": vec[near], "score": score[near]}))
        return pa.concat_tables(out)
    return run


def nearest(vectors: DataFrame, queries: Column, most: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for the rows that ``queries`` picks, the ``most`` nearest of all other ``vectors``.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of numbers).  Ties go to the smaller id.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).where("vec_id is not null").where(_usable(F.col("vector")))
    graph = build_index(vectors, most)
    asked = vectors.where(queries).distinct()
    shards, blocks = (graph.agg(F.max("shard")).first()[0] or 0) + 1, max(1, -(-asked.count() // BLOCK_QUERIES))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    asked = asked.select(F.size("vector").alias("size"), block, F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "vec_id", "vector")
    graph = graph.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["size", "shard", "block"]
    found = graph.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(_search(most), "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, F.col("vec_id") % 20 == 0)
