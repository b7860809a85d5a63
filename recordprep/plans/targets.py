"""Operations on the day-partitioned target tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordprep.operators.schema import ddl
from recordprep.plans.warehouse import PARTITION_COLS, Warehouse
from recordprep.sinks.storage import new_name, path_exists, remove_folder
from recordprep.sources.tables import read_table

# Columns two rows must share to be the same loaded registration.
MATCH_KEY = ["customer", "birthday", "nationality", "sex", "route"]

TARGET_COLUMNS = ["customer", "birthday", "nationality", "sex", "_created_at", "route", "_ingest_date"]


def read_targets(spark: SparkSession, wh: Warehouse, routes: list[tuple[str, str | None]],
                 schema: list[tuple[str, str]], keep: list[str] | None = None) -> DataFrame:
    """Full contents of all target tables, read back from their files, with ``route`` and the ``keep`` columns.

    Reading the locations rather than the session's catalog shows what a new
    session would see.  Rows of loads that failed, never ended or have been replaced are left out.
    """
    parts = []
    for source, target in routes:
        name = target or f"{source}_data"
        df = spark.read.schema(ddl(schema + PARTITION_COLS)).parquet(wh.table_location(name))
        parts.append(df.withColumn("route", F.lit(source)))
    hidden = F.broadcast(wh.hidden_loads(spark))  # few ids; a load's rows must not meet in one task
    return reduce(DataFrame.unionByName, parts).join(hidden, "_load_id", "left_anti").select(*TARGET_COLUMNS, *(keep or []))


def stored_loads(spark: SparkSession, wh: Warehouse, routes: list[tuple[str, str | None]],
                 schema: list[tuple[str, str]]) -> DataFrame:
    """``_load_id`` of every load with rows in the tables; only the partitions' names are read."""
    loads = [spark.createDataFrame([], "_load_id string")]
    for source, target in routes:
        location = wh.table_location(target or f"{source}_data")
        if path_exists(spark, location):
            loads.append(spark.read.schema(ddl(schema + PARTITION_COLS)).parquet(location).select("_load_id"))
    return reduce(DataFrame.unionByName, loads).distinct()


def partition_counts(rows: DataFrame) -> DataFrame:
    """Rows per route and day partition."""
    return rows.groupBy("route", "_ingest_date").agg(F.count(F.lit(1)).alias("n_rows"))


def new_distinct_rows(candidates: DataFrame, existing: DataFrame, key: list[str] = MATCH_KEY) -> DataFrame:
    """Candidates that match no existing row, one per key (NULL matches NULL).

    Existing keys are reduced to distinct values first, which collapses hot
    keys map-side before the anti join shuffles.
    """
    known = existing.select(*key).distinct()
    cond = [candidates[k].eqNullSafe(known[k]) for k in key]
    return candidates.join(known, cond, "left_anti").dropDuplicates(key)


def merge_rows(spark: SparkSession, wh: Warehouse, routes: list[tuple[str, str | None]],
               schema: list[tuple[str, str]], candidates: DataFrame) -> int:
    """Append only candidates not already present; a rerun adds nothing."""
    wh.prepare(spark, routes, schema)
    existing = read_targets(spark, wh, routes, schema)
    load_id = new_name("merge")
    fresh = new_distinct_rows(candidates, existing).withColumn("_load_id", F.lit(load_id))
    path = wh.staging_path(load_id)
    fresh.write.parquet(path)
    staged = spark.read.schema(fresh.schema).parquet(path)
    wh.write_loads(routes, schema, staged)
    per_day = staged.groupBy("_ingest_date").agg(F.count(F.lit(1)).alias("n")).collect()
    wh.publish(spark, routes, schema, [(r["_ingest_date"], load_id) for r in per_day])
    remove_folder(spark, path)
    return sum(r["n"] for r in per_day)


def target_table_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded more than once into the target tables."""
    rows = read_table(spark, data_dir, "registered_customers")
    return (rows.groupBy(*MATCH_KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("_created_at").alias("first_created_at"),
                 F.max("_created_at").alias("last_created_at"))
            .where(F.col("n_rows") >= 2))
