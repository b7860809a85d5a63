"""Erasure requests: taking named people out of the target tables for good.

Only partitions that hold rows of these people are written anew.  Their remaining rows are complete in a folder of
their own, and noted as ready, before the first partition is replaced; an erasure that stops after that is
finished by the next one.  Partitions without such rows keep their files.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordprep.operators.schema import ddl
from recordprep.plans.loads import load_ids
from recordprep.plans.warehouse import ORIGIN, PARTITION_COLS, Warehouse
from recordprep.sinks.reports import run_concurrently
from recordprep.sinks.storage import new_name, path_exists, read_parquet_or_empty, remove_folder

LOG_SCHEMA = "erasure_id string, state string, route string, n_rows bigint"
PARTS = [n for n, _ in PARTITION_COLS]

Routes = list[tuple[str, str | None]]
Schema = list[tuple[str, str]]


def is_requested(rows: DataFrame, requests: list[tuple[str, date]], how: str) -> DataFrame:
    """The rows of the named people (``how`` is ``left_semi``), or those of all others (``left_anti``).

    A person is a customer's name, in any case, and a birthday; rows without a birthday can't be told to be that person.
    """
    named = rows.sparkSession.createDataFrame(requests, "_name string, _day date").select(F.lower("_name").alias("_name"), "_day").distinct()
    return rows.join(named, (F.lower("customer") == F.col("_name")) & (F.col("birthday") == F.col("_day")), how)


def _stored(spark: SparkSession, wh: Warehouse, routes: Routes, schema: Schema) -> DataFrame:
    """Every row in the tables' files, also of loads that no longer count."""
    columns = ddl(schema + [ORIGIN] + PARTITION_COLS)
    parts = [spark.createDataFrame([], columns).withColumn("route", F.lit(""))]
    for source, target in routes:
        location = wh.table_location(target or f"{source}_data")
        if path_exists(spark, location):
            parts.append(spark.read.schema(columns).parquet(location).withColumn("route", F.lit(source)))
    return reduce(DataFrame.unionByName, parts)


def erasure_log(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Rows erased per erasure and table, without a trace of whom; ``state`` is ``ready`` before and ``done`` after the erasure."""
    return read_parquet_or_empty(spark, f"{wh.root}/audit/erasures", LOG_SCHEMA)


def _log(rows: DataFrame, wh: Warehouse, erasure_id: str, state: str) -> None:
    (rows.select(F.lit(erasure_id).alias("erasure_id"), F.lit(state).alias("state"), "route", "n_rows")
     .coalesce(1).write.mode("append").parquet(f"{wh.root}/audit/erasures"))


def _replace(spark: SparkSession, wh: Warehouse, routes: Routes, schema: Schema, erasure_id: str) -> None:
    """Put the remaining rows in the place of the partitions they come from; doing so again changes nothing."""
    folder = f"{wh.root}/erasures/{erasure_id}"
    touched = spark.read.parquet(f"{folder}/touched")
    rows = spark.read.schema(ddl(schema + [ORIGIN, ("route", "string")] + PARTITION_COLS)).parquet(f"{folder}/rows")
    wh.write_loads(routes, schema + [ORIGIN], rows.hint("rebalance", *PARTS))
    emptied = touched.join(rows.select("route", *PARTS).distinct(), ["route", *PARTS], "left_anti").collect()
    none, names = spark.createDataFrame([], ddl(schema)), {s: t or f"{s}_data" for s, t in routes}
    run_concurrently([lambda p=p: none.write.mode("overwrite").parquet(
        f"{wh.table_location(names[p['route']])}/_ingest_date={p['_ingest_date']}/_load_id={p['_load_id']}") for p in emptied])
    for table in wh.prepare(spark, routes, schema).values():
        spark.catalog.refreshTable(table)
    _log(touched.groupBy("route").agg(F.sum("n_rows").alias("n_rows")), wh, erasure_id, "done")


def finish_erasures(spark: SparkSession, wh: Warehouse, routes: Routes, schema: Schema) -> None:
    """Finish erasures that stopped while they replaced partitions."""
    log = erasure_log(spark, wh)
    begun = log.where("state = 'ready'").join(log.where("state = 'done'"), "erasure_id", "left_anti")
    for r in begun.select("erasure_id").distinct().collect():
        _replace(spark, wh, routes, schema, r["erasure_id"])


def erase(spark: SparkSession, wh: Warehouse, routes: Routes, schema: Schema, requests: list[tuple[str, date]]) -> None:
    """Erase all rows of the people named in ``requests`` (customer, birthday) from the tables' files."""
    finish_erasures(spark, wh, routes, schema)
    stored = _stored(spark, wh, routes, schema)
    erasure_id = new_name("erasure")
    folder = f"{wh.root}/erasures/{erasure_id}"
    is_requested(stored, requests, "left_semi").groupBy("route", *PARTS).agg(F.count(F.lit(1)).alias("n_rows")).write.parquet(f"{folder}/touched")
    touched = spark.read.parquet(f"{folder}/touched")
    if not touched.isEmpty():
        kept = is_requested(stored.join(touched.select("route", *PARTS), ["route", *PARTS], "left_semi"), requests, "left_anti")
        kept.write.parquet(f"{folder}/rows")
        _log(touched.groupBy("route").agg(F.sum("n_rows").alias("n_rows")), wh, erasure_id, "ready")
        _replace(spark, wh, routes, schema, erasure_id)
    remove_folder(spark, folder)


def undo_run(spark: SparkSession, wh: Warehouse, routes: Routes, schema: Schema, run_id: str) -> None:
    """Take what a killed or failed run has written out of the tables; the audit keeps how the run ended."""
    if not wh.read_status(spark).where((F.col("run_id") == F.lit(run_id)) & (F.col("status") == "succeeded")).isEmpty():
        raise ValueError(f"run {run_id} has succeeded; there is nothing to undo")
    wh.clear_loads(spark, routes, schema, load_ids(spark, run_id))


def run_outcomes(spark: SparkSession, wh: Warehouse, routes: Routes, schema: Schema, run_ids: list[str]) -> DataFrame:
    """For each run and route how the run ended by the audit, and how many rows of it the route's table holds."""
    runs = wh.read_status(spark).where(F.col("run_id").isin(*run_ids)).select("run_id", "status")
    each = runs.select("run_id", "status", F.explode(F.array(*[F.lit(s) for s, _ in routes])).alias("route"))
    rows = _stored(spark, wh, routes, schema).groupBy(F.col("_load_id").alias("run_id"), "route").agg(F.count(F.lit(1)).alias("n_rows"))
    return each.join(rows, ["run_id", "route"], "left").na.fill(0, ["n_rows"]).select("run_id", "route", "status", "n_rows")
