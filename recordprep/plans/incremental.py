"""Incremental loads: every delivered file loaded once, across reruns and stops.

A run has three phases:

1. *plan*: pick the files no successful run has loaded and record them,
   with the run's id and load time, as ``pending`` in the file log;
2. *execute*: cleanse each file on its own, reject files with an
   unreadable birthdate, and write the accepted rows into the target
   tables' partition for this run (``_ingest_date``, ``_load_id``) with
   dynamic partition overwrite;
3. *commit*: record every file as accepted or rejected, then write the
   run's ``succeeded`` status row.

A run without a ``succeeded`` status is resumed by the next call under
its own id, load time and file list.  Executing it again replaces its own
partitions instead of adding to them, so a stop at any point neither
loses nor repeats a file.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordprep.operators.cleansing import run_timestamp
from recordprep.operators.schema import output_schema
from recordprep.plans.common import lines as read_lines
from recordprep.plans.common import new_run_id, now_ts, routes as read_routes
from recordprep.plans.loads import LOADED_COLUMNS, _unit_load, load_ids
from recordprep.plans.warehouse import Warehouse, new_warehouse
from recordprep.sinks.reports import record_status
from recordprep.sinks.storage import read_parquet_or_empty
from recordprep.sources.lines import complete_records
from recordprep.sources.tables import read_table

FILE_LOG_SCHEMA = "run_id string, run_ts timestamp_ntz, file_id bigint, status string, n_rows bigint"


@dataclass
class IncrementalRun:
    run_id: str
    run_ts: datetime
    files: DataFrame
    resumed: bool


def _file_log(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_parquet_or_empty(spark, wh.file_log_path, FILE_LOG_SCHEMA)


def _committed_runs(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return wh.read_status(spark).where(F.col("status") == "succeeded").select("run_id").distinct()


def plan_run(spark: SparkSession, data_dir: str, wh: Warehouse, run_id: str | None = None,
             run_ts: datetime | None = None, files: DataFrame | None = None) -> IncrementalRun:
    """Resume the latest uncommitted run, or record a new one over the files still to load.

    ``files`` (``file_id``) limits the choice to these files, whatever the run history says of them.
    """
    log = _file_log(spark, wh)
    committed = _committed_runs(spark, wh)
    pending = log.where(F.col("status") == "pending").join(committed, "run_id", "left_anti")
    last = pending.agg(F.max(F.struct("run_ts", "run_id")).alias("r")).first()["r"]
    if last is not None:
        files = pending.where(F.col("run_id") == F.lit(last["run_id"])).select("file_id").distinct()
        return IncrementalRun(last["run_id"], last["run_ts"], files, resumed=True)
    run_ts = run_ts or now_ts()
    run_id = run_id or new_run_id(run_ts)
    wh.begin_run(spark, run_id, run_ts)
    loaded = (log.where(F.col("status") == "accepted").join(committed, "run_id", "left_semi")
              .select("file_id"))
    if files is None:
        files = read_table(spark, data_dir, "signup_files").select("file_id")
        loaded = loaded.unionByName(read_table(spark, data_dir, "load_runs").where(F.col("status") == "succeeded")
                                    .select(F.explode("file_ids").alias("file_id")))
    todo = files.join(loaded, "file_id", "left_anti")
    (todo.select(F.lit(run_id).alias("run_id"), run_timestamp(run_ts).alias("run_ts"), "file_id",
                 F.lit("pending").alias("status"), F.lit(None).cast("bigint").alias("n_rows"))
     .write.mode("append").parquet(wh.file_log_path))
    files = (_file_log(spark, wh).where((F.col("run_id") == F.lit(run_id)) & (F.col("status") == "pending"))
             .select("file_id").distinct())
    return IncrementalRun(run_id, run_ts, files, resumed=False)


def execute_run(spark: SparkSession, data_dir: str, wh: Warehouse, run: IncrementalRun):
    """Cleanse the run's files and write its accepted rows into the run's own partitions."""
    routes = read_routes(spark, data_dir, wh)
    schema = output_schema(read_table(spark, data_dir, "output_columns"))
    if run.resumed:
        wh.clear_loads(spark, routes, schema, load_ids(spark, run.run_id))
    lines = read_lines(spark, data_dir).join(run.files, "file_id", "left_semi")
    accepted, stats = _unit_load(spark, complete_records(lines, keep=["file_id"]), "file_id", routes,
                                 schema, wh, run.run_id, run.run_ts)
    wh.write_loads(routes, schema, accepted.withColumn("_load_id", F.lit(run.run_id)))
    wh.publish(spark, routes, schema, [(run.run_ts.date(), run.run_id)])
    return accepted, stats, [s for s, _ in routes]


def commit_run(spark: SparkSession, wh: Warehouse, run: IncrementalRun, stats: DataFrame,
               sources: list[str]) -> None:
    """Record each file as accepted or rejected, then the run's status, last."""
    stored = sum(F.col(f"n_{s}") for s in sources)
    bad = F.coalesce("n_bad", F.lit(0)) > 0
    log = (run.files.join(stats, "file_id", "left")
           .select(F.lit(run.run_id).alias("run_id"), run_timestamp(run.run_ts).alias("run_ts"), "file_id",
                   F.when(bad, "rejected").otherwise("accepted").alias("status"),
                   F.when(bad, F.lit(0)).otherwise(F.coalesce(stored, F.lit(0))).cast("bigint").alias("n_rows")))
    log.write.mode("append").parquet(wh.file_log_path)
    n_rows = (_file_log(spark, wh).where((F.col("run_id") == F.lit(run.run_id)) & (F.col("status") != "pending"))
              .dropDuplicates(["file_id"]).agg(F.sum("n_rows")).first()[0] or 0)
    record_status(spark, wh.audit_path, run.run_id, run.run_ts, "succeeded", n_rows)


def incremental_registration_load(spark: SparkSession, data_dir: str, run_id: str | None = None,
                                  run_ts: datetime | None = None, wh: Warehouse | None = None,
                                  files: DataFrame | None = None) -> DataFrame:
    """Load every file that no successful run has loaded, each file on its own.

    A file is done when a succeeded run of the run history lists it, or when
    a committed incremental run into the same warehouse accepted it.  An
    uncommitted earlier run is resumed first.  With ``files`` (``file_id``) only
    these are loaded, and the run history plays no part.  Returns the accepted
    rows of the stored routes, with their file.
    """
    wh = wh or new_warehouse(spark)
    run = plan_run(spark, data_dir, wh, run_id, run_ts, files)
    try:
        accepted, stats, sources = execute_run(spark, data_dir, wh, run)
        commit_run(spark, wh, run, stats, sources)
    except Exception:
        record_status(spark, wh.audit_path, run.run_id, run.run_ts, "failed", 0)
        raise
    return accepted.select(*LOADED_COLUMNS, "file_id")
