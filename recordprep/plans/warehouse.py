"""Layout of a load target: namespace, tables, reports, audit and staging.

Every load writes into partitions of its own, ``(_ingest_date, _load_id)``, so
a load that runs again under its id replaces its rows instead of adding
them.  The catalog learns of the partitions last, and the audit names every
run from its start: rows of a load that failed or was killed stay out of sight.

A load can also replace earlier ones.  It names them before it ends, and the one audit row that
records its success brings its rows into all tables and takes theirs out.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordprep.operators.schema import ddl
from recordprep.sinks.catalog import add_partitions, drop_partitions, ensure_namespace, ensure_table, partitions
from recordprep.sinks.reports import RUN_STATUS_SCHEMA, record_status, run_concurrently
from recordprep.sinks.storage import new_name, new_work_dir, path_exists, read_parquet_or_empty

# Target-table partitions: the day of the load time, then the load that wrote them.
PARTITION_COLS = [("_ingest_date", "date"), ("_load_id", "string")]
# Kept in the files, not in the tables: the delivered file that a row came from, where the load tells.
ORIGIN = ("_file_id", "bigint")


@dataclass(frozen=True)
class Warehouse:
    """A root folder and a catalog namespace holding one set of target tables."""

    root: str
    database: str

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def table_location(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    @property
    def report_dir(self) -> str:
        return f"{self.root}/reports"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/audit/run_status"

    @property
    def replaced_path(self) -> str:
        return f"{self.root}/audit/replaced_loads"

    @property
    def routes_path(self) -> str:
        """Routing settings that override those delivered with the data."""
        return f"{self.root}/config/platform_routes"

    @property
    def file_log_path(self) -> str:
        return f"{self.root}/audit/file_loads"

    def quarantine_path(self, kind: str) -> str:
        return f"{self.root}/quarantine/{kind}"

    def staging_path(self, run_id: str) -> str:
        """A new folder on each call."""
        return f"{self.root}/_staging/{run_id}-{uuid.uuid4().hex[:12]}"

    def prepare(self, spark: SparkSession, routes: list[tuple[str, str | None]],
                schema: list[tuple[str, str]]) -> dict[str, str]:
        """Create namespace and one table per source if absent; source -> table."""
        ensure_namespace(spark, self.database, location=f"{self.root}/namespace",
                         comment="cleansed customer registrations by sign-up platform")
        tables = {}
        for source, target in routes:
            name = target or f"{source}_data"
            ensure_table(spark, self.table(name), schema, PARTITION_COLS, self.table_location(name))
            tables[source] = self.table(name)
        return tables

    def write_loads(self, routes: list[tuple[str, str | None]], schema: list[tuple[str, str]],
                    rows: DataFrame) -> None:
        """Replace the partitions that ``rows`` (with ``route`` and the partition columns) belong to."""
        columns = [F.col(n).cast(t).alias(n) for n, t in schema + PARTITION_COLS]

        def write(source: str, name: str) -> None:
            (rows.where(F.col("route") == F.lit(source)).select(*columns)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*[n for n, _ in PARTITION_COLS]).parquet(self.table_location(name)))

        run_concurrently([lambda s=s, t=t: write(s, t or f"{s}_data") for s, t in routes])

    def replace_load(self, routes: list[tuple[str, str | None]], schema: list[tuple[str, str]], rows: DataFrame,
                     day: date, load_id: str) -> None:
        """Make ``rows`` (with ``route``) all that one load holds in each table, also where that is nothing."""
        columns = [F.col(n).cast(t).alias(n) for n, t in schema]

        def write(source: str, name: str) -> None:
            (rows.where(F.col("route") == F.lit(source)).select(*columns).write.mode("overwrite")
             .parquet(f"{self.table_location(name)}/_ingest_date={day.isoformat()}/_load_id={load_id}"))

        run_concurrently([lambda s=s, t=t: write(s, t or f"{s}_data") for s, t in routes])

    def clear_loads(self, spark: SparkSession, routes: list[tuple[str, str | None]], schema: list[tuple[str, str]],
                    load_ids: DataFrame) -> None:
        """Take all rows of the loads ``load_ids`` (``_load_id``) out of the tables' files and the catalog, for loads that didn't end well."""
        for source, target in routes:
            name = target or f"{source}_data"
            location = self.table_location(name)
            if not path_exists(spark, location):
                continue
            parts = [n for n, _ in PARTITION_COLS]
            stored = spark.read.schema(ddl(schema + PARTITION_COLS)).parquet(location).select(*parts).distinct()  # partitions meet the ids, not rows
            held = stored.join(load_ids, "_load_id", "left_semi").select(*parts).collect()
            none = spark.createDataFrame([], ddl(schema))
            run_concurrently([lambda day=day, load=load: none.write.mode("overwrite").parquet(f"{location}/_ingest_date={day}/_load_id={load}")
                              for day, load in held])
            if spark.catalog.tableExists(self.table(name)):
                drop_partitions(spark, self.table(name), [{"_ingest_date": str(day), "_load_id": load} for day, load in held])

    def withdraw(self, spark: SparkSession, routes: list[tuple[str, str | None]], schema: list[tuple[str, str]]) -> None:
        """Take replaced loads out of the catalog tables; their files stay."""
        hidden = {r[0] for r in self.hidden_loads(spark).collect()}
        for table in self.prepare(spark, routes, schema).values():
            drop_partitions(spark, table, [p for p in partitions(spark, table) if p["_load_id"] in hidden])
            spark.catalog.refreshTable(table)

    def replace_loads(self, run_id: str, load_ids: DataFrame) -> None:
        """Name the loads (``_load_id``) whose rows give way to those of ``run_id`` once it has succeeded."""
        (load_ids.select(F.lit(run_id).alias("run_id"), "_load_id").where(F.col("_load_id") != F.lit(run_id)).distinct()
         .write.mode("append").parquet(self.replaced_path))

    def hidden_loads(self, spark: SparkSession) -> DataFrame:
        """``_load_id`` of loads whose rows don't count: they didn't succeed, or one that did has replaced them."""
        status = self.read_status(spark)
        replaced = read_parquet_or_empty(spark, self.replaced_path, "run_id string, _load_id string")
        replaced = replaced.join(status.where(F.col("status") == "succeeded"), "run_id", "left_semi").select("_load_id")
        return status.where(F.col("status") != "succeeded").select(F.col("run_id").alias("_load_id")).unionByName(replaced).distinct()

    def publish(self, spark: SparkSession, routes: list[tuple[str, str | None]], schema: list[tuple[str, str]],
                loads: list[tuple[date, str]]) -> None:
        """Show the partitions of finished loads, given as (day, load id), to readers of the catalog tables."""
        for table in self.prepare(spark, routes, schema).values():
            add_partitions(spark, table, [{"_ingest_date": day.isoformat(), "_load_id": load} for day, load in loads])
            spark.catalog.refreshTable(table)

    def begin_run(self, spark: SparkSession, run_id: str, run_ts: datetime) -> bool:
        """Record a run as ``unknown`` until it ends, and tell whether it has been tried before.

        An id that has succeeded can't be used again.
        """
        tried = [r["status"] for r in self.read_status(spark).where(F.col("run_id") == F.lit(run_id)).collect()]
        if "succeeded" in tried:
            raise ValueError(f"run {run_id} has already succeeded; a further run needs an id of its own")
        record_status(spark, self.audit_path, run_id, run_ts, "unknown", None)
        return bool(tried)

    def read_status(self, spark: SparkSession) -> DataFrame:
        """One row per run: how it ended, or ``unknown`` where it never said so.

        A load that has since lost rows to a later one stands with its smaller number of rows.
        """
        rows = read_parquet_or_empty(spark, self.audit_path, ddl(RUN_STATUS_SCHEMA))
        order = F.when(F.col("status") == "succeeded", 2).when(F.col("status") == "failed", 1).otherwise(0)
        order = F.struct(order, -F.coalesce("n_rows", F.lit(0)))
        last = F.max_by(F.struct("run_ts", "status", "n_rows"), order).alias("last")
        return rows.groupBy("run_id").agg(last).select("run_id", "last.*")


def new_warehouse(spark: SparkSession, prefix: str = "registrations") -> Warehouse:
    """A fresh target under the shared folder, with its own namespace name."""
    return Warehouse(root=new_work_dir(spark, prefix), database=new_name(prefix))
