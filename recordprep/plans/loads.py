"""The registration load: cleanse, validate, append, report and audit.

One run records itself as ``unknown``, reads delivered lines, cleanses and
routes them, and then:

1. stages the stamped rows once in the shared folder, partitioned by
   route, which cuts lineage and lets every later step re-read them
   instead of recomputing the shuffle;
2. validates and counts them in a single aggregate (one small action);
3. on an unreadable birthdate, records a failed status and raises before
   any table or report is touched (or, in the lenient variant, sets the
   records aside in a quarantine output);
4. writes each source's rows to the run's own partition of its table;
5. replaces the four count reports;
6. registers the partitions, and writes how the run ended last, also when a
   step fails.

Set-based variants run many logical runs in one pass: one per arrival
day (backfill) or one per file (incremental).  Their unit key is part of
the de-duplication key, a failing unit is removed with an anti join, and
per-unit statuses are written as one table instead of a driver loop.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordprep.functions.dates import normalize_date
from recordprep.functions.text import format_count
from recordprep.operators.cleansing import add_load_time, cleansed_registrations, run_timestamp
from recordprep.operators.routing import OTHER
from recordprep.operators.schema import output_schema
from recordprep.plans.common import lines as read_lines
from recordprep.plans.common import new_run_id, now_ts, routes as read_routes
from recordprep.plans.warehouse import Warehouse, new_warehouse
from recordprep.sinks.reports import record_status, write_count_reports
from recordprep.sinks.storage import remove_folder
from recordprep.sources.lines import complete_records
from recordprep.sources.tables import read_table

SET_ASIDE = "birthdate string, customer string, nationality string, sex string, route string"
LOADED_COLUMNS = ["customer", "birthday", "nationality", "sex", "_created_at", "route", "_ingest_date"]


class LoadFailed(RuntimeError):
    """A run that was validated and refused; its status row is already written."""


@dataclass
class LoadOutcome:
    run_id: str
    status: str
    n_rows: int
    appended: DataFrame


def _stage(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Write once to the shared folder and read back: a lineage cut that survives lost executors."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_ids(spark: SparkSession, *ids: str) -> DataFrame:
    return spark.createDataFrame([(i,) for i in ids], "_load_id string")


def _with_ingest_date(df: DataFrame) -> DataFrame:
    return df.withColumn("_ingest_date", F.to_date("_created_at"))


def set_aside(wh: Warehouse, rows: DataFrame, run_id: str) -> None:
    """Keep cleansed rows whose ``birthdate`` can't be read, for a later attempt; they count once the run has succeeded."""
    (rows.select("birthdate", "customer", "nationality", "sex", "route")
     .write.mode("overwrite").parquet(f"{wh.quarantine_path('registrations')}/_load_id={run_id}"))


def reports_frame(spark: SparkSession, total: int, by_route: dict[str, int],
                  sources: list[str]) -> DataFrame:
    """The four labelled counts as ``(label, n, value)`` from already computed numbers."""
    rows = [("Total", total)] + [(s.capitalize(), by_route.get(s, 0)) for s in sources]
    rows.append((OTHER, by_route.get(OTHER, 0)))
    df = spark.createDataFrame(rows, "label string, n bigint")
    return df.withColumn("value", format_count("label", "n"))


def load_registrations(spark: SparkSession, lines: DataFrame, routes: list[tuple[str, str | None]],
                       schema: list[tuple[str, str]], wh: Warehouse, run_id: str, run_ts: datetime,
                       lenient: bool = False, files: DataFrame | None = None,
                       report_dir: str | None = None, cleansed: DataFrame | None = None) -> LoadOutcome:
    """One batch run over ``lines``; raises :class:`LoadFailed` on an unreadable date.

    A run that failed or was killed can be tried again, under its id or a new one:
    its rows count only once it has succeeded.  A caller that has stored the cleansed rows of ``lines``,
    with their ``birthdate`` text, gives them as ``cleansed``; they are not made again.
    """
    sources = [s for s, _ in routes]
    retried = wh.begin_run(spark, run_id, run_ts)
    staging = wh.staging_path(run_id)
    try:
        if retried:
            wh.clear_loads(spark, routes, schema, load_ids(spark, run_id))
            set_aside(wh, spark.createDataFrame([], SET_ASIDE), run_id)
        recs = complete_records(lines)
        if cleansed is None:
            rows = add_load_time(cleansed_registrations(recs, sources, raw=["birthdate"] if lenient else None, complete=True), run_ts)
            staged = _stage(rows, staging, ["route"])
        else:
            staged = add_load_time(cleansed, run_ts)
        aggs = [F.count(F.lit(1)).alias("total"),
                F.count_if(F.col("birthday").isNull()).alias("bad"),
                F.count_if(F.col("birthday").isNull() & F.col("route").isin(*sources)).alias("bad_stored")]
        aggs += [F.count_if(F.col("route") == F.lit(r)).alias(f"r{i}")
                 for i, r in enumerate([*sources, OTHER])]
        st = staged.agg(*aggs).first()
        by_route = {r: st[f"r{i}"] for i, r in enumerate([*sources, OTHER])}
        if st["bad"] and not lenient:
            raise LoadFailed(f"run {run_id}: {st['bad']} rows have an unreadable birthdate")
        if lenient and (st["bad"] or retried):
            bad = recs.where(normalize_date("birthdate").isNull())
            if files is not None:
                bad = bad.join(files.select("file_id", "file_name"), "file_id", "left")
            else:
                bad = bad.withColumn("file_name", F.lit(None).cast("string"))
            (bad.select("file_id", "file_name", "line_no", "birthdate")
             .write.mode("overwrite").parquet(wh.quarantine_path(f"birthdates/{run_id}")))
            set_aside(wh, staged.where(F.col("birthday").isNull()), run_id)
        wh.write_loads(routes, schema, _with_ingest_date(staged.where(F.col("birthday").isNotNull()))
                       .withColumn("_load_id", F.lit(run_id)))
        n_rows = sum(by_route[s] for s in sources) - st["bad_stored"]
        write_count_reports(reports_frame(spark, st["total"], by_route, sources),
                            report_dir or wh.report_dir)
        wh.publish(spark, routes, schema, [(run_ts.date(), run_id)])
    except Exception:
        record_status(spark, wh.audit_path, run_id, run_ts, "failed", 0)
        raise
    record_status(spark, wh.audit_path, run_id, run_ts, "succeeded", n_rows)
    remove_folder(spark, staging)
    appended = _empty_loaded(spark)
    for source, table in wh.prepare(spark, routes, schema).items():
        own = spark.table(table).where((F.col("_ingest_date") == F.lit(run_ts.date())) & (F.col("_load_id") == F.lit(run_id)))
        appended = appended.unionByName(own.withColumn("route", F.lit(source)).select(*LOADED_COLUMNS))
    return LoadOutcome(run_id, "succeeded", n_rows, appended)


def _empty_loaded(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "customer string, birthday date, nationality string, sex string, "
                                     "_created_at timestamp_ntz, route string, _ingest_date date")


def _run(spark, data_dir, lines, run_id, run_ts, lenient=False, wh=None, report_dir=None):
    run_ts = run_ts or now_ts()
    run_id = run_id or new_run_id(run_ts)
    wh = wh or new_warehouse(spark)
    schema = output_schema(read_table(spark, data_dir, "output_columns"))
    files = read_table(spark, data_dir, "signup_files") if lenient else None
    try:
        out = load_registrations(spark, lines, read_routes(spark, data_dir, wh), schema, wh, run_id, run_ts,
                                 lenient=lenient, files=files, report_dir=report_dir)
        return out.appended, wh
    except LoadFailed:
        return _empty_loaded(spark), wh


def registration_load(spark: SparkSession, data_dir: str, run_id: str | None = None,
                      run_ts: datetime | None = None) -> DataFrame:
    """Daily batch load of every delivered line; rows appended by this run."""
    appended, _ = _run(spark, data_dir, read_lines(spark, data_dir), run_id, run_ts)
    return appended


def registration_load_quarantine(spark: SparkSession, data_dir: str, run_id: str | None = None,
                                 run_ts: datetime | None = None) -> DataFrame:
    """Lenient load: unreadable birthdates are quarantined, the rest is appended."""
    appended, _ = _run(spark, data_dir, read_lines(spark, data_dir), run_id, run_ts, lenient=True)
    return appended


def lines_of_day(lines: DataFrame, day: date) -> DataFrame:
    """Lines that arrived on ``day``; a range predicate the Parquet scan can push down."""
    start = datetime(day.year, day.month, day.day)
    lo = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    hi = F.lit((start + timedelta(days=1)).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return lines.where((F.col("arrived_at") >= lo) & (F.col("arrived_at") < hi))


def registration_load_day(spark: SparkSession, data_dir: str, day: date | None = None,
                          run_id: str | None = None, run_ts: datetime | None = None) -> DataFrame:
    """Scheduled daily run over the files that arrived on ``day`` only.

    Without ``day`` the latest arrival day is used; an empty table loads nothing.
    """
    lines = read_lines(spark, data_dir)
    if day is None:
        day = lines.agg(F.max(F.to_date("arrived_at"))).first()[0]
    if day is None:
        return _empty_loaded(spark)
    run_ts = run_ts or now_ts()
    run_id = run_id or f"{new_run_id(run_ts)}-{day.isoformat()}"
    wh = new_warehouse(spark)
    appended, _ = _run(spark, data_dir, lines_of_day(lines, day), run_id, run_ts, wh=wh,
                       report_dir=f"{wh.report_dir}/day={day.isoformat()}")
    return appended


def run_status_audit(spark: SparkSession, data_dir: str, run_id: str | None = None,
                     run_ts: datetime | None = None) -> DataFrame:
    """The status row the batch load wrote, read back from the audit table."""
    run_ts = run_ts or now_ts()
    run_id = run_id or new_run_id(run_ts)
    _, wh = _run(spark, data_dir, read_lines(spark, data_dir), run_id, run_ts)
    return wh.read_status(spark).where(F.col("run_id") == F.lit(run_id))


def _unit_load(spark: SparkSession, recs: DataFrame, unit: str, routes, schema, wh: Warehouse,
               run_id: str, run_ts: datetime) -> tuple[DataFrame, DataFrame]:
    """Cleanse many logical runs at once, one per value of ``unit``.

    De-duplication is within each unit, keyed by the unit and all seven raw
    fields, so even a unit holding a large share of all rows is spread over
    many tasks; a unit with any unreadable birthdate is rejected whole.
    Returns the accepted rows of the stored routes (with ``unit`` and
    ``_ingest_date``) and per-unit statistics.
    """
    sources = [s for s, _ in routes]
    cleansed = cleansed_registrations(recs, sources, per=[unit], complete=True)
    rows = add_load_time(cleansed, run_ts)
    staged = _stage(rows, wh.staging_path(run_id), ["route"])
    stats = (staged.groupBy(unit)
             .agg(F.count(F.lit(1)).alias("total"),
                  F.count_if(F.col("birthday").isNull()).alias("n_bad"),
                  *[F.count_if(F.col("route") == F.lit(r)).alias(f"n_{r}") for r in [*sources, OTHER]]))
    stats = _stage(stats, wh.staging_path(f"{run_id}-counts"), [])
    rejected = stats.where(F.col("n_bad") > 0).select(unit)
    accepted = (staged.where(F.col("route").isin(*sources))
                .join(rejected, unit, "left_anti"))
    return _with_ingest_date(accepted), stats


def daily_backfill(spark: SparkSession, data_dir: str, first: date | None = None, last: date | None = None,
                   run_id: str | None = None, run_ts: datetime | None = None,
                   wh: Warehouse | None = None) -> DataFrame:
    """The daily load for every arrival day in ``[first, last]``, each day its own run.

    All days are computed in one pass keyed by day: a failed day appends
    nothing, keeps its earlier reports and does not stop the others.  Each
    day gets a status row, each successful day its count reports; days without arrivals succeed with zero rows.
    """
    run_ts = run_ts or now_ts()
    run_id = run_id or new_run_id(run_ts)
    wh = wh or new_warehouse(spark)
    routes = read_routes(spark, data_dir, wh)
    sources = [s for s, _ in routes]
    schema = output_schema(read_table(spark, data_dir, "output_columns"))
    lines = read_lines(spark, data_dir)
    if first is None or last is None:
        lo, hi = lines.agg(F.min(F.to_date("arrived_at")), F.max(F.to_date("arrived_at"))).first()
        first, last = first or lo, last or hi
    if first is None:
        return _empty_loaded(spark).withColumn("run_day", F.lit(None).cast("date"))
    start = F.lit(first.isoformat()).cast("timestamp_ntz")
    end = F.lit((last + timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    lines = lines.where((F.col("arrived_at") >= start) & (F.col("arrived_at") < end))
    recs = complete_records(lines, keep=["arrived_at"]).withColumn("run_day", F.to_date("arrived_at"))
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("run_day"))
    day_run = F.concat(F.lit(run_id + "-"), F.col("run_day").cast("string"))

    def record(rows: DataFrame, status: Column, n_rows: Column) -> None:
        (rows.select(day_run.alias("run_id"), run_timestamp(run_ts).alias("run_ts"), status.alias("status"),
                     n_rows.cast("bigint").alias("n_rows"))
         .coalesce(1).write.mode("append").parquet(wh.audit_path))

    tried = days.select(day_run.alias("run_id")).join(wh.read_status(spark), "run_id", "left_semi").select(F.col("run_id").alias("_load_id"))
    tried = load_ids(spark, *[r[0] for r in tried.collect()])
    record(days, F.lit("unknown"), F.lit(None))
    try:
        if not tried.isEmpty():
            wh.clear_loads(spark, routes, schema, tried)
        accepted, stats = _unit_load(spark, recs, "run_day", routes, schema, wh, run_id, run_ts)
        # One partition per day: rows of a day meet in few files, a day with very many rows is split.
        wh.write_loads(routes, schema, accepted.withColumn("_load_id", day_run).hint("rebalance", "_load_id"))
        per_day = days.join(stats, "run_day", "left").na.fill(0)
        ok = F.col("n_bad") == 0
        labels = [("Total", "total")] + [(s.capitalize(), f"n_{s}") for s in sources] + [(OTHER, f"n_{OTHER}")]
        counts = F.array(*[F.struct(F.lit(lab).alias("label"), F.col(c).alias("n")) for lab, c in labels])
        reports = (per_day.where(ok).select("run_day", F.explode(counts).alias("c"))
                   .select("run_day", format_count("c.label", "c.n").alias("value")))
        (reports.repartition(spark.sparkContext.defaultParallelism, "run_day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_day").text(f"{wh.report_dir}/daily"))
        loaded = per_day.where(ok & (F.col("total") > 0)).select(day_run).collect()
        wh.publish(spark, routes, schema, [(run_ts.date(), r[0]) for r in loaded])
    except Exception:
        record(days, F.lit("failed"), F.lit(0))
        raise
    record(per_day, F.when(ok, "succeeded").otherwise("failed"),
           F.when(ok, sum(F.col(f"n_{s}") for s in sources)).otherwise(0))
    return accepted.select(F.col("run_day"), "customer", "birthday", "nationality", "sex", "route",
                           "_created_at", "_ingest_date")


def loadable_rows(lines: DataFrame, sources: list[str], run_ts: datetime) -> DataFrame:
    """Rows a lenient run would append: stored routes, readable birthdays, stamped."""
    rows = add_load_time(cleansed_registrations(complete_records(lines), sources, complete=True), run_ts)
    return _with_ingest_date(rows.where(F.col("route").isin(*sources) & F.col("birthday").isNotNull())
                             ).select(*LOADED_COLUMNS)


def load_into(spark: SparkSession, data_dir: str, wh: Warehouse, run_id: str | None = None,
              run_ts: datetime | None = None, lenient: bool = True, cleansed: DataFrame | None = None) -> LoadOutcome:
    """Run the batch load over all delivered lines, or their stored ``cleansed`` rows, into an existing warehouse."""
    run_ts = run_ts or now_ts()
    run_id = run_id or new_run_id(run_ts)
    schema = output_schema(read_table(spark, data_dir, "output_columns"))
    files = read_table(spark, data_dir, "signup_files") if lenient else None
    return load_registrations(spark, read_lines(spark, data_dir), read_routes(spark, data_dir, wh), schema,
                              wh, run_id, run_ts, lenient=lenient, files=files, cleansed=cleansed)
