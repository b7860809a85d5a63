"""Continuous loads over delivered lines with Structured Streaming.

Each query keeps a checkpoint, so a restart resumes after the last
committed micro-batch.  Sinks that ``foreachBatch`` writes are made
idempotent by partitioning them by ``_batch_id`` and overwriting only the
partitions of the batch being written: a replayed batch replaces its own
output instead of adding to it, which turns Spark's at-least-once batch
delivery into exactly-once results.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordprep.functions.dates import normalize_date
from recordprep.functions.records import split_fields
from recordprep.functions.text import route_key
from recordprep.operators.cleansing import add_load_time, cleansed_registrations, customer_name
from recordprep.operators.routing import OTHER
from recordprep.plans.common import now_ts
from recordprep.plans.warehouse import Warehouse
from recordprep.sinks.reports import record_status
from recordprep.sinks.storage import path_exists, read_parquet_or_empty
from recordprep.sources.lines import RECORD_FIELDS, complete_records

STREAM_LOADED_SCHEMA = ("file_id bigint, customer string, birthday date, nationality string, sex string, "
                        "route string, _created_at timestamp_ntz")
RECORDS_SCHEMA = ("file_id bigint, arrived_at timestamp_ntz, " + ", ".join(f"{f} string" for f in RECORD_FIELDS)
                  + ", _month date, _batch_id bigint")
FILES_SCHEMA = "file_id bigint, _month date, _batch_id bigint"
BATCH_SCHEMA = "month date, _batch_id bigint"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Replace this batch's partition of an output folder."""
    (df.withColumn("_batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_batch_id", *(partition_by or [])).parquet(path))


def write_by_month(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this batch's partitions of a log kept by month of arrival; ``df`` has the ``_month``."""
    (df.withColumn("_batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_month", "_batch_id").parquet(path))


def read_parts(spark: SparkSession, path: str, schema: str, parts: list[str]) -> DataFrame:
    """Rows of the named partition folders; the others are not even listed, however many there are."""
    found = [f"{path}/{p}" for p in parts if path_exists(spark, f"{path}/{p}")]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*found)


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True) -> StreamingQuery:
    """Start ``handler`` over each micro-batch, with a checkpoint."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


@dataclass(frozen=True)
class Feed:
    """The tables that a stream appends to; ``name`` marks its loads there and must outlive restarts."""

    warehouse: Warehouse
    routes: list[tuple[str, str | None]]
    schema: list[tuple[str, str]]
    name: str

    def load_id(self, batch_id: int) -> str:
        return f"{self.name}-{batch_id}"

    def _times_path(self) -> str:
        return f"{self.warehouse.root}/audit/streams/{self.name}"

    def started(self, spark: SparkSession, batch_ids: list[int]) -> dict[int, datetime]:
        """Load times of the batches that have begun."""
        rows = read_parts(spark, self._times_path(), "run_ts timestamp_ntz, _batch_id bigint", [f"_batch_id={b}" for b in batch_ids])
        return {r["_batch_id"]: r["run_ts"] for r in rows.collect()}

    def begin(self, spark: SparkSession, batch_id: int) -> datetime:
        """The batch's load time, which stays the same when the batch is replayed."""
        known = self.started(spark, [batch_id])
        if not known:
            known = {batch_id: now_ts()}
            record_status(spark, self.warehouse.audit_path, self.load_id(batch_id), known[batch_id], "unknown", None)
            write_batch(spark.createDataFrame([(known[batch_id],)], "run_ts timestamp_ntz"), self._times_path(), batch_id)
        return known[batch_id]

    def publish(self, spark: SparkSession, out_dir: str, batch_id: int, months: list[str]) -> None:
        """Bring the batch's rows into the tables.

        Earlier batches that held parts of its files give those files' rows up,
        so every file stands in the tables once, as its last batch saw it.  Of
        earlier batches only those that held such files are read, and the log of the ``months`` in which the batch's files arrived.
        """
        wh = self.warehouse
        files = read_parts(spark, f"{out_dir}/files", FILES_SCHEMA, months)
        own = files.where(F.col("_batch_id") == F.lit(batch_id)).select("file_id")
        touched = {r[0] for r in files.join(own, "file_id", "left_semi").select("_batch_id").distinct().collect()}
        touched = sorted(touched | {batch_id})
        times = self.started(spark, touched)
        # Those batches may also hold files of other months, whose log tells whether a later batch has them now.
        held = sorted({f"_month={r[0]}" for r in read_parts(spark, f"{out_dir}/batches", BATCH_SCHEMA, [f"_batch_id={b}" for b in touched]).select("month").collect()})
        rows = latest_of_files(read_parts(spark, f"{out_dir}/loaded", STREAM_LOADED_SCHEMA + ", _batch_id bigint", [f"_batch_id={b}" for b in touched]),
                               read_parts(spark, f"{out_dir}/files", FILES_SCHEMA, held))
        counts = {r["_batch_id"]: r["count"] for r in rows.groupBy("_batch_id").count().collect()}
        for b in touched:
            wh.replace_load(self.routes, self.schema, rows.where(F.col("_batch_id") == F.lit(b)), times[b].date(),
                            self.load_id(b))
            record_status(spark, wh.audit_path, self.load_id(b), times[b], "succeeded", counts.get(b, 0))
        wh.publish(spark, self.routes, self.schema, [(times[batch_id].date(), self.load_id(batch_id))])


def arrival_months(batch: DataFrame, batch_id: int, out_dir: str) -> list[str]:
    """Log folders of the months in which the batch's files arrived; they are noted under ``out_dir/batches``."""
    months = batch.select(F.trunc("arrived_at", "month").alias("month")).where("month is not null").distinct().collect()
    write_batch(batch.sparkSession.createDataFrame(months, "month date").coalesce(1), f"{out_dir}/batches", batch_id)
    return [f"_month={r['month']}" for r in months]


def whole_files(batch: DataFrame, batch_id: int, out_dir: str, months: list[str]) -> DataFrame:
    """Complete records of the batch's files, together with what earlier batches brought of the same files.

    Records are kept in ``out_dir/records``, and which files a batch held in ``out_dir/files``, both by month of
    arrival.  A file has one arrival time, so only the batch's own ``months`` are read, and of these the scan
    skips what arrived outside the batch's span: the cost doesn't grow with the number of earlier batches.
    """
    spark = batch.sparkSession
    recs = complete_records(batch.where("arrived_at is not null"), keep=["file_id", "arrived_at"])
    write_by_month(recs.select("file_id", "arrived_at", *RECORD_FIELDS, F.trunc("arrived_at", "month").alias("_month")), f"{out_dir}/records", batch_id)
    kept = read_parts(spark, f"{out_dir}/records", RECORDS_SCHEMA, months).where(F.col("_batch_id") <= F.lit(batch_id))
    new = kept.where(F.col("_batch_id") == F.lit(batch_id))
    write_by_month(new.select("file_id", "_month").distinct().hint("rebalance", "_month"), f"{out_dir}/files", batch_id)
    files = new.select("file_id").distinct()
    first, last = [F.lit(t and str(t)).cast("timestamp_ntz")
                   for t in new.agg(F.min("arrived_at"), F.max("arrived_at")).first()]
    return kept.where(F.col("arrived_at").between(first, last)).join(files, "file_id", "left_semi")


def latest_of_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Of ``rows`` written per file and batch, those of each file's last batch in the log ``files``, which saw the most of it."""
    last = files.groupBy("file_id").agg(F.max("_batch_id").alias("_batch_id"))
    return rows.join(last, ["file_id", "_batch_id"], "left_semi")


def registration_batches(out_dir: str, feed: Feed) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: cleanse each file alone, reject files with unreadable dates, store the rest.

    Accepted rows of the stored routes go to ``out_dir/loaded`` (partitioned
    by batch and route) and from there into the tables of ``feed``, rejected
    files to ``out_dir/rejected``.  A file that comes in several batches is done
    again as a whole; its last version counts.
    """
    sources = [s for s, _ in feed.routes]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        months = arrival_months(batch, batch_id, out_dir)
        rows = add_load_time(cleansed_registrations(whole_files(batch, batch_id, out_dir, months), sources,
                                                    per=["file_id"], complete=True), feed.begin(spark, batch_id))
        stage = f"{out_dir}/_staging/batch={batch_id}"
        rows.write.mode("overwrite").parquet(stage)
        staged = spark.read.schema(rows.schema).parquet(stage)
        bad = (staged.where(F.col("birthday").isNull()).groupBy("file_id")
               .agg(F.count(F.lit(1)).alias("n_bad_dates")))
        write_batch(bad, f"{out_dir}/rejected", batch_id)
        bad = read_parts(spark, f"{out_dir}/rejected", "file_id bigint, n_bad_dates bigint, _batch_id bigint", [f"_batch_id={batch_id}"])
        accepted = (staged.where(F.col("route").isin(*sources))
                    .join(bad, "file_id", "left_anti")
                    .select("file_id", "customer", "birthday", "nationality", "sex", "route", "_created_at"))
        write_batch(accepted, f"{out_dir}/loaded", batch_id, ["route"])
        feed.publish(spark, out_dir, batch_id, months)
    return handle


def read_loaded(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_parquet_or_empty(spark, f"{out_dir}/loaded", STREAM_LOADED_SCHEMA + ", _batch_id bigint")
    return latest_of_files(rows, read_parquet_or_empty(spark, f"{out_dir}/files", FILES_SCHEMA)).select("file_id", "customer", "birthday", "nationality", "sex", "route",
                                                 "_created_at")


def route_count_batches(out_dir: str, sources: list[str]) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: cleansed rows of each file counted by route, under ``out_dir/route_counts``."""
    own = f"{out_dir}/route_counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        recs = whole_files(batch, batch_id, own, arrival_months(batch, batch_id, own))
        rows = cleansed_registrations(recs, sources, per=["file_id"], complete=True)
        write_batch(rows.groupBy("file_id", "route").agg(F.count(F.lit(1)).alias("n_rows")), f"{own}/counts", batch_id)
    return handle


def read_route_counts(spark: SparkSession, out_dir: str, sources: list[str]) -> DataFrame:
    """Running totals per route, every branch present."""
    own = f"{out_dir}/route_counts"
    partial = read_parquet_or_empty(spark, f"{own}/counts", "file_id bigint, route string, n_rows bigint, _batch_id bigint")
    branches = spark.createDataFrame([(r,) for r in [*sources, OTHER]], "route string")
    totals = latest_of_files(partial, read_parquet_or_empty(spark, f"{own}/files", FILES_SCHEMA)).groupBy("route").agg(F.sum("n_rows").alias("n"))
    return branches.join(totals, "route", "left").select(
        "route", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows"))


def hourly_arrival_batches(out_dir: str) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: records per (hour window, file); merged when read."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        part = (batch.where(F.col("line_no") > 1)
                .groupBy(F.window("arrived_at", "1 hour").alias("w"), "file_id")
                .agg(F.count(F.lit(1)).alias("n"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "file_id", "n"))
        write_batch(part, f"{out_dir}/hourly", batch_id)
    return handle


def read_hourly_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    partial = read_parquet_or_empty(
        spark, f"{out_dir}/hourly",
        "window_start timestamp_ntz, window_end timestamp_ntz, file_id bigint, n bigint, _batch_id bigint")
    return (partial.groupBy("window_start", "window_end")
            .agg(F.sum("n").cast("bigint").alias("n_records"),
                 F.count_distinct("file_id").alias("n_files")))


FIRST_SEEN_SCHEMA = "customer string, birthday date, first_file_id bigint, first_arrived_at timestamp_ntz"


def first_arrivals(recs: DataFrame, keys: list[str]) -> DataFrame:
    """Running first arrival per ``keys`` of records with ``arrived_at`` and ``file_id``, as a streaming aggregation.

    The earliest ``(arrived_at, file_id)`` per key is kept in Spark's keyed
    state store, which the query's checkpoint carries across restarts; each
    micro-batch only touches the state of its own keys, so its cost follows
    the batch, not the number of keys seen so far.  Records are reduced per
    task before the shuffle, so a key holding many records moves one row per task.

    Each record also carries its micro-batch's time (``current_timestamp``
    is fixed per batch and kept in the offset log, so a replayed batch gets
    the same value).  ``_changed`` is true when the key's first record came
    from the latest batch that touched the key, i.e. the current one.
    """
    return (recs.withColumn("batch_ts", F.current_timestamp())
            .groupBy(*keys)
            .agg(F.min(F.struct("arrived_at", "file_id", "batch_ts")).alias("f"),
                 F.max("batch_ts").alias("last_batch_ts"))
            .select(*keys, F.col("f.file_id").alias("first_file_id"),
                    F.col("f.arrived_at").alias("first_arrived_at"),
                    (F.col("f.batch_ts") == F.col("last_batch_ts")).alias("_changed")))


def start_first_arrivals(firsts: DataFrame, path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's new or improved first arrivals to ``path``.

    Update mode hands every key the batch touched to the sink; only keys
    whose first arrival the batch set are written, so in an arrival-ordered
    stream every key is written once.  A later batch holding an earlier (or
    tied, smaller-file) record writes the key again, and reading keeps the
    smallest.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where("_changed").drop("_changed"), path, batch_id)

    writer = (firsts.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_first_seen(stream: DataFrame, out_dir: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """First arrivals of each cleansed customer and readable birthday, under ``out_dir/first_seen``."""
    people = (complete_records(stream, keep=["file_id", "arrived_at"])
              .select("file_id", "arrived_at", customer_name().alias("customer"),
                      normalize_date("birthdate").alias("birthday"))
              .where(F.col("birthday").isNotNull()))
    return start_first_arrivals(first_arrivals(people, ["customer", "birthday"]), f"{out_dir}/first_seen", checkpoint,
                                available_now)


def start_new_sources(stream: DataFrame, known: list[str], out_dir: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """First arrivals of each platform that is not among the lower-cased ``known`` ones, under ``out_dir/new_sources``.

    Noise characters, capitals and surrounding spaces don't make a platform new.
    """
    source = F.col("source")
    named = (complete_records(stream, keep=["file_id", "arrived_at"])
             .select("file_id", "arrived_at", F.trim(route_key("platform")).alias("source"))
             .where((source != "") & ~source.isin(*known)))
    return start_first_arrivals(first_arrivals(named, ["source"]), f"{out_dir}/new_sources", checkpoint, available_now)


def read_new_sources(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per new platform with its first arrival."""
    rows = read_parquet_or_empty(spark, f"{out_dir}/new_sources", "source string, first_file_id bigint, "
                                                                  "first_arrived_at timestamp_ntz, _batch_id bigint")
    return (rows.groupBy("source").agg(F.min(F.struct("first_arrived_at", "first_file_id")).alias("f"))
            .select("source", "f.first_arrived_at", "f.first_file_id"))


def read_first_seen(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per key: the smallest first arrival any batch wrote for it."""
    rows = read_parquet_or_empty(spark, f"{out_dir}/first_seen", FIRST_SEEN_SCHEMA + ", _batch_id bigint")
    return (rows.groupBy("customer", "birthday")
            .agg(F.min(F.struct("first_arrived_at", "first_file_id")).alias("f"))
            .select("customer", "birthday", "f.first_file_id", "f.first_arrived_at"))


def ragged_stream(stream: DataFrame) -> DataFrame:
    """Data lines without exactly seven pieces; a stateless streaming filter."""
    n = F.size(split_fields("line")).cast("int")
    return (stream.where(F.col("line_no") > 1)
            .select("file_id", "line_no", n.alias("n_fields"), "line")
            .where(F.col("n_fields") != 7))


def start_ragged_quarantine(stream: DataFrame, out_path: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Append ragged lines to a Parquet folder; the file sink commits each batch exactly once."""
    writer = (ragged_stream(stream).writeStream.format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
