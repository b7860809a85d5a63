"""Streaming jobs over a data folder's line table, each run to completion.

Each function streams the folder's delivered lines with a fresh
checkpoint and output folder in the shared root, processes everything
available, and returns the final result read back from the output.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordprep.operators.schema import output_schema
from recordprep.plans.common import routes, sources
from recordprep.plans.warehouse import new_warehouse
from recordprep.sinks.storage import new_name, new_work_dir
from recordprep.sources.tables import read_table
from recordprep.streaming import loads as S, watch
from recordprep.streaming.lines import FILES_SCHEMA, table_stream


def _run(spark: SparkSession, data_dir: str, make_handler, prefix: str) -> str:
    out = new_work_dir(spark, prefix)
    q = S.run_stream(table_stream(spark, data_dir), make_handler(out), f"{out}/_checkpoint")
    q.awaitTermination()
    return out


def streaming_registration_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's accepted facebook and pinterest rows, appended exactly once to the tables of all loads."""
    feed = S.Feed(new_warehouse(spark, "stream"), routes(spark, data_dir),
                  output_schema(read_table(spark, data_dir, "output_columns")), new_name("stream"))
    out = _run(spark, data_dir, lambda o: S.registration_batches(o, feed), "stream-load")
    return S.read_loaded(spark, out)


def streaming_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of per-file cleansed rows by route."""
    src = sources(spark, data_dir)
    out = _run(spark, data_dir, lambda o: S.route_count_batches(o, src), "stream-counts")
    return S.read_route_counts(spark, out, src)


def streaming_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and files per clock hour of arrival."""
    out = _run(spark, data_dir, S.hourly_arrival_batches, "stream-hourly")
    return S.read_hourly_arrivals(spark, out)


def streaming_first_seen_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleansed customer and birthday once, from its first file."""
    out = new_work_dir(spark, "stream-first-seen")
    S.start_first_seen(table_stream(spark, data_dir), out, f"{out}/_checkpoint").awaitTermination()
    return S.read_first_seen(spark, out)


def new_source_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sign-up platform that nobody has configured yet, once, with its first arrival."""
    out = new_work_dir(spark, "stream-new-sources")
    known = [r[0] for r in read_table(spark, data_dir, "platform_routes").select(F.lower("source")).distinct().collect()]
    S.start_new_sources(table_stream(spark, data_dir), known, out, f"{out}/_checkpoint").awaitTermination()
    return S.read_new_sources(spark, out)


def streaming_ragged_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ragged data lines diverted to a quarantine folder by a streaming file sink."""
    out = new_work_dir(spark, "stream-ragged")
    q = S.start_ragged_quarantine(table_stream(spark, data_dir), f"{out}/quarantine", f"{out}/_checkpoint")
    q.awaitTermination()
    return spark.read.schema("file_id bigint, line_no bigint, n_fields int, line string").parquet(f"{out}/quarantine")


def delivery_watch(spark: SparkSession, data_dir: str, max_wait: timedelta = watch.MAX_WAIT) -> DataFrame:
    """Each file that wasn't complete within ``max_wait`` of its export, and when it was complete at last."""
    out = new_work_dir(spark, "stream-watch")
    watch.start_delivery_watch(table_stream(spark, data_dir, "signup_files", schema=FILES_SCHEMA), table_stream(spark, data_dir), out,
                               f"{out}/_checkpoint", max_wait).awaitTermination()
    return watch.read_alerts(spark, out)
