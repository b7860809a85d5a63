"""One feed handed from a batch load over incremental loads to a stream."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordprep.operators.cleansing import run_timestamp
from recordprep.operators.schema import output_schema
from recordprep.plans.common import lines as read_lines
from recordprep.plans.common import new_run_id, now_ts, routes as read_routes
from recordprep.plans.incremental import incremental_registration_load
from recordprep.plans.loads import load_registrations
from recordprep.plans.targets import read_targets
from recordprep.plans.warehouse import new_warehouse
from recordprep.sinks.storage import new_name
from recordprep.sources.tables import read_table
from recordprep.streaming.lines import table_stream
from recordprep.streaming.loads import Feed, registration_batches, run_stream


def batch_to_stream_handover(spark: SparkSession, data_dir: str,
                             incremental_from: datetime = datetime(2026, 5, 1),
                             stream_from: datetime = datetime(2026, 9, 1)) -> DataFrame:
    """Load every delivered file once into the same tables, by the way of loading in force when it arrived.

    Files that arrived before ``incremental_from`` are one lenient batch run, which
    quarantines unreadable birthdates.  Files before ``stream_from`` are an
    incremental load and the rest a stream; both judge each file on its own and set
    it aside whole if a birthdate is unreadable.  A file arrives with its earliest
    line, so no file belongs to two ways.  Returns the tables' rows with their ``stage``.
    """
    wh = new_warehouse(spark, "handover")
    routes = read_routes(spark, data_dir)
    schema = output_schema(read_table(spark, data_dir, "output_columns"))
    lines = read_lines(spark, data_dir)
    arrived = F.col("arrived_at")
    stage = (F.when(arrived < run_timestamp(incremental_from), "batch")
             .when(arrived < run_timestamp(stream_from), "incremental").otherwise("stream"))
    (lines.groupBy("file_id").agg(F.min("arrived_at").alias("arrived_at")).select("file_id", stage.alias("stage"))
     .write.parquet(f"{wh.root}/stages"))
    stages = spark.read.schema("file_id bigint, stage string").parquet(f"{wh.root}/stages")

    def files(name: str) -> DataFrame:
        return stages.where(F.col("stage") == F.lit(name)).select("file_id")

    run_ts = now_ts()
    batch_run = new_run_id(run_ts)
    load_registrations(spark, lines.join(files("batch"), "file_id", "left_semi"), routes, schema, wh, batch_run,
                       run_ts, lenient=True, files=read_table(spark, data_dir, "signup_files"))
    incremental_registration_load(spark, data_dir, wh=wh, files=files("incremental"))
    feed = Feed(wh, routes, schema, new_name("stream"))
    stream = table_stream(spark, data_dir).join(files("stream"), "file_id", "left_semi")
    run_stream(stream, registration_batches(f"{wh.root}/stream", feed), f"{wh.root}/stream/_checkpoint").awaitTermination()
    load = F.col("_load_id")
    return (read_targets(spark, wh, routes, schema, keep=["_load_id"])
            .select(F.when(load == F.lit(batch_run), "batch").when(load.startswith(feed.name), "stream")
                    .otherwise("incremental").alias("stage"),
                    "customer", "birthday", "nationality", "sex", "route", "_created_at"))
