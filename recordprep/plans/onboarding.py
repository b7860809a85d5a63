"""Switching on a source whose registrations were only counted until now."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordprep.functions.records import field, split_fields
from recordprep.functions.text import route_key
from recordprep.operators.schema import output_schema
from recordprep.plans.common import lines, new_run_id, now_ts, route_settings
from recordprep.plans.loads import load_registrations
from recordprep.plans.warehouse import Warehouse, new_warehouse
from recordprep.sources.lines import RECORD_FIELDS
from recordprep.sources.tables import read_table


def onboard_source(spark: SparkSession, data_dir: str, source: str = "newsletter", run_ts: datetime | None = None,
                   wh: Warehouse | None = None) -> DataFrame:
    """Load a planned source's registrations from all delivered files into a table of its own.

    Records with an unreadable birthdate are quarantined.  Once the load has
    succeeded, the warehouse holds the routes with
    the source active, for later loads into it.  Returns the appended rows.
    """
    wh = wh or new_warehouse(spark, "onboarding")
    run_ts = run_ts or now_ts()
    run_id = new_run_id(run_ts)
    source = source.lower()
    config = route_settings(spark, data_dir, wh)
    named = F.lower("source") == F.lit(source)
    planned = config.where(named & ~F.col("active") & F.col("target_table").isNotNull()).first()
    if planned is None:
        raise ValueError(f"{source!r} is no inactive source with a target table")
    # Repeats share their platform too, so other platforms' lines can go before de-duplication.
    own = lines(spark, data_dir).where(route_key(field(split_fields("line"), RECORD_FIELDS.index("platform"))) == F.lit(source))
    out = load_registrations(spark, own, [(source, planned["target_table"])],
                             output_schema(read_table(spark, data_dir, "output_columns")), wh, run_id, run_ts, lenient=True,
                             files=read_table(spark, data_dir, "signup_files"), report_dir=f"{wh.report_dir}/{run_id}")
    # One row per source; read whole before the stored settings are written again.
    settings = config.withColumn("active", F.col("active") | named)
    spark.createDataFrame(settings.collect(), settings.schema).coalesce(1).write.mode("overwrite").parquet(wh.routes_path)
    return out.appended.drop("route")
