"""What earlier runs and earlier settings did: audit against tables, and routing changes against records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordprep.functions.text import route_key
from recordprep.plans.common import complete
from recordprep.sources.tables import read_table


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that the runs of each load time recorded against the rows found in the target tables.

    ``unrecorded`` rows point to runs that stopped between writing and recording; runs that share a
    load time can't be told apart in the tables and are judged together.
    """
    runs = (read_table(spark, data_dir, "run_audit").groupBy(F.col("run_ts").alias("load_time"))
            .agg(F.sort_array(F.collect_list("run_id")).alias("run_ids"), F.sum("n_rows").alias("n_recorded")))
    rows = (read_table(spark, data_dir, "loaded_rows").groupBy(F.col("_created_at").alias("load_time"))
            .agg(F.count(F.lit(1)).alias("n_loaded")))
    recorded, loaded = F.col("n_recorded"), F.col("n_loaded")
    finding = (F.when(loaded == recorded, "ok").when(recorded == 0, "unrecorded")
               .when(loaded < recorded, "missing").otherwise("surplus"))
    return (runs.join(rows, "load_time", "full").na.fill(0, ["n_recorded", "n_loaded"])
            .select("load_time", F.coalesce("run_ids", F.array().cast("array<bigint>")).alias("run_ids"),
                    "n_recorded", "n_loaded", finding.alias("finding")))


def route_config_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each source was switched on or off, and how many complete records each change re-routed.

    Records are counted per platform and arrival time before the join, so a platform that holds most
    of them moves few rows.
    """
    order = Window.partitionBy("source").orderBy("changed_at", "change_id")
    changes = (read_table(spark, data_dir, "route_changes").withColumn("source", F.lower("source"))
               .withColumn("before", F.lag("active", 1, False).over(order)).where("active <> before")
               .withColumn("valid_until", F.lead("changed_at").over(order))
               .select("change_id", "source", "active", "changed_at", "valid_until"))
    arrivals = (complete(spark, data_dir, keep=["arrived_at"])
                .groupBy(route_key("platform").alias("key"), "arrived_at").agg(F.count(F.lit(1)).alias("n")))
    during = ((F.col("key") == F.col("source")) & (F.col("arrived_at") >= F.col("changed_at"))
              & (F.col("valid_until").isNull() | (F.col("arrived_at") < F.col("valid_until"))))
    return (changes.join(arrivals, during, "left").groupBy(*changes.columns)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rerouted")))
