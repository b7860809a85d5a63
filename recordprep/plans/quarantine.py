"""Working off the quarantine: reading birthdates again with further formats and loading what has become readable.

The quarantine holds cleansed registrations, one partition for each run that set them aside.  Working it
off is a run of its own.  It writes what is still unreadable as a new partition that takes the place of those it has read;
like the loaded rows, this counts from the moment the run has succeeded, so a stop neither loses a record nor loads it twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordprep.functions.dates import dashed_date_text
from recordprep.operators.cleansing import add_load_time
from recordprep.operators.schema import output_schema
from recordprep.plans.common import new_run_id, now_ts, routes as read_routes
from recordprep.plans.loads import load_ids, load_into, set_aside
from recordprep.plans.warehouse import Warehouse, new_warehouse
from recordprep.sinks.reports import record_status
from recordprep.sinks.storage import read_parquet_or_empty
from recordprep.sources.tables import read_table

#: Read in this order; M and d have one or two digits, yy has two and yyyy four.
FURTHER_FORMATS = ["M-d-yy", "d-M-yy", "yyyy-d-M"]
_DIGITS = {"M": r"(\d{1,2})", "d": r"(\d{1,2})", "yy": r"(\d{2})", "yyyy": r"(\d{4})"}

QUARANTINE_SCHEMA = "birthdate string, customer string, nationality string, sex string, route string, _load_id string"


def read_date(text: Column, formats: list[str], latest: datetime) -> Column:
    """The date that the first format fitting all of ``text`` gives, if it is a real one up to ``latest``.

    A year of two digits is the latest such year that allows this.
    """
    text, readings = dashed_date_text(text), []
    for parts in (f.split("-") for f in formats):
        pattern = "^" + "-".join(_DIGITS[p] for p in parts) + "$"
        piece = {p: F.regexp_extract(text, pattern, i + 1) for i, p in enumerate(parts)}
        # every fourth century's last year is a leap year, so five centuries hold each day that exists
        years = [piece["yyyy"]] if "yyyy" in piece else [F.concat(F.lit(f"{latest.year // 100 - back:02d}"), piece["yy"]) for back in range(5)]
        dates = [F.try_to_date(F.concat_ws("-", year, piece["M"], piece["d"]), "yyyy-M-d") for year in years]
        readings += [F.when(text.rlike(pattern) & (d <= F.lit(latest.date())), d) for d in dates]
    return F.coalesce(*readings)


def quarantined(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The registrations that stand in quarantine, with the run that put them there."""
    rows = read_parquet_or_empty(spark, wh.quarantine_path("registrations"), QUARANTINE_SCHEMA)
    hidden = wh.hidden_loads(spark)
    gone = hidden.where(F.col("_load_id").startswith("quarantine/")).select(F.substring_index("_load_id", "/", -1).alias("_load_id"))
    status = wh.read_status(spark).where("status <> 'succeeded'").select(F.col("run_id").alias("_load_id"))
    return rows.join(gone.unionByName(status), "_load_id", "left_anti")


def work_off(spark: SparkSession, wh: Warehouse, routes: list[tuple[str, str | None]], schema: list[tuple[str, str]], run_id: str,
             run_ts: datetime, formats: list[str] = FURTHER_FORMATS) -> DataFrame:
    """Load the quarantined registrations that ``formats`` can read, keep the others, and return all with their ``outcome``."""
    if wh.begin_run(spark, run_id, run_ts):
        wh.clear_loads(spark, routes, schema, load_ids(spark, run_id))
    sources = [s for s, _ in routes]
    try:
        read = quarantined(spark, wh).withColumn("birthday", read_date(F.col("birthdate"), formats, run_ts))
        outcome = F.when(F.col("birthday").isNull(), "quarantined").when(F.col("route").isin(*sources), "loaded").otherwise("counted")
        path = wh.staging_path(run_id)
        read.withColumn("outcome", outcome).write.parquet(path)
        judged = spark.read.parquet(path)
        loaded = add_load_time(judged.where("outcome = 'loaded'"), run_ts)
        wh.replace_load(routes, schema, loaded, run_ts.date(), run_id)
        set_aside(wh, judged.where("outcome = 'quarantined'"), run_id)
        wh.replace_loads(run_id, judged.select(F.concat(F.lit("quarantine/"), "_load_id").alias("_load_id")))
        n_rows = loaded.count()
        wh.publish(spark, routes, schema, [(run_ts.date(), run_id)])
    except Exception:
        record_status(spark, wh.audit_path, run_id, run_ts, "failed", 0)
        raise
    record_status(spark, wh.audit_path, run_id, run_ts, "succeeded", n_rows)
    return judged.select("birthdate", "customer", "birthday", "nationality", "sex", "route", "outcome")


def reload_quarantined(spark: SparkSession, data_dir: str, run_ts: datetime = datetime(2027, 2, 1), formats: list[str] = FURTHER_FORMATS) -> DataFrame:
    """Load all delivered lines, then work off what that load had to set aside."""
    wh = new_warehouse(spark, "quarantine")
    load_into(spark, data_dir, wh)
    routes, schema = read_routes(spark, data_dir, wh), output_schema(read_table(spark, data_dir, "output_columns"))
    return work_off(spark, wh, routes, schema, new_run_id(now_ts()), run_ts, formats)
