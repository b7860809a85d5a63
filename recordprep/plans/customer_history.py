"""A dated history of each customer's nationality, sex and platform, kept up to date with each day's deliveries.

Two tables lie side by side, and an update only adds to them.  ``moments`` holds what each update's records said of a person at
each export time.  ``stretches`` holds the history made of them: an update writes that of the people in its records anew,
complete, and a reader takes each person's latest.  So late files correct the past, and what is stored of other people stays as
it is.  An update counts from the moment when it is noted as done; one that stopped before that is written over by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordprep.functions.dates import normalize_date
from recordprep.functions.text import route_key, route_of, strip_symbols
from recordprep.operators.cleansing import customer_name
from recordprep.plans.common import lines as read_lines, sources as read_sources
from recordprep.sinks.storage import new_work_dir, read_parquet_or_empty
from recordprep.sources.lines import complete_records
from recordprep.sources.tables import read_table

PERSON = ["name_key", "birthday"]
DETAILS = ["nationality", "sex", "route"]
MOMENTS = "name_key string, birthday date, at timestamp_ntz, last struct<file_id: bigint, line_no: bigint, nationality: string, sex: string, route: string>, version int"
STRETCHES = "name_key string, birthday date, nationality string, sex string, route string, valid_from timestamp_ntz, valid_until timestamp_ntz, version int"


def moments_of(delivered: DataFrame, files: DataFrame, sources: list[str], per: list[str] | None = None) -> DataFrame:
    """What a person's details are at each export time of ``files``: those of the record with the largest file id, then line number.

    Lines of unknown files, incomplete records and those without a readable birthdate don't count.  Deliveries that differ in the columns
    ``per`` have moments of their own.  Unreadable birthdates are left out last: a filter on the lines would read each text once more.
    """
    per = per or []
    exported = files.where("exported_at is not null").select("file_id", F.col("exported_at").alias("at")).distinct()
    rows = complete_records(delivered, keep=["file_id", "line_no", *per]).select(
        *per, "file_id", "line_no", F.lower(customer_name()).alias("name_key"), normalize_date("birthdate").alias("birthday"),
        strip_symbols("nationality").alias("nationality"), strip_symbols("sex").alias("sex"), route_of(route_key("platform"), sources).alias("route"))
    return (rows.join(exported, "file_id")
            .groupBy(*per, *PERSON, "at").agg(F.max(F.when(F.col("birthday").isNotNull(), F.struct("file_id", "line_no", *DETAILS))).alias("last"))
            .where("last is not null"))


def stretches_of(moments: DataFrame) -> DataFrame:
    """Unbroken stretches of equal details, ignoring case, each shown as its first moment has them; the last one has no end.

    A person's moments are moved to one place once.  There are at most as many as export times, however many records a person has.
    """
    in_time = Window.partitionBy(*PERSON).orderBy("at")
    rows = moments.repartition(*PERSON).groupBy(*PERSON, "at").agg(F.max("last").alias("last"))
    details = F.struct(*[F.lower(F.col(f"last.{d}")).alias(d) for d in DETAILS])
    rows = rows.withColumn("_details", details).withColumn("_before", F.lag("_details").over(in_time))
    changes = rows.where("_before is null or _before <> _details")
    return changes.select(*PERSON, *[f"last.{d}" for d in DETAILS], F.col("at").alias("valid_from"), F.lead("at").over(in_time).alias("valid_until"))


def last_version(spark: SparkSession, path: str) -> int:
    """Number of updates done."""
    return read_parquet_or_empty(spark, f"{path}/done", "version int").agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]


def update_history(spark: SparkSession, path: str, moments: DataFrame) -> None:
    """Bring new ``moments`` into the history at ``path``, whatever time they are of.

    The new moments are read from their own folder, so Spark knows their size: where they are few, the stored ones of all people stay in place.
    """
    version = last_version(spark, path) + 1
    moments.write.mode("overwrite").parquet(f"{path}/moments/version={version}")
    theirs = spark.read.schema(moments.schema).parquet(f"{path}/moments/version={version}")
    if version > 1:
        stored = spark.read.schema(MOMENTS).parquet(f"{path}/moments").where(F.col("version") <= version)
        theirs = stored.join(theirs.select(*PERSON).distinct(), PERSON, "left_semi")
    stretches_of(theirs).write.mode("overwrite").parquet(f"{path}/stretches/version={version}")
    spark.range(1).select(F.lit(version).alias("version")).coalesce(1).write.mode("append").parquet(f"{path}/done")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history of all people: one row per person and stretch."""
    stored = read_parquet_or_empty(spark, f"{path}/stretches", STRETCHES).where(F.col("version") <= last_version(spark, path))
    latest = F.max("version").over(Window.partitionBy(*PERSON))
    return stored.withColumn("_latest", latest).where("version = _latest").drop("version", "_latest")


def customer_history(spark: SparkSession, data_dir: str, daily: int = 3) -> DataFrame:
    """Build the history from all deliveries but those of the last ``daily`` arrival days, then update it with these, day by day."""
    path, sources = new_work_dir(spark, "customer-history"), read_sources(spark, data_dir)
    delivered, files = read_lines(spark, data_dir), read_table(spark, data_dir, "signup_files")
    arrived = delivered.select(F.to_date("arrived_at").alias("day")).where("day is not null").distinct()
    days = sorted(r["day"] for r in arrived.orderBy(F.desc("day")).limit(daily).collect())
    earlier = F.col("arrived_at").isNull() | (F.col("arrived_at") < F.lit(days[0]).cast("timestamp_ntz")) if days else F.lit(True)
    update_history(spark, path, moments_of(delivered.where(earlier), files, sources))
    if days:
        latest = moments_of(delivered.where(~earlier).withColumn("day", F.to_date("arrived_at")), files, sources, per=["day"])
        latest.write.partitionBy("day").parquet(f"{path}/latest")  # one pass over the lines for all these days
        latest = spark.read.schema(latest.schema).parquet(f"{path}/latest")
    for day in days:
        update_history(spark, path, latest.where(F.col("day") == F.lit(day)).drop("day"))
    return read_history(spark, path)
