"""Reports over cleansed registrations and complete raw records.

All are grouped aggregates: Spark counts partially in every map task
before shuffling, so a hot key (one person who makes up a large share of
all lines) is reduced to one row per task before it reaches a reducer.
Where a report needs a per-key value computed from text (a route, a date
reading), it is computed after the aggregate, on distinct keys only.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordprep.functions.dates import year_last_readings
from recordprep.functions.text import NOISE_SYMBOLS, route_key, route_of, strip_symbols, text_shape, trim_space
from recordprep.operators.cleansing import customer_name
from recordprep.operators.routing import OTHER
from recordprep.functions.dates import normalize_date
from recordprep.plans.common import cleansed, complete, raw_records, sources
from recordprep.sinks.storage import new_work_dir
from recordprep.sources.lines import RECORD_FIELDS
from recordprep.sources.tables import read_table

KEY5 = ["customer", "birthday", "nationality", "sex", "route"]


def complete_records(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Rows that pass the required-field test, with ``keep`` line columns."""
    return complete(spark, data_dir, keep=keep or ["file_id", "line_no"])


def dedupe_after_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed rows that became identical, merged, with how many collapsed."""
    return cleansed(spark, data_dir).groupBy(*KEY5).agg(F.count(F.lit(1)).alias("n_variants"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """People under several spellings: same lower-cased name and birthday.

    Routes are few and known, so one flag each tells which of them a group
    holds; a second distinct count would multiply the rows before the shuffle.
    """
    flags = [F.max((F.col("route") == F.lit(r)).cast("bigint")) for r in [*sources(spark, data_dir), OTHER]]
    rows = cleansed(spark, data_dir).where(F.col("birthday").isNotNull())
    return (rows.groupBy(F.lower("customer").alias("name_key"), "birthday")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("customer").alias("n_spellings"),
                 reduce(add, flags).alias("n_routes"))
            .where(F.col("n_rows") >= 2))


def cross_platform_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers registered through both facebook and pinterest."""
    rows = cleansed(spark, data_dir).where(F.col("birthday").isNotNull())
    return (rows.groupBy("customer", "birthday")
            .agg(*[F.count_if(F.col("route") == F.lit(r)).alias(f"n_{r}")
                   for r in ("facebook", "pinterest", "other")])
            .where((F.col("n_facebook") > 0) & (F.col("n_pinterest") > 0)))


def late_file_report(spark: SparkSession, data_dir: str,
                     max_delay: timedelta = timedelta(hours=24)) -> DataFrame:
    """Files that arrived more than ``max_delay`` after export, with record counts."""
    micros = F.expr("timestampdiff(MICROSECOND, exported_at, arrived_at)")
    limit = int(max_delay.total_seconds() * 1_000_000)
    files = (read_table(spark, data_dir, "signup_files")
             .select("file_id", "file_name", "exported_at", "arrived_at", micros.alias("_us"))
             .where(F.col("_us") > F.lit(limit)))
    late = files.select("file_id")
    lines = read_table(spark, data_dir, "reg_lines").where(F.col("line_no") > 1)
    counts = (lines.join(late, "file_id", "left_semi")
              .groupBy("file_id").agg(F.count(F.lit(1)).alias("n_records")))
    return (files.join(counts, "file_id", "left")
            .select("file_id", "file_name", "exported_at", "arrived_at",
                    (F.col("_us") / F.lit(3_600_000_000.0)).alias("delay_hours"),
                    F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records")))


def registrations_per_day_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete records per arrival day and route, with distinct raw records."""
    src = sources(spark, data_dir)
    recs = complete_records(spark, data_dir, keep=["arrived_at"])
    return (recs.select(F.to_date("arrived_at").alias("arrival_date"),
                        route_of(route_key("platform"), src).alias("route"), *RECORD_FIELDS)
            .groupBy("arrival_date", "route")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_distinct(*RECORD_FIELDS).alias("n_distinct")))


def nationality_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansed(spark, data_dir).groupBy("nationality", "route").agg(F.count(F.lit(1)).alias("n_rows"))


def birth_decade_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    decade = (F.floor(F.year("birthday") / 10) * 10).cast("int")
    return (cleansed(spark, data_dir).groupBy(decade.alias("decade"), "route")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def sex_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansed(spark, data_dir).groupBy("sex", "route").agg(F.count(F.lit(1)).alias("n_rows"))


def ambiguous_birthdates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw birthdates read month first where a day-first reading is another real date."""
    texts = (complete_records(spark, data_dir).groupBy("birthdate")
             .agg(F.count(F.lit(1)).alias("n_rows")))
    month_first, day_first = year_last_readings("birthdate")
    return (texts.select("birthdate", month_first.alias("month_first"), day_first.alias("day_first"), "n_rows")
            .where(F.col("month_first").isNotNull() & F.col("day_first").isNotNull()
                   & (F.col("month_first") != F.col("day_first"))))


def noise_symbol_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field: records holding noise characters and how many such characters."""
    fields = [f for f in RECORD_FIELDS if f != "birthdate"]
    noisy = "[" + "".join("\\" + c for c in NOISE_SYMBOLS) + "]"
    aggs = []
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f).rlike(noisy)).alias(f"r{i}"))
        aggs.append(F.sum(F.length(f) - F.length(strip_symbols(f))).alias(f"c{i}"))
    stack = ", ".join(f"'{f}', r{i}, c{i}" for i, f in enumerate(fields))
    return (raw_records(spark, data_dir).agg(*aggs)
            .selectExpr(f"stack({len(fields)}, {stack}) AS (field, n_rows, n_chars)")
            .select("field", F.col("n_rows").cast("bigint"),
                    F.coalesce(F.col("n_chars"), F.lit(0)).cast("bigint").alias("n_chars")))


def platform_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw platform spelling among complete records and its route."""
    src = sources(spark, data_dir)
    counts = complete_records(spark, data_dir).groupBy("platform").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("platform", route_of(route_key("platform"), src).alias("route"), "n_rows")


def nationality_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw nationality spelling among complete records and the value cleansing makes of it.

    ``n_spellings`` says how many raw spellings end up as the same cleansed
    value, which shows where noise stripping merges variants such as
    ``U.K.`` and ``UK``.  The window runs over distinct spellings only.
    """
    counts = complete_records(spark, data_dir).groupBy("nationality").agg(F.count(F.lit(1)).alias("n_rows"))
    mapped = counts.select(F.col("nationality").alias("raw_nationality"),
                           strip_symbols("nationality").alias("nationality"), "n_rows")
    return mapped.withColumn("n_spellings", F.count(F.lit(1)).over(Window.partitionBy("nationality")))


def birthdate_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapes of raw birthdate texts among complete records and how many of each can be read.

    A shape writes digits as ``9`` and letters as ``a`` (``12/31/1990`` is
    ``99/99/9999``), so a new export format shows up as a new shape.  Texts
    are counted first; each distinct text is then read as a date once.
    """
    texts = complete_records(spark, data_dir).groupBy("birthdate").agg(F.count(F.lit(1)).alias("n"))
    read = texts.select(text_shape("birthdate").alias("shape"), "birthdate", "n",
                        normalize_date("birthdate").isNotNull().alias("readable"))
    return (read.groupBy("shape")
            .agg(F.sum("n").alias("n_rows"),
                 F.sum(F.when(F.col("readable"), F.col("n")).otherwise(F.lit(0))).alias("n_readable"),
                 F.count(F.lit(1)).alias("n_texts"),
                 F.min("birthdate").alias("example")))


def unknown_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform keys of the remainder branch; near misses differ from a source only by spaces."""
    src = sources(spark, data_dir)
    keys = (complete_records(spark, data_dir).select(route_key("platform").alias("route_key"))
            .where(route_of(F.col("route_key"), src) == F.lit("other"))
            .groupBy("route_key").agg(F.count(F.lit(1)).alias("n_rows")))
    near = trim_space("route_key").isin(*src) if src else F.lit(False)
    return keys.select("route_key", "n_rows", near.alias("near_miss"))


def top_repeat_customers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most complete raw records."""
    counts = (complete_records(spark, data_dir)
              .groupBy(customer_name().alias("customer"), normalize_date("birthdate").alias("birthday"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    order = [F.col("n_rows").desc(), F.col("customer").asc(), F.col("birthday").asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
                      "customer", "birthday", "n_rows")


def customer_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First file and arrival of each cleansed customer and birthday.

    Two plain aggregates: first per (customer, birthday, file), then per
    (customer, birthday), where the earliest (arrival, file) pair wins and
    the number of first-level rows is the number of files.
    """
    recs = complete_records(spark, data_dir, keep=["file_id", "arrived_at"])
    per_file = (recs.select("file_id", "arrived_at", customer_name().alias("customer"),
                            normalize_date("birthdate").alias("birthday"))
                .where(F.col("birthday").isNotNull())
                .groupBy("customer", "birthday", "file_id").agg(F.min("arrived_at").alias("arrived_at")))
    return (per_file.groupBy("customer", "birthday")
            .agg(F.min(F.struct("arrived_at", "file_id")).alias("_first"), F.count(F.lit(1)).alias("n_files"))
            .select("customer", "birthday", F.col("_first.arrived_at").alias("first_arrived_at"),
                    F.col("_first.file_id").alias("first_file_id"), "n_files"))


def rolling_daily_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete records per arrival day, gaps filled, with a trailing seven-day total.

    The per-day counts are one row per calendar day, so the calendar and the
    window over it are small whatever the number of lines.
    """
    daily = (complete_records(spark, data_dir, keep=["arrived_at"])
             .groupBy(F.to_date("arrived_at").alias("arrival_date"))
             .agg(F.count(F.lit(1)).alias("n_records")))
    calendar = (daily.agg(F.min("arrival_date").alias("lo"), F.max("arrival_date").alias("hi"))
                .where(F.col("lo").isNotNull())
                .select(F.explode(F.sequence("lo", "hi")).alias("arrival_date")))
    filled = calendar.join(daily, "arrival_date", "left").select(
        "arrival_date", F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"))
    w = Window.orderBy("arrival_date").rowsBetween(-6, 0)
    return filled.select("arrival_date", "n_records", F.sum("n_records").over(w).cast("bigint").alias("n_7day"))


def channel_route_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes taken by the records of each uploader channel label, with shares."""
    src = sources(spark, data_dir)
    per_file = (complete_records(spark, data_dir)
                .groupBy("file_id", route_of(route_key("platform"), src).alias("route"))
                .agg(F.count(F.lit(1)).alias("n")))
    files = read_table(spark, data_dir, "signup_files").select("file_id", "platform_hint")
    mix = (per_file.join(files, "file_id", "left")
           .groupBy("platform_hint", "route").agg(F.sum("n").cast("bigint").alias("n_rows")))
    total = F.sum("n_rows").over(Window.partitionBy("platform_hint"))
    return mix.select("platform_hint", "route", "n_rows", (F.col("n_rows") / total).alias("share"))


STATISTICS_SCHEMA = ("label string, n_rows bigint, n_customers bigint, n_nationalities bigint, n_no_sex bigint, "
                     "n_bad_dates bigint, first_birthday date, last_birthday date")


def run_statistics_report(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Size, people, gaps and birthday range of a run's total and of each branch, as one text file of JSON lines.

    The report replaces the one before it in ``report_dir`` and is returned read
    back.  Rows are reduced to one per person and nationality first, with a count per branch.
    """
    work = new_work_dir(spark, "run-statistics")
    report_dir = report_dir or f"{work}/report"
    src = sources(spark, data_dir)
    labels = ["Total", *[s.capitalize() for s in src], OTHER]
    branches = [F.lit(True), *[F.col("route") == F.lit(r) for r in [*src, OTHER]]]
    (cleansed(spark, data_dir).groupBy("customer", "birthday", "nationality")
     .agg(*[F.count_if(b).alias(f"n{i}") for i, b in enumerate(branches)],
          *[F.count_if(b & (F.col("sex") == "")).alias(f"s{i}") for i, b in enumerate(branches)])
     .write.parquet(f"{work}/people"))
    rows = spark.read.parquet(f"{work}/people")
    ids = range(len(labels))
    bad = F.col("birthday").isNull()

    def held(i: int, value=F.lit(1)):
        return F.when(F.col(f"n{i}") > 0, value)

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0))

    sizes = rows.groupBy("customer", "birthday").agg(*[F.sum(f"{c}{i}").alias(f"{c}{i}") for i in ids for c in "ns"])
    sizes = sizes.agg(*[F.struct(total(F.col(f"n{i}")).alias("n_rows"), F.count(held(i)).alias("n_customers"),
                                 total(F.col(f"s{i}")).alias("n_no_sex"),
                                 total(F.when(bad, F.col(f"n{i}"))).alias("n_bad_dates"),
                                 F.min(held(i, F.col("birthday"))).alias("first_birthday"),
                                 F.max(held(i, F.col("birthday"))).alias("last_birthday")).alias(f"b{i}") for i in ids])
    nations = (rows.where(F.col("nationality") != "").groupBy("nationality")
               .agg(*[F.max(f"n{i}").alias(f"n{i}") for i in ids])
               .agg(*[F.struct(F.count(held(i)).alias("n_nationalities")).alias(f"b{i}") for i in ids]))

    def per_label(df: DataFrame) -> DataFrame:
        named = F.array(*[F.struct(F.lit(lab).alias("label"), F.col(f"b{i}").alias("b")) for i, lab in enumerate(labels)])
        return df.select(F.explode(named).alias("r")).select("r.label", "r.b.*")

    columns = [c.split()[0] for c in STATISTICS_SCHEMA.split(", ")]
    report = per_label(sizes).join(per_label(nations), "label").select(*columns)
    (report.select(F.to_json(F.struct(*columns)).alias("value")).coalesce(1)
     .write.mode("overwrite").text(report_dir))
    return spark.read.schema(STATISTICS_SCHEMA).json(report_dir)
