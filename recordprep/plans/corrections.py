"""Loads that correct others: re-delivered files, dates read the wrong way round, and records that lacked one field."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordprep.functions.dates import normalize_date, year_last_readings
from recordprep.functions.text import capitalize_first, merge_names, route_key, route_of, strip_symbols
from recordprep.operators.cleansing import add_load_time, cleansed_registrations, run_timestamp
from recordprep.operators.schema import output_schema
from recordprep.plans.common import complete, lines, new_run_id, now_ts, raw_records, routes as read_routes
from recordprep.plans.loads import SET_ASIDE, load_ids, load_into, set_aside
from recordprep.plans.special_loads import LOADED, load_rows
from recordprep.plans.targets import read_targets
from recordprep.plans.warehouse import ORIGIN, PARTITION_COLS, Warehouse, new_warehouse
from recordprep.sinks.storage import read_parquet_or_empty
from recordprep.sources.lines import RECORD_FIELDS, complete_records
from recordprep.sources.tables import read_table


def _carried(spark: SparkSession, wh: Warehouse, routes: list[tuple[str, str | None]], schema: list[tuple[str, str]], outdated: DataFrame) -> DataFrame:
    """Stored rows of other deliveries that share a load with rows of the ``outdated`` ones (``_file_id``), with that load as ``old``."""
    stored = read_targets(spark, wh, routes, schema + [ORIGIN], keep=["_load_id", ORIGIN[0]]).withColumnRenamed("_load_id", "old")
    touched = stored.join(outdated, ORIGIN[0], "left_semi").select("old").distinct()
    return stored.join(F.broadcast(touched), "old", "left_semi").join(outdated.withColumn("gone", F.lit(True)), ORIGIN[0], "left")


def corrected_file_load(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Load deliveries so that of each file, known by its name, only the latest delivery has rows in the tables.

    Each delivery has a status of its own; all are loaded in one pass, and those that have succeeded before are left as they are.  The
    deliveries of a day share one partition, named after the first of them, and each row keeps its delivery.  A delivery takes the place of the
    earlier ones in both tables at once, even if it brings no row: what else shares a partition with them moves to a new one.  Returns the tables' contents.
    """
    wh = wh or new_warehouse(spark, "corrected")
    routes, schema = read_routes(spark, data_dir, wh), output_schema(read_table(spark, data_dir, "output_columns"))
    sources, run_id = [s for s, _ in routes], F.concat(F.lit("delivery-"), F.col("file_id").cast("string"))
    newest_first = Window.partitionBy("file_name").orderBy(F.desc("arrived_at"), F.desc("file_id"))
    files = (read_table(spark, data_dir, "signup_files")
             .select("file_id", F.date_trunc("second", "arrived_at").cast("timestamp_ntz").alias("_created_at"), run_id.alias("run_id"),
                     (F.row_number().over(newest_first) == 1).alias("newest")))
    status = wh.read_status(spark)
    path = wh.staging_path("deliveries")
    files.join(status.select("run_id", "status"), "run_id", "left").write.parquet(f"{path}/files")
    files = spark.read.parquet(f"{path}/files")
    todo = files.where("status is null or status <> 'succeeded'")

    def record(state: str, loads: DataFrame) -> None:
        """In one file, as deliveries that share a partition must succeed together."""
        (loads.select("run_id", F.col("_created_at").alias("run_ts"), F.lit(state).alias("status"), F.col("n_rows").cast("bigint").alias("n_rows"))
         .repartition(1).write.mode("append").parquet(wh.audit_path))

    tried = todo.where("status is not null").select(F.col("run_id").alias("_load_id"))
    if not tried.isEmpty():
        wh.clear_loads(spark, routes, schema, tried)
        aside = read_parquet_or_empty(spark, wh.quarantine_path("registrations"), f"{SET_ASIDE}, _load_id string")
        for r in aside.join(tried, "_load_id", "left_semi").select("_load_id").distinct().collect():
            set_aside(wh, spark.createDataFrame([], SET_ASIDE), r[0])
    record("unknown", todo.withColumn("n_rows", F.lit(None)))
    latest = todo.where("newest").select("file_id", "_created_at", F.to_date("_created_at").alias("_ingest_date"))
    first = latest.agg(F.min("file_id")).first()[0]
    named = lambda file_id: F.concat(F.lit("delivery-"), file_id.cast("string")).alias("_load_id")
    days = F.broadcast(latest.groupBy("_ingest_date").agg(named(F.min("file_id"))))
    recs = complete_records(lines(spark, data_dir), keep=["file_id"]).join(latest.select("file_id"), "file_id", "left_semi")
    rows = cleansed_registrations(recs, sources, per=["file_id"], raw=["birthdate"], complete=True).join(latest, "file_id").join(days, "_ingest_date")
    rows.withColumnRenamed("file_id", ORIGIN[0]).write.parquet(f"{path}/rows")
    staged = spark.read.parquet(f"{path}/rows")
    (staged.where("birthday is null").select("birthdate", "customer", "nationality", "sex", "route", "_load_id").hint("rebalance", "_load_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_load_id").parquet(wh.quarantine_path("registrations")))
    loaded = staged.where(F.col("birthday").isNotNull() & F.col("route").isin(*sources))
    stored = loaded.select(*[n for n, _ in schema], "route", ORIGIN[0], *[n for n, _ in PARTITION_COLS])
    outdated = files.where("status = 'succeeded' and not newest").select(F.col("file_id").alias(ORIGIN[0]))
    replaces = first is not None and not outdated.isEmpty()
    if replaces:
        _carried(spark, wh, routes, schema, outdated).write.parquet(f"{path}/carried")
        carried = spark.read.parquet(f"{path}/carried")
        wh.replace_loads(f"delivery-{first}", carried.select(F.col("old").alias("_load_id")))
        kept = carried.where("gone is null").join(days, "_ingest_date", "left").withColumn("_load_id", F.coalesce("_load_id", F.lit(f"delivery-{first}")))
        stored = stored.unionByName(kept.select(*stored.columns))
    wh.write_loads(routes, schema + [ORIGIN], stored.hint("rebalance", "_ingest_date"))
    counts = loaded.groupBy(F.col(ORIGIN[0]).alias("file_id")).agg(F.count(F.lit(1)).alias("n_rows"))
    record("succeeded", todo.join(counts, "file_id", "left").na.fill(0, ["n_rows"]))
    wh.publish(spark, routes, schema, [(r[0], r[1]) for r in stored.select("_ingest_date", "_load_id").distinct().collect()])
    if replaces:
        wh.withdraw(spark, routes, schema)
    return read_targets(spark, wh, routes, schema + [ORIGIN], keep=[ORIGIN[0]]).select(F.col(ORIGIN[0]).alias("file_id"), *LOADED)


def with_both_readings(rows: DataFrame) -> DataFrame:
    """``rows`` with the month-first and day-first date of their ``birthdate`` text (``_m``, ``_d``) and whether it is ``in_doubt``: both are real, different dates."""
    month_first, day_first = year_last_readings("birthdate")
    rows = rows.withColumns({"_m": month_first, "_d": day_first})
    return rows.withColumn("in_doubt", F.coalesce(F.col("_m") != F.col("_d"), F.lit(False)))


def day_first_where_shown(rows: DataFrame) -> DataFrame:
    """``rows`` (``customer``, ``birthdate`` text, ``birthday``) with dates read day first where the customer's other rows show it.

    Only rows whose date is in doubt are moved.  Rows without doubt are evidence, counted per customer and day before they meet the others,
    so a customer with very many rows moves few.  The rows are read several times: if they are stored ``with_both_readings``, texts aren't read again.
    """
    if "in_doubt" not in rows.columns:
        rows = with_both_readings(rows)
    rows = rows.withColumn("_name", F.lower("customer"))
    doubt = F.col("in_doubt")
    evidence = rows.where(~doubt & F.col("birthday").isNotNull()).groupBy("_name", "birthday").agg(F.count(F.lit(1)).alias("n"))
    shown = rows.where(doubt).select("_name", "_m", "_d").distinct()
    for day in ("_m", "_d"):
        counted = evidence.select("_name", F.col("birthday").alias(day), F.col("n").alias(f"n{day}"))
        shown = shown.join(counted, ["_name", day], "left")
    shown = shown.where(F.coalesce("n_d", F.lit(0)) > F.coalesce("n_m", F.lit(0))).select("_name", "_m", "_d", F.lit(True).alias("_swap"))
    read_again = (rows.where(doubt).join(shown, ["_name", "_m", "_d"], "left")
                  .withColumn("birthday", F.when(F.col("_swap"), F.col("_d")).otherwise(F.col("birthday"))).drop("_swap"))
    return rows.where(~doubt).unionByName(read_again).drop("_m", "_d", "_name", "in_doubt")


def correct_misread_birthdates(spark: SparkSession, data_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Load all delivered lines, then put corrected rows in the place of those whose birthday was read the wrong way round.

    The lines are cleansed once, for the load and the correction.
    """
    wh, run_ts = new_warehouse(spark, "misread"), run_ts or now_ts()
    routes, schema = read_routes(spark, data_dir, wh), output_schema(read_table(spark, data_dir, "output_columns"))
    sources = [s for s, _ in routes]
    path = wh.staging_path("cleansed")
    rows = with_both_readings(cleansed_registrations(complete(spark, data_dir), sources, raw=["birthdate"], complete=True).drop("platform"))
    rows.write.partitionBy("route", "in_doubt").parquet(path)  # so that each later step reads its own part only
    cleansed = spark.read.schema(rows.schema).parquet(path)
    first = load_into(spark, data_dir, wh, run_ts=run_ts, cleansed=cleansed.drop("_m", "_d", "in_doubt"))
    corrected = day_first_where_shown(cleansed).where(F.col("route").isin(*sources))
    # the rows keep the time of the load that brought them
    load_rows(spark, data_dir, wh, add_load_time(corrected, run_ts), f"correction-{new_run_id(run_ts)}", run_ts, routes,
              replaces=load_ids(spark, first.run_id))
    return read_targets(spark, wh, routes, schema)


#: What is compared of a person, in order, and the raw field that each trait is read from.
TRAITS = {"name": "name", "second": "second_name", "last": "lastname", "nation": "nationality", "day": "birthdate"}


def _traits(records: DataFrame) -> DataFrame:
    return records.withColumns({"name_": strip_symbols(capitalize_first("name")), "second_": strip_symbols("second_name"), "last_": strip_symbols("lastname"),
                                "nation_": strip_symbols("nationality"), "day_": normalize_date("birthdate").cast("string")})


def _others(missing: str) -> Column:
    """The missing field with the four other traits in small letters; null if one of these is null."""
    others = [F.lower(f"{t}_") for t in TRAITS if t != missing]
    whole = F.lit(True)
    for o in others:
        whole = whole & o.isNotNull()
    return F.when(whole, F.struct(F.lit(TRAITS[missing]).alias("filled"), F.array(*others).alias("others")))


def completed_records(records: DataFrame, sources: list[str]) -> DataFrame:
    """Raw ``records`` that lack one required field, with that field from the same person's complete ones, if these agree on it.

    Complete records are counted per person and spelling first.  Each of these counts then stands once for every
    field that it could fill, so people meet by equality alone.
    """
    fillable = [t for t in TRAITS if t != "second"]
    gaps = sum((F.col(TRAITS[t]) == "").cast("int") for t in fillable)
    named = records.where(F.col("platform") != "")
    donors = _traits(named.where(gaps == 0)).groupBy(*[f"{t}_" for t in TRAITS]).agg(F.count(F.lit(1)).alias("n"))
    offers = F.explode(F.array(*[F.struct(_others(t).alias("person"), F.col(f"{t}_").alias("value")) for t in fillable])).alias("o")
    spellings = donors.select(offers, "n").where("o.person is not null and o.value <> ''").groupBy("o.person", "o.value").agg(F.sum("n").alias("n"))
    agreed = (spellings.groupBy("person").agg(F.min(F.lower("value")).alias("a"), F.max(F.lower("value")).alias("b"),
                                              F.min_by("value", F.struct(-F.col("n"), "value")).alias("value")).where("a = b").select("person", "value"))
    first = F.min(F.struct("file_id", "line_no")).alias("at")
    lacking = _traits(named.where(gaps == 1).groupBy(*RECORD_FIELDS).agg(first))
    person = F.coalesce(*[F.when(F.col(TRAITS[t]) == "", _others(t)) for t in fillable])
    found = lacking.withColumn("person", person).join(agreed, "person")
    value = lambda t: F.when(F.col("person.filled") == TRAITS[t], F.col("value")).otherwise(F.col(f"{t}_"))
    return found.select("at.file_id", "at.line_no", F.col("person.filled").alias("filled"), merge_names(value("name"), F.col("second_"), value("last")).alias("customer"),
                        "birthdate", value("day").cast("date").alias("birthday"), value("nation").alias("nationality"), strip_symbols("sex").alias("sex"),
                        route_of(route_key("platform"), sources).alias("route"))


def rescue_incomplete_registrations(spark: SparkSession, data_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Complete registrations that lack one required field and load those of known sources."""
    wh, run_ts = new_warehouse(spark, "rescued"), run_ts or now_ts()
    routes = read_routes(spark, data_dir, wh)
    rows = completed_records(raw_records(spark, data_dir), [s for s, _ in routes]).withColumn("_created_at", run_timestamp(run_ts))
    loaded = load_rows(spark, data_dir, wh, rows, new_run_id(run_ts), run_ts, routes)
    return loaded.select("file_id", "line_no", "filled", "customer", "birthday", "nationality", "sex", "route")
