"""Record-level views of the registration job, each over all delivered lines.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
Most are narrow projections of the line table; only de-duplication and
the per-file joins shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordprep.functions.dates import normalize_date
from recordprep.functions.records import split_fields
from recordprep.functions.text import capitalize_first, route_key, route_of, strip_symbols
from recordprep.operators import cleansing as C
from recordprep.operators import routing as R
from recordprep.operators.python_udf import map_rows
from recordprep.operators.schema import conform, output_schema, to_json_text
from recordprep.plans.common import cleansed, complete, lines, now_ts, raw_records, sources
from recordprep.sources.lines import RECORD_FIELDS, REQUIRED_FIELDS
from recordprep.sinks.reports import write_count_reports
from recordprep.sinks.storage import new_work_dir
from recordprep.sources.tables import read_table

NAME_FIELDS = ["name", "second_name", "lastname", "nationality", "sex", "platform"]


def scan_registration_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line as seven raw text fields and its piece count."""
    return raw_records(spark, data_dir)


def is_complete(record: dict) -> bool:
    """Whether all required fields of a raw record hold text."""
    return all(record[f] for f in REQUIRED_FIELDS)


def with_full_name(record: dict) -> dict:
    """A record's place in its file, with the non-empty names as delivered, joined by one space."""
    names = [record[f] for f in ("name", "second_name", "lastname") if record[f]]
    return {"file_id": record["file_id"], "line_no": record["line_no"], "customer": " ".join(names),
            "n_fields": record["n_fields"]}


def python_row_map(spark: SparkSession, data_dir: str, keep: Callable[[dict], bool] = is_complete,
                   change: Callable[[dict], dict] = with_full_name,
                   schema: str = "file_id bigint, line_no bigint, customer string, n_fields int") -> DataFrame:
    """Raw records filtered and reshaped by two Python functions that each see a whole record."""
    return map_rows(scan_registration_files(spark, data_dir), lambda r: change(r) if keep(r) else None, schema)


def split_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line, headers included, as its ordered list of pieces."""
    parts = split_fields("line")
    return lines(spark, data_dir).select(
        "file_id", "line_no", parts.alias("parts"), F.size(parts).cast("int").alias("n_fields"))


def ragged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines without exactly seven pieces, with the line text."""
    ln = lines(spark, data_dir).where(F.col("line_no") > 1)
    n = F.size(split_fields("line")).cast("int")
    return ln.select("file_id", "line_no", n.alias("n_fields"), "line").where(F.col("n_fields") != 7)


def _quarantined(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new quarantine folder under the shared root, read back."""
    path = new_work_dir(df.sparkSession, f"quarantine-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ragged_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine ragged data lines with the name of the file they came from."""
    files = read_table(spark, data_dir, "signup_files").select("file_id", "file_name")
    return _quarantined(ragged_lines(spark, data_dir).join(files, "file_id", "left")
                        .select("file_id", "file_name", "line_no", "n_fields", "line"), "ragged")


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose required fields are non-empty in the raw text."""
    return complete(spark, data_dir).select("file_id", "line_no", *RECORD_FIELDS)


def distinct_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct complete raw records over all files, with their copy counts."""
    kept = complete(spark, data_dir).select(*RECORD_FIELDS)
    return C.distinct_raw(kept)


def capitalize_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_records(spark, data_dir).select(
        "file_id", "line_no", "name", capitalize_first("name").alias("name_cap"))


def strip_noise_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_records(spark, data_dir).select(
        "file_id", "line_no",
        *[strip_symbols(f).alias(f) if f != "birthdate" else F.col(f) for f in RECORD_FIELDS])


def merge_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_records(spark, data_dir).select("file_id", "line_no", C.customer_name().alias("customer"))


def normalize_birthdate(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_records(spark, data_dir).select(
        "file_id", "line_no", "birthdate", normalize_date("birthdate").alias("birthday"))


def unparseable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete records whose birthdate cannot be read."""
    kept = complete(spark, data_dir)
    return kept.where(normalize_date("birthdate").isNull()).select("file_id", "line_no", "birthdate")


def unparseable_birthdates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine complete records whose birthdate cannot be read, with the name of their file."""
    files = read_table(spark, data_dir, "signup_files").select("file_id", "file_name")
    return _quarantined(unparseable_records(spark, data_dir).join(files, "file_id", "left")
                        .select("file_id", "file_name", "line_no", "birthdate"), "birthdates")


def cleansed_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered registrations cleansed and routed as one run."""
    return cleansed(spark, data_dir)


def add_load_time(spark: SparkSession, data_dir: str, run_ts: datetime | None = None) -> DataFrame:
    return C.add_load_time(cleansed(spark, data_dir), run_ts or now_ts())


def route_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch of every raw record from its cleaned, lower-cased platform."""
    key = route_key("platform")
    return raw_records(spark, data_dir).select(
        "file_id", "line_no", "platform", key.alias("route_key"),
        route_of(key, sources(spark, data_dir)).alias("route"))


def route_match(spark: SparkSession, data_dir: str, source: str = "facebook") -> DataFrame:
    return R.route_match(cleansed(spark, data_dir), source.lower())


def route_other(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.route_other(cleansed(spark, data_dir))


def conform_output_schema(spark: SparkSession, data_dir: str, source: str = "facebook",
                          run_ts: datetime | None = None) -> DataFrame:
    """One branch's rows in the declared, ordered, typed target schema."""
    schema = output_schema(read_table(spark, data_dir, "output_columns"))
    rows = C.add_load_time(R.route_match(cleansed(spark, data_dir), source.lower()), run_ts or now_ts())
    return conform(rows, schema)


def shape_output_json(spark: SparkSession, data_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Rows bound for the target tables as JSON objects, beside their route."""
    src = sources(spark, data_dir)
    rows = C.add_load_time(cleansed(spark, data_dir), run_ts or now_ts()).where(F.col("route").isin(*src))
    return to_json_text(rows, ["customer", "birthday", "nationality", "sex", "_created_at"],
                        keep=["route"])


def count_global(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.count_rows(cleansed(spark, data_dir))


def config_driven_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per active configured source plus the remainder, empty branches included."""
    config = R.route_config(read_table(spark, data_dir, "platform_routes"))
    srcs = [s for s, _ in config]
    counts = R.branch_counts(cleansed(spark, data_dir), srcs)
    targets = spark.createDataFrame([(s, t) for s, t in config] + [(R.OTHER, None)],
                                    "route string, target_table string")
    return counts.join(F.broadcast(targets), "route").select("route", "target_table", "n_rows")


def route_count_reports(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Four labelled counts: Total, one per source, and other.

    Each count is also written as a one-line text report ``count_<label>``
    under ``report_dir`` (a fresh shared folder by default), replacing any
    earlier report of that name.  The counts are computed once, in one
    global aggregate, and the returned rows are read back from it.
    """
    counts = R.count_reports(cleansed(spark, data_dir), sources(spark, data_dir))
    out = report_dir or new_work_dir(spark, "route-counts")
    counts.write.mode("overwrite").parquet(f"{out}/counts")
    written = spark.read.parquet(f"{out}/counts")
    write_count_reports(written, out)
    return written


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """At most ``n`` cleansed rows for a person to look at."""
    return cleansed(spark, data_dir).select("customer", "birthday", "nationality", "sex", "route").limit(n)
