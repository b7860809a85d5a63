"""Reports on delivered files and on the history of load runs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordprep.functions.dates import normalize_date
from recordprep.functions.records import field, split_fields
from recordprep.functions.text import route_key, route_of
from recordprep.operators.cleansing import all_present
from recordprep.plans.common import sources
from recordprep.sources.lines import EXPECTED_HEADER, RECORD_FIELDS
from recordprep.sources.tables import read_table

BOM = "\ufeff"  # byte-order mark that may open a file


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """File names delivered more than once, and whether all copies hold the same lines.

    Lines are grouped by file name, number and SHA-256 digest, and the copies
    agree when every such group holds every copy; the texts stay out of the shuffle.
    """
    files = read_table(spark, data_dir, "signup_files")
    names = (files.groupBy("file_name")
             .agg(F.count(F.lit(1)).alias("n_copies"),
                  F.min(F.struct("arrived_at", "file_id")).alias("_first"),
                  F.min("arrived_at").alias("first_arrived_at"),
                  F.max("arrived_at").alias("last_arrived_at"))
             .where(F.col("n_copies") >= 2))
    copies = files.select("file_id", "file_name").join(names.select("file_name", "n_copies"), "file_name")
    agree = (read_table(spark, data_dir, "reg_lines").select("file_id", "line_no", F.sha2("line", 256).alias("digest"))
             .join(copies, "file_id")
             .groupBy("file_name", "line_no", "digest")
             .agg(F.count(F.lit(1)).alias("n"), F.first("n_copies").alias("n_copies"))
             .groupBy("file_name").agg(F.bool_and(F.col("n") == F.col("n_copies")).alias("same")))
    return (names.join(agree, "file_name", "left")
            .select("file_name", "n_copies", F.col("_first.file_id").alias("first_file_id"),
                    "first_arrived_at", "last_arrived_at",
                    F.coalesce("same", F.lit(True)).alias("same_content")))


def file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, records, ragged, incomplete, kept, distinct, bad dates, routes."""
    src = sources(spark, data_dir)
    parts = split_fields("line")
    lines = read_table(spark, data_dir, "reg_lines").select(
        "file_id", (F.col("line_no") > 1).alias("is_record"), parts.alias("_p"))
    recs = lines.select("file_id", "is_record", (F.size("_p") != 7).alias("ragged"),
                        *[field(F.col("_p"), i).alias(n) for i, n in enumerate(RECORD_FIELDS)])
    recs = recs.withColumn("kept", F.col("is_record") & all_present())
    groups = (recs.groupBy("file_id", "is_record", "kept", *RECORD_FIELDS)
              .agg(F.count(F.lit(1)).alias("c"), F.count_if("ragged").alias("r")))
    route = route_of(route_key("platform"), src)
    bad = normalize_date("birthdate").isNull()
    kept = F.col("kept")

    def n(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("c"))), F.lit(0)).cast("bigint")

    per_file = groups.groupBy("file_id").agg(
        F.sum("c").cast("bigint").alias("n_lines"),
        n(F.col("is_record")).alias("n_records"),
        F.coalesce(F.sum(F.when(F.col("is_record"), F.col("r"))), F.lit(0)).cast("bigint").alias("n_ragged"),
        n(F.col("is_record") & ~kept).alias("n_incomplete"),
        n(kept).alias("n_kept"),
        F.count_if(kept).alias("n_distinct"),
        n(kept & bad).alias("n_bad_date"),
        *[F.count_if(kept & (route == F.lit(r))).alias(f"n_{r}") for r in ("facebook", "pinterest", "other")])
    cols = ["n_lines", "n_records", "n_ragged", "n_incomplete", "n_kept", "n_distinct", "n_bad_date",
            "n_facebook", "n_pinterest", "n_other"]
    files = read_table(spark, data_dir, "signup_files").select("file_id")
    return files.join(per_file, "file_id", "left").select(
        "file_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def export_delay_by_channel(spark: SparkSession, data_dir: str, max_delay: timedelta = timedelta(hours=24),
                            accuracy: int = 10_000) -> DataFrame:
    """Arrival delay after export per uploader channel label.

    Per channel (null when the label is unknown): files, files later than
    ``max_delay``, the median and 95th percentile of the delay in minutes
    and its maximum.  The percentiles are approximate with a rank error of
    about 1/``accuracy`` of the channel's files; they merge from per-task
    sketches, so one channel holding most files is no burden to one task.
    """
    us = F.expr("timestampdiff(MICROSECOND, exported_at, arrived_at)")
    minutes = us / F.lit(60_000_000.0)
    limit = int(max_delay.total_seconds() * 1_000_000)
    return (read_table(spark, data_dir, "signup_files")
            .select("platform_hint", us.alias("_us"), minutes.alias("_min"))
            .groupBy("platform_hint")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.count_if(F.col("_us") > F.lit(limit)).alias("n_late"),
                 F.percentile_approx("_min", [0.5, 0.95], accuracy).alias("_q"),
                 F.max("_min").alias("max_delay_minutes"))
            .select("platform_hint", "n_files", "n_late",
                    F.col("_q")[0].alias("median_delay_minutes"), F.col("_q")[1].alias("p95_delay_minutes"),
                    "max_delay_minutes"))


def file_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header, byte-order-mark flag and byte size of each file against its metadata."""
    per_file = (read_table(spark, data_dir, "reg_lines")
                .groupBy("file_id")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.octet_length("line")).alias("bytes"),
                     F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header")))
    files = read_table(spark, data_dir, "signup_files")
    j = files.join(per_file, "file_id", "left")
    has_lines = F.col("n").isNotNull()
    header = F.regexp_replace("header", "^" + BOM, "")
    term = F.when(F.col("line_ending") == "CRLF", 2).when(F.col("line_ending") == "LF", 1)
    return j.select(
        "file_id",
        F.coalesce(has_lines & (header == F.lit(EXPECTED_HEADER)), F.lit(False)).alias("header_ok"),
        F.coalesce(has_lines & (F.col("has_bom") == F.startswith("header", F.lit(BOM))),
                   F.lit(False)).alias("bom_ok"),
        F.coalesce(has_lines & (F.col("n_bytes") == F.col("bytes") + F.col("n") * term),
                   F.lit(False)).alias("size_ok"))


def _attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (run, file) the run tried; a repeat inside one list counts once."""
    runs = read_table(spark, data_dir, "load_runs")
    return (runs.select("run_id", "started_at", "status", F.explode("file_ids").alias("file_id"))
            .dropDuplicates(["run_id", "file_id"]))


def files_pending_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files that no load run has attempted."""
    tried = _attempts(spark, data_dir).select("file_id")
    return (read_table(spark, data_dir, "signup_files").join(tried, "file_id", "left_anti")
            .select("file_id", "file_name", "arrived_at"))


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files attempted but never loaded by a successful run, with their last attempt."""
    per_file = (_attempts(spark, data_dir).groupBy("file_id")
                .agg(F.count(F.lit(1)).alias("attempts"),
                     F.bool_or(F.col("status") == "succeeded").alias("_ok"),
                     F.max(F.struct("started_at", "run_id", "status")).alias("_last"))
                .where(~F.col("_ok")))
    files = read_table(spark, data_dir, "signup_files").select("file_id", "file_name")
    return per_file.join(files, "file_id", "left").select(
        "file_id", "file_name", "attempts", F.col("_last.run_id").alias("last_run_id"),
        F.col("_last.status").alias("last_status"))


def run_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, file slots and mean duration per run outcome."""
    secs = F.expr("timestampdiff(MICROSECOND, started_at, finished_at)") / F.lit(1e6)
    return (read_table(spark, data_dir, "load_runs").groupBy("status")
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 F.coalesce(F.sum(F.size("file_ids")), F.lit(0)).cast("bigint").alias("n_file_slots"),
                 F.avg(secs).alias("avg_seconds")))


def review_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and share judged the same person, per reviewer."""
    same_side = (F.col("file_id_a") == F.col("file_id_b")) & (F.col("line_no_a") == F.col("line_no_b"))
    return (read_table(spark, data_dir, "pair_reviews").groupBy("reviewer")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.count_if("same_person").alias("n_same"),
                 F.count_if(same_side).alias("n_identical_pair"))
            .select("reviewer", "n_reviews", "n_same",
                    (F.col("n_same") / F.col("n_reviews")).alias("same_share"), "n_identical_pair"))
