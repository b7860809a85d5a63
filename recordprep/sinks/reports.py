"""Text reports and the run audit table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordprep.operators.cleansing import run_timestamp

# Columns of the run audit table.
RUN_STATUS_SCHEMA = [("run_id", "string"), ("run_ts", "timestamp_ntz"),
                     ("status", "string"), ("n_rows", "bigint")]


def write_count_reports(reports: DataFrame, report_dir: str) -> None:
    """One one-line text output ``count_<label>`` per label, replacing the last run's.

    ``reports`` has ``label`` and ``value`` and a handful of rows.  The
    reports are tiny, independent jobs, so they are submitted concurrently.
    """
    labels = [r["label"] for r in reports.select("label").collect()]

    def write(label: str) -> None:
        (reports.where(F.col("label") == F.lit(label)).select("value").coalesce(1)
         .write.mode("overwrite").text(f"{report_dir}/count_{label.lower()}"))

    run_concurrently([lambda lab=lab: write(lab) for lab in labels])


def run_concurrently(jobs: list, max_workers: int = 8) -> None:
    """Run small, independent Spark jobs from several driver threads and wait for all."""
    if len(jobs) <= 1:
        for job in jobs:
            job()
        return
    with ThreadPoolExecutor(max_workers=min(max_workers, len(jobs))) as pool:
        for f in [pool.submit(job) for job in jobs]:
            f.result()


def write_text_lines(df: DataFrame, col: str, path: str, suffix: str = ".txt",
                     mode: str = "overwrite") -> None:
    """One line per row, no header and no quoting, in sharded files ending in ``suffix``.

    NULL becomes an empty line.  Spark's text writer keeps empty lines (the
    CSV writer drops them) but always names its shards ``.txt``, so for
    another suffix the shards this call just committed are renamed.
    """
    text = F.coalesce(F.col(col).cast("string"), F.lit(""))
    df.select(text.alias("value")).write.mode(mode).text(path)
    if suffix != ".txt":
        rename_suffix(df.sparkSession, path, ".txt", suffix)


def rename_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Rename the part files of ``folder`` ending in ``old`` to end in ``new``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = [s.getPath() for s in fs.listStatus(root)]
    parts = [p for p in parts if p.getName().startswith("part-") and p.getName().endswith(old)]
    run_concurrently([lambda p=p: fs.rename(p, jvm.org.apache.hadoop.fs.Path(root, p.getName()[: -len(old)] + new))
                      for p in parts])


def status_row(spark: SparkSession, run_id: str, run_ts: datetime, status: str, n_rows: int | None) -> DataFrame:
    return spark.range(1).select(F.lit(run_id).alias("run_id"), run_timestamp(run_ts).alias("run_ts"),
                                 F.lit(status).alias("status"), F.lit(n_rows).cast("bigint").alias("n_rows"))


def record_status(spark: SparkSession, audit_path: str, run_id: str, run_ts: datetime,
                  status: str, n_rows: int | None) -> None:
    """Append one status row to the audit table at ``audit_path``."""
    status_row(spark, run_id, run_ts, status, n_rows).coalesce(1).write.mode("append").parquet(audit_path)
