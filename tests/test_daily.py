"""Daily runs and backfills over a small hand-made data folder."""

import datetime
import os

from pyspark.sql import functions as F

from recordprep.operators.schema import output_schema
from recordprep.plans import incremental
from recordprep.plans.common import lines, routes
from recordprep.plans.incremental import incremental_registration_load
from recordprep.plans.loads import daily_backfill, load_registrations, registration_load_day
from recordprep.plans.warehouse import new_warehouse
from recordprep.sources.tables import read_table
from tests.test_cleansing import lines_frame

D = datetime.date

# Made-up deliveries: (file_id, arrival, data lines).
DELIVERIES = [
    (1, "2026-03-01 09:00:00", ["Ann;;Lee;1990-01-02;US;f;facebook", "Bo;;Kim;1980-03-02;UK;m;pinterest"]),
    (2, "2026-03-01 18:00:00", ["Ann;;Lee;1990-01-02;US;f;facebook", "Cy;;Ng;1970-01-01;AU;f;mail"]),
    (3, "2026-03-02 10:00:00", ["Di;;Ox;1990-02-30;US;f;facebook", "Ed;;Fu;1960-06-06;CA;m;facebook"]),
    (4, "2026-03-04 07:30:00", ["Fay;;Go;04/05/1977;US;f;PINTEREST"]),
]


def data_folder(spark, root):
    delivered = None
    for file_id, arrived, rows in DELIVERIES:
        df = lines_frame(spark, rows, file_id=file_id, arrived=arrived)
        delivered = df if delivered is None else delivered.unionByName(df)
    delivered.write.parquet(os.path.join(root, "reg_lines.parquet"))
    spark.createDataFrame([("facebook", "facebook_data", True), ("pinterest", "pinterest_data", True),
                           ("mail", None, False)], "source string, target_table string, active boolean") \
        .write.parquet(os.path.join(root, "platform_routes.parquet"))
    spark.createDataFrame([(1, "customer", "STRING"), (2, "birthday", "DATE"), (3, "nationality", "STRING"),
                           (4, "sex", "STRING"), (5, "_created_at", "DATETIME")],
                          "position int, column_name string, type_name string") \
        .write.parquet(os.path.join(root, "output_columns.parquet"))
    return root


def test_day_load_reads_only_that_day(spark, tmp_dir):
    d = data_folder(spark, tmp_dir)
    rows = registration_load_day(spark, d, D(2026, 3, 1)).collect()
    assert sorted((r.customer, r.route) for r in rows) == [("Ann Lee", "facebook"), ("Bo Kim", "pinterest")]
    assert registration_load_day(spark, d, D(2026, 3, 2)).count() == 0
    assert registration_load_day(spark, d, D(2026, 3, 3)).count() == 0
    assert [r.customer for r in registration_load_day(spark, d).collect()] == ["Fay Go"]


def test_backfill_runs_each_day_alone(spark, tmp_dir):
    d = data_folder(spark, tmp_dir)
    wh = new_warehouse(spark, "t_backfill")
    rows = daily_backfill(spark, d, wh=wh, run_id="bf").collect()
    assert sorted((str(r.run_day), r.customer) for r in rows) == [
        ("2026-03-01", "Ann Lee"), ("2026-03-01", "Bo Kim"), ("2026-03-04", "Fay Go")]
    status = {r.run_id: (r.status, r.n_rows) for r in wh.read_status(spark).collect()}
    assert status == {"bf-2026-03-01": ("succeeded", 2), "bf-2026-03-02": ("failed", 0),
                      "bf-2026-03-03": ("succeeded", 0), "bf-2026-03-04": ("succeeded", 1)}
    reports = spark.read.text(f"{wh.report_dir}/daily")
    day1 = {r.value for r in reports.where(F.col("run_day") == "2026-03-01").collect()}
    assert day1 == {"Total count: 3", "Facebook count: 1", "Pinterest count: 1", "other count: 1"}
    assert reports.where(F.col("run_day") == "2026-03-03").count() == 4
    daily_backfill(spark, d, first=D(2026, 3, 1), last=D(2026, 3, 1), wh=wh, run_id="again")
    reports = spark.read.text(f"{wh.report_dir}/daily")
    assert reports.where(F.col("run_day") == "2026-03-01").count() == 4
    assert reports.count() == 12  # the failed day has none
    assert spark.table(wh.table("facebook_data")).count() == 2


def with_file_tables(spark, root, succeeded=()):
    """Add the delivered-file list and a run history in which ``succeeded`` files were loaded."""
    spark.createDataFrame([(f, datetime.datetime.fromisoformat(a)) for f, a, _ in DELIVERIES],
                          "file_id bigint, arrived_at timestamp") \
        .write.parquet(os.path.join(root, "signup_files.parquet"))
    spark.createDataFrame([(1, "succeeded", list(succeeded)), (2, "failed", [2, 3, 4])],
                          "run_id bigint, status string, file_ids array<bigint>") \
        .write.parquet(os.path.join(root, "load_runs.parquet"))
    return root


def test_incremental_load_skips_loaded_files_and_rejects_whole_files(spark, tmp_dir):
    d = with_file_tables(spark, data_folder(spark, tmp_dir), succeeded=[1])
    wh = new_warehouse(spark, "t_incr")
    rows = incremental_registration_load(spark, d, wh=wh, run_id="i1").collect()
    assert sorted((r.file_id, r.customer) for r in rows) == [(2, "Ann Lee"), (4, "Fay Go")]
    log = {r.file_id: (r.status, r.n_rows) for r in
           spark.read.parquet(wh.file_log_path).where(F.col("status") != "pending").collect()}
    assert log == {2: ("accepted", 1), 3: ("rejected", 0), 4: ("accepted", 1)}
    assert incremental_registration_load(spark, d, wh=wh, run_id="i2").count() == 0
    assert spark.table(wh.table("facebook_data")).count() == 1
    assert spark.table(wh.table("pinterest_data")).count() == 1
    status = {r.run_id: (r.status, r.n_rows) for r in wh.read_status(spark).collect()}
    assert status == {"i1": ("succeeded", 2), "i2": ("succeeded", 0)}


def test_batch_and_incremental_loads_share_tables(spark, tmp_dir):
    d = with_file_tables(spark, data_folder(spark, tmp_dir), succeeded=[1, 2])
    wh = new_warehouse(spark, "t_shared")
    ts = datetime.datetime(2026, 3, 5, 1, 2, 3)
    schema = output_schema(read_table(spark, d, "output_columns"))
    batch = load_registrations(spark, lines(spark, d).where("file_id <= 2"), routes(spark, d), schema, wh, "b1", ts)
    assert batch.n_rows == 2
    assert [r.customer for r in incremental_registration_load(spark, d, wh=wh, run_ts=ts).collect()] == ["Fay Go"]
    assert incremental_registration_load(spark, d, wh=wh, run_ts=ts).count() == 0
    assert spark.table(wh.table("facebook_data")).count() == 1
    assert spark.table(wh.table("pinterest_data")).count() == 2


def test_incremental_load_resumes_a_stopped_run_without_repeats(spark, tmp_dir):
    d = with_file_tables(spark, data_folder(spark, tmp_dir))
    wh = new_warehouse(spark, "t_resume")
    stopped = incremental.plan_run(spark, d, wh, run_id="s1")
    incremental.execute_run(spark, d, wh, stopped)
    assert spark.table(wh.table("facebook_data")).count() == 2
    rows = incremental_registration_load(spark, d, wh=wh, run_id="s2").collect()
    assert sorted((r.file_id, r.customer) for r in rows) == [(1, "Ann Lee"), (1, "Bo Kim"), (2, "Ann Lee"),
                                                              (4, "Fay Go")]
    assert spark.table(wh.table("facebook_data")).count() == 2
    assert spark.table(wh.table("pinterest_data")).count() == 2
    assert {r.run_id for r in wh.read_status(spark).collect()} == {"s1"}
    assert incremental_registration_load(spark, d, wh=wh).count() == 0
    assert spark.table(wh.table("facebook_data")).count() == 2
