"""The batch, lenient, incremental and backfill loads on small hand-made line tables."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from recordprep.plans import loads
from recordprep.plans.loads import LoadFailed, load_registrations, _unit_load
from recordprep.plans.targets import merge_rows, new_distinct_rows, read_targets
from recordprep.plans.warehouse import PARTITION_COLS, new_warehouse
from recordprep.sinks.catalog import ensure_table
from recordprep.sources.lines import records
from tests.test_cleansing import lines_frame

ROUTES = [("facebook", "facebook_data"), ("pinterest", "pinterest_data")]
SCHEMA = [("customer", "string"), ("birthday", "date"), ("nationality", "string"), ("sex", "string"),
          ("_created_at", "timestamp_ntz")]
RUN_TS = datetime.datetime(2026, 5, 6, 7, 8, 9)

# Made-up registration lines.
GOOD = ["Ann;;Lee;1990-01-02;US;f;facebook", "Bo;;Kim;02/03/1980;UK;m;PIN#terest", "Cy;;Ng;1970-01-01;AU;f;mail",
        "Ann;;Lee;1990-01-02;US;f;facebook"]
BAD = GOOD + ["Di;;Ox;1990-02-30;US;f;facebook"]


def read_report(spark, wh, label):
    return spark.read.text(f"{wh.report_dir}/count_{label}").first().value


def test_successful_load_then_rerun_appends_again(spark):
    wh = new_warehouse(spark, "t_load")
    lines = lines_frame(spark, GOOD)
    out = load_registrations(spark, lines, ROUTES, SCHEMA, wh, "r1", RUN_TS)
    assert out.status == "succeeded" and out.n_rows == 2
    got = {(r.customer, r.route, r._ingest_date) for r in out.appended.collect()}
    assert got == {("Ann Lee", "facebook", datetime.date(2026, 5, 6)), ("Bo Kim", "pinterest", datetime.date(2026, 5, 6))}
    assert read_report(spark, wh, "total") == "Total count: 3"
    assert read_report(spark, wh, "other") == "other count: 1"
    load_registrations(spark, lines, ROUTES, SCHEMA, wh, "r2", RUN_TS)
    assert spark.table(wh.table("facebook_data")).count() == 2
    assert read_targets(spark, wh, ROUTES, SCHEMA).count() == 4
    assert read_report(spark, wh, "facebook") == "Facebook count: 1"
    status = {(r.run_id, r.status, r.n_rows) for r in wh.read_status(spark).collect()}
    assert status == {("r1", "succeeded", 2), ("r2", "succeeded", 2)}


def test_unreadable_date_fails_before_any_write(spark):
    wh = new_warehouse(spark, "t_fail")
    with pytest.raises(LoadFailed):
        load_registrations(spark, lines_frame(spark, BAD), ROUTES, SCHEMA, wh, "bad", RUN_TS)
    assert [(r.status, r.n_rows) for r in wh.read_status(spark).collect()] == [("failed", 0)]
    assert not os.path.exists(wh.report_dir.removeprefix("file:"))
    assert not os.path.exists(wh.table_location("facebook_data").removeprefix("file:"))


def test_lenient_load_quarantines_bad_dates(spark):
    wh = new_warehouse(spark, "t_lenient")
    out = load_registrations(spark, lines_frame(spark, BAD), ROUTES, SCHEMA, wh, "len", RUN_TS, lenient=True)
    assert out.n_rows == 2
    assert all(r.birthday is not None for r in out.appended.collect())
    q = spark.read.parquet(wh.quarantine_path("birthdates/len")).collect()
    assert [(r.line_no, r.birthdate) for r in q] == [(6, "1990-02-30")]


@pytest.mark.parametrize("stop, status", [(RuntimeError, "failed"), (KeyboardInterrupt, "unknown")])
@pytest.mark.parametrize("step", ["write_count_reports", "record_status"])
def test_retry_after_a_stop_leaves_each_row_once(spark, monkeypatch, stop, status, step):
    wh = new_warehouse(spark, "t_retry")
    lines = lines_frame(spark, GOOD)
    real = getattr(loads, step)

    def broken(*args):
        if "failed" in args:
            return real(*args)
        raise stop("made-up stop")

    with monkeypatch.context() as m:
        m.setattr(loads, step, broken)
        with pytest.raises(stop):
            load_registrations(spark, lines, ROUTES, SCHEMA, wh, "stopped", RUN_TS)
    if step == "write_count_reports":
        assert [(r.run_id, r.status) for r in wh.read_status(spark).collect()] == [("stopped", status)]
    assert read_targets(spark, wh, ROUTES, SCHEMA).count() == 0
    load_registrations(spark, lines, ROUTES, SCHEMA, wh, "fresh", RUN_TS)
    assert read_targets(spark, wh, ROUTES, SCHEMA).count() == 2
    load_registrations(spark, lines, ROUTES, SCHEMA, wh, "stopped", RUN_TS)
    assert read_targets(spark, wh, ROUTES, SCHEMA).count() == 4
    assert spark.table(wh.table("facebook_data")).count() == 2
    with pytest.raises(ValueError, match="already succeeded"):
        load_registrations(spark, lines, ROUTES, SCHEMA, wh, "stopped", RUN_TS)


def test_tables_survive_a_lost_catalog_entry(spark):
    wh = new_warehouse(spark, "t_survive")
    load_registrations(spark, lines_frame(spark, GOOD), ROUTES, SCHEMA, wh, "s1", RUN_TS)
    spark.sql(f"DROP TABLE {wh.table('facebook_data')}")
    ensure_table(spark, wh.table("facebook_data"), SCHEMA, PARTITION_COLS, wh.table_location("facebook_data"))
    assert spark.table(wh.table("facebook_data")).count() == 1
    load_registrations(spark, lines_frame(spark, GOOD), ROUTES, SCHEMA, wh, "s2", RUN_TS)
    assert spark.table(wh.table("facebook_data")).count() == 2


def test_per_file_units_reject_whole_files(spark):
    wh = new_warehouse(spark, "t_units")
    lines = lines_frame(spark, GOOD, file_id=1).unionByName(lines_frame(spark, BAD, file_id=2))
    accepted, stats = _unit_load(spark, records(lines, keep=["file_id"]), "file_id", ROUTES, SCHEMA, wh,
                                 "u1", RUN_TS)
    assert {r.file_id for r in accepted.collect()} == {1}
    assert accepted.count() == 2
    assert {r.file_id: r.n_bad for r in stats.collect()} == {1: 0, 2: 1}


def test_merge_adds_only_new_rows(spark):
    wh = new_warehouse(spark, "t_merge")
    rows = (load_registrations(spark, lines_frame(spark, GOOD), ROUTES, SCHEMA, wh, "m0", RUN_TS).appended)
    later = rows.withColumn("_created_at", F.lit("2027-01-01 00:00:00").cast("timestamp_ntz"))
    assert merge_rows(spark, wh, ROUTES, SCHEMA, later) == 0
    null_day = spark.createDataFrame(
        [("Eve", None, "US", "f", RUN_TS, "facebook", datetime.date(2026, 5, 6))] * 2,
        "customer string, birthday date, nationality string, sex string, _created_at timestamp_ntz, "
        "route string, _ingest_date date")
    assert merge_rows(spark, wh, ROUTES, SCHEMA, null_day) == 1
    assert merge_rows(spark, wh, ROUTES, SCHEMA, null_day) == 0
    assert read_targets(spark, wh, ROUTES, SCHEMA).count() == 3
    assert new_distinct_rows(null_day, read_targets(spark, wh, ROUTES, SCHEMA)).count() == 0


def test_only_the_chosen_files_load(spark):
    wh = new_warehouse(spark, "t_restrict")
    lines = lines_frame(spark, GOOD, file_id=1).unionByName(lines_frame(spark, GOOD, file_id=2))
    only = spark.createDataFrame([(2,)], "file_id bigint")
    from recordprep.sources.lines import complete_records
    accepted, _ = _unit_load(spark, complete_records(lines.join(only, "file_id", "left_semi"), keep=["file_id"]),
                             "file_id", ROUTES, SCHEMA, wh, "r", RUN_TS)
    assert {r.file_id for r in accepted.collect()} == {2}
