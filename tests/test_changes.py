"""Loads that change what the target tables hold: retries, erasures, rebuilt tables, quarantine and recovered records."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from recordprep.operators.routing import branch_counts, count_reports
from recordprep.plans import corrections, loads, quarantine
from recordprep.plans.common import routes as read_routes
from recordprep.plans.corrections import completed_records, correct_misread_birthdates, corrected_file_load, day_first_where_shown, with_both_readings
from recordprep.plans.erasure import erase, erasure_log, finish_erasures, run_outcomes, undo_run
from recordprep.plans.loads import load_into, load_registrations
from recordprep.plans.onboarding import onboard_source
from recordprep.plans.quarantine import quarantined, read_date, work_off
from recordprep.plans.targets import read_targets
from recordprep.plans.warehouse import new_warehouse
from recordprep.sinks.catalog import partitions
from recordprep.sources.lines import records
from tests.test_cleansing import lines_frame
from tests.test_daily import data_folder
from tests.test_loads import GOOD, ROUTES, RUN_TS, SCHEMA

D = datetime.date
LATER = RUN_TS + datetime.timedelta(days=1)


def files_of(folder):
    return {os.path.join(at, f): os.path.getmtime(os.path.join(at, f)) for at, _, names in os.walk(folder.removeprefix("file:")) for f in names}


def names(df):
    return sorted(r.customer for r in df.select("customer").collect())


@pytest.mark.parametrize("run_ts", [RUN_TS, LATER])
def test_retry_with_corrected_lines_keeps_no_earlier_row(spark, monkeypatch, run_ts):
    wh = new_warehouse(spark, "t_corrected")
    first = GOOD + ["Di;;Ox;1990-02-30;US;f;facebook"]
    with monkeypatch.context() as m:
        m.setattr(loads, "write_count_reports", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_registrations(spark, lines_frame(spark, first), ROUTES, SCHEMA, wh, "r", RUN_TS, lenient=True)
    corrected = ["Bo;;Kim;02/03/1980;UK;m;pinterest"]  # no row for the other table, and nothing to set aside
    out = load_registrations(spark, lines_frame(spark, corrected), ROUTES, SCHEMA, wh, "r", run_ts, lenient=True)
    assert out.n_rows == 1 and names(out.appended) == ["Bo Kim"]
    assert names(read_targets(spark, wh, ROUTES, SCHEMA)) == ["Bo Kim"]
    assert spark.table(wh.table("facebook_data")).count() == 0
    assert quarantined(spark, wh).count() == 0


def test_sources_may_hold_quote_marks(spark):
    rows = spark.createDataFrame([("o'neil",), ("o'neil",), ("other",)], "route string")
    assert {tuple(r) for r in branch_counts(rows, ["o'neil", 'a"b\\']).collect()} == {("o'neil", 2), ('a"b\\', 0), ("other", 1)}
    assert {r.label: r.n for r in count_reports(rows, ["o'neil"]).collect()} == {"Total": 3, "O'neil": 2, "other": 1}


def load_people(spark, wh):
    load_registrations(spark, lines_frame(spark, GOOD), ROUTES, SCHEMA, wh, "r1", RUN_TS)
    load_registrations(spark, lines_frame(spark, GOOD[1:3]), ROUTES, SCHEMA, wh, "r2", LATER)


def test_erasure_rewrites_only_what_holds_the_person(spark):
    wh = new_warehouse(spark, "t_erase")
    load_people(spark, wh)
    before = files_of(wh.table_location("pinterest_data"))
    erase(spark, wh, ROUTES, SCHEMA, [("ANN lee", D(1990, 1, 2)), ("Ann Lee", D(1990, 1, 2)), ("Bo Kim", D(1999, 1, 1))])
    assert names(read_targets(spark, wh, ROUTES, SCHEMA)) == ["Bo Kim", "Bo Kim"]
    assert spark.table(wh.table("facebook_data")).count() == 0
    assert files_of(wh.table_location("pinterest_data")) == before
    assert {(r.state, r.route, r.n_rows) for r in erasure_log(spark, wh).collect()} == {("ready", "facebook", 1), ("done", "facebook", 1)}
    erase(spark, wh, ROUTES, SCHEMA, [("ann lee", D(1990, 1, 2))])
    assert erasure_log(spark, wh).count() == 2


def test_stopped_erasure_loses_nothing(spark, monkeypatch):
    wh = new_warehouse(spark, "t_erase_stop")
    load_people(spark, wh)
    real = type(wh).write_loads

    def half(self, routes, schema, rows):
        real(self, routes[1:], schema, rows)
        raise KeyboardInterrupt("made-up stop")

    other = GOOD[:1] + ["Eve;;Li;1970-01-01;US;f;facebook", "Ann;;Lee;1990-01-02;US;f;pinterest"]
    load_registrations(spark, lines_frame(spark, other), ROUTES, SCHEMA, wh, "r3", LATER)
    with monkeypatch.context() as m:
        m.setattr(type(wh), "write_loads", half)
        with pytest.raises(KeyboardInterrupt):
            erase(spark, wh, ROUTES, SCHEMA, [("Ann Lee", D(1990, 1, 2))])
    finish_erasures(spark, wh, ROUTES, SCHEMA)
    finish_erasures(spark, wh, ROUTES, SCHEMA)
    assert names(read_targets(spark, wh, ROUTES, SCHEMA)) == ["Bo Kim", "Bo Kim", "Eve Li"]


def test_undone_run_keeps_its_status(spark, monkeypatch):
    wh = new_warehouse(spark, "t_undo")
    load_registrations(spark, lines_frame(spark, GOOD), ROUTES, SCHEMA, wh, "good", RUN_TS)
    with monkeypatch.context() as m:
        m.setattr(loads, "write_count_reports", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            load_registrations(spark, lines_frame(spark, GOOD), ROUTES, SCHEMA, wh, "killed", RUN_TS)
    outcomes = lambda: {tuple(r) for r in run_outcomes(spark, wh, ROUTES, SCHEMA, ["good", "killed"]).collect()}
    good = {("good", s, "succeeded", 1) for s in ("facebook", "pinterest")}
    assert outcomes() == good | {("killed", s, "unknown", 1) for s in ("facebook", "pinterest")}
    undo_run(spark, wh, ROUTES, SCHEMA, "killed")
    assert outcomes() == good | {("killed", s, "unknown", 0) for s in ("facebook", "pinterest")}
    with pytest.raises(ValueError, match="nothing to undo"):
        undo_run(spark, wh, ROUTES, SCHEMA, "good")


def run_history(spark, root, rows):
    spark.createDataFrame(rows, "run_id bigint, status string, started_at timestamp_ntz, file_ids array<bigint>").write.parquet(f"{root}/load_runs.parquet")


@pytest.mark.parametrize("text,want", [
    ("07.03.02", D(2002, 7, 3)), ("14/01/59", D(1959, 1, 14)), ("2-1-27", D(2027, 2, 1)), ("2-2-27", D(1927, 2, 2)), ("1990-31-12", D(1990, 12, 31)),
    (" 29-2-00 ", D(2000, 2, 29)), ("29-2-26", None), ("2028-1-1", None), ("1-1-1", None), ("1-1-99x", None), ("", None), (None, None)])
def test_further_date_formats(spark, text, want):
    read = read_date(F.col("t"), quarantine.FURTHER_FORMATS, datetime.datetime(2027, 2, 1, 5))
    assert spark.createDataFrame([(text,)], "t string").select(read.alias("d")).first().d == want


def test_quarantine_is_worked_off_once(spark, monkeypatch):
    wh = new_warehouse(spark, "t_quarantine")
    bad = ["Di;;Ox;3.4.90;US;f;facebook", "Di;;Ox;3.4.90;US;;mail", "Ed;;Pi;unknown;US;f;facebook", "Ed;;Pi;unknown;US;f;face?book"]
    load_registrations(spark, lines_frame(spark, GOOD + bad), ROUTES, SCHEMA, wh, "r", RUN_TS, lenient=True)
    with monkeypatch.context() as m:
        m.setattr(type(wh), "publish", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            work_off(spark, wh, ROUTES, SCHEMA, "w0", LATER)
    assert quarantined(spark, wh).count() == 4
    judged = work_off(spark, wh, ROUTES, SCHEMA, "w1", LATER)
    assert sorted((r.customer, r.outcome) for r in judged.collect()) == [("Di Ox", "counted"), ("Di Ox", "loaded"), ("Ed Pi", "quarantined"), ("Ed Pi", "quarantined")]
    assert names(quarantined(spark, wh)) == ["Ed Pi", "Ed Pi"]
    assert work_off(spark, wh, ROUTES, SCHEMA, "w2", LATER).where("outcome <> 'quarantined'").count() == 0
    assert names(read_targets(spark, wh, ROUTES, SCHEMA)) == ["Ann Lee", "Bo Kim", "Di Ox"]
    assert quarantined(spark, wh).count() == 2


def test_onboarded_sources_stay_for_later_loads(spark, tmp_dir):
    data_folder(spark, tmp_dir)
    folder = f"{tmp_dir}/more"
    os.makedirs(folder)
    for name in ("reg_lines", "output_columns"):
        spark.read.parquet(f"{tmp_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([("facebook", "facebook_data", True), ("mail", "mail_data", False), ("kiosk", "kiosk_data", False)],
                          "source string, target_table string, active boolean").write.parquet(f"{folder}/platform_routes.parquet")
    spark.createDataFrame([(1, "a")], "file_id bigint, file_name string").write.parquet(f"{folder}/signup_files.parquet")
    wh = new_warehouse(spark, "t_onboard")
    onboard_source(spark, folder, "mail", wh=wh)
    onboard_source(spark, folder, "kiosk", wh=wh)
    assert [s for s, _ in read_routes(spark, folder, wh)] == ["facebook", "kiosk", "mail"]
    assert [s for s, _ in read_routes(spark, folder)] == ["facebook"]
    load_into(spark, folder, wh)
    assert spark.table(wh.table("mail_data")).where(F.col("_load_id").startswith("run-")).count() > 0


def test_latest_delivery_takes_the_place_of_earlier_ones(spark, tmp_dir, monkeypatch):
    data_folder(spark, tmp_dir)
    files = [(1, "a", datetime.datetime(2026, 1, 1)), (2, "b", datetime.datetime(2026, 1, 2)), (3, "a", datetime.datetime(2026, 1, 3))]
    deliver = lambda mode, rows: spark.createDataFrame(rows, "file_id bigint, file_name string, arrived_at timestamp_ntz").write.mode(mode).parquet(f"{tmp_dir}/signup_files.parquet")
    deliver("overwrite", files[:2])
    wh = new_warehouse(spark, "t_deliveries")
    assert {r.file_id for r in corrected_file_load(spark, tmp_dir, wh).collect()} == {1, 2}
    deliver("append", files[2:])
    with monkeypatch.context() as m:
        m.setattr(type(wh), "write_loads", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            corrected_file_load(spark, tmp_dir, wh)
    assert {r.file_id for r in read_targets(spark, wh, ROUTES, SCHEMA, ["_load_id"]).select(F.substring_index("_load_id", "-", -1).cast("int").alias("file_id")).collect()} == {1, 2}
    first, again = ([tuple(r) for r in corrected_file_load(spark, tmp_dir, wh).collect()] for _ in range(2))
    assert sorted(map(str, first)) == sorted(map(str, again)) and {r[0] for r in first} <= {2, 3} and len(first) > 0
    assert wh.read_status(spark).where("status = 'succeeded'").count() == 3


def test_deliveries_of_a_day_share_a_partition_until_one_is_replaced(spark, tmp_dir):
    day, later = datetime.datetime(2026, 1, 1, 8), datetime.datetime(2026, 1, 3)
    line = lambda file, no, text: (file, no, text, day)
    lines = [line(f, no, text) for f in (1, 2, 3) for no, text in enumerate(["header", f"Ann{f};;Lee;1990-01-02;US;f;facebook", f"Bo{f};;Kim;unknown;UK;m;facebook"], 1)]
    spark.createDataFrame(lines, "file_id bigint, line_no bigint, line string, arrived_at timestamp_ntz").write.parquet(f"{tmp_dir}/reg_lines.parquet")
    spark.createDataFrame([("facebook", "facebook_data", True)], "source string, target_table string, active boolean").write.parquet(f"{tmp_dir}/platform_routes.parquet")
    declared = {"string": "STRING", "date": "DATE", "timestamp_ntz": "DATETIME"}
    spark.createDataFrame([(i, n, declared[t]) for i, (n, t) in enumerate(SCHEMA)], "position int, column_name string, type_name string").write.parquet(f"{tmp_dir}/output_columns.parquet")
    deliver = lambda rows: spark.createDataFrame(rows, "file_id bigint, file_name string, arrived_at timestamp_ntz").write.mode("append").parquet(f"{tmp_dir}/signup_files.parquet")
    wh, routes = new_warehouse(spark, "t_shared"), [("facebook", "facebook_data")]
    held = lambda df: {(r.file_id, r.customer, r._created_at) for r in df.collect()}
    deliver([(1, "a", day), (2, "b", day)])
    assert held(corrected_file_load(spark, tmp_dir, wh)) == {(1, "Ann1 Lee", day), (2, "Ann2 Lee", day)}
    assert len(partitions(spark, wh.table("facebook_data"))) == 1
    erase(spark, wh, routes, SCHEMA, [("nobody", D(1990, 1, 2)), ("Ann2 Lee", D(1990, 1, 2))])
    deliver([(3, "b", later)])
    assert held(corrected_file_load(spark, tmp_dir, wh)) == {(1, "Ann1 Lee", day), (3, "Ann3 Lee", later)}
    assert names(spark.table(wh.table("facebook_data"))) == ["Ann1 Lee", "Ann3 Lee"]
    assert {r.run_id: r.n_rows for r in wh.read_status(spark).collect()} == {"delivery-1": 1, "delivery-2": 1, "delivery-3": 1}
    assert names(quarantined(spark, wh)) == ["Bo1 Kim", "Bo2 Kim", "Bo3 Kim"]


def test_day_comes_first_only_where_other_rows_show_it(spark):
    rows = [("Ann", "03.04.1990", D(1990, 3, 4)), ("ANN", "1990-04-03", D(1990, 4, 3)), ("Bo", "03.04.1990", D(1990, 3, 4)), ("Cy", "03.04.1990", D(1990, 3, 4)),
            ("Cy", "1990-04-03", D(1990, 4, 3)), ("Cy", "1990-03-04", D(1990, 3, 4)), ("Di", "04.04.1990", D(1990, 4, 4)), ("Ed", "unknown", None)]
    found = day_first_where_shown(spark.createDataFrame(rows, "customer string, birthdate string, birthday date")).collect()
    want = [("Ann", "03.04.1990", D(1990, 4, 3)), *rows[1:]]
    assert sorted(map(str, [(r.customer, r.birthdate, r.birthday) for r in found])) == sorted(map(str, want))


def test_texts_of_stored_readings_are_not_read_again(spark, tmp_dir):
    rows = [("Ann", "03.04.1990", D(1990, 3, 4)), ("ANN", "1990-04-03", D(1990, 4, 3)), ("Ann", "03.04.1990", D(1990, 3, 4)), (None, "03.04.1990", D(1990, 3, 4)),
            (None, "1990-04-03", D(1990, 4, 3)), ("Bo", None, None), ("", "", None), ("Cy", "30.04.1990", D(1990, 4, 30)), ("Di", "03.04.1990", D(1990, 3, 4))]
    rows = spark.createDataFrame(rows, "customer string, birthdate string, birthday date")
    read = with_both_readings(rows)
    read.write.partitionBy("in_doubt").parquet(f"{tmp_dir}/rows")
    stored = day_first_where_shown(spark.read.schema(read.schema).parquet(f"{tmp_dir}/rows"))
    found = sorted(map(str, stored.select(rows.columns).collect()))
    assert found == sorted(map(str, day_first_where_shown(rows).collect())) and sum("1990, 4, 3)" in r for r in found) == 4
    plan = stored._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert "RLIKE" not in plan and scans and all("in_doubt" in line.partition("PartitionFilters: [")[2].partition("]")[0] for line in scans)


def test_correction_cleanses_the_lines_once(spark, tmp_dir, monkeypatch):
    data_folder(spark, tmp_dir)
    more = ["Fay;;Go;1977-05-04;US;f;mail", "Fay;;Go;1977-05-04;US;f;mail", "Di;;Ox;04.05.1977;;f;facebook", "Di;;Ox;04.05.1977;US;;facebook", "Di;;Ox;04.05.1977;US;;facebook"]
    lines_frame(spark, more, file_id=5).write.mode("append").parquet(f"{tmp_dir}/reg_lines.parquet")
    spark.createDataFrame([(1, "a")], "file_id bigint, file_name string").write.parquet(f"{tmp_dir}/signup_files.parquet")
    calls = []
    for module in (corrections, loads):
        monkeypatch.setattr(module, "cleansed_registrations", lambda *a, f=module.cleansed_registrations, **b: calls.append(a) or f(*a, **b))
    found = sorted((r.customer, r.birthday, r.route) for r in correct_misread_birthdates(spark, tmp_dir, RUN_TS).collect())
    assert found == [("Ann Lee", D(1990, 1, 2), "facebook"), ("Bo Kim", D(1980, 3, 2), "pinterest"), ("Di Ox", D(1977, 4, 5), "facebook"),
                     ("Ed Fu", D(1960, 6, 6), "facebook"), ("Fay Go", D(1977, 5, 4), "pinterest")]
    assert len(calls) == 1


def test_missing_fields_come_from_people_who_agree(spark):
    lines = ["Ann;;Lee;1990-01-02;US;f;facebook", "Ann;;Lee;1990-01-02;us;f;mail", "Ann;;Lee;02.01.1990;U.S.;f;mail", "ann;;LEE;1990-01-02;;f;pinterest", "ann;;LEE;1990-01-02;;f;pinterest",
             "Bo;;Kim;1980-03-02;UK;m;facebook", "Bo;;Kim;1980-03-02;FR;m;facebook", "Bo;;Kim;1980-03-02;;m;facebook", ";;Kim;1980-03-02;UK;m;facebook", "Bo;;;x;UK;m;facebook", "Ann;;;;US;f;facebook"]
    found = completed_records(records(lines_frame(spark, lines)), ["facebook"]).collect()
    assert {(r.line_no, r.filled, r.customer, r.nationality, r.route) for r in found} == {(5, "nationality", "Ann LEE", "US", "other"), (10, "name", "Bo Kim", "UK", "facebook")}
