"""Values of the record views, loads and written outputs on a small folder of tables made up for the test."""

import datetime
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recordprep.operators.routing import active_sources
from recordprep.plans import arithmetic, loads, registrations
from recordprep.plans.onboarding import onboard_source
from recordprep.plans.registrations import cleansed_registrations
from recordprep.plans.warehouse import new_warehouse
from recordprep.streaming.queries import streaming_registration_load
from tests.test_cleansing import HEADER

RUN_TS = datetime.datetime(2026, 5, 6, 7, 8, 9)
ARRIVED = datetime.datetime(2026, 5, 5, 4, 0)
# Made-up registrations; the last line of the second file has no such day.
FILES = {1: ["aNN;M.;Lee;1990-01-02;US;f;Face#book", "#bob;;Kim;02/03/1980;U.K.;;pinterest", "Cy;;Ng;1970-01-01;AU;m;News%letter"],
         2: ["Di;;Ox;1985-06-07;CA;f;facebook", "Ed;;Fu;1990-02-30;CA;m;newsletter"]}
ANN = ("Ann M Lee", datetime.date(1990, 1, 2), "US", "f")
BOB = ("bob Kim", datetime.date(1980, 2, 3), "UK", "")
DI = ("Di Ox", datetime.date(1985, 6, 7), "CA", "f")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))

    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))

    put("reg_lines", [(f, i, line, ARRIVED) for f, own in FILES.items() for i, line in enumerate([HEADER, *own], 1)],
        "file_id long, line_no long, line string, arrived_at timestamp_ntz")
    put("signup_files", [(f, f"signups-{f}.csv") for f in FILES], "file_id long, file_name string")
    put("platform_routes", [("facebook", "facebook_data", True), ("pinterest", "pinterest_data", True),
                            ("newsletter", "newsletter_data", False), ("kiosk", None, False)],
        "source string, target_table string, active boolean")
    put("output_columns", [(2, "birthday", "DATE"), (1, "customer", "STRING"), (3, "nationality", "STRING"),
                           (4, "sex", "STRING"), (5, "_created_at", "DATETIME")],
        "position int, column_name string, type_name string")
    put("int_values", [(1, 5), (2, None), (3, -1)], "value_id long, value long")
    return root


def rows(df, *cols):
    return Counter(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def test_first_names(spark, tables):
    got = {(r[0], r[1], r[-1]) for r in registrations.capitalize_first_name(spark, tables).collect()}
    assert got == {(1, 2, "Ann"), (1, 3, "#bob"), (1, 4, "Cy"), (2, 2, "Di"), (2, 3, "Ed")}


def test_load_time_is_one_for_all_rows(spark, tables):
    got = rows(registrations.add_load_time(spark, tables, RUN_TS), "customer", "_created_at")
    assert got == Counter((c, RUN_TS) for c in ["Ann M Lee", "bob Kim", "Cy Ng", "Di Ox", "Ed Fu"])


def test_declared_schema(spark, tables):
    df = registrations.conform_output_schema(spark, tables, run_ts=RUN_TS)
    assert dict(df.dtypes) == {"customer": "string", "birthday": "date", "nationality": "string", "sex": "string",
                               "_created_at": "timestamp_ntz"}
    assert df.columns == ["customer", "birthday", "nationality", "sex", "_created_at"]
    assert rows(df) == Counter([(*ANN, RUN_TS), (*DI, RUN_TS)])


def test_json_objects(spark, tables):
    got = {r.route: json.loads(r.value) for r in registrations.shape_output_json(spark, tables, RUN_TS).collect()
           if r.route == "pinterest"}
    assert got == {"pinterest": {"customer": "bob Kim", "birthday": "1980-02-03", "nationality": "UK", "sex": "",
                                 "_created_at": "2026-05-06 07:08:09"}}


def test_lenient_load_appends_readable_rows(spark, tables):
    got = rows(loads.registration_load_quarantine(spark, tables, run_ts=RUN_TS), "customer", "birthday", "nationality",
               "sex", "route", "_created_at")
    assert got == Counter([(*ANN, "facebook", RUN_TS), (*BOB, "pinterest", RUN_TS), (*DI, "facebook", RUN_TS)])


def test_strict_load_refuses_the_run(spark, tables):
    assert loads.registration_load(spark, tables, run_ts=RUN_TS).count() == 0
    status = loads.run_status_audit(spark, tables, "r1", RUN_TS).collect()
    assert [tuple(r) for r in status] == [("r1", RUN_TS, "failed", 0)]


def test_stream_sets_the_unreadable_file_aside(spark, tables):
    got = rows(streaming_registration_load(spark, tables), "file_id", "customer", "birthday", "nationality", "sex", "route")
    assert got == Counter([(1, *ANN, "facebook"), (1, *BOB, "pinterest")])


def test_added_constant_is_written(spark, tables, tmp_dir):
    out = os.path.join(tmp_dir, "sums")
    got = rows(arithmetic.add_constant_write(spark, tables, c=10, out_dir=out))
    assert got == Counter([(1, 15), (2, None), (3, 9)])
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert parts and all(f.endswith(".csv") for f in parts)
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["", "15", "9"]


def test_onboarded_source_gets_its_table(spark, tables):
    wh = new_warehouse(spark, "t_onboard")
    got = rows(onboard_source(spark, tables, run_ts=RUN_TS, wh=wh))
    assert got == Counter([("Cy Ng", datetime.date(1970, 1, 1), "AU", "m", RUN_TS, RUN_TS.date())])
    assert spark.table(wh.table("newsletter_data")).count() == 1
    bad = spark.read.parquet(wh.quarantine_path("birthdates/*")).collect()
    assert [(r.file_name, r.line_no) for r in bad] == [("signups-2.csv", 3)]
    assert active_sources(spark.read.parquet(f"{wh.root}/config/platform_routes")) == ["facebook", "newsletter", "pinterest"]
    for name in ("facebook", "kiosk", "unheard"):
        with pytest.raises(ValueError):
            onboard_source(spark, tables, name)


def test_onboarding_takes_all_rows_of_the_source(spark, sf0001):
    own = cleansed_registrations(spark, sf0001).where((F.lower("platform") == "newsletter") & F.col("birthday").isNotNull())
    cols = ["customer", "birthday", "nationality", "sex"]
    assert rows(onboard_source(spark, sf0001), *cols) == rows(own, *cols)
