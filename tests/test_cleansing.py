"""Cleansing and routing of hand-made edge rows read from a real delimited file."""

import datetime
import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordprep.functions import capitalize_first, normalize_date, split_fields, strip_symbols
from recordprep.operators.cleansing import cleansed_registrations, require_fields
from recordprep.operators.routing import branch_counts, count_reports, count_rows
from recordprep.sources.delimited import read_delimited
from recordprep.sources.lines import records

HEADER = "name;second_name;lastname;birthdate;nationality;sex;platform"

# Made-up registration lines covering case, noise, dates, quoting and routing corners.
EDGE_ROWS = [
    "mARY jANE;;Oak;2011-03-04;NZ;f;facebook",
    "#bob;de la;rIVA;2011.03.04;U.K.;m;Pinte&rest",
    "Ida;;Elm;25.03.2011;SE;;facebook",
    "Ola;;Ash;04.03.2011;NO;f;pinterest",
    "Ola;;Ash;04.03.2011;NO;f;pinterest",
    "OLA;;Ash;04.03.2011;NO;f;pinterest",
    "?;$;%;2011-03-04;&;m;..",
    "Tom;;O'Yew-Fir!;3/4/2011;IE;m;facebook ",
    '"Kai";;Bay;2011-03-04;DE;m;newsletter',
    "éLODIE;;Pin;2011-03-04;FR;f;FACEBOOK",
    "Uma;;;2011-03-04;IN;f;facebook",
    "Raj;;Teak;2011-03-04;IN;m;",
    ";;;;;",
]

D = datetime.date
EXPECTED = {
    ("Mary jane Oak", D(2011, 3, 4), "NZ", "f", "facebook"),
    ("bob de la rIVA", D(2011, 3, 4), "UK", "m", "pinterest"),
    ("Ida Elm", D(2011, 3, 25), "SE", "", "facebook"),
    ("Ola Ash", D(2011, 4, 3), "NO", "f", "pinterest"),
    ("", D(2011, 3, 4), "", "m", "other"),
    ("Tom O'Yew-Fir!", D(2011, 3, 4), "IE", "m", "other"),
    ('"kai" Bay', D(2011, 3, 4), "DE", "m", "other"),
    ("Élodie Pin", D(2011, 3, 4), "FR", "f", "facebook"),
}

SOURCES = ["facebook", "pinterest"]


def write_file(folder, rows, name="part.csv"):
    os.makedirs(folder, exist_ok=True)
    body = "\r\n".join([HEADER, *rows]) + "\r\n"
    with open(os.path.join(folder, name), "wb") as f:
        f.write(b"\xef\xbb\xbf" + body.encode("utf-8"))
    return folder


def lines_frame(spark, rows, file_id=1, arrived="2026-01-02 03:04:05"):
    data = [(file_id, i + 1, line, arrived) for i, line in enumerate([HEADER, *rows])]
    return (spark.createDataFrame(data, "file_id bigint, line_no bigint, line string, arrived string")
            .select("file_id", "line_no", "line", F.col("arrived").cast("timestamp_ntz").alias("arrived_at")))


def test_edge_rows_from_bom_crlf_file(spark, tmp_dir):
    raw = read_delimited(spark, write_file(tmp_dir, EDGE_ROWS))
    out = cleansed_registrations(raw, SOURCES).collect()
    rows = [(r.customer, r.birthday, r.nationality, r.sex, r.route) for r in out]
    assert len(rows) == 9
    assert set(rows) == EXPECTED
    assert sorted(rows).count(("Ola Ash", D(2011, 4, 3), "NO", "f", "pinterest")) == 2
    counts = {r.label: r.n for r in count_reports(cleansed_registrations(raw, SOURCES), SOURCES).collect()}
    assert counts == {"Total": 9, "Facebook": 3, "Pinterest": 3, "other": 3}


def test_line_table_gives_same_rows_as_file(spark, tmp_dir):
    from_file = cleansed_registrations(read_delimited(spark, write_file(tmp_dir, EDGE_ROWS)), SOURCES)
    from_lines = cleansed_registrations(records(lines_frame(spark, EDGE_ROWS)), SOURCES)
    assert Counter(from_file.collect()) == Counter(from_lines.collect())


def test_empty_branch_still_reported(spark, tmp_dir):
    raw = read_delimited(spark, write_file(tmp_dir, EDGE_ROWS[:6]))
    values = {r.label: r.value for r in count_reports(cleansed_registrations(raw, SOURCES), SOURCES).collect()}
    assert values["other"] == "other count: 0"


def test_header_only_file_reports_zeros(spark, tmp_dir):
    raw = read_delimited(spark, write_file(tmp_dir, []))
    rows = cleansed_registrations(raw, SOURCES)
    assert {r.label: r.n for r in count_reports(rows, SOURCES).collect()} == {
        "Total": 0, "Facebook": 0, "Pinterest": 0, "other": 0}
    assert count_rows(rows).first().n == 0
    assert {r.route: r.n_rows for r in branch_counts(rows, SOURCES).collect()} == {
        "facebook": 0, "pinterest": 0, "other": 0}


def test_short_and_long_rows(spark):
    recs = records(lines_frame(spark, ["Sam;;Box;2011-03-04;US;m", "Sam;;Box;2011-03-04;US;m;facebook;x"]))
    kept = require_fields(recs).collect()
    assert [(r.line_no, r.platform, r.n_fields) for r in kept] == [(3, "facebook", 8)]


def test_impossible_date_is_null(spark):
    recs = records(lines_frame(spark, ["Sam;;Box;2011-02-30;US;m;facebook"]))
    assert cleansed_registrations(recs, SOURCES).first().birthday is None


@pytest.mark.parametrize("text,expected", [
    ("2020-01-02", D(2020, 1, 2)), ("1999.12.04", D(1999, 12, 4)), ("22.04.2004", D(2004, 4, 22)),
    ("04.03.2011", D(2011, 4, 3)), ("04/21/1994", D(1994, 4, 21)), ("4/2/1994", D(1994, 4, 2)),
    ("19880609", D(1988, 6, 9)), ("March 4, 1990", D(1990, 3, 4)), ("4 Mar 1990", D(1990, 3, 4)),
    (" 2010-10-18 ", D(2010, 10, 18)), ("1990-03-04 01:02:03", D(1990, 3, 4)),
    ("2010-13-30", None), ("00.00.0000", None), ("07.03.02", None), ("unknown", None), ("", None),
    ("12345-01-01", None), ("1990-02-30", None),
])
def test_normalize_date(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(normalize_date("s").alias("d")).first().d
    assert got == expected


def test_day_first_flag(spark):
    df = spark.createDataFrame([("04.03.2011",)], "s string")
    assert df.select(normalize_date("s", day_first=True).alias("d")).first().d == D(2011, 3, 4)


@pytest.mark.parametrize("name,expected", [
    ("mARY jANE", "Mary jane"), ("ßa", "Ssa"), ("éLODIE", "Élodie"), ("#bob", "#bob"), ("", ""),
])
def test_capitalize_first(spark, name, expected):
    df = spark.createDataFrame([(name,)], "n string")
    assert df.select(capitalize_first("n").alias("c")).first().c == expected


text = st.text(alphabet=st.sampled_from(list("aZß É;#$%&.? '\"-x")), max_size=30)


@settings(max_examples=10, deadline=None)
@given(st.lists(text, min_size=1, max_size=8))
def test_split_join_round_trip_and_idempotence(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    out = df.select(
        "s",
        F.array_join(split_fields("s"), ";").alias("joined"),
        F.size(split_fields("s")).alias("n"),
        strip_symbols("s").alias("once"), strip_symbols(strip_symbols("s")).alias("twice"),
        capitalize_first("s").alias("c1"), capitalize_first(capitalize_first("s")).alias("c2"),
    ).collect()
    for r in out:
        assert r.joined == r.s
        assert r.n == r.s.count(";") + 1
        assert r.once == r.twice and not any(ch in r.once for ch in "#$%&.?")
        assert r.c1 == r.c2


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["Ann", "bo", "?"]), st.sampled_from(["1990-01-02", "x"]),
                          st.sampled_from(["facebook", "PIN.terest", "mail", " facebook", "", "??"])),
                max_size=12))
def test_route_counts_sum_to_total(spark, rows):
    lines = [f"{n};;Lee;{d};US;f;{p}" for n, d, p in rows]
    cleansed = cleansed_registrations(records(lines_frame(spark, lines)), SOURCES)
    counts = {r.label: r.n for r in count_reports(cleansed, SOURCES).collect()}
    assert counts["Facebook"] + counts["Pinterest"] + counts["other"] == counts["Total"]
    again = cleansed_registrations(records(lines_frame(spark, lines)).repartition(3), SOURCES)
    assert Counter(cleansed.collect()) == Counter(again.collect())
