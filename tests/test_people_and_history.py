"""Similar names, dated customer histories and erasure from delivered files."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F
from recordprep.plans import customer_history as history
from recordprep.sinks.storage import new_work_dir
from tests.test_cleansing import lines_frame

D, T = datetime.date, datetime.datetime
BORN = D(1990, 1, 2)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def moments(spark, rows):
    """Rows of (hour of export, file id, nationality)."""
    rows = [("ann lee", BORN, T(2026, 1, 1) + datetime.timedelta(hours=h), (f, 2, nation, "f", "facebook")) for h, f, nation in rows]
    return spark.createDataFrame(rows, history.MOMENTS.removesuffix(", version int"))


def stretches(spark, path):
    start = T(2026, 1, 1)
    hours = lambda t: None if t is None else int((t - start).total_seconds() // 3600)
    return sorted((hours(r.valid_from), hours(r.valid_until), r.nationality) for r in history.read_history(spark, path).collect() if r.name_key == "ann lee")


def test_late_files_correct_the_history_in_any_order(spark):
    rows = [(0, 1, "NL"), (5, 2, "nl"), (30, 3, "NL"), (28, 4, "UK"), (80, 5, "UK"), (80, 6, "US"), (2, 7, "NL")]
    want = [(0, 28, "NL"), (28, 30, "UK"), (30, 80, "NL"), (80, None, "US")]
    for order in (rows, rows[::-1]):
        path = new_work_dir(spark, "t-history")
        for half in (order[:3], order[3:]):
            history.update_history(spark, path, moments(spark, half))
        assert stretches(spark, path) == want


def test_history_moves_its_rows_once(spark):
    rows = moments(spark, [(0, 1, "NL"), (5, 2, "UK")])
    plan = history.stretches_of(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_birthdates_are_read_once_and_unreadable_ones_dont_count(spark):
    # Made-up lines.
    lines = ["Ann;;Lee;01/02/1990;NL;f;facebook", "ANN;;LEE;1990-01-02;UK;;mail", "ANN;;LEE;1990-01-02;UK;;mail", "Ann;;Lee;1990-02-30;US;f;mail", "Ann;;Lee;;US;f;mail", "Bo;;Kim;unknown;US;m;mail"]
    delivered = lines_frame(spark, lines, file_id=1).unionByName(lines_frame(spark, lines[:1], file_id=2)).unionByName(lines_frame(spark, lines[:1], file_id=3))
    files = spark.createDataFrame([(1, T(2026, 1, 1)), (1, T(2026, 1, 1)), (2, None)], "file_id bigint, exported_at timestamp_ntz")
    found = history.moments_of(delivered.withColumn("day", F.lit(7)), files, ["facebook"], per=["day"])
    assert [tuple(r) for r in found.collect()] == [(7, "ann lee", BORN, T(2026, 1, 1), (1, 4, "UK", "", "other"))]
    filters = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Filter" in line.partition("(")[0] or " Filter (" in line]
    assert filters and not any("yyyy" in line for line in filters)


def test_small_update_leaves_the_stored_moments_in_place(spark, monkeypatch):
    path, found = new_work_dir(spark, "t-history"), []
    many = moments(spark, [(0, 1, "NL")]).crossJoin(spark.range(20000)).withColumn("name_key", F.concat("name_key", F.col("id").cast("string"))).drop("id")
    history.update_history(spark, path, many)
    monkeypatch.setattr(history, "stretches_of", lambda rows, f=history.stretches_of: found.append(rows) or f(rows))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
        history.update_history(spark, path, many.limit(1))
        assert "SortMergeJoin" not in found[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found[0].count() == 2 and history.read_history(spark, path).count() == 20000


def test_update_leaves_others_as_stored_and_stopped_ones_dont_count(spark, monkeypatch):
    path = new_work_dir(spark, "t-history")
    other = moments(spark, [(0, 1, "DE")]).replace("ann lee", "bo kim", "name_key")
    history.update_history(spark, path, moments(spark, [(0, 1, "NL")]).unionByName(other))
    with monkeypatch.context() as m:
        m.setattr(history, "stretches_of", lambda rows: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            history.update_history(spark, path, moments(spark, [(1, 2, "FR")]))
    assert stretches(spark, path) == [(0, None, "NL")]
    history.update_history(spark, path, moments(spark, [(3, 3, "UK")]))
    assert stretches(spark, path) == [(0, 3, "NL"), (3, None, "UK")]
    assert spark.read.parquet(f"{path}/stretches/version=2").where("name_key = 'bo kim'").count() == 0
    assert history.read_history(spark, path).count() == 3


# Made-up files: one with a byte-order mark and CRLF endings, one with LF endings, and one that doesn't name the person.
HEADER = "name;second_name;lastname;birthdate;nationality;sex;platform"
FILES = {
    1: "\ufeff" + "".join(f"{line}\r\n" for line in [HEADER, "aNN;;L#ee;01/02/1990;NL;f;facebook", "Bo;;Kim;1980-01-01;UK;m;", "Ann;;Lee;1990-01-02", ""]),
    2: "".join(f"{line}\n" for line in ["Ann;;Lee;1990-01-02;NL;f;facebook", "Ann;;Lee;1990-01-02;NL;f;facebook", "Ann;;Lee;unknown;NL;f;x\r", "É;;Ø;1990-01-02;;;"]),
    3: f"{HEADER}\nBo;;Kim;1980-01-01;UK;m;facebook",
}
LEFT = {
    1: "\ufeff" + "".join(f"{line}\r\n" for line in [HEADER, "Bo;;Kim;1980-01-01;UK;m;", ""]),
    2: "".join(f"{line}\n" for line in ["Ann;;Lee;1990-01-02;NL;f;facebook", "Ann;;Lee;unknown;NL;f;x\r", "É;;Ø;1990-01-02;;;"]),
    3: FILES[3],
}


def deliver(folder):
    for i, text in FILES.items():
        os.makedirs(f"{folder}/file_id={i}")
        with open(f"{folder}/file_id={i}/sign ups.txt", "wb") as f:
            f.write(text.encode())


def content(folder):
    return {i: open(f"{folder}/file_id={i}/sign ups.txt", "rb").read().decode() for i in FILES}
