"""Streams over both forms of a table, Python functions, quarantine outputs and empty inputs."""

import datetime
import os

from pyspark.sql import functions as F

from recordprep.operators.python_udf import map_column, map_rows
from recordprep.plans.loads import registration_load_day
from recordprep.plans.registrations import ragged_line_report, unparseable_birthdates
from recordprep.streaming.lines import LINES_SCHEMA, table_stream

HEADER = "name;second_name;lastname;birthdate;nationality;sex;platform"


def lines(spark, rows):
    at = datetime.datetime(2026, 3, 1, 9)
    return spark.createDataFrame([(f, n, text, at) for f, n, text in rows], LINES_SCHEMA)


def test_streams_read_folders_and_single_files(spark, tmp_dir, sf0001):
    rows = lines(spark, [(1, 1, HEADER), (1, 2, "a;;b;1990-01-02;NL;f;facebook"), (2, 1, HEADER)])
    rows.repartition(3).write.parquet(os.path.join(tmp_dir, "reg_lines.parquet"))
    for folder, want in ((tmp_dir, 3), (sf0001, spark.read.parquet(os.path.join(sf0001, "reg_lines.parquet")).count())):
        name = f"seen_{want}"
        query = table_stream(spark, folder).writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(name).count() == want


def test_functions_get_integers_beside_nulls(spark):
    big = 2 ** 53 + 1
    df = spark.createDataFrame([(3,), (None,), (big,)], "v bigint")
    assert {r.t for r in map_column(df, "v", repr, "string", "t").collect()} == {"3", None, str(big)}


def test_functions_over_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n bigint, s string")
    out = map_rows(df, lambda r: {"s": r["s"] * r["n"]} if r["n"] > 1 else None, "s string")
    assert [r.s for r in out.collect()] == ["bb"]


def test_quarantines_are_written(spark, tmp_dir):
    rows = [(1, 1, HEADER), (1, 2, "a;b"), (1, 3, "a;;b;unknown;NL;f;facebook")]
    lines(spark, rows).write.parquet(os.path.join(tmp_dir, "reg_lines.parquet"))
    spark.createDataFrame([(1, "x.csv")], "file_id bigint, file_name string").write.parquet(os.path.join(tmp_dir, "signup_files.parquet"))
    for found, number in ((ragged_line_report(spark, tmp_dir), 2), (unparseable_birthdates(spark, tmp_dir), 3)):
        assert [(r.file_name, r.line_no) for r in found.collect()] == [("x.csv", number)]
        assert all("quarantine" in f for f in found.inputFiles())


def test_a_day_load_of_no_lines_is_empty(spark, tmp_dir):
    lines(spark, []).write.parquet(os.path.join(tmp_dir, "reg_lines.parquet"))
    assert registration_load_day(spark, tmp_dir).where(F.lit(True)).count() == 0
