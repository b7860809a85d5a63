"""Integer examples with a side input, text sinks, and the shape of the main plans."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from recordprep.functions.numeric import add_constant, scale_by
from recordprep.operators.side_input import SideInputError, singleton_guard, singleton_map_value
from recordprep.plans import registrations, reports
from recordprep.plans.arithmetic import add_constant_step
from recordprep.plans.loads import lines_of_day
from recordprep.sinks.reports import write_text_lines
from recordprep.sources.tables import read_table


@pytest.fixture()
def ints(spark):
    return spark.createDataFrame([(i, i) for i in range(1, 6)], "value_id bigint, value bigint")


def side(spark, rows):
    return spark.createDataFrame(rows, "param_set string, params map<string, bigint>")


def test_add_one_and_add_twice(ints):
    assert sorted(r.result for r in ints.transform(add_constant_step, 1).collect()) == [2, 3, 4, 5, 6]
    both = ints.transform(add_constant_step, 1).unionByName(ints.transform(add_constant_step, 10))
    assert sorted(r.result for r in both.collect()) == [2, 3, 4, 5, 6, 11, 12, 13, 14, 15]


def test_multiply_by_side_input(spark, ints):
    m = singleton_map_value(side(spark, [("default", {"multiplier": 10})]), "params", "multiplier")
    assert sorted(r.x for r in ints.select(scale_by("value", F.lit(m)).alias("x")).collect()) == [10, 20, 30, 40, 50]


@pytest.mark.parametrize("rows", [[], [("a", {"multiplier": 2}), ("a", {"multiplier": 2})], [("a", {"offset": 1})]])
def test_side_input_must_be_one_row_with_the_key(spark, rows):
    with pytest.raises(SideInputError):
        singleton_map_value(side(spark, rows), "params", "multiplier")


def test_singleton_guard(spark):
    rows = [("one", {"multiplier": 3}), ("two", {"multiplier": 2}), ("two", {"multiplier": 2}), ("none", {"x": 1})]
    got = {r.param_set: (r.n_rows, r.has_multiplier, r.multiplier, r.usable)
           for r in singleton_guard(side(spark, rows), "param_set", "params", "multiplier").collect()}
    assert got == {"one": (1, True, 3, True), "two": (2, False, None, False), "none": (1, False, None, False)}


def test_text_lines_with_suffix(spark, ints, tmp_dir):
    out = os.path.join(tmp_dir, "adds")
    rows = ints.select(add_constant("value", 1).alias("r")).unionByName(
        spark.createDataFrame([(None,)], "r bigint"))
    write_text_lines(rows, "r", out, suffix=".csv")
    files = glob.glob(os.path.join(out, "*.csv"))
    assert files
    lines = [ln for f in files for ln in open(f).read().split("\n")[:-1]]
    assert sorted(lines) == ["", "2", "3", "4", "5", "6"]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleansing_trunk_has_one_exchange_and_no_python(spark, sf001):
    df = registrations.cleansed_registrations(spark, sf001)
    plan = physical(df)
    assert plan.count("Exchange") == 1
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    df.collect()
    assert "*(" in physical(df)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = physical(registrations.require_fields(spark, sf001))
    assert "ReadSchema: struct<file_id:bigint,line_no:bigint,line:string>" in plan


def test_day_filter_reaches_the_scan(spark, sf001):
    import datetime
    df = lines_of_day(read_table(spark, sf001, "reg_lines"), datetime.date(2026, 3, 1))
    plan = physical(df)
    assert "PushedFilters: [IsNotNull(arrived_at), GreaterThanOrEqual(arrived_at" in plan


def test_hot_key_aggregates_partially(spark, sf001):
    plan = physical(reports.dedupe_after_cleansing(spark, sf001))
    assert "partial_count" in plan


def test_preview_is_a_bounded_sub_bag(spark, sf001):
    from collections import Counter
    full = Counter(registrations.cleansed_registrations(spark, sf001)
                   .select("customer", "birthday", "nationality", "sex", "route").collect())
    for n in (5, 20):
        rows = Counter(registrations.preview_rows(spark, sf001, n).collect())
        assert sum(rows.values()) == min(n, sum(full.values()))
        assert all(full[r] >= c for r, c in rows.items())


def test_python_callables_in_batches(spark):
    from recordprep.operators.python_udf import filter_rows, map_column
    df = spark.createDataFrame([(1, 3), (2, None), (3, -4), (4, 10 ** 13)], "value_id bigint, value bigint")
    out = filter_rows(map_column(df, "value", lambda v: v * 2 + 1, "bigint", out="r"), "r", lambda v: v > 0)
    assert sorted((r.value_id, r.r) for r in out.collect()) == [(1, 7), (4, 2 * 10 ** 13 + 1)]
    plan = physical(out)
    assert "ArrowEvalPython" in plan


def test_delimited_round_trip(spark, tmp_dir):
    from recordprep.sources.delimited import read_delimited, write_delimited
    from tests.test_cleansing import EDGE_ROWS, write_file
    raw = read_delimited(spark, write_file(tmp_dir, EDGE_ROWS[:-1]))
    out = os.path.join(tmp_dir, "again")
    write_delimited(raw, out)
    assert sorted(read_delimited(spark, out).collect()) == sorted(raw.collect())
