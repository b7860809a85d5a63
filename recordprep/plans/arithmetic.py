"""Integer examples: a reusable add-a-constant step and a side-input multiplier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collections.abc import Callable

from recordprep.functions.numeric import add_constant, scale_by
from recordprep.operators.python_udf import filter_rows, map_column
from recordprep.operators.side_input import singleton_guard, singleton_map_value
from recordprep.sinks.reports import write_text_lines
from recordprep.sinks.storage import new_work_dir
from recordprep.sources.tables import read_table


def add_constant_step(df: DataFrame, constant: int, value: str = "value") -> DataFrame:
    """Reusable step: ``(value_id, constant, result = value + constant)``."""
    return df.select("value_id", F.lit(constant).cast("bigint").alias("constant"),
                     add_constant(value, constant).alias("result"))


def side_input_multiply(spark: SparkSession, data_dir: str, param_set: str = "default") -> DataFrame:
    """Every integer times the multiplier of a one-row side input.

    Raises :class:`~recordprep.operators.side_input.SideInputError` unless
    exactly one row carries ``param_set`` and it holds the key.
    """
    side = read_table(spark, data_dir, "job_params").where(F.col("param_set") == F.lit(param_set))
    multiplier = singleton_map_value(side, "params", "multiplier")
    values = read_table(spark, data_dir, "int_values")
    return values.select("value_id", "value",
                         scale_by("value", F.lit(multiplier).cast("bigint")).alias("result"))


def add_constant_write(spark: SparkSession, data_dir: str, c: int = 1, suffix: str = ".csv",
                       out_dir: str | None = None) -> DataFrame:
    """Add ``c`` to every integer and write the results as header-less text lines.

    The lines go to sharded files ending in ``suffix`` under ``out_dir`` (a
    fresh folder in the shared root by default).  Returns the computed rows.
    """
    rows = add_constant_step(read_table(spark, data_dir, "int_values"), c).select("value_id", "result")
    write_text_lines(rows, "result", out_dir or new_work_dir(spark, "add-constant"), suffix=suffix)
    return rows


def add_constant_twice(spark: SparkSession, data_dir: str, constants: tuple[int, ...] = (1, 10)) -> DataFrame:
    """One reusable step applied to the same input once per constant, outputs kept side by side."""
    values = read_table(spark, data_dir, "int_values")
    outs = [values.transform(add_constant_step, c) for c in constants]
    result = outs[0]
    for o in outs[1:]:
        result = result.unionByName(o)
    return result


def singleton_param_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per named side-input set: whether it is usable as a one-row multiplier."""
    return singleton_guard(read_table(spark, data_dir, "job_params"), "param_set", "params", "multiplier")


def python_map_filter(spark: SparkSession, data_dir: str,
                      fn: Callable[[int], int] = lambda v: v + 1,
                      predicate: Callable[[int], bool] = lambda v: v % 2 == 0) -> DataFrame:
    """Apply a user Python function to every integer and keep rows its predicate accepts.

    The callables run in Arrow batches; the defaults add one and keep even
    results.
    """
    values = read_table(spark, data_dir, "int_values").select("value_id", "value")
    mapped = map_column(values, "value", fn, "bigint", out="result")
    return filter_rows(mapped, "result", predicate)
