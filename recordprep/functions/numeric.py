"""Arithmetic on integer columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordprep.functions.text import _col


def add_constant(c: Column | str, constant: int) -> Column:
    """``c + constant``; NULL stays NULL."""
    return _col(c) + F.lit(constant).cast("bigint")


def scale_by(c: Column | str, factor: Column) -> Column:
    """``c * factor``; NULL stays NULL."""
    return _col(c) * factor
