"""Splitting delimited lines into positional fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordprep.functions.text import _col


def split_fields(line: Column | str, sep: str = ";") -> Column:
    """All pieces between separators, empty ones included at both ends.

    No quoting or trimming: joining the pieces with ``sep`` restores the line.
    """
    return F.split(_col(line), re.escape(sep), -1)


def field(parts: Column, i: int) -> Column:
    """Piece ``i`` (0-based); a missing piece is the empty string."""
    return F.coalesce(F.get(parts, i), F.lit(""))
