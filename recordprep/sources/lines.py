"""Turning delivered lines into raw seven-field records.

A delivered file is stored as its lines, keyed by ``(file_id, line_no)``.
Line 1 of every file is its header and is skipped whatever it holds; the
other lines are split at every ';' with no quoting, trimming or case
change.  Everything here is a narrow projection: no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordprep.functions.records import field, split_fields

# Field names of a registration record, in file order.
RECORD_FIELDS = ["name", "second_name", "lastname", "birthdate", "nationality", "sex", "platform"]

# Fields that must be non-empty for a record to count as complete.
REQUIRED_FIELDS = ["name", "lastname", "birthdate", "nationality", "platform"]

# Header line every file is expected to start with.
EXPECTED_HEADER = "name;second_name;lastname;birthdate;nationality;sex;platform"


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after each file's header."""
    return lines.where(F.col("line_no") > 1)


def split_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each line as its ordered pieces and their count."""
    parts = split_fields("line")
    cols = [F.col(c) for c in (keep or ["file_id", "line_no"])]
    return lines.select(*cols, parts.alias("parts"), F.size(parts).cast("int").alias("n_fields"))


def records(lines: DataFrame, keep: list[str] | None = None,
            fields: list[str] = RECORD_FIELDS, skip_header: bool = True) -> DataFrame:
    """Data lines as raw text fields; missing pieces are '' and extra ones ignored."""
    keep = keep if keep is not None else ["file_id", "line_no"]
    parts = split_fields("line")
    return ((data_lines(lines) if skip_header else lines)
            .select(*keep, parts.alias("_parts"))
            .select(*keep,
                    *[field(F.col("_parts"), i).alias(n) for i, n in enumerate(fields)],
                    F.size("_parts").cast("int").alias("n_fields")))


def complete_line_pattern(required: list[str] = REQUIRED_FIELDS, fields: list[str] = RECORD_FIELDS,
                          sep: str = ";") -> str:
    """A regular expression matching lines whose required pieces are non-empty.

    Piece ``i`` is ``[^sep]+`` when required and ``[^sep]*`` otherwise;
    more pieces may follow.  Matching the raw line once is cheaper than
    splitting it for every required field.
    """
    other = "[^" + re.escape(sep) + "]"
    pieces = [other + ("+" if f in required else "*") for f in fields]
    return "^" + re.escape(sep).join(pieces) + "(" + re.escape(sep) + "|$)"


def complete_records(lines: DataFrame, keep: list[str] | None = None,
                     required: list[str] = REQUIRED_FIELDS) -> DataFrame:
    """Data lines whose required fields are present, as raw text fields.

    The same rows as testing the fields after splitting, but the test runs
    on the line itself, so the line is split only once, for the output.
    """
    keep = keep if keep is not None else ["file_id", "line_no"]
    complete = data_lines(lines).where(F.col("line").rlike(complete_line_pattern(required)))
    return records(complete, keep=keep, skip_header=False)
