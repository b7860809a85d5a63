"""Reading free-form birthdates into dates.

Numeric dates are read month first with a day-first fallback, so
``04.03.2011`` is 3 April and ``22.04.2004`` is 22 April.  The shapes are
an explicit list; anything else, including two-digit years and dates that
do not exist, gives NULL instead of failing the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordprep.functions.text import _col, trim_space

# Birthdate shapes, tried in this order after trimming and mapping '.' and
# '/' to '-': (regular expression the whole value must match, Spark pattern).
MONTH_FIRST_SHAPES = [
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "M-d-yyyy"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "d-M-yyyy"),
    (r"^\d{8}$", "yyyyMMdd"),
    (r"^[A-Za-z]+ \d{1,2}, \d{4}$", "MMMM d, yyyy"),
    (r"^\d{1,2} [A-Za-z]{3} \d{4}$", "d MMM yyyy"),
    (r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$", "yyyy-M-d H:m:s"),
]


def date_shapes(day_first: bool = False) -> list[tuple[str, str]]:
    """The shape list; ``day_first`` swaps the two year-last readings."""
    shapes = list(MONTH_FIRST_SHAPES)
    if day_first:
        shapes[1], shapes[2] = shapes[2], shapes[1]
    return shapes


def dashed_date_text(c: Column | str) -> Column:
    """Trimmed text with every '.' and '/' replaced by '-'."""
    return F.translate(trim_space(_col(c)), "./", "--")


def normalize_date(c: Column | str, day_first: bool = False,
                   shapes: list[tuple[str, str]] | None = None) -> Column:
    """First shape that matches the whole value and names a real date."""
    s = dashed_date_text(c)
    tries = [F.when(s.rlike(rx), F.try_to_date(s, fmt))
             for rx, fmt in (shapes or date_shapes(day_first))]
    return F.coalesce(*tries)


def year_last_readings(c: Column | str) -> tuple[Column, Column]:
    """(month-first date, day-first date) of a ``n-n-yyyy`` value, else NULLs."""
    s = dashed_date_text(c)
    shaped = s.rlike(MONTH_FIRST_SHAPES[1][0])
    month_first = F.when(shaped, F.try_to_date(s, "M-d-yyyy"))
    day_first = F.when(shaped, F.try_to_date(s, "d-M-yyyy"))
    return month_first, day_first
