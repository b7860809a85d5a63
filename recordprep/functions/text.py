"""String functions used to cleanse registration fields.

Every function maps Columns to a Column and stays inside Spark's
built-in expressions, so it is code-generated and runs on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six noise characters deleted from every field except the birthdate.
NOISE_SYMBOLS = "#$%&.?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capitalize_first(c: Column | str) -> Column:
    """First character in Unicode title case, every later one lower case.

    Unlike ``initcap`` this does not capitalize later words:
    ``'mARY jANE'`` becomes ``'Mary jane'``.  ``initcap`` on the single
    first character gives title case (``'ß'`` -> ``'Ss'``), not upper case.
    """
    c = _col(c)
    return F.concat(F.initcap(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2))))


def strip_symbols(c: Column | str, symbols: str = NOISE_SYMBOLS) -> Column:
    """Delete every occurrence of the given characters."""
    return F.translate(_col(c), symbols, "")


def non_empty_or_null(c: Column | str) -> Column:
    """NULL for an empty string, the value otherwise."""
    return F.nullif(_col(c), F.lit(""))


def merge_names(*parts: Column | str, sep: str = " ") -> Column:
    """Join the non-empty parts with one separator; all empty gives ''."""
    return F.concat_ws(sep, *[non_empty_or_null(p) for p in parts])


def is_present(c: Column | str) -> Column:
    """True when the raw value is a non-empty string (NULL counts as empty)."""
    return F.coalesce(_col(c), F.lit("")) != F.lit("")


def route_key(platform: Column | str, symbols: str = NOISE_SYMBOLS) -> Column:
    """Platform with noise removed and lower-cased; not trimmed."""
    return F.lower(strip_symbols(platform, symbols))


def route_of(key: Column | str, sources: list[str], other: str = "other") -> Column:
    """The key itself when it names a known source, else ``other``.

    A NULL key goes to ``other`` too, which a plain ``NOT IN`` would lose.
    """
    key = _col(key)
    if not sources:
        return F.lit(other)
    return F.when(key.isin(*sources), key).otherwise(F.lit(other))


def trim_space(c: Column | str) -> Column:
    """Remove surrounding Unicode white space (``trim`` only drops spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def text_shape(c: Column | str) -> Column:
    """Write every digit as ``9`` and every ASCII letter as ``a``, keeping all other characters."""
    return F.regexp_replace(F.regexp_replace(_col(c), "[0-9]", "9"), "[A-Za-z]", "a")


def format_count(label: Column | str, n: Column | str) -> Column:
    """Render ``'<label> count: <n>'``."""
    return F.format_string("%s count: %d", _col(label), _col(n))
