"""Column functions: ``Column -> Column`` building blocks of the operators."""

from recordprep.functions.dates import date_shapes, normalize_date, year_last_readings
from recordprep.functions.numeric import add_constant, scale_by
from recordprep.functions.records import field, split_fields
from recordprep.functions.text import (
    NOISE_SYMBOLS,
    capitalize_first,
    format_count,
    is_present,
    merge_names,
    route_key,
    route_of,
    strip_symbols,
    trim_space,
)

__all__ = [
    "NOISE_SYMBOLS", "add_constant", "capitalize_first", "date_shapes", "field",
    "format_count", "is_present", "merge_names", "normalize_date", "route_key",
    "route_of", "scale_by", "split_fields", "strip_symbols", "trim_space",
    "year_last_readings",
]
