"""Record cleansing: required fields, raw de-duplication and field cleaning.

The order of steps matters and is kept on purpose:

1. required fields are tested on the raw text, so '??' or a space counts
   as present;
2. duplicates are removed on the raw seven fields, before cleaning, so
   rows differing only in case or date format both survive;
3. the first name is capitalized before noise is stripped, so '#bob'
   ends as 'bob';
4. noise is stripped before routing, so 'face?book' routes to facebook.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordprep.functions.dates import normalize_date
from recordprep.functions.text import (
    capitalize_first,
    is_present,
    merge_names,
    route_key,
    route_of,
    strip_symbols,
)
from recordprep.sources.lines import RECORD_FIELDS, REQUIRED_FIELDS


# Columns of a cleansed registration.
CLEANSED_COLUMNS = ["customer", "birthday", "nationality", "sex", "platform", "route"]


def all_present(fields: list[str] = REQUIRED_FIELDS) -> Column:
    return reduce(lambda a, b: a & b, [is_present(f) for f in fields])


def require_fields(df: DataFrame, fields: list[str] = REQUIRED_FIELDS) -> DataFrame:
    """Keep records whose required fields are all non-empty raw strings."""
    return df.where(all_present(fields))


def distinct_raw(df: DataFrame, fields: list[str] = RECORD_FIELDS, keys: list[str] | None = None,
                 count_col: str = "n_copies") -> DataFrame:
    """One row per distinct raw combination, with how many records carry it.

    A hash aggregate with map-side partial counts: a hot combination is
    collapsed in every map task before the shuffle, so skew does not
    concentrate rows in one reducer.
    """
    return df.groupBy(*(keys or []), *fields).agg(F.count(F.lit(1)).alias(count_col))


def customer_name(name: Column | str = "name", second: Column | str = "second_name",
                  last: Column | str = "lastname") -> Column:
    """Full name: capitalized first name, noise stripped, empty parts skipped."""
    return merge_names(strip_symbols(capitalize_first(name)), strip_symbols(second),
                       strip_symbols(last))


def cleanse(df: DataFrame, sources: list[str], keep: list[str] | None = None,
            day_first: bool = False) -> DataFrame:
    """Cleansed registration columns from raw fields, plus the ``keep`` columns."""
    platform = strip_symbols("platform")
    return df.select(
        *(keep or []),
        customer_name().alias("customer"),
        normalize_date("birthdate", day_first=day_first).alias("birthday"),
        strip_symbols("nationality").alias("nationality"),
        strip_symbols("sex").alias("sex"),
        platform.alias("platform"),
        route_of(F.lower(platform), sources).alias("route"),
    )


def cleansed_registrations(records: DataFrame, sources: list[str],
                           per: list[str] | None = None, raw: list[str] | None = None,
                           complete: bool = False) -> DataFrame:
    """Required fields, raw de-duplication, then cleansing and routing.

    ``per`` names columns (such as ``file_id``) within which duplicates are
    removed; by default the whole input is one run.  ``raw`` names raw
    fields to carry along unchanged, for tracing a row back to its text.
    ``complete`` says the records were already filtered to complete ones.
    """
    kept = (records if complete else require_fields(records)).select(*(per or []), *RECORD_FIELDS)
    return cleanse(distinct_raw(kept, keys=per), sources, keep=(per or []) + (raw or []))


def run_timestamp(run_ts: datetime | str) -> Column:
    """A zone-less timestamp literal in whole seconds."""
    if isinstance(run_ts, datetime):
        run_ts = run_ts.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(run_ts).cast("timestamp_ntz")


def add_load_time(df: DataFrame, run_ts: datetime | str, col: str = "_created_at") -> DataFrame:
    """Stamp every row with the run's single load time; no identifier is added."""
    return df.withColumn(col, run_timestamp(run_ts))


def route_label(df: DataFrame, sources: list[str], platform: str = "platform") -> DataFrame:
    """Add ``route_key`` (cleaned, lower-cased platform) and ``route``."""
    return (df.withColumn("route_key", route_key(platform))
              .withColumn("route", route_of(F.col("route_key"), sources)))
