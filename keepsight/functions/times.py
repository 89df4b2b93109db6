"""Date arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    extract,
    lit,
    make_dt_interval,
    month,
    sequence,
    trunc,
    when,
    year,
)


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date (at midnight) or datetime to a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def days(count: int) -> Column:
    """Return an interval of `count` 24-hour days."""
    return make_dt_interval(lit(count))


def full_days_between(start: Column, end: Column) -> Column:
    """Return the number of complete 24-hour periods from `start` to `end`."""
    return extract(lit("DAY"), end - start).cast("bigint")


def truncate_to_month(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of its month, as a date."""
    return trunc(col(timestamp_col).cast("date"), "month")


def month_offsets(start: Column, end: Column) -> Column:
    """Return an array of zero-based month offsets from `start` through `end`, or null if `start` is after `end`."""
    max_offset = (year(end) - year(start)) * 12 + month(end) - month(start)
    return when(start <= end, sequence(lit(0), max_offset))
