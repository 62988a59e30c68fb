"""Expressions for dates and timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofmonth,
    floor,
    hour,
    lit,
    make_date,
    make_dt_interval,
    minute,
    month,
    regexp_replace,
    to_date,
    trunc,
    when,
    year,
)

_DOTTED_DATE_PATTERN = r"\A([0-9]{2})\.([0-9]{2})\.(?!0000)([0-9]{4})\z"


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, treating a date as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def in_date_range(ts_col: str, start: date, end: date) -> Column:
    """Return an inclusive date range filter that supports Parquet predicate pushdown."""
    return (col(ts_col) >= timestamp_ntz_literal(start)) & (
        col(ts_col) < timestamp_ntz_literal(end + timedelta(days=1))
    )


def date_key(ts_col: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return month_key(ts_col) * 100 + dayofmonth(ts_col)


def date_from_key(key: Column) -> Column:
    """Convert a yyyyMMdd integer to a date."""
    return make_date(floor(key / 10_000), floor(key / 100) % 100, key % 100)


def month_key(ts_col: Column | str) -> Column:
    """Return the month as a yyyyMM integer."""
    return year(ts_col) * 100 + month(ts_col)


def month_start(ts_col: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(ts_col), "month")


def time_bucket_start(ts_col: Column | str, minutes: int) -> Column:
    """Floor a timestamp to its ``minutes``-wide bucket. Buckets restart at midnight."""
    minute_of_day = hour(ts_col) * 60 + minute(ts_col)
    offset = make_dt_interval(mins=minute_of_day - minute_of_day % minutes)
    return to_date(ts_col).cast("timestamp_ntz") + offset


def parse_dotted_date(col_name: str) -> Column:
    """Parse a strict dd.MM.yyyy date, returning null for malformed or invalid dates."""
    parsed_date = regexp_replace(col_name, _DOTTED_DATE_PATTERN, "$3-$2-$1").try_cast(
        "date"
    )
    return when(col(col_name).rlike(_DOTTED_DATE_PATTERN), parsed_date)
