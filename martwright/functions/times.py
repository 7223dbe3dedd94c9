"""Wall-clock date and time expressions, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_add,
    datediff,
    floor,
    least,
    lit,
    month,
    replace,
    weekday,
    when,
    year,
)

_EPOCH = datetime(1970, 1, 1)
_REFERENCE_MONDAY = date(1970, 1, 5)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal. Plain `lit` would apply the local time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_calendar_date(col_name: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(col_name).cast("date")


def format_compact_date(day: Column) -> Column:
    """Format a date as yyyyMMdd."""
    return replace(day.cast("string"), lit("-"))


def month_index(day: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return year(day) * 12 + month(day)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact, signed number of seconds from `start` to `end`."""
    return (end - start).cast("decimal(18,6)")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing `timestamp`."""
    return floor(
        seconds_between(timestamp_ntz_lit(_EPOCH), timestamp)
        / int(width.total_seconds())
    ).cast("long")


def format_duration(minutes: Column) -> Column:
    """Format minutes as HH:MM with at least two hour digits. Null or negative input gives null."""
    hours = call_function("div", minutes, lit(60))
    remainder = minutes % 60
    return when(
        minutes >= 0,
        concat(_pad_two_digits(hours), lit(":"), _pad_two_digits(remainder)),
    )


def _pad_two_digits(number: Column) -> Column:
    return concat(when(number < 10, "0").otherwise(""), number.cast("string"))


def is_weekday(day: Column | str) -> Column:
    """Return true for Monday through Friday."""
    return weekday(day) < 5


def weekdays_between(start_date: Column, end_date: Column) -> Column:
    """Count the weekdays (Monday through Friday) between two dates, inclusive."""

    def count_weekdays_before(day: Column) -> Column:
        weeks = floor(datediff(day, lit(_REFERENCE_MONDAY)) / 7)
        return weeks * 5 + least(weekday(day), lit(5))

    return count_weekdays_before(date_add(end_date, 1)) - count_weekdays_before(
        start_date
    )
