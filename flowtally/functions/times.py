"""Helpers for timezone-naive UTC timestamps, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    hour,
    lit,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_MILLIS_PER_DAY = 86_400_000
# Timestamps are stored as 64-bit microsecond counts and dates as 32-bit day counts.
_MAX_EPOCH_MILLIS = 2**63 // 1000
# Start at the first full year so truncating any date to its week, month or year stays in range.
_FIRST_DAY, _LAST_DAY = -(2**31) + 192, 2**31 - 1


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; return null if invalid."""
    return when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format; return null if invalid."""
    return when(
        text.rlike(rf"^{_DATE_PATTERN} \d\d:\d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; return null if out of range."""
    in_range = millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS)
    return timestamp_add("MILLISECOND", when(in_range, millis), _epoch())


def epoch_millis_to_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a date; return null if out of range."""
    truncated_days = call_function("div", millis, lit(_MILLIS_PER_DAY))
    epoch_day = truncated_days - (millis % _MILLIS_PER_DAY < 0).cast("int")
    return date_from_unix_date(
        when(epoch_day.between(_FIRST_DAY, _LAST_DAY), epoch_day).cast("int")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole elapsed seconds. Avoids ``timestamp_diff``, which is wrong in a DST gap."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    return seconds_between(_epoch(), timestamp)


def to_instant(timestamp: Column) -> Column:
    """Convert a naive UTC timestamp to ``TIMESTAMP_LTZ``, the only type watermarks accept."""
    return timestamp_seconds((timestamp - _epoch()).cast("decimal(19, 6)"))


def from_instant(instant: Column) -> Column:
    return timestamp_add("MICROSECOND", unix_micros(instant), _epoch())


def hour_start(timestamp: Column) -> Column:
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday that starts the week."""
    return trunc(timestamp.cast("date"), "week")


def month_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
