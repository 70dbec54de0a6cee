"""Date and time functions in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds, avoiding local time zone conversion."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("bigint"))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def time_bucket_index(timestamp: Column | str, length: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket that contains ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), micros(length))


def time_bucket_start(timestamp: Column | str, length: timedelta) -> Column:
    """Return the start of the time bucket that contains ``timestamp``."""
    return F.timestamp_micros(time_bucket_index(timestamp, length) * micros(length))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        time_bucket_index(timestamp, timedelta(days=1)).cast("int")
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week that contains ``timestamp``."""
    return F.date_sub(utc_date(timestamp), F.weekday(utc_date(timestamp)))


def utc_midnight(day: date) -> datetime:
    """Return the start of ``day`` in UTC."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def in_utc_week(timestamp_col: str, week_start: date) -> Column:
    """Build a range filter for the week from ``week_start`` that allows Parquet predicate pushdown."""
    start = utc_midnight(week_start)
    return (F.col(timestamp_col) >= start) & (
        F.col(timestamp_col) < start + timedelta(weeks=1)
    )


def frame_time() -> Column:
    """Return a frame's event time: the camera timestamp, falling back to the receive time."""
    return F.coalesce("ts", "received_at")
