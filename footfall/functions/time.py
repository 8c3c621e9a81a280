"""UTC time arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

# Options for reading and writing JSON timestamps in UTC with microsecond precision.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the epoch."""
    return to_micros(timestamp - datetime.fromtimestamp(0, UTC))


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_index(timestamp: Column | str, length: timedelta) -> Column:
    """Return the index, from the epoch, of the fixed-length period containing the timestamp."""
    return floor_div(F.unix_micros(timestamp), to_micros(length))


def period_start(timestamp: Column | str, length: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    return F.timestamp_micros(period_index(timestamp, length) * to_micros(length))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def format_archive_date(timestamp: Column | str) -> Column:
    """Format the UTC date as yyyyMMdd, the archive's daily partition value."""
    return F.date_format(utc_date(timestamp), "yyyyMMdd")


def declared_millis(text: Column) -> Column:
    """Parse a tracker-reported time as epoch milliseconds; null unless it is exactly 13 digits."""
    return F.when(text.rlike(r"\A[0-9]{13}\z"), text.try_cast("bigint"))
