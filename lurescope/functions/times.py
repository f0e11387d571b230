"""Helpers for post timestamps. All functions use UTC, regardless of the Spark session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lurescope.functions.arrays import let
from lurescope.functions.text import trim

# Durations in microseconds, the resolution of Spark's timestamps.
SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR

# A timestamp argument: an ISO 8601 string, a ``datetime``, or microseconds since the Unix epoch.
Instant = str | datetime | int

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_FULL_TIMESTAMP_PATTERN = (
    rf"^{_DATE_PATTERN}[T ]\d\d:\d\d{_SECONDS_PATTERN}(?:{_TIMEZONE_PATTERN})\z"
)
_PARTIAL_TIMESTAMP_PATTERN = rf"^({_DATE_PATTERN})(?:([T ]\d\d:\d\d)({_SECONDS_PATTERN})?({_TIMEZONE_PATTERN})?)?\z"


def to_micros(timestamp: Instant) -> int:
    """Convert a timestamp to microseconds since the Unix epoch, treating naive values as UTC."""
    if isinstance(timestamp, int):
        return timestamp
    dt = datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    return (dt - datetime(1970, 1, 1, tzinfo=dt.tzinfo and UTC)) // timedelta(
        microseconds=1
    )


def parse_instant(date: Column | str) -> Column:
    """Parse an ISO 8601 date with optional time, fractional seconds and time zone; null for anything else.

    Spark's cast also accepts forms such as ``2025`` or ``12:30`` and defaults to the session time
    zone, so the format is validated and missing components are filled in first.
    """

    def fill_defaults(text: Column) -> Column:
        date_part, hour_minute, seconds, zone = (
            F.nullif(
                F.regexp_extract(text, _PARTIAL_TIMESTAMP_PATTERN, group), F.lit("")
            )
            for group in range(1, 5)
        )
        return F.concat(
            date_part,
            F.coalesce(hour_minute, F.lit("T00:00")),
            F.coalesce(seconds, F.lit(":00")),
            F.coalesce(zone, F.lit("Z")),
        )

    # Fast path: most values are already full timestamps and need no trimming.
    raw = F.col(date) if isinstance(date, str) else date
    return (
        F.when(raw.rlike(_FULL_TIMESTAMP_PATTERN), raw)
        .otherwise(let(trim(raw), fill_defaults))
        .try_cast("timestamp_ltz")
    )


def floor_timestamp(timestamp: Column | str, interval_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_micros`` since the Unix epoch (midnight UTC)."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(interval_micros)))


def epoch_hours(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return (F.unix_micros(floor_timestamp(timestamp, HOUR)) / HOUR).cast("bigint")


def shift_timestamp(timestamp: Column | str, micros: Column | int) -> Column:
    """Add an exact number of microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def elapsed(start: Column | str, end: Column | str, unit: int) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional number of ``unit``, e.g. ``HOUR``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / unit


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp as a ``YYYY-MM-DD`` string."""
    epoch_days = F.unix_micros(floor_timestamp(timestamp, DAY)) / DAY
    return F.date_from_unix_date(epoch_days.cast("int")).cast("string")
