"""Helpers for instants (``timestamp``) and wall-clock times (``timestamp_ntz``).

Spark's built-in conversions between the two, as well as ``date_format`` and ``date_trunc``, depend on the
session time zone. These helpers do not, so keys and dates are consistent across sessions.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    overlay,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    substring,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATETIME_PATTERN = r"^(?!0000)(\d{4}-\d\d-\d\d[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def datetime_from_micros(count: int) -> datetime:
    """Convert ``count`` microseconds since the epoch to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=count)


def parse_wall_clock(text: Column) -> Column:
    """Parse an ISO datetime as ``timestamp_ntz``, ignoring any offset. Returns null for invalid input."""
    return regexp_extract(
        text, rf"{_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}?\z", 1
    ).try_cast("timestamp_ntz")


def parse_instant(text: Column) -> Column:
    """Parse an ISO datetime as ``timestamp``, assuming UTC if it has no offset. Returns null for invalid input."""
    with_offset = when(
        text.rlike(rf"{_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"{_DATETIME_PATTERN}\z"), concat(text, lit("Z")))
    # Spark only parses an offset that follows seconds, so "14:30Z" is retried as "14:30:00Z".
    with_seconds = regexp_replace(with_offset, r"^(.{16})(?!:)", "$1:00")
    return coalesce(
        with_offset.try_cast("timestamp"), with_seconds.try_cast("timestamp")
    )


def timestamp_ntz_to_micros(wall_clock: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to microseconds since the epoch."""
    return ((wall_clock - _epoch()).cast("decimal(18,6)") * 1_000_000).cast("long")


def utc_instant(wall_clock: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to a ``timestamp``."""
    return timestamp_micros(timestamp_ntz_to_micros(wall_clock))


def utc_wall_clock(instant: Column | str) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(instant), _epoch())


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / DAY.total_seconds()).cast("int")
    )


def floor_timestamp(instant: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the epoch."""
    epoch_micros = unix_micros(instant)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def shift_timestamp(instant: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration."""
    return timestamp_micros(unix_micros(instant) + to_micros(duration))


def floor_timestamp_ntz(wall_clock: Column, interval: timedelta) -> Column:
    """Round a ``timestamp_ntz`` down to a multiple of ``interval``."""
    return utc_wall_clock(floor_timestamp(utc_instant(wall_clock), interval))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def format_timestamp_ntz(wall_clock: Column, decimals: int) -> Column:
    """Format a ``timestamp_ntz`` as ``2026-02-03 14:30:00.000``, truncating seconds to ``decimals`` places."""
    # Casting to string drops trailing zeros from the fraction, and omits it entirely when it is zero.
    padded = overlay(rpad(wall_clock.cast("string"), 26, "0"), lit("."), 20)
    return substring(padded, 1, 20 + decimals if decimals else 19)


def iso_timestamp(
    instant: Column | str, separator: str = "T", decimals: int = 6, zone: str = "+00:00"
) -> Column:
    """An instant as ISO text in UTC, by default like ``2026-02-18T14:30:12.500000+00:00``."""
    formatted = format_timestamp_ntz(utc_wall_clock(instant), decimals)
    return concat(replace(formatted, lit(" "), lit(separator)), lit(zone))


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
