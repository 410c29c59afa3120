"""UTC date and time helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_ISO_SECONDS_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def is_utc_midnight(timestamp: Column | str) -> Column:
    """Return whether a timestamp is exactly midnight UTC."""
    return unix_micros(timestamp) % (SECONDS_PER_DAY * MICROS_PER_SECOND) == 0


def parse_utc(text: Column) -> Column:
    """Parse a string like 2024-04-12T14:24:00 as a UTC timestamp. Returns null for any other format."""
    return when(
        text.rlike(_ISO_SECONDS_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def to_aware_datetime(value: date | datetime) -> datetime:
    """Convert to a timezone-aware UTC datetime. Dates map to the start of the day; naive datetimes are assumed UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
