"""UTC timestamp arithmetic on epoch values, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 3600
DAY = 86400
MINUTES_PER_DAY = DAY // MINUTE

# User-entered timestamp: a four-digit year followed by fields of one or two digits.
_REQUEST_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\z"
)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime | None) -> Column:
    """Return a timestamp literal. ``None`` becomes null, which matches no rows."""
    return lit(dt and as_utc(dt).isoformat()).cast("timestamp")


def epoch_minute(ts: Column | str) -> Column:
    """Convert ``ts`` to minutes since the epoch, rounding down."""
    return floor(unix_seconds(ts) / MINUTE)


def minute_start(minute: Column | int) -> Column:
    """Return the start timestamp of an epoch minute."""
    return timestamp_seconds(lit(minute).cast("bigint") * MINUTE)


def floor_time(ts: Column | str, seconds: int = MINUTE) -> Column:
    """Round ``ts`` down to the start of its epoch-aligned interval of ``seconds``."""
    return timestamp_seconds(floor(unix_seconds(ts) / seconds) * seconds)


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to ``ts``."""
    return timestamp_micros(unix_micros(ts) + lit(seconds).cast("bigint") * 1_000_000)


def add_minutes(ts: Column | str, minutes: Column | int) -> Column:
    """Add elapsed minutes to ``ts``."""
    return add_seconds(ts, minutes * MINUTE)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(floor(unix_seconds(ts) / DAY).cast("int"))


def format_utc_date(ts: Column | str) -> Column:
    """Format the UTC date of ``ts`` as ``yyyyMMdd``."""
    return replace(utc_day(ts).cast("string"), lit("-"), lit(""))


def format_utc_time(ts: Column | str) -> Column:
    """Format the UTC time of day of ``ts`` as ``HHmmss``."""
    second_of_day = pmod(unix_seconds(ts), lit(DAY))
    hours = floor(second_of_day / HOUR)
    minutes = floor(second_of_day % HOUR / MINUTE)
    return lpad(
        (hours * 10000 + minutes * 100 + second_of_day % MINUTE).cast("string"), 6, "0"
    )


def parse_request_time(text: Column) -> Column:
    """The minute meant by a UTC time typed like ``2025-6-4 9:05:00``, or null if unreadable."""
    parsed_ts = concat(text, lit("Z")).try_cast("timestamp")
    return when(text.rlike(_REQUEST_TIME_PATTERN), floor_time(parsed_ts))
