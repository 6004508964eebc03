"""The packed key-value layout: key ``yyyyMMdd_id``, field ``HHmm`` and value ``sum_count``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    struct,
    substr,
    substring,
    substring_index,
    when,
)

from jamcast.functions.clock import format_utc_date, format_utc_time

_KEY_PATTERN = r"(?s)\A(?!0000)\d{8}_."
_FIELD_PATTERN = r"\A([01]\d|2[0-3])[0-5]\d\z"
_VALUE_PATTERN = r"\A-?\d{1,18}_\d{1,18}\z"
_LEVEL_PATTERN = r"\A(\d|10)\.0\z"


def pack_key(monitor_id: Column | str, ts: Column | str) -> Column:
    """Build the ``yyyyMMdd_id`` key for a sensor and UTC date."""
    return concat(format_utc_date(ts), lit("_"), monitor_id)


def pack_field(ts: Column | str) -> Column:
    """Build the ``HHmm`` field for a minute of the UTC day."""
    return substring(format_utc_time(ts), 1, 4)


def pack_value(speed_sum: Column, car_count: Column) -> Column:
    """Encode one minute's totals as a ``sum_count`` value."""
    return concat(speed_sum.cast("string"), lit("_"), car_count.cast("string"))


def parse_key_date(key: Column) -> Column:
    """Parse the date from a key. Return null for a malformed key or invalid date."""
    iso_date = concat_ws("-", key.substr(1, 4), key.substr(5, 2), key.substr(7, 2))
    return when(key.rlike(_KEY_PATTERN), iso_date.try_cast("date"))


def parse_key_sensor_id(key: Column) -> Column:
    """Extract the sensor id from a well-formed key. The id may contain underscores."""
    return substr(key, lit(len("yyyyMMdd_") + 1))


def parse_field_minute(field: Column) -> Column:
    """Parse an ``HHmm`` field into the minute of the day, or null if invalid."""
    minute = field.substr(1, 2).try_cast("int") * 60 + field.substr(3, 2).try_cast(
        "int"
    )
    return when(field.rlike(_FIELD_PATTERN), minute)


def parse_value_totals(value: Column) -> Column:
    """Parse a value into ``struct<speed_sum, car_count>``, or null if malformed."""
    totals = struct(
        substring_index(value, "_", 1).try_cast("bigint").alias("speed_sum"),
        substring_index(value, "_", -1).try_cast("bigint").alias("car_count"),
    )
    return when(value.rlike(_VALUE_PATTERN), totals)


def parse_value_level(value: Column) -> Column:
    """Parse a stored forecast such as ``6.0`` into a level, or null if invalid."""
    return when(
        value.rlike(_LEVEL_PATTERN), substring_index(value, ".", 1).try_cast("int")
    )
