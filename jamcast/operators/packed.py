"""Conversions between typed tables and dumps of the packed key-value store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    struct,
    unix_date,
    when,
)

from jamcast.functions import packed
from jamcast.functions.clock import (
    MINUTES_PER_DAY,
    minute_start,
    parse_request_time,
    utc_day,
)
from jamcast.operators.windows import filter_by_min_count

ENTRY_COLUMNS = ("hash_key", "hash_field", "hash_value")


def pack_series(series: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Encode the minutes that have vehicles as packed entries, followed by ``passthrough_cols``."""
    return filter_by_min_count(series).select(
        packed.pack_key("monitor_id", "bucket_ts").alias("hash_key"),
        packed.pack_field("bucket_ts").alias("hash_field"),
        packed.pack_value(col("speed_sum"), col("car_count")).alias("hash_value"),
        *passthrough_cols,
    )


def validate_series_dump(dump: DataFrame) -> DataFrame:
    """Add the parsed series columns and a rejection ``reason`` (null for valid entries)."""
    key, field, value = map(col, ENTRY_COLUMNS)
    parsed = struct(
        packed.parse_key_date(key).alias("date"),
        packed.parse_field_minute(field).alias("minute"),
        packed.parse_value_totals(value).alias("totals"),
    )
    reason = (
        when(col("date").isNull(), "bad_key")
        .when(col("minute").isNull(), "bad_field")
        .when(col("totals").isNull(), "bad_value")
        .when(col("totals.car_count") == 0, "no_vehicles")
    )
    minute = unix_date("date").cast("bigint") * MINUTES_PER_DAY + col("minute")
    # The generator blocks predicate pushdown, so downstream filters do not repeat the parsing.
    return dump.select("*", inline(array(parsed))).select(
        *dump.columns,
        packed.parse_key_sensor_id(key).alias("monitor_id"),
        minute_start(minute).alias("bucket_ts"),
        "totals.*",
        reason.alias("reason"),
    )


def unpack_series(dump: DataFrame) -> DataFrame:
    """Decode the valid entries of a dump into series rows."""
    valid_entries = validate_series_dump(dump).filter(col("reason").isNull())
    return valid_entries.select("monitor_id", "bucket_ts", "speed_sum", "car_count")


def validate_forecast_dump(dump: DataFrame) -> DataFrame:
    """Add the parsed forecast columns and a rejection ``reason`` (null for valid entries)."""
    reason = when(col("anchor_ts").isNull(), "bad_time").when(
        col("level").isNull(), "bad_level"
    )
    return dump.select(
        *ENTRY_COLUMNS,
        col("hash_field").alias("target_id"),
        parse_request_time(col("hash_key")).alias("anchor_ts"),
        packed.parse_value_level(col("hash_value")).alias("level"),
    ).withColumn("reason", reason)


def unpack_forecasts(dump: DataFrame) -> DataFrame:
    """Decode forecasts keyed by raw request time strings into one level per target and minute.

    The store does not record write order, so conflicts between keys that parse to the same minute
    resolve to the lowest (most conservative) level.
    """
    return (
        validate_forecast_dump(dump)
        .filter(col("reason").isNull())
        .groupBy("target_id", "anchor_ts")
        .agg(
            F.min("level").alias("level"),
            count("*").alias("n_entries"),
            (F.min("level") != F.max("level")).alias("has_conflict"),
        )
    )


def filter_invalid_entries(validated: DataFrame) -> DataFrame:
    """Return the invalid entries of a validated dump with their rejection ``reason``."""
    return validated.filter(col("reason").isNotNull()).select(*ENTRY_COLUMNS, "reason")


def reconcile_series_dump(dump: DataFrame, series: DataFrame) -> DataFrame:
    """Count matching, differing and missing minutes between dump and series, per sensor and day."""

    def select_totals(df: DataFrame, alias: str) -> DataFrame:
        totals = struct("speed_sum", "car_count").alias(alias)
        return df.select("monitor_id", "bucket_ts", totals)

    dump_totals = col("dumped")
    series_totals = col("stored")
    return (
        select_totals(unpack_series(dump), "dumped")
        .join(select_totals(series, "stored"), ["monitor_id", "bucket_ts"], "full")
        .groupBy("monitor_id", utc_day("bucket_ts").alias("day"))
        .agg(
            count_if(dump_totals == series_totals).alias("n_equal"),
            count_if(dump_totals != series_totals).alias("n_different"),
            count_if(series_totals.isNull()).alias("n_only_dump"),
            count_if(dump_totals.isNull()).alias("n_only_series"),
        )
    )
