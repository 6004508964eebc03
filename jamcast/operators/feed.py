"""Health reports on the message feed and on uploaded sensor logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from jamcast.functions.clock import DAY, HOUR, MINUTE, floor_time
from jamcast.functions.payload import parse_message
from jamcast.operators.messages import (
    filter_valid_messages,
    validate_messages,
    is_valid_reading,
    filter_valid_readings,
)

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Profile each top-level payload field: message count, null count, and first and last seen."""
    fields = explode(parse_message(col("payload"))).alias("field_name", "value")
    return (
        messages.select("sent_at", fields)
        .groupBy("field_name")
        .agg(
            count("*").alias("n_messages"),
            count_if(col("value").isNull()).alias("n_null"),
            F.min("sent_at").alias("first_seen"),
            F.max("sent_at").alias("last_seen"),
        )
    )


def feed_health(messages: DataFrame, late_seconds: int = 60) -> DataFrame:
    """Report volume, redeliveries, invalid payloads and delay per arrival minute."""
    delay = _delay_micros() / 1e6
    return (
        validate_messages(messages)
        .groupBy(floor_time("received_at").alias("minute_ts"))
        .agg(
            count("*").alias("n_messages"),
            (count("*") - count_distinct("message_id")).alias("n_redelivered"),
            count("reason").alias("n_invalid"),
            count_if(delay > late_seconds).alias("n_late"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def delay_percentiles(
    messages: DataFrame, window_seconds: int = 600, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50/p95/p99 delay per arrival window, with a rank error of ``1 / accuracy``."""
    return (
        messages.groupBy(
            floor_time("received_at", window_seconds).alias("window_start")
        )
        .agg(
            count("*").alias("n_messages"),
            percentile_approx(_delay_micros(), [0.5, 0.95, 0.99], accuracy).alias(
                "delays"
            ),
        )
        .select(
            "window_start",
            "n_messages",
            *_array_to_columns("delays", "p50_us", "p95_us", "p99_us"),
        )
    )


def compare_event_and_arrival_totals(messages: DataFrame) -> DataFrame:
    """Return the sensor minutes whose event-time and arrival-time totals differ."""
    minutes = posexplode(array(floor_time("sent_at"), floor_time("received_at")))
    aggs = []
    for index, prefix in enumerate(("sent", "received")):
        condition = col("clock") == index
        aggs.append(
            F.sum(when(condition, col("speed")).otherwise(0)).alias(f"{prefix}_sum")
        )
        aggs.append(count_if(condition).alias(f"{prefix}_count"))
    return (
        filter_valid_messages(validate_messages(messages))
        .select("monitor_id", "speed", minutes.alias("clock", "bucket_ts"))
        .groupBy("monitor_id", "bucket_ts")
        .agg(*aggs)
        .filter("sent_sum != received_sum OR sent_count != received_count")
    )


def audit_sensor_feed(readings: DataFrame, monitors: DataFrame) -> DataFrame:
    """Report reading counts and status for each sensor in the logs or the registry."""
    is_valid = is_valid_reading()
    reading_stats = (
        readings.filter(col("monitor_id").isNotNull())
        .groupBy("monitor_id")
        .agg(
            count("*").alias("n_readings"),
            count_if(is_valid).alias("n_usable"),
            F.max(when(is_valid, col("ts"))).alias("last_ts"),
        )
    )
    registry = monitors.select("monitor_id", lit(True).alias("is_registered"))
    status = (
        when(col("is_registered").isNull(), "unknown")
        .when(col("n_usable") == 0, "silent")
        .otherwise("active")
    )
    return (
        reading_stats.join(registry, "monitor_id", "full")
        .fillna(0, ["n_readings", "n_usable"])
        .select(
            "monitor_id", "n_readings", "n_usable", "last_ts", status.alias("status")
        )
    )


def speed_percentiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p15/p50/p85 speed per sensor and hour, with a rank error of ``1 / accuracy``."""
    return (
        filter_valid_readings(readings)
        .groupBy("monitor_id", floor_time("ts", HOUR).alias("hour_ts"))
        .agg(
            count("*").alias("n_readings"),
            percentile_approx("speed", [0.15, 0.5, 0.85], accuracy).alias("speeds"),
        )
        .select(
            "monitor_id",
            "hour_ts",
            "n_readings",
            *_array_to_columns("speeds", "p15", "p50", "p85"),
        )
    )


def active_sensor_counts(readings: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count readings and estimate distinct sensors per minute, hour and day in a single scan.

    Per-minute HyperLogLog sketches are merged into hourly and daily rollups. The standard error is
    about 0.8% at 14 bits.
    """
    periods = [
        struct(
            lit(grain).alias("grain"),
            floor_time("minute", seconds).alias("period_start"),
        )
        for grain, seconds in GRAINS.items()
    ]
    return (
        filter_valid_readings(readings)
        .groupBy(floor_time("ts").alias("minute"))
        .agg(
            count("*").alias("n_readings"),
            hll_sketch_agg(xxhash64("monitor_id"), sketch_bits).alias("sensors"),
        )
        .select("n_readings", "sensors", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            hll_sketch_estimate(hll_union_agg("sensors")).alias("n_sensors"),
        )
    )


def _delay_micros() -> Column:
    return unix_micros("received_at") - unix_micros("sent_at")


def _array_to_columns(array_col: str, *names: str) -> list[Column]:
    return [col(array_col)[index].alias(name) for index, name in enumerate(names)]
