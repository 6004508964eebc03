"""Speed aggregates per sensor and time window.

Aggregates are sums and counts rather than means, so they can be combined map-side. Each task
shuffles at most one row per sensor and window, regardless of traffic volume. Large tables have too
many windows for this, so their readings are repartitioned by sensor and time chunk before
aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)

from jamcast.functions.clock import MINUTE, floor_time
from jamcast.functions.speed import average_speed, is_clear, speed_level
from jamcast.operators.messages import filter_valid_readings
from jamcast.session import UNKNOWN_BYTES, estimate_input_bytes

# Duration and slide interval of the live sliding window, in seconds.
WINDOW_SECONDS = 20
SLIDE_SECONDS = 10

# Aggregating this many on-disk bytes of readings takes a few hundred MB of memory per task.
READING_BYTES_PER_TASK = 8 * 2**20
WINDOWS_PER_STRETCH = 30


def speed_total_aggs() -> list[Column]:
    """Return the ``speed_sum`` and ``car_count`` aggregate expressions for grouped readings."""
    return [F.sum("speed").alias("speed_sum"), count("*").alias("car_count")]


def sliding_stats(
    readings: DataFrame, size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS
) -> DataFrame:
    """Aggregate batch or streaming readings per sensor and epoch-aligned sliding window."""
    n_bytes = 0 if readings.isStreaming else estimate_input_bytes(readings)
    if READING_BYTES_PER_TASK < n_bytes < UNKNOWN_BYTES and 0 < slide <= size:
        n_cores = readings.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(n_cores, math.ceil(n_bytes / READING_BYTES_PER_TASK))
        return _partitioned_sliding_stats(
            filter_valid_readings(readings), size, slide, n_tasks
        )
    return (
        filter_valid_readings(readings)
        .groupBy("monitor_id", sliding_window(size, slide))
        .agg(*speed_total_aggs())
        .select(
            "monitor_id",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "speed_sum",
            "car_count",
        )
    )


def tumbling_stats(readings: DataFrame, size: int = MINUTE) -> DataFrame:
    """Aggregate readings per sensor and tumbling window, counting each vehicle once."""
    return sliding_stats(readings, size, size)


def minute_totals(readings: DataFrame) -> DataFrame:
    """Aggregate readings into one series row per sensor and calendar minute."""
    minute = floor_time("ts").alias("bucket_ts")
    return (
        filter_valid_readings(readings)
        .groupBy("monitor_id", minute)
        .agg(*speed_total_aggs())
    )


def filter_by_min_count(totals: DataFrame, min_count: int = 1) -> DataFrame:
    """Keep totals with at least ``min_count`` vehicles."""
    return totals.filter(col("car_count") >= min_count)


def minute_snapshot(
    readings: DataFrame, size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS
) -> DataFrame:
    """Return the last non-empty sliding window ending in each minute, per sensor.

    A minute has only a few windows, so conditional aggregation computes them all in one row. This
    takes one shuffle, whereas aggregating by window and then selecting the last would take two.
    """
    second = pmod(unix_seconds("window_end"), lit(MINUTE))

    def aggregate_if_last(slot: int) -> Column:
        in_slot = col("slot") == slot
        totals = struct(
            F.sum(when(in_slot, col("speed"))).alias("speed_sum"),
            count_if(in_slot).alias("car_count"),
        )
        return when(F.max("slot") == slot, totals)

    last_totals = coalesce(
        *[aggregate_if_last(slot) for slot in range(math.ceil(MINUTE / slide))]
    )
    return (
        filter_valid_readings(readings)
        .select(
            "monitor_id",
            "speed",
            sliding_window(size, slide)["end"].alias("window_end"),
        )
        .withColumn("slot", floor(second / slide))
        .groupBy("monitor_id", floor_time("window_end").alias("bucket_ts"))
        .agg(F.max("window_end").alias("window_end"), last_totals.alias("last"))
        .select("monitor_id", "bucket_ts", "window_end", "last.*")
    )


def snapshot_bias(
    readings: DataFrame, size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS
) -> DataFrame:
    """Compare each sensor's minute snapshots with its full-minute totals."""

    def select_metrics(totals: DataFrame, prefix: str) -> DataFrame:
        level = speed_level(average_speed()).alias(f"{prefix}_level")
        car_count = col("car_count").alias(f"{prefix}_cars")
        return totals.select("monitor_id", "bucket_ts", car_count, level)

    full_level = col("full_level")
    snapshot_level = col("snapshot_level")
    snapshots = select_metrics(minute_snapshot(readings, size, slide), "snapshot")
    return (
        select_metrics(minute_totals(readings), "full")
        .join(snapshots, ["monitor_id", "bucket_ts"], "full")
        .groupBy("monitor_id")
        .agg(
            F.sum("full_cars").alias("full_cars"),
            F.sum("snapshot_cars").alias("snapshot_cars"),
            count_if(full_level.isNotNull() & snapshot_level.isNotNull()).alias(
                "n_compared"
            ),
            count_if(full_level != snapshot_level).alias("n_level_differs"),
            count_if(is_clear(full_level) != is_clear(snapshot_level)).alias(
                "n_verdict_differs"
            ),
        )
    )


def sliding_window(size: int, slide: int) -> Column:
    """Return a ``window`` column that assigns each reading to its epoch-aligned windows."""
    return window("ts", f"{size} seconds", f"{slide} seconds")


def _partitioned_sliding_stats(
    readings: DataFrame, size: int, slide: int, n_tasks: int
) -> DataFrame:
    """Compute ``sliding_stats`` in ``n_tasks`` partitions, each holding a subset of the windows.

    Windows are indexed from the epoch and grouped into chunks (the ``stretch`` column). A reading
    is replicated to every chunk that contains one of its windows.
    """
    second = col("second")
    first_index = floor((second - size) / slide) + 1
    last_index = floor(second / slide)
    chunk_ids = sequence(
        *(floor(index / WINDOWS_PER_STRETCH) for index in (first_index, last_index))
    )
    chunk_first = col("stretch") * WINDOWS_PER_STRETCH
    chunk_last = chunk_first + WINDOWS_PER_STRETCH - 1
    window_indices = sequence(
        greatest(first_index, chunk_first), least(last_index, chunk_last)
    )
    start = col("number") * slide
    return (
        readings.select("monitor_id", "speed", unix_seconds("ts").alias("second"))
        .withColumn("stretch", explode(chunk_ids))
        .repartition(n_tasks, "monitor_id", "stretch")
        .withColumn("number", explode(window_indices))
        .groupBy("monitor_id", "stretch", "number")
        .agg(*speed_total_aggs())
        .select(
            "monitor_id",
            timestamp_seconds(start).alias("window_start"),
            timestamp_seconds(start + size).alias("window_end"),
            "speed_sum",
            "car_count",
        )
    )
