"""A live status table with one row per sensor, built from out-of-order log uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from jamcast.functions.clock import floor_time
from jamcast.functions.speed import average_speed, is_clear, speed_level
from jamcast.operators.messages import filter_valid_readings
from jamcast.sources.keyed_table import MicroBatch
from jamcast.sources.store import Store
from jamcast.streaming.runner import BATCH_INTERVAL, start_stream


def start_sensor_status(
    readings: DataFrame,
    store: Store,
    checkpoint: str | None = None,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Maintain each sensor's vehicle count and latest-minute totals in ``store.sensor_status``."""

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        partial_statuses = filter_valid_readings(batch_df).select(
            "monitor_id",
            col("ts").alias("last_ts"),
            lit(1).alias("total_cars"),
            col("speed").alias("speed_sum"),
            lit(1).alias("car_count"),
        )
        store.sensor_status.merge(
            _merge_statuses(partial_statuses), _merge_statuses, batch
        )

    return start_stream(
        readings, write_batch, checkpoint or store.checkpoint("sensor_status"), interval
    )


def get_latest_sensor_status(store: Store) -> DataFrame:
    """Return each sensor's latest minute with its average speed, level and ``is_clear`` flag."""
    return (
        store.sensor_status.read()
        .withColumn("avg_speed", average_speed())
        .withColumn("level", speed_level())
        .withColumn("is_clear", is_clear())
        .drop("speed_sum")
    )


def _merge_statuses(statuses: DataFrame) -> DataFrame:
    """Merge partial statuses into one row per sensor. The merge is commutative and associative."""
    total_aggs = [
        F.max("last_ts").alias("last_ts"),
        F.sum("total_cars").alias("total_cars"),
    ]
    minute_cols = ("speed_sum", "car_count")
    return (
        statuses.groupBy("monitor_id", floor_time("last_ts"))
        .agg(*total_aggs, *[F.sum(name).alias(name) for name in minute_cols])
        .groupBy("monitor_id")
        .agg(
            *total_aggs, *[max_by(name, "last_ts").alias(name) for name in minute_cols]
        )
    )
