"""Queries that aggregate uploaded readings over time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamcast.operators import windows
from jamcast.plans import shared_sql
from jamcast.sources.tables import read_table

_WINDOWS = f"{shared_sql.READINGS}, {shared_sql.windows('readings', 'ts')}"


def tumbling_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed sum and vehicle count per sensor in one-minute tumbling windows."""
    return windows.tumbling_stats(read_table(spark, data_dir, "vehicle_readings"))


TUMBLING_MINUTE_STATS_SQL = f"""
WITH {shared_sql.READINGS}
SELECT monitor_id, date_trunc('minute', ts) AS window_start,
       date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end,
       sum(speed)::BIGINT AS speed_sum, count(*) AS car_count
FROM readings GROUP BY ALL
"""


def sliding_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed sum and vehicle count per sensor in 20-second windows sliding by 10 seconds."""
    return windows.sliding_stats(read_table(spark, data_dir, "vehicle_readings"))


SLIDING_WINDOW_STATS_SQL = f"WITH {_WINDOWS} SELECT * FROM windows"


def minute_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last sliding window per sensor and minute, as stored by the packed ingest."""
    return windows.minute_snapshot(read_table(spark, data_dir, "vehicle_readings"))


MINUTE_SNAPSHOT_SQL = f"WITH {_WINDOWS} SELECT * FROM snapshots"


def snapshot_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare snapshot and full-minute vehicle counts, levels and congestion status per sensor."""
    return windows.snapshot_bias(read_table(spark, data_dir, "vehicle_readings"))


SNAPSHOT_BIAS_SQL = f"""
WITH {_WINDOWS},
whole AS (
    SELECT monitor_id, date_trunc('minute', ts) AS bucket_ts, count(*) AS cars,
           least(floor((sum(speed)::FLOAT / count(*)::FLOAT)::DOUBLE / 10), 10) AS level
    FROM readings GROUP BY ALL
),
part AS (
    SELECT monitor_id, bucket_ts, car_count AS cars,
           least(floor((speed_sum::FLOAT / car_count::FLOAT)::DOUBLE / 10), 10) AS level
    FROM snapshots
)
SELECT monitor_id, sum(whole.cars)::BIGINT AS full_cars, sum(part.cars)::BIGINT AS snapshot_cars,
       count(whole.level + part.level) AS n_compared,
       count(*) FILTER (whole.level <> part.level) AS n_level_differs,
       count(*) FILTER ((whole.level < 4) <> (part.level < 4)) AS n_verdict_differs
FROM whole FULL JOIN part USING (monitor_id, bucket_ts)
GROUP BY ALL
"""
