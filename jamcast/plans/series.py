"""Queries on the per-minute series: speed levels, rollups, gaps and congestion episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamcast.operators import evaluation, series
from jamcast.plans.shared_sql import LATEST_MINUTE, SERIES
from jamcast.sources.tables import read_table, read_tables

_POOLED_SPEED = "(sum(speed_sum)::FLOAT / sum(car_count)::FLOAT)::DOUBLE"
_POOLED_LEVEL = f"least(floor({_POOLED_SPEED} / 10), 10)::INTEGER"
_RUN = "bucket_ts - to_minutes(row_number() OVER (PARTITION BY monitor_id ORDER BY bucket_ts))"


def speed_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average speed, level and congestion status per sensor and observed minute."""
    return series.speed_levels(read_table(spark, data_dir, "minute_series"))


SPEED_LEVELS_SQL = f"""
WITH {SERIES}
SELECT monitor_id, bucket_ts, avg_speed, level, level >= 4 AS is_clear FROM observed
"""


def hourly_series_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up minute totals to hours with vehicle-weighted speeds, for long-term storage."""
    return series.hourly_rollup(read_table(spark, data_dir, "minute_series"))


HOURLY_SERIES_ROLLUP_SQL = f"""
WITH {SERIES}
SELECT monitor_id, date_trunc('hour', bucket_ts) AS hour_ts,
       sum(speed_sum)::BIGINT AS speed_sum, sum(car_count)::BIGINT AS car_count,
       {_POOLED_SPEED} AS avg_speed, {_POOLED_LEVEL} AS level,
       count(*) AS n_minutes, count(*) FILTER (observed.avg_speed < 40) AS n_congested
FROM observed GROUP BY ALL
"""


def road_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speed level and number of congested sensors per road and minute."""
    return series.road_congestion(
        *read_tables(spark, data_dir, "minute_series", "monitors")
    )


ROAD_CONGESTION_SQL = f"""
WITH {SERIES}
SELECT road_id, bucket_ts, count(*) AS n_observed,
       count(*) FILTER (observed.avg_speed < 40) AS n_congested,
       sum(car_count)::BIGINT AS car_count, {_POOLED_SPEED} AS avg_speed, {_POOLED_LEVEL} AS level
FROM observed JOIN monitors USING (monitor_id)
WHERE road_id IS NOT NULL GROUP BY ALL
"""


def worst_sensors_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most congested sensors for each hour."""
    return series.rank_congested_sensors(read_table(spark, data_dir, "minute_series"))


WORST_SENSORS_BY_HOUR_SQL = f"""
WITH {SERIES},
hours AS (
    SELECT date_trunc('hour', bucket_ts) AS hour_ts, monitor_id, count(*) AS n_congested,
           sum(car_count)::BIGINT AS congested_cars
    FROM observed WHERE avg_speed < 40 GROUP BY ALL
)
SELECT hour_ts,
       row_number() OVER (
           PARTITION BY hour_ts ORDER BY n_congested DESC, congested_cars DESC, monitor_id
       )::INTEGER AS place,
       monitor_id, n_congested, congested_cars
FROM hours QUALIFY place <= 10
"""


def fill_missing_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each sensor's missing minutes with the free-flow speed of its road class."""
    return series.fill_missing_minutes(
        *read_tables(spark, data_dir, "minute_series", "monitors")
    )


FILL_MISSING_MINUTES_SQL = f"""
WITH {SERIES},
grid AS (
    SELECT monitor_id,
           unnest(generate_series(min(bucket_ts), max(bucket_ts), INTERVAL 1 MINUTE)) AS bucket_ts
    FROM observed GROUP BY monitor_id
)
SELECT monitor_id, bucket_ts,
       coalesce(observed.avg_speed, if(road_class = 'highway', 120, 60)) AS avg_speed,
       observed.avg_speed IS NULL AS imputed
FROM grid LEFT JOIN observed USING (monitor_id, bucket_ts) LEFT JOIN monitors USING (monitor_id)
"""


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data gaps of 30 minutes or more, which a forecast would treat as an empty road."""
    return series.find_sensor_outages(
        *read_tables(spark, data_dir, "minute_series", "monitors")
    )


SENSOR_OUTAGES_SQL = f"""
WITH {SERIES},
grid AS (
    SELECT monitor_id, unnest((
        SELECT generate_series(min(bucket_ts), max(bucket_ts), INTERVAL 1 MINUTE) FROM series
    )) AS bucket_ts
    FROM monitors
),
silent AS (SELECT *, {_RUN} AS run FROM grid ANTI JOIN observed USING (monitor_id, bucket_ts))
SELECT monitor_id, min(bucket_ts) AS start_ts, max(bucket_ts) + INTERVAL 1 MINUTE AS end_ts,
       count(*) AS n_minutes, max(bucket_ts) = {LATEST_MINUTE} AS is_ongoing
FROM silent GROUP BY monitor_id, run HAVING count(*) >= 30
"""


def stuck_sensor_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a sensor reported a constant average speed.

    This fault biases the sensor's model toward predicting steady traffic.
    """
    return series.find_stuck_sensor_hours(read_table(spark, data_dir, "minute_series"))


STUCK_SENSOR_HOURS_SQL = f"""
WITH {SERIES}
SELECT monitor_id, date_trunc('hour', bucket_ts) AS hour_ts, any_value(avg_speed) AS avg_speed,
       count(*) AS n_minutes, sum(car_count)::BIGINT AS car_count
FROM observed GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT observed.avg_speed) = 1
"""


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of congested minutes per sensor, with duration, minimum level and vehicle count."""
    return series.congestion_episodes(read_table(spark, data_dir, "minute_series"))


CONGESTION_EPISODES_SQL = f"""
WITH {SERIES}
SELECT monitor_id, min(bucket_ts) AS start_ts, max(bucket_ts) + INTERVAL 1 MINUTE AS end_ts,
       count(*) AS n_minutes, sum(car_count)::BIGINT AS car_count, min(level) AS min_level
FROM (SELECT *, {_RUN} AS run FROM observed WHERE avg_speed < 40)
GROUP BY monitor_id, run
"""


def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline accuracy, using the previous minute's level as the forecast."""
    return evaluation.persistence_baseline(read_table(spark, data_dir, "minute_series"))


PERSISTENCE_BASELINE_SQL = f"""
WITH {SERIES},
guesses AS (
    SELECT later.monitor_id, later.level, coalesce(earlier.level, 6) AS guess
    FROM observed later LEFT JOIN observed earlier
      ON earlier.monitor_id = later.monitor_id
     AND earlier.bucket_ts = later.bucket_ts - INTERVAL 1 MINUTE
)
SELECT monitor_id, count(*) AS n_minutes, count(*) FILTER (level = guess) AS n_correct,
       n_correct / n_minutes AS accuracy,
       count(*) FILTER ((level < 4) = (guess < 4)) / n_minutes AS verdict_accuracy
FROM guesses GROUP BY monitor_id
"""
