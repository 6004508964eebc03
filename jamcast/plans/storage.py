"""Queries that load, merge, scan and maintain stored tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from jamcast import schemas
from jamcast.jobs import maintenance, recovery, transfer
from jamcast.operators import packed
from jamcast.operators.neighbors import get_neighbor_sensors
from jamcast.operators.spans import newest_minute
from jamcast.plans.inputs import read_series_and_neighbor_lists
from jamcast.plans.shared_sql import (
    DUMPED_FORECASTS,
    DUMPED_SERIES,
    LISTS,
    MESSAGES,
    MODELS,
    LATEST_MINUTE,
    PACKED_COLUMNS,
    READINGS,
    SERIES,
)
from jamcast.session import new_scratch_path, run_concurrently
from jamcast.sources.store import Store
from jamcast.sources.tables import read_table, read_tables, table_path
from jamcast.sources.topic import Topic

RETENTION = timedelta(hours=12)
RECOVERY_BATCHES = 3


def backfill_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert minute totals from uploaded logs into the stored series and return the result."""
    series, readings = read_tables(spark, data_dir, "minute_series", "vehicle_readings")
    store = Store.scratch(spark)
    store.series.upsert(series)
    transfer.backfill_series(readings, store)
    return store.series.read_with_origin()


BACKFILL_SERIES_SQL = f"""
WITH {SERIES}, {READINGS},
fresh AS (
    SELECT monitor_id, date_trunc('minute', ts) AS bucket_ts,
           sum(speed)::BIGINT AS speed_sum, count(*) AS car_count
    FROM readings GROUP BY ALL
)
SELECT monitor_id, bucket_ts, coalesce(fresh.speed_sum, series.speed_sum) AS speed_sum,
       coalesce(fresh.car_count, series.car_count) AS car_count,
       CASE WHEN fresh.car_count IS NULL THEN 'kept'
            WHEN series.car_count IS NULL THEN 'inserted' ELSE 'replaced' END AS origin
FROM series FULL JOIN fresh USING (monitor_id, bucket_ts)
"""


def import_packed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the series table from a key-value store dump, quarantining invalid entries."""
    store = Store.scratch(spark)
    transfer.import_packed_series(read_table(spark, data_dir, "series_dump"), store)
    return store.series.read().drop("day")


IMPORT_PACKED_SERIES_SQL = f"WITH {DUMPED_SERIES} SELECT * FROM dumped"


def export_packed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the series in the packed format that key-value store consumers expect."""
    path = f"{new_scratch_path(spark)}/packed"
    transfer.export_packed_series(read_table(spark, data_dir, "minute_series"), path)
    return spark.read.schema(schemas.PACKED).parquet(path)


EXPORT_PACKED_SERIES_SQL = (
    f"WITH {SERIES} SELECT {PACKED_COLUMNS} FROM series WHERE car_count > 0"
)


def reconcile_packed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the key-value store dump with the typed series, per sensor and day.

    Intended as a check before the key-value store is retired.
    """
    return packed.reconcile_series_dump(
        *read_tables(spark, data_dir, "series_dump", "minute_series")
    )


RECONCILE_PACKED_SERIES_SQL = f"""
WITH {SERIES}, {DUMPED_SERIES}
SELECT monitor_id, bucket_ts::DATE AS day,
       count(*) FILTER (d.speed_sum = s.speed_sum AND d.car_count = s.car_count) AS n_equal,
       count(*) FILTER (d.speed_sum <> s.speed_sum OR d.car_count <> s.car_count) AS n_different,
       count(*) - count(s.car_count) AS n_only_dump, count(*) - count(d.car_count) AS n_only_series
FROM dumped d FULL JOIN series s USING (monitor_id, bucket_ts)
GROUP BY ALL
"""


def import_forecast_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import forecasts keyed by raw request time, deduplicated per target and minute."""
    dump = read_table(spark, data_dir, "forecast_dump")
    return transfer.import_forecast_dump(dump, Store.scratch(spark))


IMPORT_FORECAST_DUMP_SQL = f"WITH {DUMPED_FORECASTS} SELECT * FROM stored"


def scan_series_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the last hour of the stored series for only the sensors a training run needs."""
    series, neighbor_lists = read_series_and_neighbor_lists(spark, data_dir)
    store = Store.scratch(spark)
    store.series.upsert(series)
    return maintenance.scan_series(
        store, newest_minute(series), sensors=get_neighbor_sensors(neighbor_lists)
    )


SCAN_SERIES_LOOKBACK_SQL = f"""
WITH {SERIES}, {LISTS}
SELECT * FROM series
WHERE bucket_ts >= {LATEST_MINUTE} - INTERVAL 60 MINUTE
  AND monitor_id IN (SELECT unnest(neighbor_ids) FROM chosen)
"""


def compact_series_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the series by hour, compact closed days and return daily totals and file counts."""
    store = Store.scratch(spark)
    maintenance.load_series_by_hour(read_table(spark, data_dir, "minute_series"), store)
    return maintenance.compact_closed_days(store)


def expire_old_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 12-hour retention and count the retained and expired minutes and models per sensor."""
    series, models = read_tables(spark, data_dir, "minute_series", "trained_models")
    store = Store.scratch(spark)
    run_concurrently(
        spark,
        lambda: store.series.upsert(series),
        lambda: store.registry.publish(models),
    )
    stats_before = maintenance.holdings(store).alias("before")
    if latest_minute := store.series.newest_minute():
        maintenance.expire_history(store, latest_minute - RETENTION)
    columns = [
        column
        for kind in ("minute", "model")
        for column in (
            f"coalesce(after.n_{kind}s, 0) AS {kind}s_kept",
            f"before.n_{kind}s - coalesce(after.n_{kind}s, 0) AS {kind}s_expired",
            f"after.oldest_{kind}",
        )
    ]
    stats_after = maintenance.holdings(store).alias("after")
    return stats_before.join(stats_after, "monitor_id", "left").selectExpr(
        "monitor_id", *columns
    )


_CUTOFF = f"{LATEST_MINUTE} - INTERVAL 12 HOUR"

EXPIRE_OLD_HISTORY_SQL = f"""
WITH {SERIES}, {MODELS},
held AS (
    SELECT monitor_id, bucket_ts, NULL AS trained_at,
           bucket_ts >= {_CUTOFF} - INTERVAL 60 MINUTE AS stays
    FROM series
    UNION ALL
    SELECT target_id, NULL, trained_at, coalesce(trained_at >= max(trained_at)
               FILTER (trained_at < {_CUTOFF}) OVER (PARTITION BY target_id), true)
    FROM accepted
)
SELECT monitor_id, count(bucket_ts) FILTER (stays) AS minutes_kept,
       count(bucket_ts) - minutes_kept AS minutes_expired,
       min(bucket_ts) FILTER (stays) AS oldest_minute,
       count(trained_at) FILTER (stays) AS models_kept,
       count(trained_at) - models_kept AS models_expired,
       min(trained_at) FILTER (stays) AS oldest_model
FROM held GROUP BY monitor_id
"""


def recover_after_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run backlog ingestion, log backfill and compaction concurrently, then return the series."""
    table_names = ("minute_series", "vehicle_readings", "topic_messages")
    series, readings, messages = read_tables(spark, data_dir, *table_names)
    store = Store.scratch(spark)
    maintenance.load_series_by_hour(series, store)
    topic = Topic(table_path(data_dir, "topic_messages"))
    recovery.recover(
        topic, readings, store, batch_messages=messages.count() // RECOVERY_BATCHES + 1
    )
    return store.series.read_with_capture().withColumnRenamed("capture", "origin")


RECOVER_AFTER_DOWNTIME_SQL = f"""
WITH {SERIES}, {READINGS}, {MESSAGES},
captures AS (
    SELECT *, 'stored' AS origin, 0 AS precedence FROM series
    UNION ALL
    SELECT monitor_id, date_trunc('minute', sent_at), sum(speed)::BIGINT, count(*), 'topic', 1
    FROM valid GROUP BY 1, 2
    UNION ALL
    SELECT monitor_id, date_trunc('minute', ts), sum(speed)::BIGINT, count(*), 'log', 2
    FROM readings GROUP BY 1, 2
)
SELECT * EXCLUDE (precedence) FROM captures
QUALIFY precedence = max(precedence) OVER (PARTITION BY monitor_id, bucket_ts)
"""
