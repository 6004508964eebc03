"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jamcast.jobs import end_to_end
from jamcast.operators.messages import extract_readings
from jamcast.operators.spans import within
from jamcast.plans.inputs import read_active_models, read_series_and_models
from jamcast.plans.shared_sql import (
    LIVE_SERIES,
    MESSAGES,
    MODELS,
    OBSERVED_CASES,
    PACKED_COLUMNS,
    READINGS,
    REQUESTED_CASES,
    REQUESTS,
    SERIES,
    neighbor_entries_sql,
    predictions_sql,
    windows,
)
from jamcast.session import estimate_task_count
from jamcast.sources.store import Store
from jamcast.sources.tables import read_table, read_tables, stream_table, table_path
from jamcast.sources.topic import Topic, read_messages
from jamcast.streaming import alerts, ingest, live, relay, serving, status, totals
from jamcast.streaming.runner import Sink


def ingest_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message topic into the series table and return the table."""
    store = Store.scratch(spark)
    _run_ingest(data_dir, store)
    return store.series.read()


INGEST_MINUTE_SERIES_SQL = (
    f"WITH {LIVE_SERIES} SELECT *, bucket_ts::DATE AS day FROM series"
)


def ingest_packed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream arrival-time sliding windows into the packed store, each overwriting its minute."""
    store = Store.scratch(spark)
    ingest.start_packed_ingest(
        _read_topic(spark, data_dir), store, interval=None
    ).awaitTermination()
    return store.packed_series.read().select("hash_key", "hash_field", "hash_value")


INGEST_PACKED_STORE_SQL = f"""
WITH {MESSAGES}, {windows("valid", "received_at")}
SELECT {PACKED_COLUMNS} FROM snapshots
"""


def relay_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream uploaded logs to a topic, ingest that topic and return the resulting series."""
    store = Store.scratch(spark)
    topic = Topic(f"{store.path}/topic")
    readings = stream_table(spark, data_dir, "vehicle_readings")
    relay.start_relay(
        readings, topic, store.checkpoint("relay"), interval=None
    ).awaitTermination()
    ingest.start_ingest(
        read_messages(spark, topic), store, interval=None
    ).awaitTermination()
    return store.series.read().drop("day")


RELAY_READINGS_SQL = f"""
WITH {READINGS}
SELECT repeat('0', 4 - length(monitor_id)) || monitor_id AS monitor_id,
       date_trunc('minute', ts) AS bucket_ts, sum(speed)::BIGINT AS speed_sum, count(*) AS car_count
FROM readings GROUP BY 1, 2
"""


def stream_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain 20-second sliding window totals per sensor, accepting arbitrarily late data."""
    store = Store.scratch(spark)
    totals.start_sliding_stats(
        _read_topic(spark, data_dir), store, interval=None
    ).awaitTermination()
    return store.windows.read().drop("day")


STREAM_SLIDING_STATS_SQL = (
    f"WITH {MESSAGES}, {windows('valid', 'sent_at')} SELECT * FROM windows"
)


def stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-second sliding totals by arrival time with a watermarked stateful aggregation."""
    store = Store.scratch(spark)
    # Each shuffle partition gets a state store, so scale the partition count to the input size.
    stream_session = spark.newSession()
    n_partitions = estimate_task_count(read_table(spark, data_dir, "topic_messages"))
    stream_session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    readings = extract_readings(
        _read_topic(stream_session, data_dir), time_source="received_at"
    )
    totals.start_watermarked_stats(readings, store, interval=None).awaitTermination()
    return store.windows.read().drop("day")


STREAM_WINDOW_STATS_SQL = f"""
WITH {MESSAGES}, {windows("valid", "received_at")}
SELECT * FROM windows
"""


def stream_dedup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream per sensor and minute, deduplicating redelivered messages."""
    store = Store.scratch(spark)
    query = totals.start_deduplicated_ingest(
        _read_topic(spark, data_dir), store, interval=None
    )
    query.awaitTermination()
    return store.series.read().drop("day")


STREAM_DEDUP_TOTALS_SQL = f"""
WITH {MESSAGES}
SELECT monitor_id, date_trunc('minute', sent_at) AS bucket_ts,
       sum(speed)::BIGINT AS speed_sum, count(*) AS car_count
FROM (SELECT DISTINCT * FROM valid) GROUP BY ALL
"""


def stream_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize totals one minute after each minute ends, counting late messages separately."""
    store = Store.scratch(spark)
    totals.start_late_cutoff(
        _read_topic(spark, data_dir), store, interval=None
    ).awaitTermination()
    return store.closed_minutes.read().drop("day")


STREAM_LATE_CUTOFF_SQL = f"""
WITH {MESSAGES},
timed AS (
    SELECT DISTINCT *, date_trunc('minute', sent_at) AS bucket_ts,
           received_at < bucket_ts + INTERVAL 2 MINUTE AS on_time
    FROM valid
)
SELECT monitor_id, bucket_ts, coalesce(sum(speed) FILTER (on_time), 0)::BIGINT AS speed_sum,
       count(*) FILTER (on_time) AS car_count, count(*) FILTER (NOT on_time) AS n_late
FROM timed GROUP BY ALL
"""


def stream_sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all uploaded logs and return each sensor's status for its latest minute."""
    store = Store.scratch(spark)
    readings = stream_table(spark, data_dir, "vehicle_readings")
    status.start_sensor_status(readings, store, interval=None).awaitTermination()
    return status.get_latest_sensor_status(store)


STREAM_SENSOR_STATUS_SQL = f"""
WITH {READINGS},
sensors AS (
    SELECT monitor_id, max(ts) AS last_ts, count(*) AS total_cars FROM readings GROUP BY ALL
)
SELECT monitor_id, last_ts, total_cars, count(*) AS car_count,
       (sum(speed)::FLOAT / count(*)::FLOAT)::DOUBLE AS avg_speed,
       least(floor(avg_speed / 10), 10)::INTEGER AS level, avg_speed >= 40 AS is_clear
FROM sensors JOIN readings USING (monitor_id)
WHERE ts >= date_trunc('minute', last_ts) GROUP BY monitor_id, last_ts, total_cars
"""


def stream_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts when a sensor's congestion status changes, correcting them for late data."""
    store = Store.scratch(spark)
    _run_ingest(data_dir, store, alerts.make_alert_sink(store))
    return store.alerts.read().drop("day")


STREAM_CONGESTION_ALERTS_SQL = f"""
WITH {LIVE_SERIES}
SELECT monitor_id, bucket_ts, if(avg_speed < 40, 'congested', 'clear') AS status, avg_speed
FROM observed
QUALIFY status <> lag(status, 1, 'clear') OVER (PARTITION BY monitor_id ORDER BY bucket_ts)
"""


def stream_live_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously forecast the next minute from the stream for each sensor with a model."""
    store = Store.scratch(spark)
    models = read_active_models(spark, data_dir)
    _run_ingest(
        data_dir, store, live.prediction_follower(store, lambda: models, outcomes=False)
    )
    return store.live_forecasts.read().drop("day")


_FED_CASES = f"""
    SELECT DISTINCT target_id, trained_at, bucket_ts + to_minutes(unnest([1, 2, 3])) AS anchor_ts
    FROM {neighbor_entries_sql("in_force")} JOIN observed ON monitor_id = neighbor_id"""

STREAM_LIVE_FORECASTS_SQL = f"""
WITH {LIVE_SERIES}, {MODELS}, {predictions_sql(_FED_CASES)}
SELECT target_id, anchor_ts, level, level >= 4 AS is_clear, n_observed FROM predictions
"""


def stream_live_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update network-wide forecast accuracy per minute as observations arrive."""
    store = Store.scratch(spark)
    models = read_active_models(spark, data_dir)
    _run_ingest(
        data_dir,
        store,
        live.prediction_follower(store, lambda: models, forecasts=False),
    )
    return store.live_accuracy.read().drop("day")


STREAM_LIVE_ACCURACY_SQL = f"""
WITH {LIVE_SERIES}, {MODELS}, {predictions_sql(OBSERVED_CASES)}
SELECT anchor_ts, count(*) AS n_scored, count(*) FILTER (level = label) AS n_correct,
       n_correct / n_scored AS accuracy
FROM predictions GROUP BY anchor_ts
"""


def stream_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve forecast requests as a stream, storing one response per target and minute."""
    store = Store.scratch(spark)
    series, models = read_series_and_models(spark, data_dir)
    serving.start_serving(
        stream_table(spark, data_dir, "forecast_requests"),
        store,
        interval=None,
        read_series=partial(within, series),
        current_models=lambda: models,
    ).awaitTermination()
    return store.answers.read().drop("trained_at", "day")


STREAM_FORECAST_REQUESTS_SQL = f"""
WITH {SERIES}, {MODELS}, {REQUESTS}, {predictions_sql(REQUESTED_CASES)}
SELECT target_id, anchor_ts, level, level >= 4 AS is_clear, n_requests FROM predictions
"""


def messages_to_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into an empty store, train on the last complete hour and forecast ahead."""
    relations, targets = read_tables(
        spark, data_dir, "monitor_relations", "training_targets"
    )
    messages = _read_topic(spark, data_dir)
    return end_to_end.run_forecast_pipeline(
        messages, relations, targets, Store.scratch(spark)
    )


def _read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, Topic(table_path(data_dir, "topic_messages")))


def _run_ingest(data_dir: str, store: Store, *followers: Sink) -> None:
    messages = _read_topic(store.spark, data_dir)
    ingest.start_ingest(
        messages, store, interval=None, followers=followers
    ).awaitTermination()
