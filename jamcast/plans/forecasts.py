"""Queries that generate, store and verify forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jamcast.jobs.forecast import forecast, forecast_sensors
from jamcast.jobs.transfer import import_forecast_dump
from jamcast.operators import evaluation, fallback, forecasting
from jamcast.operators.neighbors import get_valid_neighbor_lists
from jamcast.operators.packed import unpack_forecasts
from jamcast.operators.spans import newest_minute
from jamcast.operators.training import fit_congestion_risk, fit_shared_model
from jamcast.plans.inputs import (
    read_active_models,
    read_series_and_neighbor_lists,
    read_series_and_models,
    read_training_tables,
)
from jamcast.plans.shared_sql import (
    DUMPED_FORECASTS,
    MODELS,
    LATEST_MINUTE,
    REQUESTED_CASES,
    REQUESTS,
    SERIES,
    predictions_sql,
)
from jamcast.sources.store import Store
from jamcast.sources.tables import read_table, read_tables

LIST_FORECAST_TIME = "2025-6-5 00:00:00"

_ANSWERED = f"{SERIES}, {MODELS}, {REQUESTS}, {predictions_sql(REQUESTED_CASES)}"
_VERDICT = "CASE WHEN level >= 4 THEN 'clear' WHEN level < 4 THEN 'congested' ELSE 'no_model' END"


def forecast_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a speed level and congestion status for each request and store the forecasts."""
    requests = read_table(spark, data_dir, "forecast_requests")
    return forecast(
        requests, *read_series_and_models(spark, data_dir), Store.scratch(spark)
    )


FORECAST_CONGESTION_SQL = f"""
WITH {_ANSWERED}
SELECT request_id, target_id, anchor_ts, level, level >= 4 AS is_clear,
       if(target_id IS NULL OR anchor_ts IS NULL, 'bad_request', {_VERDICT}) AS status
FROM requests LEFT JOIN predictions USING (target_id, anchor_ts)
"""


def upsert_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new forecasts into the imported forecast table and return the result."""
    dump, requests = read_tables(spark, data_dir, "forecast_dump", "forecast_requests")
    store = Store.scratch(spark)
    import_forecast_dump(dump, store)
    forecast(requests, *read_series_and_models(spark, data_dir), store)
    return store.forecasts.read_with_origin()


UPSERT_FORECASTS_SQL = f"""
WITH {_ANSWERED}, {DUMPED_FORECASTS}
SELECT target_id, anchor_ts, coalesce(predictions.level, stored.level) AS level,
       CASE WHEN predictions.level IS NULL THEN 'kept'
            WHEN stored.level IS NULL THEN 'inserted' ELSE 'replaced' END AS origin
FROM stored FULL JOIN predictions USING (target_id, anchor_ts)
"""


def forecast_sensor_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast all training targets at ``LIST_FORECAST_TIME`` and return the packed table."""
    dump, targets = read_tables(spark, data_dir, "forecast_dump", "training_targets")
    store = Store.scratch(spark)
    store.packed_forecasts.upsert(dump)
    report = forecast_sensors(
        targets, LIST_FORECAST_TIME, *read_series_and_models(spark, data_dir), store
    )
    written = report.dropna(subset="level").select(
        lit(LIST_FORECAST_TIME).alias("hash_key"),
        col("target_id").alias("hash_field"),
        "status",
    )
    return store.packed_forecasts.read().join(
        written, ["hash_key", "hash_field"], "left"
    )


_LISTED_CASES = f"""
    SELECT target_id, trained_at, TIMESTAMP '{LIST_FORECAST_TIME}' AS anchor_ts
    FROM in_force WHERE target_id IN (SELECT target_id FROM training_targets)"""

FORECAST_SENSOR_LIST_SQL = f"""
WITH {SERIES}, {MODELS}, {predictions_sql(_LISTED_CASES)},
written AS (
    SELECT '{LIST_FORECAST_TIME}' AS hash_key, target_id AS hash_field,
           level || '.0' AS new_value, {_VERDICT} AS status
    FROM predictions
)
SELECT hash_key, hash_field, coalesce(new_value, hash_value) AS hash_value, status
FROM forecast_dump FULL JOIN written USING (hash_key, hash_field)
"""


def forecast_next_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next minute for every registered sensor, e.g. for a live congestion map."""
    series, models = read_series_and_models(spark, data_dir)
    targets = _read_registered_sensors(spark, data_dir)
    return forecasting.forecast_next_minute(
        targets, series, models, newest_minute(series)
    )


_NEXT_MINUTE = f"{LATEST_MINUTE} + INTERVAL 1 MINUTE AS anchor_ts"

FORECAST_NEXT_MINUTE_SQL = f"""
WITH {SERIES}, {MODELS},
{predictions_sql(f"SELECT target_id, trained_at, {_NEXT_MINUTE} FROM in_force")}
SELECT monitor_id AS target_id, {_NEXT_MINUTE}, level, n_observed, {_VERDICT} AS status
FROM monitors LEFT JOIN predictions ON monitor_id = predictions.target_id
"""


def forecast_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score historical requests with the model active at the time, to avoid data leakage."""
    table_names = ("forecast_requests", "minute_series", "trained_models")
    return forecasting.forecast_point_in_time(
        *read_tables(spark, data_dir, *table_names)
    )


_DATED_CASES = """
    SELECT request_id, target_id, anchor_ts, max(trained_at) AS trained_at
    FROM requests JOIN accepted USING (target_id) WHERE trained_at < anchor_ts GROUP BY ALL"""

FORECAST_POINT_IN_TIME_SQL = f"""
WITH {SERIES}, {MODELS}, {REQUESTS}, {predictions_sql(_DATED_CASES)}
SELECT request_id, target_id, anchor_ts, trained_at, level, {_VERDICT} AS status
FROM requests LEFT JOIN predictions USING (request_id, target_id, anchor_ts)
WHERE target_id IS NOT NULL AND anchor_ts IS NOT NULL
"""


def forecast_ten_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast ten minutes ahead network-wide, feeding each step's predictions into the next."""
    series, models = read_series_and_models(spark, data_dir)
    return forecasting.forecast_ahead(series, models, newest_minute(series), minutes=10)


def forecast_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next minute, falling back to the shared model for sensors without their own."""
    series, relations, targets = read_training_tables(spark, data_dir)
    sensors = _read_registered_sensors(spark, data_dir)
    models = read_active_models(spark, data_dir)
    neighbor_lists = get_valid_neighbor_lists(relations)
    as_of = newest_minute(series)
    shared_model = fit_shared_model(
        series, get_valid_neighbor_lists(relations, targets), as_of, test_minutes=0
    )
    return fallback.forecast_with_fallback(
        sensors, series, neighbor_lists, models, shared_model, as_of
    )


def forecast_congestion_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each target's congestion probability for the next minute, used to rank warnings."""
    series, neighbor_lists = read_series_and_neighbor_lists(spark, data_dir)
    as_of = newest_minute(series)
    models = fit_congestion_risk(series, neighbor_lists, as_of, test_minutes=0)
    return fallback.predict_congestion_risk(series, neighbor_lists, models, as_of)


def verify_stored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored forecasts with observations and count hits, misses and false alarms."""
    dump, series = read_tables(spark, data_dir, "forecast_dump", "minute_series")
    return evaluation.verify_forecasts(unpack_forecasts(dump), series)


VERIFY_STORED_FORECASTS_SQL = f"""
WITH {SERIES}, {DUMPED_FORECASTS}
SELECT target_id, count(*) AS n_forecasts, count(observed.level) AS n_verified,
       count(*) FILTER (stored.level = observed.level) AS n_exact,
       count(*) FILTER (stored.level >= 4 AND observed.level < 4) AS n_missed,
       count(*) FILTER (stored.level < 4 AND observed.level >= 4) AS n_false_alarms,
       avg(abs(stored.level - observed.level)) AS mean_abs_error
FROM stored LEFT JOIN observed ON monitor_id = target_id AND bucket_ts = anchor_ts
GROUP BY ALL
"""


def _read_registered_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monitors").withColumnRenamed(
        "monitor_id", "target_id"
    )
