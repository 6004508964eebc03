"""Batch forecasting for a table of requests, or a list of sensors at a single timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string, lit

from jamcast.functions.clock import parse_request_time
from jamcast.operators.forecasting import (
    answer_requests,
    forecast_questions,
    parse_requests,
)
from jamcast.operators.scoring import classify_congestion
from jamcast.session import materialize
from jamcast.sources.store import Store


def forecast(
    requests: DataFrame, series: DataFrame, models: DataFrame, store: Store
) -> DataFrame:
    """Score each request with its target's model, and upsert the levels to ``store.forecasts``.

    ``models`` contains one model per target. Invalid requests and targets without a model are
    reported in the returned ``status`` column and are not written to the table.
    """
    parsed_requests = parse_requests(requests)
    forecasts = materialize(forecast_questions(parsed_requests, series, models))
    store.forecasts.upsert(forecasts)
    return answer_requests(parsed_requests, forecasts)


def forecast_sensors(
    targets: DataFrame,
    request_time: str,
    series: DataFrame,
    models: DataFrame,
    store: Store,
) -> DataFrame:
    """Forecast each distinct target's level and congestion at a time like ``2025-6-5 0:00:00``.

    Levels are upserted to ``store.packed_forecasts``, keyed by the raw ``request_time`` string as
    consumers of the key-value layout expect. Targets without a model are reported but not written.
    An invalid time raises ``ValueError`` before anything is written.
    """
    time_col = lit(request_time).cast("string")
    if (
        store.spark.sql("SELECT 1")
        .select(parse_request_time(time_col).isNull())
        .first()[0]
    ):
        raise ValueError(f"{request_time!r} is not a time like 2025-6-5 0:00:00.")
    parsed_requests = parse_requests(
        targets.select("target_id").distinct().withColumn("request_time", time_col)
    )
    levels = materialize(
        forecast_questions(parsed_requests, series, models).drop("anchor_ts")
    )
    packed_level = format_string("%d.0", "level")
    store.packed_forecasts.upsert(
        levels.select(time_col, "target_id", packed_level).toDF(
            "hash_key", "hash_field", "hash_value"
        )
    )
    return classify_congestion(
        parsed_requests.drop("request_time").join(levels, "target_id", "left")
    )
