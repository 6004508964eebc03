"""End-to-end pipeline for ingestion, training and forecasting."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jamcast.jobs.maintenance import scan_series
from jamcast.jobs.train import train
from jamcast.operators.forecasting import forecast_next_minute
from jamcast.operators.neighbors import get_valid_neighbor_lists
from jamcast.operators.samples import TrainingSettings, check_training_eligibility
from jamcast.session import materialize
from jamcast.sources.store import Store
from jamcast.streaming.ingest import open_minute, start_ingest


def run_forecast_pipeline(
    messages: DataFrame,
    relations: DataFrame,
    targets: DataFrame,
    store: Store,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Ingest available messages, train on closed minute windows and forecast the open window.

    Each stage is idempotent and reads the persisted output of the previous stage, so an
    interrupted run can be safely restarted.
    """
    start_ingest(messages, store, interval=None).awaitTermination()
    open_minute_ts = open_minute(store)
    as_of = open_minute_ts and open_minute_ts - timedelta(minutes=1)
    series = scan_series(store, as_of, settings.lookback)

    models = train(series, relations, targets, store, as_of, settings)

    neighbor_lists = get_valid_neighbor_lists(relations, targets)
    current_models = store.registry.current_models()
    forecasts = materialize(
        forecast_next_minute(neighbor_lists, series, current_models, as_of)
    )
    store.forecasts.upsert(forecasts.filter(col("level").isNotNull()))

    sample_counts = check_training_eligibility(
        series, relations, targets, as_of, settings
    ).drop("status")
    return (
        forecasts.join(sample_counts, "target_id")
        .join(models.select("target_id", "weights", "accuracy"), "target_id", "left")
        .select(
            "target_id",
            "anchor_ts",
            "n_train",
            "n_test",
            "weights",
            "accuracy",
            "level",
            "status",
        )
    )
