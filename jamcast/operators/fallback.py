"""Next-minute forecasts from the auxiliary models: shared fallback and congestion risk."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, exp, lit, struct, when

from jamcast.functions.clock import timestamp_literal
from jamcast.functions.model import LAGS, dot_product, predict_level
from jamcast.functions.speed import (
    FREE_FLOW_SPEED,
    is_clear,
    speed_level,
    congestion_status,
)
from jamcast.operators.features import masked_features
from jamcast.operators.forecasting import forecast_next_minute, next_minute
from jamcast.operators.panels import build_anchor_masks
from jamcast.operators.samples import get_observed_labels, get_sample_labels
from jamcast.operators.spans import lookback
from jamcast.operators.training import standard_lists


def forecast_with_fallback(
    targets: DataFrame,
    series: DataFrame,
    neighbor_lists: DataFrame,
    models: DataFrame,
    shared_model: DataFrame,
    as_of: datetime | None,
) -> DataFrame:
    """Forecast each target's level for the minute after ``as_of`` and record its ``source``.

    Sources are tried in order: ``own_model``, ``shared_model`` (if the target's neighbor list has
    the standard shape), ``last_minute`` (if observed), then ``free_flow``.
    """
    primary_forecasts = forecast_next_minute(targets, series, models, as_of)
    lists_without_model = standard_lists(neighbor_lists).join(
        models, "target_id", "left_anti"
    )
    shared_forecasts = (
        _build_next_minute_features(series, lists_without_model, as_of)
        .withColumn(
            "model", shared_model.select(struct("weights", "intercepts")).scalar()
        )
        .withColumn(
            "shared_model",
            predict_level("model.weights", "features", "model.intercepts"),
        )
        .select("target_id", "shared_model")
    )
    latest_labels = get_observed_labels(lookback(series, as_of, 0)).drop("anchor_ts")
    level, source = _coalesce_with_source(
        own_model=col("level"),
        shared_model=col("shared_model"),
        last_minute=col("label"),
        free_flow=speed_level(lit(FREE_FLOW_SPEED)),
    )
    return (
        primary_forecasts.join(shared_forecasts, "target_id", "left")
        .join(latest_labels, "target_id", "left")
        .select(
            "target_id",
            "anchor_ts",
            level.alias("level"),
            congestion_status(level).alias("status"),
            source,
        )
    )


def predict_congestion_risk(
    series: DataFrame,
    neighbor_lists: DataFrame,
    risk_models: DataFrame,
    as_of: datetime | None,
) -> DataFrame:
    """Predict each listed target's congestion ``risk`` for the minute after ``as_of``.

    ``source`` is ``model`` if the target has one. Targets with only one observed class have no
    model and fall back to ``observed_rate``; those with no observations use ``network_rate``. The
    observed rate is smoothed with one pseudo-observation at the network rate.
    """
    labels = get_sample_labels(series, neighbor_lists).filter(
        col("anchor_ts") <= timestamp_literal(as_of)
    )
    counts = labels.groupBy("target_id").agg(
        count("*").alias("n_seen"), count_if(~is_clear("label")).alias("n_jammed")
    )
    network_rate = (
        counts.agg((F.sum("n_jammed") + 0.5) / (F.sum("n_seen") + 1)).first()[0] or 0.5
    )
    log_odds = dot_product("weights", "features") + col("intercept")
    risk, source = _coalesce_with_source(
        model=1 / (1 + exp(-log_odds)),
        observed_rate=(col("n_jammed") + network_rate) / (col("n_seen") + 1),
        network_rate=lit(network_rate),
    )
    return (
        _build_next_minute_features(series, neighbor_lists, as_of)
        .join(risk_models, "target_id", "left")
        .join(counts, "target_id", "left")
        .select("target_id", "anchor_ts", "n_observed", risk.alias("risk"), source)
    )


def _coalesce_with_source(**candidates: Column) -> tuple[Column, Column]:
    """Return the first non-null candidate, and its name as ``source``."""
    names = [when(value.isNotNull(), name) for name, value in candidates.items()]
    return coalesce(*candidates.values()), coalesce(*names).alias("source")


def _build_next_minute_features(
    series: DataFrame, neighbor_lists: DataFrame, as_of: datetime | None
) -> DataFrame:
    masks = build_anchor_masks(next_minute(neighbor_lists, as_of))
    return masked_features(lookback(series, as_of, LAGS), neighbor_lists, masks)
