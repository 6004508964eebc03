"""Evaluation of models and stored forecasts against sensor observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    posexplode,
    row_number,
    try_divide,
)

from jamcast.functions.clock import HOUR, floor_time, utc_day
from jamcast.functions.speed import impute_speed, is_clear, speed_level
from jamcast.operators.models import MODEL_KEY, get_max_lags
from jamcast.operators.neighbors import get_required_sensors
from jamcast.operators.panels import (
    BLOCK_MINUTES,
    build_observed_masks,
    build_speed_blocks,
)
from jamcast.operators.samples import attach_label
from jamcast.operators.scoring import mask_after, predict, split_by_active_model
from jamcast.operators.skew import fan_out_join, find_hot_keys
from jamcast.operators.spans import (
    lookback_spans,
    filter_by_sensors,
    open_ended_spans,
    get_time_bounds,
    within,
)
from jamcast.session import materialize


def accuracy(scored: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``n_scored``, ``n_correct`` and ``accuracy`` of ``level`` vs. ``label`` per group."""
    return scored.groupBy(*keys).agg(*_prediction_count_aggs(), _accuracy_agg())


def persistence_baseline(series: DataFrame) -> DataFrame:
    """Compute per-sensor accuracy of a baseline that predicts the previous minute's level."""
    minute_speeds = posexplode(F.slice("speeds", 2, BLOCK_MINUTES)).alias(
        "offset", "avg_speed"
    )
    prediction = speed_level(impute_speed(get("speeds", "offset")))
    binary_accuracy = count_if(is_clear("level") == is_clear("label")) / count("*")
    return (
        build_speed_blocks(series, depth=1)
        .select("monitor_id", "speeds", minute_speeds)
        .dropna(subset="avg_speed")
        .select("monitor_id", prediction.alias("level"), speed_level().alias("label"))
        .groupBy("monitor_id")
        .agg(
            *_prediction_count_aggs(),
            _accuracy_agg(),
            binary_accuracy.alias("verdict_accuracy"),
        )
        .withColumnRenamed("n_scored", "n_minutes")
    )


def score_history(series: DataFrame, models: DataFrame) -> DataFrame:
    """Return the predicted ``level`` and true ``label`` for every observed minute.

    Expects one model per target.
    """
    return predict(series, models, build_observed_masks(series)).drop("n_observed")


def score_unseen(series: DataFrame, models: DataFrame) -> DataFrame:
    """Like ``score_history``, but score only the minutes after each model was trained."""
    depth = get_max_lags(models)
    series = _filter_since_training(series, models, models, depth)
    return predict(
        series, models, _build_out_of_sample_masks(series, models), depth=depth
    ).drop("n_observed")


def model_accuracy(series: DataFrame, models: DataFrame) -> DataFrame:
    """Compute each model's out-of-sample accuracy, or null if there is no data since training."""
    metrics = accuracy(score_unseen(series, models), "target_id")
    return (
        models.select("target_id")
        .join(metrics.withColumnRenamed("n_scored", "n_test"), "target_id", "left")
        .fillna(0, ["n_test", "n_correct"])
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count the rows for each combination of true and predicted level."""
    label_total = F.sum("n_cases").over(Window.partitionBy("label"))
    counts = scored.groupBy("label", "level").agg(count("*").alias("n_cases"))
    return counts.withColumn("share_of_label", col("n_cases") / label_total)


def accuracy_drift(series: DataFrame, models: DataFrame) -> DataFrame:
    """Compute hourly accuracy per target, using the model version active at each minute."""
    masks = split_by_active_model(build_observed_masks(series), models)
    return (
        predict(series, models, masks, MODEL_KEY)
        .groupBy("target_id", floor_time("anchor_ts", HOUR).alias("hour_ts"))
        .agg(
            *_prediction_count_aggs(),
            count_distinct("trained_at").alias("n_models"),
            _accuracy_agg(),
        )
    )


def compare_versions(series: DataFrame, models: DataFrame) -> DataFrame:
    """Rank each target's model versions on the minutes that are out of sample for all of them."""
    versions = models.select(*MODEL_KEY)
    latest_versions = versions.groupBy("target_id").agg(
        F.max("trained_at").alias("trained_at")
    )
    hot_keys = find_hot_keys(versions, "target_id")
    depth = get_max_lags(models)
    series = _filter_since_training(series, models, latest_versions, depth)
    masks = fan_out_join(
        versions,
        _build_out_of_sample_masks(series, latest_versions),
        hot_keys,
        MODEL_KEY,
    )
    metrics = accuracy(predict(series, models, masks, MODEL_KEY, depth), *MODEL_KEY)
    results = materialize(
        versions.join(metrics, MODEL_KEY, "left")
        .select(*MODEL_KEY, col("n_scored").alias("n_test"), "n_correct")
        .fillna(0, ["n_test", "n_correct"])
    )
    return _rank_versions(results)


def verify_forecasts(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Evaluate stored forecasts per target: exact matches, missed congestion and false alarms."""
    level, label = col("level"), col("label")
    return (
        attach_label(forecasts, series, "left")
        .groupBy("target_id")
        .agg(
            count("*").alias("n_forecasts"),
            count(label).alias("n_verified"),
            count_if(level == label).alias("n_exact"),
            count_if(is_clear(level) & ~is_clear(label)).alias("n_missed"),
            count_if(~is_clear(level) & is_clear(label)).alias("n_false_alarms"),
            avg(F.abs(level - label)).alias("mean_abs_error"),
        )
    )


def _rank_versions(results: DataFrame) -> DataFrame:
    """Rank each target's versions, bucketed by score and day to avoid sorting all in one task."""
    bucket_key = ["target_id", "n_correct", "day"]
    bucketed = results.withColumn("day", utc_day("trained_at"))
    rank_window = Window.partitionBy("target_id").orderBy(
        desc("n_correct"), desc("day")
    )
    rank_offset = F.sum("count").over(rank_window) - col("count")
    offsets = (
        bucketed.groupBy(*bucket_key)
        .count()
        .select(*bucket_key, rank_offset.alias("n_ahead"))
    )
    local_rank = row_number().over(
        Window.partitionBy(*bucket_key).orderBy(desc("trained_at"))
    )
    rank = (col("n_ahead") + local_rank).cast("int")
    return bucketed.join(offsets, bucket_key).select(
        *results.columns, rank.alias("place")
    )


def _filter_since_training(
    series: DataFrame, neighbor_lists: DataFrame, models: DataFrame, depth: int
) -> DataFrame:
    """Filter to the required sensors, from ``depth`` minutes before the earliest ``trained_at``."""
    min_trained_at, _ = get_time_bounds(models, "trained_at")
    recent = within(series, open_ended_spans(lookback_spans(min_trained_at, depth)))
    return filter_by_sensors(recent, get_required_sensors(neighbor_lists, models))


def _build_out_of_sample_masks(series: DataFrame, models: DataFrame) -> DataFrame:
    out_of_sample_mask = col("mask").bitwiseAND(mask_after("trained_at"))
    return (
        build_observed_masks(series)
        .join(models.select(*MODEL_KEY), "target_id")
        .select("target_id", "block", out_of_sample_mask.alias("mask"))
        .filter(col("mask") != 0)
    )


def _prediction_count_aggs() -> list[Column]:
    return [count("*").alias("n_scored"), _count_correct().alias("n_correct")]


def _accuracy_agg() -> Column:
    return try_divide(_count_correct(), count("*")).alias("accuracy")


def _count_correct() -> Column:
    return count_if(col("level") == col("label"))
