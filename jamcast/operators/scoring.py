"""Predict speed levels for individual feature vectors and historical time ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    when,
)

from jamcast.functions.bits import bit_mask
from jamcast.functions.clock import epoch_minute
from jamcast.functions.model import predict_level
from jamcast.functions.speed import (
    CLEAR_LEVEL,
    is_clear,
    speed_level,
    congestion_status,
)
from jamcast.kernels.scoring import make_panel_scorer
from jamcast.operators.models import (
    MODEL_KEY,
    filter_accepted_models,
    neighbor_fill_speeds,
    get_max_lags,
    with_feature_settings,
)
from jamcast.operators.panels import (
    BLOCK_MINUTES,
    TARGET_KEY,
    anchor_time,
    block_index,
    build_panels,
)
from jamcast.operators.skew import salted_join
from jamcast.schemas import extend_schema


def attach_model(features: DataFrame, models: DataFrame) -> DataFrame:
    """Left join model ``weights`` on ``target_id``. Expects at most one model per target."""
    weights = models.select("target_id", "weights")
    return salted_join(features, weights, "target_id", features.columns, "left")


def score_features(features: DataFrame, models: DataFrame) -> DataFrame:
    """Add the predicted ``level`` for precomputed ``features``, or null if there is no model."""
    return (
        attach_model(features, models)
        .withColumn("level", predict_level())
        .drop("weights")
    )


def classify_congestion(scored: DataFrame, threshold: int = CLEAR_LEVEL) -> DataFrame:
    """Add ``is_clear`` and ``status`` by comparing each row's ``level`` with ``threshold``."""
    return scored.withColumns(
        {
            "is_clear": is_clear("level", threshold),
            "status": congestion_status("level", threshold),
        }
    )


def predict(
    series: DataFrame,
    models: DataFrame,
    masks: DataFrame,
    keys: Sequence[str] = TARGET_KEY,
    depth: int | None = None,
) -> DataFrame:
    """Return ``level``, ``n_observed`` and the true ``label`` for each minute set in ``masks``.

    ``keys`` join each mask to one model, which supplies the neighbor list, lags and fill settings.
    Weights are joined per hour rather than per minute, and feature vectors are never shuffled.
    ``depth`` defaults to ``get_max_lags(models)``; pass it in to avoid recomputing it.
    """
    depth = depth or get_max_lags(models)
    settings = with_feature_settings(models).select(
        *keys, "weights", "lags", neighbor_fill_speeds()
    )
    panels = build_panels(series, models, masks, depth, keys).join(settings, list(keys))
    result_ddl = "block bigint, offset int, level int, n_observed int, avg_speed double"
    scored = panels.mapInArrow(
        make_panel_scorer(keys, depth, BLOCK_MINUTES),
        extend_schema(panels, keys, result_ddl),
    )
    return scored.select(
        *keys, anchor_time(), "level", "n_observed", speed_level().alias("label")
    )


def mask_after(ts: Column | str) -> Column:
    """Return a bitmask of the minutes in a row's ``block`` that start strictly after ``ts``."""
    offset = epoch_minute(ts) + 1 - col("block") * BLOCK_MINUTES
    return -bit_mask(greatest(least(offset, lit(BLOCK_MINUTES)), lit(0)).cast("int"))


def split_by_active_model(masks: DataFrame, models: DataFrame) -> DataFrame:
    """Split masks by the latest accepted model as of the start of each minute.

    This as-of join adds ``trained_at`` and drops minutes before a target's first model. The latest
    model is forward-filled over one row per target and hour, which avoids a many-to-many join
    between a target's model versions and its minutes.
    """
    first_active_minute = epoch_minute("trained_at") + 1
    new_versions = (
        filter_accepted_models(models)
        .groupBy("target_id", block_index(first_active_minute).alias("block"))
        .agg(sort_array(collect_set("trained_at")).alias("arrivals"))
    )
    prior_blocks_window = (
        Window.partitionBy("target_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_version = array(F.max(array_max("arrivals")).over(prior_blocks_window))
    versions = array_compact(concat(prior_version, coalesce("arrivals", array())))
    valid_to = F.slice("succession", 2, size("succession"))
    intervals = arrays_zip(
        col("succession").alias("trained_at"), valid_to.alias("replaced_at")
    )
    replaced_mask = when(col("replaced_at").isNull(), 0).otherwise(
        mask_after("replaced_at")
    )
    active_mask = mask_after("trained_at").bitwiseXOR(replaced_mask)
    return (
        masks.join(new_versions, ["target_id", "block"], "full")
        .withColumn("succession", versions)
        .select("target_id", "block", "mask", inline(intervals))
        .select(*MODEL_KEY, "block", col("mask").bitwiseAND(active_mask).alias("mask"))
        .filter(col("mask") != 0)
    )
