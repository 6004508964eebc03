"""Column expressions for model rows and training samples."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_min,
    concat,
    concat_ws,
    conv,
    isnan,
    lit,
    md5,
    struct,
    substring,
    transform,
    unix_seconds,
    zip_with,
)

from jamcast.functions.clock import format_utc_date, format_utc_time

# Training defaults: feature lags and lookback window (both in minutes), and the train/test split.
LAGS = 3
LOOKBACK_MINUTES = 60
TRAIN_FRACTION = 0.6
SPLIT_SEED = 11
MIN_TRAINING_ROWS = 2

# Accuracy thresholds: a model is published above the first and considered good above the second.
MIN_ACCURACY = 0.0
RECOMMENDED_ACCURACY = 0.7


def model_version(
    target_id: Column | str = "target_id", trained_at: Column | str = "trained_at"
) -> Column:
    """Build the version identifier of a saved model, such as ``0142_20250605002000``."""
    return concat(
        target_id, lit("_"), format_utc_date(trained_at), format_utc_time(trained_at)
    )


def exceeds_min_accuracy(
    accuracy: Column, min_accuracy: Column | float = MIN_ACCURACY
) -> Column:
    """Return whether accuracy is strictly above the threshold. False for null and NaN."""
    return accuracy.isNotNull() & ~isnan(accuracy) & (accuracy > min_accuracy)


def is_training_row(
    target_id: Column | str = "target_id",
    anchor_ts: Column | str = "anchor_ts",
    train_share: float = TRAIN_FRACTION,
    seed: int = SPLIT_SEED,
) -> Column:
    """Return whether a sample's key hashes into the training split, independent of partitioning."""
    key = concat_ws(
        "|", lit(str(seed)), target_id, unix_seconds(anchor_ts).cast("string")
    )
    key_hash = conv(substring(md5(key), 1, 8), 16, 10).cast("bigint")
    return key_hash < train_share * 2**32


def dot_product(weights: Column | str, features: Column | str) -> Column:
    """Compute the dot product of two arrays, summing from left to right in double precision."""
    products = zip_with(weights, features, lambda weight, feature: weight * feature)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def predict_level(
    weights: Column | str = "weights",
    features: Column | str = "features",
    intercepts: Column | str | None = None,
) -> Column:
    """Predict the level with the highest margin. Ties resolve to the lowest level."""
    margins = transform(weights, lambda row: dot_product(row, features))
    if intercepts is not None:
        margins = zip_with(
            margins, intercepts, lambda margin, intercept: margin + intercept
        )
    candidates = transform(
        margins,
        lambda margin, level: struct((-margin).alias("cost"), level.alias("level")),
    )
    return array_min(candidates)["level"]
