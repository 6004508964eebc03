"""Labelled sample generation and train/test splitting."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from jamcast.functions.bits import bit_mask
from jamcast.functions.clock import add_minutes, floor_time, timestamp_literal
from jamcast.functions.model import (
    LAGS,
    LOOKBACK_MINUTES,
    MIN_ACCURACY,
    MIN_TRAINING_ROWS,
    SPLIT_SEED,
    TRAIN_FRACTION,
    is_training_row,
)
from jamcast.functions.speed import FREE_FLOW_SPEED, speed_level
from jamcast.operators.features import masked_features
from jamcast.operators.neighbors import get_valid_neighbor_lists
from jamcast.operators.panels import get_observed_anchors, build_observed_masks
from jamcast.operators.spans import lookback

HOLDOUT_MINUTES = 60


@dataclass(frozen=True)
class TrainingSettings:
    """Lookback, feature, train/test split and accuracy threshold settings for a training run."""

    lookback: int = LOOKBACK_MINUTES
    lags: int = LAGS
    fill: float = FREE_FLOW_SPEED
    train_share: float = TRAIN_FRACTION
    seed: int = SPLIT_SEED
    min_accuracy: float = MIN_ACCURACY

    def __post_init__(self) -> None:
        if not 1 <= self.lags <= self.lookback:
            raise ValueError("lags must lie between 1 and the lookback")
        if not 0 < self.train_share <= 1:
            raise ValueError("train_share must be above 0 and at most 1")
        if self.fill < 0:
            raise ValueError("fill is a speed and cannot be negative")


def generate_anchor_times(
    targets: DataFrame,
    as_of: datetime | None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Generate each target's anchor minutes up to ``as_of`` whose features fit in the lookback."""
    minute_offsets = explode(sequence(lit(0), lit(settings.lookback - settings.lags)))
    anchor_ts = add_minutes(floor_time(timestamp_literal(as_of)), -col("age"))
    candidates = (
        targets.select("target_id").distinct().withColumn("age", minute_offsets)
    )
    return candidates.select("target_id", anchor_ts.alias("anchor_ts")).dropna()


def get_observed_labels(series: DataFrame) -> DataFrame:
    """Return ``target_id``, ``anchor_ts`` and ``label`` for every observed minute."""
    return get_observed_anchors(series).select(
        "target_id", "anchor_ts", speed_level().alias("label")
    )


def attach_label(
    anchors: DataFrame, series: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``label``, the target's observed speed level at the anchor time."""
    return anchors.join(get_observed_labels(series), ["target_id", "anchor_ts"], how)


def get_sample_labels(series: DataFrame, neighbor_lists: DataFrame) -> DataFrame:
    """Return labels for the targets in ``neighbor_lists``, to count samples without features."""
    return get_observed_labels(series).join(neighbor_lists, "target_id", "left_semi")


def build_history_samples(
    series: DataFrame,
    neighbor_lists: DataFrame,
    lags: int = LAGS,
    fill: float = FREE_FLOW_SPEED,
) -> DataFrame:
    """Build features and labels for every observed minute of each target in ``neighbor_lists``."""
    return masked_features(
        series, neighbor_lists, build_observed_masks(series), lags, fill
    ).drop("n_observed")


def build_training_samples(
    series: DataFrame,
    neighbor_lists: DataFrame,
    as_of: datetime | None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Build samples whose labels and features fall in the lookback window ending at ``as_of``."""
    recent_series = lookback(series, as_of, settings.lookback)
    masks = build_observed_masks(
        lookback(series, as_of, settings.lookback - settings.lags)
    )
    return masked_features(
        recent_series, neighbor_lists, masks, settings.lags, settings.fill
    ).drop("n_observed")


def split_samples(
    samples: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``is_train`` using a random split that is reproducible across runs and clusters.

    Adjacent samples share most of their features, so accuracy on this split is optimistic.
    Use ``split_by_time`` to avoid this leakage.
    """
    return samples.withColumn(
        "is_train", is_training_row(train_share=train_fraction, seed=seed)
    )


def is_held_out(
    as_of: datetime | None, holdout_minutes: int = HOLDOUT_MINUTES
) -> Column:
    """Check if ``anchor_ts`` is in the last ``holdout_minutes`` of a series ending at ``as_of``."""
    return col("anchor_ts") > add_minutes(timestamp_literal(as_of), -holdout_minutes)


def split_by_time(
    samples: DataFrame, as_of: datetime | None, holdout_minutes: int = HOLDOUT_MINUTES
) -> DataFrame:
    """Add ``is_train``, reserving the last ``holdout_minutes`` as the test set."""
    return samples.withColumn("is_train", ~is_held_out(as_of, holdout_minutes))


def check_training_eligibility(
    series: DataFrame,
    relations: DataFrame,
    targets: DataFrame,
    as_of: datetime | None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Report whether each target's model can be trained and tested at ``as_of``, or why not."""
    labels = get_observed_labels(
        lookback(series, as_of, settings.lookback - settings.lags)
    )
    is_train = col("is_train")
    counts = (
        split_samples(labels, settings.train_share, settings.seed)
        .groupBy("target_id")
        .agg(
            count_if(is_train).alias("n_train"),
            count_if(~is_train).alias("n_test"),
            bit_count(bit_or(when(is_train, bit_mask(col("label"))))).alias("n_levels"),
        )
    )
    status = (
        when(col("neighbor_ids").isNull(), "bad_list")
        .when(col("n_train") + col("n_test") == 0, "no_samples")
        .when(col("n_train") < MIN_TRAINING_ROWS, "too_few")
        .when(col("n_test") == 0, "no_test")
        .otherwise("ready")
    )
    return (
        targets.select("target_id")
        .distinct()
        .join(
            get_valid_neighbor_lists(relations).join(counts, "target_id", "left"),
            "target_id",
            "left",
        )
        .fillna(0, ["n_train", "n_test", "n_levels"])
        .select("target_id", "n_train", "n_test", "n_levels", status.alias("status"))
    )
