"""Model version selection and reports on the selected models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    size,
    struct,
    when,
)

from jamcast.functions.model import (
    LAGS,
    MIN_ACCURACY,
    model_version,
    exceeds_min_accuracy,
)
from jamcast.functions.speed import FREE_FLOW_SPEED

MODEL_KEY = ["target_id", "trained_at"]


def filter_accepted_models(
    models: DataFrame, min_accuracy: float = MIN_ACCURACY
) -> DataFrame:
    """Return the models whose accuracy is strictly greater than ``min_accuracy``."""
    return models.filter(exceeds_min_accuracy(col("accuracy"), min_accuracy))


def get_latest_models(models: DataFrame) -> DataFrame:
    """Return the model with the latest ``trained_at`` for each target."""
    latest_cols = [
        max_by(name, "trained_at").alias(name)
        for name in models.drop("target_id").columns
    ]
    return models.groupBy("target_id").agg(*latest_cols)


def get_latest_accepted_models(
    models: DataFrame, min_accuracy: float = MIN_ACCURACY
) -> DataFrame:
    """Return each target's current model: the latest accepted one, not necessarily the best."""
    return get_latest_models(filter_accepted_models(models, min_accuracy))


def with_feature_settings(models: DataFrame) -> DataFrame:
    """Add default ``lags``, ``fill`` and ``fill_speeds`` columns if they are missing.

    ``fill_speeds`` holds one speed per neighbour. If it is null, ``fill`` applies to all of them.
    """
    defaults = {
        "lags": lit(LAGS),
        "fill": lit(FREE_FLOW_SPEED),
        "fill_speeds": lit(None).cast("array<double>"),
    }
    return models.withColumns(
        {k: v for k, v in defaults.items() if k not in models.columns}
    )


def neighbor_fill_speeds() -> Column:
    """Return each neighbour's imputation speed. Requires the ``with_feature_settings`` columns."""
    return coalesce("fill_speeds", array_repeat("fill", size("neighbor_ids"))).alias(
        "fills"
    )


def get_max_lags(models: DataFrame) -> int:
    """Return the maximum number of minutes of history required by any model."""
    max_lags = (
        models.agg(F.max("lags")).first()[0] if "lags" in models.columns else None
    )
    return max_lags or LAGS


def compare_current_and_best(models: DataFrame) -> DataFrame:
    """Compare each target's current model with its most accurate accepted model."""
    ranking_key = struct("accuracy", "trained_at")
    return (
        filter_accepted_models(models)
        .groupBy("target_id")
        .agg(
            count("*").alias("n_accepted"),
            model_version(trained_at=F.max("trained_at")).alias("version"),
            max_by("accuracy", "trained_at").alias("current_accuracy"),
            model_version(trained_at=F.max(ranking_key)["trained_at"]).alias(
                "best_version"
            ),
            F.max("accuracy").alias("best_accuracy"),
        )
        .withColumnRenamed("current_accuracy", "accuracy")
        .withColumn("is_regressed", col("accuracy") < col("best_accuracy"))
    )


def sweep_accuracy_thresholds(
    models: DataFrame,
    requests: DataFrame,
    threshold_percents: Sequence[int] = range(0, 100, 10),
) -> DataFrame:
    """Count the accepted models and the targets and requests covered at each accuracy threshold."""
    thresholds = explode(lit(list(threshold_percents))).alias("gate_percent")
    covered_targets = (
        models.select("*", thresholds)
        .filter(exceeds_min_accuracy(col("accuracy"), col("gate_percent") / 100))
        .groupBy("target_id", "gate_percent")
        .agg(
            count("*").alias("n_models"),
            max_by("accuracy", "trained_at").alias("accuracy"),
        )
        .join(_count_requests(requests), "target_id", "left")
    )

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0)).alias(name)

    # Add a placeholder row per threshold so thresholds that no model passes are still reported.
    placeholders = models.sparkSession.range(1, numPartitions=1).select(thresholds)
    return (
        covered_targets.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("gate_percent")
        .agg(
            sum_or_zero("n_models"),
            count("target_id").alias("n_targets"),
            avg("accuracy").alias("mean_accuracy"),
            sum_or_zero("n_requests"),
        )
    )


def audit_model_coverage(
    requests: DataFrame, models: DataFrame, relations: DataFrame, targets: DataFrame
) -> DataFrame:
    """Report whether each requested sensor has an accepted model for its current neighbour list."""
    accepted_at = when(exceeds_min_accuracy(col("accuracy")), col("trained_at"))
    model_summary = models.groupBy("target_id").agg(
        count(accepted_at).alias("n_accepted"),
        max_by("neighbor_ids", accepted_at).alias("trained_with"),
    )
    training_targets = (
        targets.select("target_id").distinct().withColumn("is_chosen", lit(True))
    )
    status = (
        when(col("n_accepted").isNull(), "never_trained")
        .when(col("n_accepted") == 0, "all_rejected")
        .when(col("neighbor_ids").isNull(), "no_list")
        .when(col("neighbor_ids") != col("trained_with"), "list_changed")
        .otherwise("ok")
    )
    return (
        _count_requests(requests)
        .join(model_summary, "target_id", "left")
        .join(relations, "target_id", "left")
        .join(training_targets, "target_id", "left")
        .select(
            "target_id",
            "n_requests",
            col("is_chosen").isNotNull().alias("is_training_target"),
            status.alias("status"),
        )
    )


def _count_requests(requests: DataFrame) -> DataFrame:
    requests_with_target = requests.filter(col("target_id").isNotNull())
    return requests_with_target.groupBy("target_id").agg(count("*").alias("n_requests"))
