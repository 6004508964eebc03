"""Model registry that stores model versions and a copy of each target's current model."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from jamcast.functions.clock import timestamp_literal
from jamcast.functions.model import MIN_ACCURACY, model_version, exceeds_min_accuracy
from jamcast.operators.models import (
    MODEL_KEY,
    filter_accepted_models,
    get_latest_models,
    with_feature_settings,
)
from jamcast.schemas import MODELS
from jamcast.sources.keyed_table import KeyedTable

_SAVED_MODEL_SCHEMA = (
    f"version string, {MODELS}, lags int, fill double, fill_speeds array<double>"
)


class ModelRegistry:
    """Manages two tables in one directory: all saved versions and each target's current model.

    Serving reads only the ``current`` table, which does not grow with the number of training runs.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.versions = KeyedTable(
            spark, f"{path}/versions", _SAVED_MODEL_SCHEMA, MODEL_KEY, "trained_at"
        )
        self.current = KeyedTable(
            spark, f"{path}/current", _SAVED_MODEL_SCHEMA, ["target_id"]
        )

    def publish(self, models: DataFrame, min_accuracy: float = MIN_ACCURACY) -> None:
        """Save the models that pass the accuracy threshold and promote the latest for each target.

        Republishing a version overwrites it, so a version that now fails the threshold is removed.
        Publishing is idempotent, and every current model is a saved version even if the job is
        interrupted.
        """
        if not self.versions.is_new():
            self._withdraw(
                models.filter(~exceeds_min_accuracy(col("accuracy"), min_accuracy))
            )
        accepted = self._as_saved(filter_accepted_models(models, min_accuracy))
        self.save_models(accepted)
        self._update_current(
            lambda current: current.join(accepted, MODEL_KEY, "left_anti").unionByName(
                accepted
            )
        )

    def save_models(self, models: DataFrame) -> None:
        """Upsert new or changed models into the versions table."""
        models = self._as_saved(models)
        if not self.versions.is_new():
            models = models.subtract(self.versions.lookup(models))
        self.versions.upsert(models)

    def load_models(self) -> DataFrame:
        """Load all saved versions with their weights and feature settings."""
        return self.versions.read().drop("day")

    def current_models(self) -> DataFrame:
        """Return the current model for each target."""
        return self.current.read()

    def expire(self, cutoff: datetime) -> None:
        """Drop versions that were superseded before ``cutoff``."""
        old_models = self.load_models().filter(
            col("trained_at") < timestamp_literal(cutoff)
        )
        self.versions.expire(
            cutoff, spared=get_latest_models(old_models.select(*MODEL_KEY))
        )

    def states(self, models: DataFrame) -> DataFrame:
        """Label each model ``current``, ``replaced`` or ``rejected`` and join its saved parameters."""
        saved_models = self.load_models().select(*MODEL_KEY, "neighbor_ids", "weights")
        current_keys = self.current.read().select(
            *MODEL_KEY, lit(True).alias("is_current")
        )
        state = (
            when(col("weights").isNull(), "rejected")
            .when(col("is_current"), "current")
            .otherwise("replaced")
        )
        return (
            models.select(*MODEL_KEY, model_version().alias("version"))
            .join(saved_models, MODEL_KEY, "left")
            .join(current_keys, MODEL_KEY, "left")
            .select(
                *MODEL_KEY, "version", state.alias("state"), "neighbor_ids", "weights"
            )
        )

    def _as_saved(self, models: DataFrame) -> DataFrame:
        versioned_models = with_feature_settings(models).withColumn(
            "version", model_version()
        )
        return versioned_models.select(*self.versions.columns)

    def _withdraw(self, rejected: DataFrame) -> None:
        versions_to_delete = self.versions.lookup(rejected.select(*MODEL_KEY))
        if versions_to_delete.isEmpty():
            return
        fallback_candidates = self.load_models().join(
            versions_to_delete, "target_id", "left_semi"
        )
        self._update_current(
            lambda current: current.unionByName(fallback_candidates).join(
                versions_to_delete, MODEL_KEY, "left_anti"
            )
        )
        self.versions.upsert(versions_to_delete.withColumn("is_deleted", lit(True)))

    def _update_current(self, get_candidates: Callable[[DataFrame], DataFrame]) -> None:
        """Promote the latest candidate per target, retrying if another job publishes concurrently."""
        while True:
            revision = self.current.revision()
            if self.current.replace(
                get_latest_models(get_candidates(self.current.read())), revision
            ):
                return
