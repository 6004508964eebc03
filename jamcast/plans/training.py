"""Queries that fit models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamcast.jobs import train
from jamcast.operators import training
from jamcast.operators.spans import newest_minute
from jamcast.plans.inputs import read_series_and_neighbor_lists, read_training_tables
from jamcast.sources.store import Store
from jamcast.sources.tables import read_table

_FIT = ("n_train", "n_test", "weights", "accuracy")


def train_sensor_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model per target on the last hour and publish those that pass evaluation."""
    return train.train(
        *read_training_tables(spark, data_dir),
        _create_store_with_models(spark, data_dir),
    )


def train_road_class_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, publish and serve models that impute missing speeds by road class."""
    monitors = read_table(spark, data_dir, "monitors")
    store = Store.scratch(spark)
    return train.train_by_road_class(
        *read_training_tables(spark, data_dir), monitors, store
    )


def retrain_weak_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain targets with a missing or low-accuracy model, promoting only improved models."""
    store = _create_store_with_models(spark, data_dir)
    return train.retrain_weak_models(*read_training_tables(spark, data_dir), store)


def train_shared_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one network-wide model, as a fallback for sensors with too little data."""
    return train.train_shared_model(
        *read_training_tables(spark, data_dir), Store.scratch(spark)
    )


def train_history_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model per target on its full history, holding out the final hour for testing."""
    series, neighbor_lists = read_series_and_neighbor_lists(spark, data_dir)
    fitted_models = training.fit_history(series, neighbor_lists, newest_minute(series))
    return fitted_models.select("target_id", *_FIT, "majority_accuracy")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest hourly retraining over the full history, testing each model on the next hour."""
    fitted_models = training.walk_forward(
        *read_series_and_neighbor_lists(spark, data_dir)
    )
    return fitted_models.select("target_id", "hour_ts", *_FIT)


def tune_lag_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare one, three and five minutes of lag features and flag the best for each target."""
    series, neighbor_lists = read_series_and_neighbor_lists(spark, data_dir)
    fitted_models = training.tune_lags(series, neighbor_lists, newest_minute(series))
    return fitted_models.select("target_id", "lags", *_FIT, "is_best")


def train_congestion_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model of next-minute congestion probability per target, for ranking warnings."""
    series, neighbor_lists = read_series_and_neighbor_lists(spark, data_dir)
    return training.fit_congestion_risk(series, neighbor_lists, newest_minute(series))


def _create_store_with_models(spark: SparkSession, data_dir: str) -> Store:
    store = Store.scratch(spark)
    store.registry.publish(read_table(spark, data_dir, "trained_models"))
    return store
