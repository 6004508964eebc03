"""Readers for input tables shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamcast.operators.models import get_latest_accepted_models
from jamcast.operators.neighbors import get_valid_neighbor_lists
from jamcast.session import write_scratch
from jamcast.sources.tables import read_table, read_tables


def read_training_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the series, neighbor lists and training targets."""
    return read_tables(
        spark, data_dir, "minute_series", "monitor_relations", "training_targets"
    )


def read_series_and_neighbor_lists(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the series and the valid neighbor lists for the training targets."""
    series, relations, targets = read_training_tables(spark, data_dir)
    return series, get_valid_neighbor_lists(relations, targets)


def read_active_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each target's latest accepted model so later steps skip the other versions."""
    return write_scratch(
        get_latest_accepted_models(read_table(spark, data_dir, "trained_models"))
    )


def read_series_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the series and each target's active model."""
    return read_table(spark, data_dir, "minute_series"), read_active_models(
        spark, data_dir
    )
