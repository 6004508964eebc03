"""Table definitions for a deployment, stored under a single root directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import SparkSession

from jamcast import schemas
from jamcast.session import new_scratch_path
from jamcast.sources.keyed_table import KeyedTable
from jamcast.sources.registry import ModelRegistry

_SENSOR_MINUTE_KEY = ("monitor_id", "bucket_ts")
_TARGET_MINUTE_KEY = ("target_id", "anchor_ts")
_PACKED_ENTRY_KEY = ("hash_key", "hash_field")
_FORECAST_SCHEMA = "target_id string, anchor_ts timestamp, level int"


class _TableDescriptor:
    """Declares a table in the store. Its directory is named after the attribute."""

    def __init__(
        self, schema: str, keys: Sequence[str] = (), time: str | None = None
    ) -> None:
        self.layout = (schema, keys, time)

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(self, store: Store | None, owner: type) -> KeyedTable:
        if store is None:
            return self
        table = KeyedTable(store.spark, f"{store.path}/{self.name}", *self.layout)
        setattr(store, self.name, table)
        return table


class Store:
    """Catalog of all job outputs. Each table is created on its first write."""

    # Measurements.
    series = _TableDescriptor(schemas.SERIES, _SENSOR_MINUTE_KEY, "bucket_ts")
    closed_minutes = _TableDescriptor(
        f"{schemas.SERIES}, n_late bigint", _SENSOR_MINUTE_KEY, "bucket_ts"
    )
    packed_series = _TableDescriptor(
        f"{schemas.PACKED}, window_end timestamp", _PACKED_ENTRY_KEY, "window_end"
    )
    windows = _TableDescriptor(
        "monitor_id string, window_start timestamp, window_end timestamp, "
        "speed_sum bigint, car_count bigint",
        ("monitor_id", "window_start", "window_end"),
        "window_start",
    )
    window_ledger = _TableDescriptor(
        "stream string, n_received bigint, n_counted bigint, n_dropped bigint",
        ("stream",),
    )
    sensor_status = _TableDescriptor(
        "monitor_id string, last_ts timestamp, total_cars bigint, "
        "speed_sum bigint, car_count bigint",
        ("monitor_id",),
    )
    alerts = _TableDescriptor(
        "monitor_id string, bucket_ts timestamp, status string, avg_speed double",
        _SENSOR_MINUTE_KEY,
        "bucket_ts",
    )
    alert_states = _TableDescriptor(
        "monitor_id string, is_clear boolean", ("monitor_id",)
    )

    # Forecasts and their outcomes.
    forecasts = _TableDescriptor(_FORECAST_SCHEMA, _TARGET_MINUTE_KEY, "anchor_ts")
    packed_forecasts = _TableDescriptor(schemas.PACKED, _PACKED_ENTRY_KEY)
    answers = _TableDescriptor(
        f"{_FORECAST_SCHEMA}, is_clear boolean, n_requests bigint, trained_at timestamp",
        _TARGET_MINUTE_KEY,
        "anchor_ts",
    )
    live_forecasts = _TableDescriptor(
        f"{_FORECAST_SCHEMA}, is_clear boolean, n_observed int",
        _TARGET_MINUTE_KEY,
        "anchor_ts",
    )
    live_outcomes = _TableDescriptor(
        f"{_FORECAST_SCHEMA}, label int", _TARGET_MINUTE_KEY, "anchor_ts"
    )
    live_accuracy = _TableDescriptor(
        "anchor_ts timestamp, n_scored bigint, n_correct bigint, accuracy double",
        ("anchor_ts",),
        "anchor_ts",
    )

    # Dead-letter tables for rejected or late input.
    quarantine = _TableDescriptor(
        f"{schemas.MESSAGES}, reason string", time="received_at"
    )
    late_messages = _TableDescriptor(
        f"message_id bigint, {schemas.READINGS}, received_at timestamp", time="ts"
    )
    unanswered_requests = _TableDescriptor(f"{schemas.REQUESTS}, reason string")
    rejected_series_entries = _TableDescriptor(
        f"{schemas.PACKED}, reason string", _PACKED_ENTRY_KEY
    )
    rejected_forecast_entries = _TableDescriptor(
        f"{schemas.PACKED}, reason string", _PACKED_ENTRY_KEY
    )

    # Models stored outside the registry, and progress tracking for long-running jobs.
    shared_model = _TableDescriptor(
        "n_targets bigint, n_train bigint, n_test bigint, weights array<array<double>>, "
        "intercepts array<double>, train_loss double, accuracy double"
    )
    seen_messages = _TableDescriptor(
        "message_id bigint, received_at timestamp",
        ("message_id", "received_at"),
        "received_at",
    )
    feed_clock = _TableDescriptor(
        "received_at timestamp", ("received_at",), "received_at"
    )
    training_runs = _TableDescriptor(
        "as_of timestamp, n_trained bigint, n_accepted bigint", ("as_of",)
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.reports = f"{self.path}/reports"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store at a new scratch path under the cluster's shared directory."""
        return cls(spark, new_scratch_path(spark))

    @cached_property
    def registry(self) -> ModelRegistry:
        """The registry of per-target models."""
        return ModelRegistry(self.spark, f"{self.path}/models")

    def tables(self) -> list[KeyedTable]:
        """Return all tables in the store, including those not yet written."""
        table_names = [
            name
            for name, value in vars(Store).items()
            if isinstance(value, _TableDescriptor)
        ]
        registry_tables = [self.registry.versions, self.registry.current]
        return [getattr(self, name) for name in table_names] + registry_tables

    def checkpoint(self, job_name: str) -> str:
        """Return the default checkpoint location for a streaming job."""
        return f"{self.path}/checkpoints/{job_name}"
