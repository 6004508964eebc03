"""Explicit input table schemas. Schema inference is avoided so IDs keep their leading zeros."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

READINGS = "monitor_id string, speed int, ts timestamp"
MESSAGES = "message_id bigint, payload string, sent_at timestamp, received_at timestamp"
SERIES = "monitor_id string, bucket_ts timestamp, speed_sum bigint, car_count bigint"
PACKED = "hash_key string, hash_field string, hash_value string"
MONITORS = "monitor_id string, road_id bigint, road_class string"
RELATIONS = "target_id string, neighbor_ids array<string>"
TARGETS = "target_id string"
MODELS = (
    "target_id string, trained_at timestamp, accuracy double, "
    "neighbor_ids array<string>, weights array<array<double>>"
)
REQUESTS = "request_id bigint, target_id string, request_time string"

INPUT_TABLES = {
    "vehicle_readings": READINGS,
    "topic_messages": MESSAGES,
    "minute_series": SERIES,
    "series_dump": PACKED,
    "monitors": MONITORS,
    "monitor_relations": RELATIONS,
    "training_targets": TARGETS,
    "trained_models": MODELS,
    "forecast_requests": REQUESTS,
    "forecast_dump": PACKED,
}


def extend_schema(df: DataFrame, key_cols: Sequence[str], extra_fields: str) -> str:
    """Build a DDL schema string from the ``key_cols`` of ``df``, followed by ``extra_fields``."""
    column_types = dict(df.dtypes)
    return ", ".join(
        [*(f"{key} {column_types[key]}" for key in key_cols), extra_fields]
    )
