"""Parse raw messages into typed readings and encode readings as messages."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    format_string,
    inline,
    raise_error,
    when,
)

from jamcast.functions import payload as wire

TimeSource = Literal["sent_at", "received_at", "clock"]


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add ``monitor_id``, ``speed`` and a rejection ``reason`` (null for valid messages)."""
    payload = col("payload")
    is_canonical = col("is_plain")
    reading = when(is_canonical, wire.parse_canonical_reading(payload)).otherwise(
        wire.validate_reading(col("document"))
    )
    # The generator blocks predicate pushdown, so downstream filters do not repeat the parsing.
    return (
        messages.withColumn("is_plain", wire.is_canonical_payload(payload))
        .withColumn(
            "document", when(~is_canonical, wire.parse_tagged_document(payload))
        )
        .select(*messages.columns, inline(array(reading)))
    )


def add_event_time(
    messages: DataFrame, time_source: TimeSource = "sent_at"
) -> DataFrame:
    """Add the event time ``ts`` from ``time_source``, since payloads have no timestamp.

    In a streaming query, ``clock`` is the micro-batch timestamp, which is stable across replays.
    """
    return messages.withColumn(
        "ts", current_timestamp() if time_source == "clock" else col(time_source)
    )


def filter_valid_messages(validated: DataFrame) -> DataFrame:
    """Return the valid rows from the output of ``validate_messages``."""
    return validated.filter(col("reason").isNull()).drop("payload", "reason")


def filter_invalid_messages(validated: DataFrame) -> DataFrame:
    """Return the original messages rejected by ``validate_messages``, with their ``reason``."""
    return validated.filter(col("reason").isNotNull()).drop("monitor_id", "speed")


def extract_readings(
    messages: DataFrame,
    on_error: Literal["skip", "fail"] = "skip",
    time_source: TimeSource = "sent_at",
) -> DataFrame:
    """Return one reading per valid message. With ``on_error="fail"``, invalid ones fail the job."""
    if on_error not in ("skip", "fail"):
        raise ValueError(f"on_error must be 'skip' or 'fail', not {on_error!r}")
    validated = validate_messages(add_event_time(messages, time_source))
    if on_error == "fail":
        error_message = format_string("Invalid message %d: %s", "message_id", "reason")
        raise_if_invalid = when(col("reason").isNotNull(), raise_error(error_message))
        validated = validated.withColumn("reason", raise_if_invalid)
    return filter_valid_messages(validated).select(
        "message_id", "monitor_id", "speed", "ts"
    )


def is_valid_reading() -> Column:
    """Check that a reading has all required fields and no negative speed (an error code)."""
    speed = col("speed")
    has_id_and_ts = col("monitor_id").isNotNull() & col("ts").isNotNull()
    return has_id_and_ts & speed.isNotNull() & (speed >= 0)


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return the readings that satisfy ``is_valid_reading``."""
    return readings.filter(is_valid_reading())


def encode_messages(readings: DataFrame) -> DataFrame:
    """Encode each valid reading as a message with ``payload`` and ``sent_at``."""
    return filter_valid_readings(readings).select(
        wire.encode_payload(col("monitor_id"), col("speed")).alias("payload"),
        col("ts").alias("sent_at"),
    )
