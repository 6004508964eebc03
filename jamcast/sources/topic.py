"""Message source and sink, backed by a Kafka topic or a directory of files with the same schema."""

from __future__ import annotations

import secrets
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    monotonically_increasing_id,
    shiftleft,
    struct,
    timestamp_micros,
    unix_micros,
    uuid,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from jamcast.schemas import MESSAGES
from jamcast.sources.tables import stream_files

_OFFSET_BITS = 48
# Kafka ``timestampType`` for records timestamped by the broker rather than the producer.
_LOG_APPEND_TIME = 1


@dataclass(frozen=True)
class Topic:
    """Topic configuration. ``location`` is a topic name for format ``kafka``, otherwise a directory.

    ``options`` are passed to the Spark connector, e.g. ``kafka.bootstrap.servers``. ``batch_size``
    caps the Kafka records or files per micro-batch, deferring the rest to later batches.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    batch_size: int | None = None


def read_messages(spark: SparkSession, topic: Topic) -> DataFrame:
    """Read a topic's messages as a streaming DataFrame."""
    limit_option = (
        "maxOffsetsPerTrigger" if topic.format == "kafka" else "maxFilesPerTrigger"
    )
    options = {
        **topic.options,
        **({limit_option: str(topic.batch_size)} if topic.batch_size else {}),
    }
    if topic.format != "kafka":
        return stream_files(spark, topic.location, MESSAGES, topic.format, options)
    options = {"subscribe": topic.location, "includeHeaders": "true", **options}
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def publish_messages(messages: DataFrame, topic: Topic) -> None:
    """Append rows of ``payload`` and ``sent_at`` to a topic as keyless records."""
    if topic.format == "kafka":
        writer = to_kafka_records(messages).write.option("topic", topic.location)
    else:
        writer = _add_broker_metadata(messages).write.option("path", topic.location)
    writer.format(topic.format).options(**topic.options).mode("append").save()


def publish_stream(messages: DataFrame, topic: Topic) -> DataStreamWriter:
    """Return a writer that appends a stream of ``payload`` and ``sent_at`` rows to a topic.

    The file sink provides exactly-once delivery but must be the directory's only writer. The Kafka
    sink provides at-least-once delivery.
    """
    if topic.format == "kafka":
        writer = to_kafka_records(messages).writeStream.option("topic", topic.location)
    else:
        writer = _add_broker_metadata(messages).writeStream.option(
            "path", topic.location
        )
    return writer.format(topic.format).options(**topic.options)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, deriving ``message_id`` from the partition and offset.

    ``sent_at`` comes from the header of that name, falling back to the record timestamp.
    ``received_at`` uses the record timestamp only if the broker set it, since a producer's clock
    must not advance the feed clock. Otherwise, it is the micro-batch timestamp.
    """
    broker_ts = when(col("timestampType") == _LOG_APPEND_TIME, col("timestamp"))
    sent_at = col("timestamp")
    if "headers" in records.columns:
        header = get(F.filter("headers", lambda entry: entry["key"] == "sent_at"), 0)
        micros = header["value"].cast("string").try_cast("bigint")
        sent_at = coalesce(timestamp_micros(micros), sent_at)
    message_id = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col(
        "offset"
    )
    return records.select(
        message_id.alias("message_id"),
        col("value").cast("string").alias("payload"),
        sent_at.alias("sent_at"),
        coalesce(broker_ts, current_timestamp()).alias("received_at"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to keyless Kafka records with a ``sent_at`` header in epoch microseconds."""
    micros = unix_micros("sent_at").cast("string").cast("binary")
    header = struct(lit("sent_at").alias("key"), micros.alias("value"))
    return messages.select(
        col("payload").alias("value"), array(header).alias("headers")
    )


def _add_broker_metadata(messages: DataFrame) -> DataFrame:
    """Emulate broker metadata by adding a message ID unique across writes and an arrival time."""
    if messages.isStreaming:
        message_id = xxhash64(uuid())
    else:
        message_id = monotonically_increasing_id().bitwiseXOR(lit(secrets.randbits(63)))
    return messages.select(
        message_id.alias("message_id"),
        "payload",
        "sent_at",
        current_timestamp().alias("received_at"),
    )
