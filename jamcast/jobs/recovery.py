"""Downtime recovery with concurrent ingestion, backfill and compaction on the same table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from jamcast.jobs.transfer import backfill_series
from jamcast.session import run_concurrently
from jamcast.sources.store import Store
from jamcast.sources.topic import Topic, read_messages
from jamcast.streaming.ingest import start_ingest
from jamcast.streaming.runner import start_writer

BATCH_MESSAGES = 10_000_000
MESSAGES_PER_SPOOL_FILE = 100_000


def recover(
    topic: Topic,
    readings: DataFrame,
    store: Store,
    checkpoint: str | None = None,
    batch_messages: int = BATCH_MESSAGES,
) -> None:
    """Concurrently ingest the backlog, backfill uploaded logs and compact closed daily partitions.

    For each minute, logs take precedence over the topic, which takes precedence over stored totals.
    The result is therefore independent of the order in which the three writers finish, and an
    interrupted run can be safely restarted.
    """
    run_concurrently(
        store.spark,
        lambda: ingest_backlog(topic, store, checkpoint, batch_messages),
        lambda: backfill_series(readings, store),
        lambda: store.series.compact(store.series.days()[:-1]),
    )


def ingest_backlog(
    topic: Topic,
    store: Store,
    checkpoint: str | None = None,
    batch_messages: int = BATCH_MESSAGES,
) -> None:
    """Ingest all pending messages in batches of at most ``batch_messages``.

    Kafka sources limit batch size natively and resume from the regular ingestion checkpoint. Files
    cannot be read partially, so a directory source is first spooled into bounded-size files using a
    separate checkpoint. It should contain only messages that no other ingestion job reads.
    """
    if batch_messages < 1:
        raise ValueError("A batch must hold at least one message.")
    if topic.format == "kafka":
        backlog = Topic(topic.location, topic.format, topic.options, batch_messages)
    else:
        base_dir = checkpoint or store.checkpoint("backlog")
        records_per_file = min(batch_messages, MESSAGES_PER_SPOOL_FILE)
        backlog = Topic(
            f"{base_dir}/spool", batch_size=batch_messages // records_per_file
        )
        writer = read_messages(store.spark, topic).writeStream.format(backlog.format)
        writer = writer.options(
            path=backlog.location, maxRecordsPerFile=records_per_file
        )
        start_writer(writer, f"{base_dir}/spooling", interval=None).awaitTermination()
        checkpoint = f"{base_dir}/ingest"
    start_ingest(
        read_messages(store.spark, backlog), store, checkpoint, None
    ).awaitTermination()
