"""Streaming aggregations with different windowing, deduplication and late-data policies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from jamcast.functions.clock import add_minutes, floor_time
from jamcast.operators.messages import add_event_time, filter_valid_readings
from jamcast.operators.windows import (
    SLIDE_SECONDS,
    WINDOW_SECONDS,
    sliding_stats,
    sliding_window,
    speed_total_aggs,
)
from jamcast.session import cached, run_concurrently
from jamcast.sources.keyed_table import MicroBatch, KeyedTable
from jamcast.sources.store import Store
from jamcast.streaming.ingest import reading_sink, series_sink
from jamcast.streaming.runner import BATCH_INTERVAL, Sink, read_once, start_stream


def stream_window_stats(
    readings: DataFrame,
    size: int = WINDOW_SECONDS,
    slide: int = SLIDE_SECONDS,
    watermark: str = "1 minute",
) -> DataFrame:
    """Aggregate sliding windows in Spark's state store, which evicts those behind the watermark.

    An extra grand-total row, with a null sensor and window, covers everything received for any
    window. It has no event time, so the watermark does not affect it.
    """
    return (
        filter_valid_readings(readings.withWatermark("ts", watermark))
        .select("monitor_id", "speed", sliding_window(size, slide))
        .groupingSets([["monitor_id", "window"], []], "monitor_id", "window")
        .agg(*speed_total_aggs())
        .withColumns(
            {f"window_{bound}": col("window")[bound] for bound in ("start", "end")}
        )
        .drop("window")
    )


def start_watermarked_stats(
    readings: DataFrame,
    store: Store,
    checkpoint: str | None = None,
    interval: str | None = BATCH_INTERVAL,
    size: int = WINDOW_SECONDS,
    slide: int = SLIDE_SECONDS,
    watermark: str = "1 minute",
) -> StreamingQuery:
    """Maintain ``store.windows`` from Spark's state, for input that is nearly in event-time order.

    Readings are not counted in windows behind the watermark. ``store.window_ledger`` records how
    many (reading, window) pairs were received, counted and dropped.
    """
    stats = stream_window_stats(readings, size, slide, watermark)
    checkpoint = checkpoint or store.checkpoint("watermarked_stats")

    def write_batch(updates: DataFrame, batch: MicroBatch) -> None:
        with read_once(updates) as updates:
            if updates is not None:
                # Write the ledger first, as it compares the updated windows with the stored ones.
                store.window_ledger.upsert(
                    _reconcile_counts(updates, store, batch), batch
                )
                store.windows.upsert(updates.dropna(subset="monitor_id"), batch)

    return start_stream(stats, write_batch, checkpoint, interval, output_mode="update")


def _reconcile_counts(updates: DataFrame, store: Store, batch: MicroBatch) -> DataFrame:
    is_window = col("monitor_id").isNotNull()
    count = col("car_count")
    retractions = store.windows.lookup(updates.filter(is_window)).select(lit(0), -count)
    previous_totals = store.window_ledger.read().filter(col("stream") == batch.stream)
    return (
        updates.select(when(~is_window, count), when(is_window, count))
        .union(retractions)
        .union(previous_totals.select(lit(0), "n_counted"))
        .toDF("n_received", "n_counted")
        .agg(*[F.sum(name).alias(name) for name in ("n_received", "n_counted")])
        .withColumn("n_dropped", col("n_received") - col("n_counted"))
        .withColumn("stream", lit(batch.stream))
    )


def start_sliding_stats(
    messages: DataFrame,
    store: Store,
    checkpoint: str | None = None,
    interval: str | None = BATCH_INTERVAL,
    size: int = WINDOW_SECONDS,
    slide: int = SLIDE_SECONDS,
) -> StreamingQuery:
    """Maintain ``store.windows``, counting each message in its event-time windows however late."""

    def write_batch(readings: DataFrame, batch: MicroBatch) -> None:
        store.windows.add(sliding_stats(readings, size, slide), batch)

    checkpoint = checkpoint or store.checkpoint("sliding_stats")
    return start_stream(
        add_event_time(messages), reading_sink(store, write_batch), checkpoint, interval
    )


def start_deduplicated_ingest(
    messages: DataFrame,
    store: Store,
    checkpoint: str | None = None,
    interval: str | None = BATCH_INTERVAL,
    disorder: str | None = None,
) -> StreamingQuery:
    """Maintain ``store.series``, counting each message once even if it is redelivered.

    See ``deduplicate_messages`` for ``disorder``.
    """
    stream, sink = deduplicate_messages(messages, store, series_sink(store), disorder)
    return start_stream(
        stream, sink, checkpoint or store.checkpoint("deduplicated"), interval
    )


def start_late_cutoff(
    messages: DataFrame,
    store: Store,
    checkpoint: str | None = None,
    interval: str | None = BATCH_INTERVAL,
    grace_minutes: int = 1,
    disorder: str | None = None,
) -> StreamingQuery:
    """Maintain ``store.closed_minutes``, finalising totals ``grace_minutes`` after a minute ends.

    Later messages go to ``store.late_messages`` for backfill. Lateness depends on a message's
    event and arrival times rather than a watermark, so replaying the topic gives the same result.
    Redeliveries are deduplicated; see ``deduplicate_messages`` for ``disorder``.
    """
    minute = floor_time("ts")
    is_late = col("received_at") >= add_minutes(minute, 1 + grace_minutes)

    def write_batch(readings: DataFrame, batch: MicroBatch) -> None:
        totals = readings.groupBy("monitor_id", minute.alias("bucket_ts")).agg(
            F.sum(when(is_late, 0).otherwise(col("speed"))).alias("speed_sum"),
            count_if(~is_late).alias("car_count"),
            count_if(is_late).alias("n_late"),
        )
        run_concurrently(
            store.spark,
            lambda: store.closed_minutes.add(totals, batch),
            lambda: store.late_messages.upsert(readings.filter(is_late), batch),
        )

    stream, sink = deduplicate_messages(messages, store, write_batch, disorder)
    return start_stream(
        stream, sink, checkpoint or store.checkpoint("late_cutoff"), interval
    )


def deduplicate_messages(
    messages: DataFrame, store: Store, sink: Sink, disorder: str | None = None
) -> tuple[DataFrame, Sink]:
    """Return a stream and a sink that together pass each message's reading to ``sink`` only once.

    By default every ID is stored in ``store.seen_messages``, which is correct for any row order.
    If first deliveries are ordered by arrival time to within ``disorder`` (e.g. ``"10 minutes"``),
    Spark's state store deduplicates them with no table and bounded memory: a redelivery has the
    same arrival time, so it is either still in state or behind the watermark.
    """
    timestamped = add_event_time(messages)
    if disorder is None:
        return timestamped, reading_sink(
            store, _make_dedup_sink(store.seen_messages, sink)
        )
    watermarked = timestamped.withWatermark("received_at", disorder)
    return watermarked.dropDuplicates(["message_id", "received_at"]), reading_sink(
        store, sink
    )


def _make_dedup_sink(seen: KeyedTable, sink: Sink) -> Sink:
    """Return a sink that deduplicates against ``seen``, reading only matching arrival-time ranges.

    ``seen`` is written last: a batch replayed before that write finds the same unseen messages,
    and a batch replayed after it is skipped.
    """

    def write_batch(readings: DataFrame, batch: MicroBatch) -> None:
        if seen.holds(batch):
            return
        new_readings = readings.distinct()
        if not seen.is_new():
            new_readings = new_readings.join(
                seen.lookup(readings), seen.keys, "left_anti"
            )
        with cached(new_readings) as new_readings:
            sink(new_readings, batch)
            seen.upsert(new_readings, batch)

    return write_batch
