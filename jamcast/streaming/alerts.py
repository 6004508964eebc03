"""Alerts on per-sensor congestion status changes, corrected as late messages arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, percentile_approx

from jamcast.functions.clock import epoch_minute
from jamcast.functions.speed import congestion_status
from jamcast.operators.series import speed_levels
from jamcast.operators.skew import with_previous_value
from jamcast.operators.spans import Span, filter_by_sensors, open_ended_spans
from jamcast.session import cached
from jamcast.sources.keyed_table import MicroBatch, KeyedTable
from jamcast.sources.store import Store
from jamcast.streaming.runner import Sink

STALE_MINUTES = 180

_KEY = ["monitor_id", "bucket_ts"]


def make_alert_sink(store: Store) -> Sink:
    """Return a sink that runs downstream of ingestion and updates ``store.alerts``.

    A changed minute can only affect the same sensor's alerts from that minute on, so only that
    range (the sensor's tail) is recomputed, and only the diff against stored alerts is written.
    """

    def update_alerts(changes: DataFrame, batch: MicroBatch) -> None:
        read_tail = make_tail_reader(changes)
        stored = read_tail(store.alerts)
        with cached(speed_levels(read_tail(store.series))) as levels:
            alerts = _detect_status_changes(levels, _get_initial_states(store, stored))
            deletes = stored.join(alerts, _KEY, "left_anti").withColumn(
                "is_deleted", lit(True)
            )
            upserts = alerts.subtract(stored).withColumn("is_deleted", lit(False))
            store.alerts.upsert(upserts.unionByName(deletes), batch)
            latest_state = max_by("is_clear", "bucket_ts").alias("is_clear")
            store.alert_states.upsert(
                levels.groupBy("monitor_id").agg(latest_state), batch
            )

    return update_alerts


def make_tail_reader(changes: DataFrame) -> Callable[[KeyedTable], DataFrame]:
    """Return a function that reads each changed sensor's rows from its earliest change onward.

    Sensors whose changes lag far behind the others are read separately, filtered by ID, so that
    one stale clock does not force a scan of every sensor's history.
    """
    starts = changes.groupBy("monitor_id").agg(F.min("bucket_ts").alias("since"))
    minute = epoch_minute("since")
    oldest, median = (
        starts.agg(F.min(minute), -percentile_approx(-minute, 0.5)).fillna(0).first()
    )
    cutoff = max(oldest, median - STALE_MINUTES)

    def read_tail(table: KeyedTable) -> DataFrame:
        df = table.read(open_ended_spans([Span(cutoff, cutoff)]))
        if oldest < cutoff:
            stale_ids = starts.filter(minute < cutoff).select("monitor_id")
            df = df.unionByName(
                filter_by_sensors(table.read([Span(oldest, cutoff - 1)]), stale_ids)
            )
        df = df.join(starts, "monitor_id").filter(col("bucket_ts") >= col("since"))
        return df.select(*table.columns)

    return read_tail


def _get_initial_states(store: Store, tail_alerts: DataFrame) -> DataFrame:
    """Return each known sensor's ``was_clear`` state before its tail, without reading older rows.

    Alerts alternate, so the initial state is the opposite of the first alert in the tail. If the
    tail has no alerts, the initial state equals the current stored state.
    """
    first_is_congested = min_by(col("status") == "congested", "bucket_ts")
    first_alerts = tail_alerts.groupBy("monitor_id").agg(
        first_is_congested.alias("was_clear")
    )
    states = store.alert_states.read().join(first_alerts, "monitor_id", "left")
    return states.select(
        "monitor_id", coalesce("was_clear", "is_clear").alias("was_clear")
    )


def _detect_status_changes(levels: DataFrame, initial_states: DataFrame) -> DataFrame:
    previous_state = coalesce("previous", "was_clear", lit(True))
    return (
        with_previous_value(levels, "monitor_id", "bucket_ts", "is_clear")
        .filter(~col("is_clear").eqNullSafe(col("previous")))
        .join(initial_states, "monitor_id", "left")
        .filter(col("is_clear") != previous_state)
        .select(*_KEY, congestion_status().alias("status"), "avg_speed")
    )
