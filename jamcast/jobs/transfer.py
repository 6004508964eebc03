"""Import and export jobs for uploaded logs, message replays and the legacy key-value store."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if

from jamcast.operators import packed
from jamcast.operators.messages import encode_messages, is_valid_reading
from jamcast.operators.windows import minute_totals
from jamcast.session import run_concurrently
from jamcast.sources.keyed_table import SourcePriority
from jamcast.sources.store import Store
from jamcast.sources.topic import Topic, publish_messages

logger = logging.getLogger(__name__)


class Published(NamedTuple):
    """Counts of readings that were published or skipped as invalid."""

    n_published: int
    n_left_out: int


def publish_readings(readings: DataFrame, topic: Topic) -> Published:
    """Publish readings as wire messages, counting valid and invalid rows in the same scan."""
    observation = Observation()
    is_valid = is_valid_reading()
    observed_readings = readings.observe(
        observation,
        count_if(is_valid).alias("n_published"),
        count_if(~is_valid).alias("n_left_out"),
    )
    publish_messages(encode_messages(observed_readings), topic)
    counts = Published(**observation.get)
    logger.info("Published %d readings and left out %d.", *counts)
    return counts


def backfill_series(readings: DataFrame, store: Store) -> None:
    """Upsert per-minute log totals. They replace stored totals, and messages cannot modify them."""
    store.series.upsert(minute_totals(readings), capture=SourcePriority.LOG)


def import_packed_series(dump: DataFrame, store: Store) -> None:
    """Upsert a dump of packed totals into the series, quarantining invalid entries."""
    invalid_entries = packed.filter_invalid_entries(packed.validate_series_dump(dump))
    run_concurrently(
        store.spark,
        lambda: store.rejected_series_entries.upsert(invalid_entries),
        lambda: store.series.upsert(packed.unpack_series(dump)),
    )


def export_packed_series(series: DataFrame, path: str) -> None:
    """Write the series to a new directory in the packed layout (three string columns)."""
    packed.pack_series(series).write.parquet(path)


def import_forecast_dump(dump: DataFrame, store: Store) -> DataFrame:
    """Upsert a dump of forecasts, quarantining invalid entries. Return the imported forecasts."""
    invalid_entries = packed.filter_invalid_entries(packed.validate_forecast_dump(dump))
    forecasts = packed.unpack_forecasts(dump)
    run_concurrently(
        store.spark,
        lambda: store.rejected_forecast_entries.upsert(invalid_entries),
        lambda: store.forecasts.upsert(forecasts),
    )
    return forecasts
