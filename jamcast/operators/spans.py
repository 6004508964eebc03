"""Time range and sensor filters that can be pushed down to the Parquet scan."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, desc, expr, lit, pmod

from jamcast.functions.bits import bit_mask
from jamcast.functions.clock import (
    MINUTE,
    MINUTES_PER_DAY,
    as_utc,
    epoch_minute,
    utc_day,
)
from jamcast.functions.model import LOOKBACK_MINUTES

MAX_SPANS = 16
MAX_DAYS_COLLECTED = 1000
MAX_SENSORS_IN_FILTER = 256

_SLOT_MINUTES = 30

# The last full minute representable as a timestamp.
_MAX_EPOCH_MINUTE = (2**63 - 1) // 60_000_000 - 1


class Span(NamedTuple):
    """An inclusive range of epoch minutes from ``first`` to ``last``."""

    first: int
    last: int


def get_time_bounds(
    rows: DataFrame, column: str = "bucket_ts"
) -> tuple[datetime, datetime] | tuple[None, None]:
    """Return the earliest and latest minute in ``column``, or ``(None, None)`` if it is empty."""
    first, last = rows.agg(
        epoch_minute(F.min(column)), epoch_minute(F.max(column))
    ).first()
    if first is None:
        return None, None
    return datetime.fromtimestamp(first * MINUTE, UTC), datetime.fromtimestamp(
        last * MINUTE, UTC
    )


def newest_minute(rows: DataFrame, column: str = "bucket_ts") -> datetime | None:
    """Return the latest minute in ``column``, or ``None`` if it is empty."""
    return get_time_bounds(rows, column)[1]


def compute_covering_spans(
    rows: DataFrame, column: str, before: int = 0, after: int = 0
) -> list[Span]:
    """Return at most ``MAX_SPANS`` spans that cover every timestamp in ``column``.

    Spans are padded by ``before`` and ``after`` minutes. Timestamps are aggregated to one row per
    day, with a bitmask of non-empty half-hour slots. If there are more than ``MAX_DAYS_COLLECTED``
    days, the oldest are merged. Spans are split at the largest gaps, so an outlier timestamp from
    years ago does not force a scan of the years in between.
    """
    minute = epoch_minute(column)
    slot = (pmod(minute, lit(MINUTES_PER_DAY)) / _SLOT_MINUTES).cast("int")
    by_day = rows.filter(col(column).isNotNull()).groupBy(utc_day(column).alias("day"))
    bounds = by_day.agg(
        F.min(minute).alias("first"),
        F.max(minute).alias("last"),
        bit_or(bit_mask(slot)),
    )
    latest_days = (
        bounds.drop("day").orderBy(desc("first")).limit(MAX_DAYS_COLLECTED).collect()
    )
    slot_spans = sorted(span for day in latest_days for span in _slots_to_spans(*day))
    if len(latest_days) == MAX_DAYS_COLLECTED:
        slot_spans[0] = Span(bounds.agg(F.min("first")).first()[0], slot_spans[0].last)
    spans = [Span(first - before, last + after) for first, last in slot_spans]
    if not spans:
        return []
    gaps = sorted((spans[i - 1].last - spans[i].first, i) for i in range(1, len(spans)))
    split_indices = sorted(i for overlap, i in gaps[: MAX_SPANS - 1] if overlap < -1)
    return [
        Span(spans[start].first, spans[stop - 1].last)
        for start, stop in zip([0, *split_indices], [*split_indices, len(spans)])
    ]


def open_ended_spans(spans: Sequence[Span]) -> list[Span]:
    """Return one open-ended span from the earliest start, or an empty list if there is none."""
    return [Span(min(spans).first, _MAX_EPOCH_MINUTE)] if spans else []


def lookback_spans(
    as_of: datetime | None, minutes: int = LOOKBACK_MINUTES
) -> list[Span]:
    """Return the inclusive span ``[as_of - minutes, as_of]``, or none if ``as_of`` is ``None``."""
    if as_of is None:
        return []
    last = int(as_utc(as_of).timestamp() // MINUTE)
    return [Span(last - minutes, last)]


def is_within(spans: Sequence[Span], column: str = "bucket_ts") -> Column:
    """Return a predicate that is true when ``column`` falls within any of the spans."""
    time_predicates = [
        f"{column} >= timestamp_seconds({first * MINUTE})"
        f" AND {column} < timestamp_seconds({(last + 1) * MINUTE})"
        for first, last in spans
    ]
    return _any_of(time_predicates)


def within(
    rows: DataFrame, spans: Sequence[Span], column: str = "bucket_ts"
) -> DataFrame:
    """Keep rows whose timestamp falls within any of the spans."""
    # Spark cannot infer ``day`` from the timestamp, so partition pruning needs its own filter.
    partition_predicates = [
        f"day >= date_from_unix_date({first // MINUTES_PER_DAY})"
        f" AND day <= date_from_unix_date({last // MINUTES_PER_DAY})"
        for first, last in spans
    ]
    rows = rows.filter(is_within(spans, column))
    return rows.filter(_any_of(partition_predicates)) if "day" in rows.columns else rows


def filter_by_sensors(rows: DataFrame, sensors: DataFrame) -> DataFrame:
    """Keep rows whose ``monitor_id`` is in ``sensors``, which should hold distinct IDs.

    Small sets are pushed down to the scan as an IN filter; larger sets use a semi join.
    """
    sensor_ids = [
        row[0]
        for row in sensors.orderBy("monitor_id")
        .limit(MAX_SENSORS_IN_FILTER + 1)
        .collect()
    ]
    if len(sensor_ids) <= MAX_SENSORS_IN_FILTER:
        return rows.filter(col("monitor_id").isin(sensor_ids))
    return rows.join(sensors, "monitor_id", "left_semi")


def lookback(
    series: DataFrame, as_of: datetime | None, minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Filter the series to the inclusive range ``[as_of - minutes, as_of]``."""
    return within(series, lookback_spans(as_of, minutes))


def _any_of(conditions: Sequence[str]) -> Column:
    return expr(" OR ".join(conditions) or "false")


def _slots_to_spans(first: int, last: int, slot_mask: int) -> list[Span]:
    starts = range(first - first % MINUTES_PER_DAY, last + 1, _SLOT_MINUTES)
    used_starts = [start for slot, start in enumerate(starts) if slot_mask >> slot & 1]
    return [
        Span(max(first, start), min(last, start + _SLOT_MINUTES - 1))
        for start in used_starts
    ]
