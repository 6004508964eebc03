"""Speed levels, rollups, gap filling and run detection for the per-minute series."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from jamcast.functions.clock import (
    HOUR,
    MINUTE,
    MINUTES_PER_DAY,
    epoch_minute,
    floor_time,
    timestamp_literal,
    minute_start,
    utc_day,
)
from jamcast.functions.speed import (
    average_speed,
    free_flow_speed,
    impute_speed,
    is_clear,
    speed_level,
)
from jamcast.operators.skew import repartition_by_keys, with_previous_value
from jamcast.operators.spans import get_time_bounds


def filter_observed_minutes(series: DataFrame) -> DataFrame:
    """Keep rows with a valid measurement and add ``avg_speed``."""
    is_observed = (col("car_count") > 0) & (col("speed_sum") >= 0)
    return series.filter(is_observed).withColumn("avg_speed", average_speed())


def filter_congested_minutes(series: DataFrame) -> DataFrame:
    """Keep the observed minutes in which traffic was congested."""
    return filter_observed_minutes(series).filter(_is_congested())


def speed_levels(series: DataFrame) -> DataFrame:
    """Return the mean speed, level and ``is_clear`` flag for each observed minute."""
    return (
        filter_observed_minutes(series)
        .select("monitor_id", "bucket_ts", "avg_speed", speed_level().alias("level"))
        .withColumn("is_clear", is_clear())
    )


def hourly_rollup(series: DataFrame) -> DataFrame:
    """Aggregate totals per sensor and hour, weighting the mean speed by vehicle count."""
    return (
        filter_observed_minutes(series)
        .groupBy("monitor_id", floor_time("bucket_ts", HOUR).alias("hour_ts"))
        .agg(*_rollup_aggs("n_minutes"))
        .select(
            "monitor_id",
            "hour_ts",
            "speed_sum",
            "car_count",
            *_speed_and_level_columns(),
            "n_minutes",
            "n_congested",
        )
    )


def road_congestion(series: DataFrame, monitors: DataFrame) -> DataFrame:
    """Aggregate sensor observations into a mean speed and level per road and minute."""
    roads = monitors.filter(col("road_id").isNotNull()).select("monitor_id", "road_id")
    return (
        filter_observed_minutes(series)
        .join(roads, "monitor_id")
        .groupBy("road_id", "bucket_ts")
        .agg(*_rollup_aggs("n_observed"))
        .select(
            "road_id",
            "bucket_ts",
            "n_observed",
            "n_congested",
            "car_count",
            *_speed_and_level_columns(),
        )
    )


def rank_congested_sensors(series: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` sensors per hour, ranked by congested minutes, then affected vehicles.

    Spark applies the top-N limit within each partition before the ranking shuffle.
    """
    rank_window = Window.partitionBy("hour_ts").orderBy(
        desc("n_congested"), desc("congested_cars"), "monitor_id"
    )
    return (
        filter_congested_minutes(series)
        .groupBy(floor_time("bucket_ts", HOUR).alias("hour_ts"), "monitor_id")
        .agg(
            count("*").alias("n_congested"), F.sum("car_count").alias("congested_cars")
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top)
        .select("hour_ts", "place", "monitor_id", "n_congested", "congested_cars")
    )


def fill_missing_minutes(series: DataFrame, monitors: DataFrame) -> DataFrame:
    """Fill gaps between each sensor's first and last measurement with the free-flow speed.

    Intraday gaps are filled in their existing partition. Gaps that cross midnight can span years,
    so they are first split into chunks of at most one day and repartitioned.
    """
    minute = col("minute")
    first = col("first")
    last = col("last")
    observed = filter_observed_minutes(series).select(
        "monitor_id",
        utc_day("bucket_ts").alias("day"),
        epoch_minute("bucket_ts").alias("minute"),
        "avg_speed",
    )
    intraday_window = Window.partitionBy("monitor_id", "day").orderBy("minute")
    intraday_ranges = observed.select(
        "monitor_id",
        coalesce(lag(minute).over(intraday_window) + 1, minute).alias("first"),
        minute.alias("last"),
        "avg_speed",
    )
    cross_day_window = Window.partitionBy("monitor_id").orderBy("day")
    cross_day_gaps = (
        observed.groupBy("monitor_id", "day")
        .agg(F.max(minute).alias("closing"), (F.min(minute) - 1).alias("last"))
        .withColumn("first", lag("closing").over(cross_day_window) + 1)
        .filter(first <= last)
        .withColumn("first", explode(sequence(first, last, lit(MINUTES_PER_DAY))))
        .select(
            "monitor_id", first, least(last, first + MINUTES_PER_DAY - 1).alias("last")
        )
    )
    speed = when(minute == last, col("avg_speed"))
    return (
        intraday_ranges.unionByName(
            repartition_by_keys(cross_day_gaps, "monitor_id", "first"),
            allowMissingColumns=True,
        )
        .join(monitors.select("monitor_id", "road_class"), "monitor_id", "left")
        .withColumn("minute", explode(sequence(first, last)))
        .select(
            "monitor_id",
            minute_start(minute).alias("bucket_ts"),
            impute_speed(speed, free_flow_speed("road_class")).alias("avg_speed"),
            speed.isNull().alias("imputed"),
        )
    )


def find_sensor_outages(
    series: DataFrame, monitors: DataFrame, min_minutes: int = 30
) -> DataFrame:
    """Find gaps of at least ``min_minutes`` per registered sensor within the series' time range.

    An outage cannot fall entirely between two measurements in the same ``min_minutes`` slot, so
    only each slot's first and last measurement are shuffled. Sentinel rows just outside the time
    range bound the outages at either end.
    """
    first_minute, last_minute = (
        epoch_minute(timestamp_literal(bound)) for bound in get_time_bounds(series)
    )
    sentinels = monitors.select(
        "monitor_id", explode(array(first_minute - 1, last_minute + 1)).alias("minute")
    )
    slot = floor_time(minute_start(col("minute")), min_minutes * MINUTE)
    slot_bounds = (
        filter_observed_minutes(series)
        .select("monitor_id", epoch_minute("bucket_ts").alias("minute"))
        .unionByName(sentinels)
        .groupBy("monitor_id", slot.alias("slot"))
        .agg(F.min("minute").alias("first"), F.max("minute").alias("last"))
    )
    start, end = col("previous") + 1, col("first")
    return (
        with_previous_value(slot_bounds, "monitor_id", "slot", "last")
        .filter(end - start >= min_minutes)
        .join(monitors, "monitor_id", "left_semi")
        .select(
            "monitor_id",
            minute_start(start).alias("start_ts"),
            minute_start(end).alias("end_ts"),
            (end - start).alias("n_minutes"),
            (end > last_minute).alias("is_ongoing"),
        )
    )


def find_stuck_sensor_hours(series: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Find sensor hours with at least ``min_minutes`` observations, all of the same mean speed."""
    return (
        filter_observed_minutes(series)
        .groupBy("monitor_id", floor_time("bucket_ts", HOUR).alias("hour_ts"))
        .agg(
            F.min("avg_speed").alias("avg_speed"),
            F.max("avg_speed").alias("fastest"),
            count("*").alias("n_minutes"),
            F.sum("car_count").alias("car_count"),
        )
        .filter(
            (col("avg_speed") == col("fastest")) & (col("n_minutes") >= min_minutes)
        )
        .drop("fastest")
    )


def assign_daily_run_ids(
    df: DataFrame, keys: Sequence[str] = ("monitor_id",)
) -> DataFrame:
    """Add ``day``, ``minute`` and a ``run`` ID shared by consecutive minutes per key and day."""
    intraday_window = Window.partitionBy(*keys, "day").orderBy("minute")
    df = df.withColumns(
        {"day": utc_day("bucket_ts"), "minute": epoch_minute("bucket_ts")}
    )
    return df.withColumn("run", col("minute") - row_number().over(intraday_window))


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Group consecutive minutes per key into runs with ``start_ts``, ``end_ts`` and ``n_minutes``.

    Gaps-and-islands detection runs per day, and only runs that touch midnight are merged across
    days. ``measures`` maps each column to an aggregate function that can be reapplied to its own
    partial results, such as sum or min.
    """
    start, end = col("start"), col("end")
    aggs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    at_midnight = (start % MINUTES_PER_DAY == 0) | (end % MINUTES_PER_DAY == 0)
    cumulative_window = (
        Window.partitionBy(*keys, "inner_day")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        assign_daily_run_ids(df, keys)
        .groupBy(*keys, "day", "run")
        .agg(F.min("minute").alias("start"), (F.max("minute") + 1).alias("end"), *aggs)
        .withColumn("inner_day", when(~at_midnight, col("day")))
        .withColumn("run", end - F.sum(end - start).over(cumulative_window))
        .groupBy(*keys, "inner_day", "run")
        .agg(F.min(start).alias("start"), F.max(end).alias("end"), *aggs)
        .select(
            *keys,
            minute_start(start).alias("start_ts"),
            minute_start(end).alias("end_ts"),
            (end - start).alias("n_minutes"),
            *measures,
        )
    )


def congestion_episodes(series: DataFrame) -> DataFrame:
    """Return continuous congestion periods per sensor, with vehicle count and minimum level."""
    congested = filter_congested_minutes(series).withColumn("min_level", speed_level())
    return find_consecutive_runs(
        congested, ["monitor_id"], {"car_count": F.sum, "min_level": F.min}
    )


def _is_congested() -> Column:
    return ~is_clear(speed_level())


def _rollup_aggs(count_name: str) -> list[Column]:
    return [
        F.sum("speed_sum").alias("speed_sum"),
        F.sum("car_count").alias("car_count"),
        count("*").alias(count_name),
        count_if(_is_congested()).alias("n_congested"),
    ]


def _speed_and_level_columns() -> list[Column]:
    return [
        average_speed().alias("avg_speed"),
        speed_level(average_speed()).alias("level"),
    ]
