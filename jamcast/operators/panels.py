"""Hourly panels of neighbour speeds, used to compute features and predictions.

A per-minute join would shuffle every measurement once per neighbour and lag, or fifteen times for
a typical neighbour list. Instead, time is bucketed into one-hour blocks:

* a sensor's block is an array of its speeds, prefixed with the last minutes of the previous hour;
* the minutes requested for a target within a block are encoded as a bitmask, ``mask``;
* a panel is an array of the blocks of all sensors in a target's neighbour list.

Every join and aggregation is keyed by block as well as by sensor, so a long history is distributed
across the cluster, and all requests for one target and hour collapse to a single row before the
first shuffle. Panels with overlapping neighbour lists are assembled in the same task, so copies of
a block are adjacent in the shuffle data and compress to little more than the size of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_position,
    bit_or,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    floor,
    getbit,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from jamcast.functions.bits import bit_mask
from jamcast.functions.clock import add_minutes, epoch_minute, minute_start
from jamcast.operators.neighbors import (
    find_hot_sensors,
    fan_out_to_targets,
    with_neighborhood,
)
from jamcast.operators.series import filter_observed_minutes
from jamcast.operators.skew import repartition_by_keys, replicate_for_salt, add_salt
from jamcast.session import estimate_task_count

BLOCK_MINUTES = 60
TARGET_KEY = ("target_id",)

_QUARTER_BLOCK_MINUTES = BLOCK_MINUTES // 4


def block_index(minute: Column) -> Column:
    """Return the index of the block that contains an epoch minute."""
    return floor(minute / BLOCK_MINUTES)


def block_offset(minute: Column) -> Column:
    """Return the offset of an epoch minute within its block."""
    return pmod(minute, lit(BLOCK_MINUTES)).cast("int")


def anchor_time() -> Column:
    """Compute ``anchor_ts`` from the ``block`` and ``offset`` columns."""
    return minute_start(col("block") * BLOCK_MINUTES + col("offset")).alias("anchor_ts")


def build_anchor_masks(
    anchors: DataFrame, keys: Sequence[str] = TARGET_KEY
) -> DataFrame:
    """Aggregate the ``anchor_ts`` minutes into one ``mask`` per key and ``block``."""
    minute = epoch_minute("anchor_ts")
    grouped = anchors.groupBy(*keys, block_index(minute).alias("block"))
    return grouped.agg(bit_or(bit_mask(block_offset(minute))).alias("mask"))


def get_observed_anchors(series: DataFrame) -> DataFrame:
    """Return each sensor's observed minutes as ``target_id``, ``anchor_ts`` and ``avg_speed``."""
    return filter_observed_minutes(series).select(
        col("monitor_id").alias("target_id"),
        col("bucket_ts").alias("anchor_ts"),
        "avg_speed",
    )


def build_observed_masks(series: DataFrame) -> DataFrame:
    """Build masks of the minutes in which the target itself has a measurement."""
    return build_anchor_masks(get_observed_anchors(series))


def build_dependent_masks(
    series: DataFrame,
    neighbor_lists: DataFrame,
    lags: int,
    include_observed: bool = False,
) -> DataFrame:
    """Build masks of the minutes whose features depend on an observed minute in ``series``.

    ``include_observed`` also selects the observed minutes, whose labels come from ``series``.
    """
    dependent_anchors = (
        filter_observed_minutes(series)
        .withColumn("lag", explode(sequence(lit(1), lit(lags))))
        .withColumn("anchor_ts", add_minutes("bucket_ts", col("lag")))
    )
    sensor_masks = build_anchor_masks(dependent_anchors, ["monitor_id"])
    masks = fan_out_to_targets(sensor_masks, neighbor_lists, spread_all=True).drop(
        "monitor_id", "pos"
    )
    return merge_masks(
        masks.unionByName(build_observed_masks(series)) if include_observed else masks
    )


def merge_masks(masks: DataFrame) -> DataFrame:
    """Combine the masks for each target and block with a bitwise OR."""
    return masks.groupBy("target_id", "block").agg(bit_or("mask").alias("mask"))


def build_speed_blocks(
    series: DataFrame, depth: int, hot_sensors: DataFrame | None = None
) -> DataFrame:
    """Build a ``speeds`` array per sensor and block, including the preceding ``depth`` minutes.

    Quarter hours are pre-aggregated map-side, with one fixed-width aggregate per minute, and then
    concatenated. If ``hot_sensors`` is given, blocks are replicated for each ``shard`` of a sensor.
    """
    if not 0 <= depth <= BLOCK_MINUTES:
        raise ValueError(
            f"Features reach back at most {BLOCK_MINUTES} minutes, not {depth}."
        )
    minute = epoch_minute("bucket_ts")
    start = col("start")
    minute_aggs = [
        f"max(speed) FILTER (WHERE place = {offset})"
        for offset in range(_QUARTER_BLOCK_MINUTES)
    ]
    block_indices = sequence(
        block_index(start), block_index(start + (_QUARTER_BLOCK_MINUTES - 1 + depth))
    )
    # When a quarter is copied to the next block, keep only the minutes within ``depth`` of it.
    n_to_skip = greatest(col("block") * BLOCK_MINUTES - depth - start, lit(0)).cast(
        "int"
    )
    quarters = (
        filter_observed_minutes(series)
        .select(
            "monitor_id",
            (floor(minute / _QUARTER_BLOCK_MINUTES) * _QUARTER_BLOCK_MINUTES).alias(
                "start"
            ),
            pmod(minute, lit(_QUARTER_BLOCK_MINUTES)).alias("place"),
            col("avg_speed").cast("float").alias("speed"),
        )
        .groupBy("monitor_id", "start")
        .agg(expr(f"array({', '.join(minute_aggs)}) AS speeds"))
        .withColumn("block", explode(block_indices))
        .withColumn("speeds", F.slice("speeds", n_to_skip + 1, _QUARTER_BLOCK_MINUTES))
    )
    keys = ["monitor_id", "block"]
    if hot_sensors is not None:
        quarters = replicate_for_salt(quarters, hot_sensors)
        keys = [*keys, "shard"]

    offsets = range(
        -depth // _QUARTER_BLOCK_MINUTES * _QUARTER_BLOCK_MINUTES,
        BLOCK_MINUTES,
        _QUARTER_BLOCK_MINUTES,
    )
    quarter_exprs = [
        f"coalesce(quarters[{offset}], array_repeat(float(NULL), {_QUARTER_BLOCK_MINUTES}))"
        for offset in offsets
    ]
    speeds_by_offset = f"map_from_entries(collect_list(struct(start - block * {BLOCK_MINUTES}, speeds)))"
    length = depth + BLOCK_MINUTES
    return (
        quarters.groupBy(*keys)
        .agg(expr(f"{speeds_by_offset} AS quarters"))
        .selectExpr(
            *keys,
            f"slice(concat({', '.join(quarter_exprs)}), {-length}, {length}) AS speeds",
        )
    )


def build_panels(
    series: DataFrame,
    neighbor_lists: DataFrame,
    masks: DataFrame,
    depth: int,
    keys: Sequence[str] = TARGET_KEY,
) -> DataFrame:
    """Add ``panel`` and ``own`` to every mask whose ``keys`` match a neighbour list.

    ``panel`` holds each neighbour's speeds in list order and ``own`` holds the target's speeds.
    The array is null for a sensor with no data in the block.
    """
    target_id = col("target_id")
    neighbor_ids = col("neighbor_ids")
    sensor_ids = when(array_contains(neighbor_ids, target_id), neighbor_ids).otherwise(
        array_append(neighbor_ids, target_id)
    )
    hot_sensors = find_hot_sensors(neighbor_lists)
    blocks = build_speed_blocks(series, depth, hot_sensors)
    bucketed_lists = with_neighborhood(
        neighbor_lists.select(*keys, "neighbor_ids"), hot_sensors, keys
    )
    panel_specs = masks.join(bucketed_lists, list(keys))
    n_tasks = estimate_task_count(panel_specs.join(blocks, "block"))
    # This column is shuffled with every neighbour row, and a task ID compresses better than a hash.
    panel_specs = panel_specs.withColumn(
        "task", pmod(F.hash("block", "neighborhood"), lit(n_tasks))
    )
    # Put block first, or Spark would optimize this away as a duplicate of the masks' shuffle.
    panel_entries = repartition_by_keys(panel_specs, "block", *keys).select(
        *keys,
        "block",
        "mask",
        "task",
        size(neighbor_ids).alias("n_listed"),
        array_position(sensor_ids, target_id).cast("int").alias("own_place"),
        posexplode(sensor_ids).alias("pos", "monitor_id"),
    )
    entry_speeds = add_salt(panel_entries, hot_sensors, keys).join(
        blocks, ["monitor_id", "block", "shard"], "left"
    )
    return (
        entry_speeds.repartitionById(n_tasks, "task")
        .groupBy(*keys, "block", "mask", "task", "n_listed", "own_place")
        .agg(
            sort_array(collect_list(struct("pos", "speeds")))["speeds"].alias("speeds")
        )
        .select(
            *keys,
            "block",
            "mask",
            F.slice("speeds", 1, col("n_listed")).alias("panel"),
            element_at("speeds", col("own_place")).alias("own"),
        )
    )


def explode_mask(panels: DataFrame) -> DataFrame:
    """Return one row per set bit in ``mask``, with the corresponding minute ``offset``."""
    offsets = explode(sequence(lit(0), lit(BLOCK_MINUTES - 1)))
    return panels.withColumn("offset", offsets).filter(getbit("mask", "offset") == 1)
