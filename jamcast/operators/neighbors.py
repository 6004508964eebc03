"""Operations on neighbour lists: the ordered sensors that each target's forecast depends on."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from jamcast.functions.speed import free_flow_speed
from jamcast.operators.series import filter_observed_minutes
from jamcast.operators.skew import fan_out_join, find_hot_keys, salted_join, add_salt


def neighbor_list_status() -> Column:
    """Return ``ok`` if a neighbour list contains its target exactly once, else an error status."""
    n_self_refs = size(
        F.filter("neighbor_ids", lambda neighbor_id: neighbor_id == col("target_id"))
    )
    return (
        when(col("neighbor_ids").isNull(), "no_list")
        .when(n_self_refs == 0, "self_missing")
        .when(n_self_refs > 1, "self_repeated")
        .otherwise("ok")
    )


def get_valid_neighbor_lists(
    relations: DataFrame, targets: DataFrame | None = None
) -> DataFrame:
    """Return the neighbour lists valid for building features, optionally limited to ``targets``."""
    neighbor_lists = relations.filter(neighbor_list_status() == "ok").select(
        "target_id", "neighbor_ids"
    )
    return (
        neighbor_lists
        if targets is None
        else neighbor_lists.join(targets, "target_id", "left_semi")
    )


def explode_neighbors(neighbor_lists: DataFrame) -> DataFrame:
    """Explode each list into rows of ``target_id``, zero-based ``pos`` and ``neighbor_id``."""
    return neighbor_lists.select(
        "target_id", posexplode("neighbor_ids").alias("pos", "neighbor_id")
    )


def get_neighbor_sensors(neighbor_lists: DataFrame) -> DataFrame:
    """Return the distinct ``monitor_id`` values referenced by the neighbour lists."""
    return (
        neighbor_lists.select(explode("neighbor_ids").alias("monitor_id"))
        .dropna()
        .distinct()
    )


def get_required_sensors(neighbor_lists: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the distinct ``monitor_id`` values of ``targets`` and their neighbours."""
    target_lists = neighbor_lists.join(
        targets.select("target_id").distinct(), "target_id", "left_semi"
    )
    sensor_ids = array_append("neighbor_ids", col("target_id"))
    return get_neighbor_sensors(target_lists.select(sensor_ids.alias("neighbor_ids")))


def with_fill_speeds(
    neighbor_lists: DataFrame,
    monitors: DataFrame,
    speed_by_class: Mapping[str, float],
    default: float,
) -> DataFrame:
    """Add ``fill_speeds``: the speed for each neighbour's road class, or ``default`` if unknown."""
    fill_speed = free_flow_speed("road_class", speed_by_class, default).alias("fill")
    neighbors = explode_neighbors(neighbor_lists).withColumnRenamed(
        "neighbor_id", "monitor_id"
    )
    enriched = salted_join(
        neighbors, monitors, "monitor_id", ["target_id", "pos"], "left"
    )
    fill_speeds = sort_array(collect_list(struct("pos", fill_speed)))["fill"].alias(
        "fill_speeds"
    )
    return neighbor_lists.join(
        enriched.groupBy("target_id").agg(fill_speeds), "target_id"
    )


def find_hot_sensors(neighbor_lists: DataFrame) -> DataFrame:
    """Return the sensors that appear in enough neighbour lists to require a salted join."""
    return find_hot_keys(
        neighbor_lists.select(explode("neighbor_ids").alias("monitor_id")), "monitor_id"
    )


def with_neighborhood(
    neighbor_lists: DataFrame, hot_sensors: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``neighborhood``, a MinHash bucket that lists with more overlap are likelier to share.

    The bucket identifies the neighbour with the lowest hash, or one of its shards if it is a hot
    key, so no bucket is larger than a salted key. Lists with equal ``keys`` share a bucket.
    """
    hashed = transform("neighbor_ids", lambda s: struct(xxhash64(s), s.alias("sensor")))
    salted = add_salt(
        neighbor_lists.withColumn("monitor_id", array_min(hashed)["sensor"]),
        hot_sensors,
        keys,
    )
    neighborhood = F.min(F.hash("monitor_id", "shard")).over(Window.partitionBy(*keys))
    return salted.select(*neighbor_lists.columns, neighborhood.alias("neighborhood"))


def fan_out_to_targets(
    df: DataFrame, neighbor_lists: DataFrame, spread_all: bool = False
) -> DataFrame:
    """Replicate each sensor's rows per matching list entry, adding ``target_id`` and ``pos``."""
    neighbors = explode_neighbors(neighbor_lists).withColumnRenamed(
        "neighbor_id", "monitor_id"
    )
    return fan_out_join(
        neighbors,
        df,
        find_hot_sensors(neighbor_lists),
        ["target_id", "pos"],
        spread_all,
    )


def neighbor_series(series: DataFrame, neighbor_lists: DataFrame) -> DataFrame:
    """Return the observed speeds of every sensor in each target's neighbour list."""
    speeds = filter_observed_minutes(series).select(
        "monitor_id", "bucket_ts", "avg_speed"
    )
    return fan_out_to_targets(speeds, neighbor_lists).select(
        "target_id",
        "pos",
        "bucket_ts",
        col("monitor_id").alias("neighbor_id"),
        "avg_speed",
    )


def validate_neighbor_lists(
    targets: DataFrame, relations: DataFrame, monitors: DataFrame
) -> DataFrame:
    """Report the status, length and unregistered sensor count of each target's neighbour list."""
    neighbor_lists = (
        targets.select("target_id").distinct().join(relations, "target_id", "left")
    )
    registered = monitors.select(col("monitor_id").alias("neighbor_id"))
    unknown_counts = (
        salted_join(
            explode_neighbors(neighbor_lists),
            registered,
            "neighbor_id",
            ["target_id"],
            "left_anti",
        )
        .groupBy("target_id")
        .agg(count("*").cast("int").alias("n_unknown"))
    )
    return neighbor_lists.join(unknown_counts, "target_id", "left").select(
        "target_id",
        neighbor_list_status().alias("status"),
        coalesce(array_size("neighbor_ids"), lit(0)).alias("n_entries"),
        coalesce("n_unknown", lit(0)).alias("n_unknown"),
    )
