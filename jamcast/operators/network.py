"""Connectivity and congestion analysis on the road graph defined by the neighbour lists."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
)

from jamcast.functions.clock import MINUTES_PER_DAY, minute_start
from jamcast.operators.graph import connected_components, find_nearest_sources
from jamcast.operators.neighbors import explode_neighbors, find_hot_sensors
from jamcast.operators.series import filter_congested_minutes, assign_daily_run_ids
from jamcast.operators.skew import salted_join, replicate_for_salt, add_salt
from jamcast.operators.spans import lookback
from jamcast.session import materialize


def build_sensor_edges(monitors: DataFrame, relations: DataFrame) -> DataFrame:
    """Build an edge from each registered sensor to each of its registered neighbours."""
    edges = explode_neighbors(relations).selectExpr(
        "target_id AS src", "neighbor_id AS dst"
    )
    edges_to_registered = salted_join(
        edges, monitors.selectExpr("monitor_id AS dst"), "dst", ["src"], "left_semi"
    )
    return edges_to_registered.join(
        monitors.selectExpr("monitor_id AS src", "road_id"), "src"
    )


def sensor_networks(monitors: DataFrame, relations: DataFrame) -> DataFrame:
    """Return each registered sensor with the smallest ID and size of its connected component."""
    components = connected_components(
        build_sensor_edges(monitors, relations), near=["road_id"]
    )
    members = materialize(
        _with_component(monitors.selectExpr("monitor_id AS node"), components)
    )
    networks = members.groupBy("component").agg(
        F.min("node").alias("network_id"), count("*").alias("n_sensors")
    )
    return salted_join(members, networks, "component", ["node"]).select(
        col("node").alias("monitor_id"), "network_id", "n_sensors"
    )


def congestion_clusters(series: DataFrame, relations: DataFrame) -> DataFrame:
    """Cluster congested minutes that are consecutive in time or shared by neighbouring sensors.

    Each graph node is a sensor's run of consecutive congested minutes within a day, so only the
    edges between sensors and across midnight need to be resolved.
    """
    node = concat_ws("|", "day", "run", "monitor_id").alias("node")
    runs = assign_daily_run_ids(filter_congested_minutes(series))
    congested_minutes = materialize(
        runs.select(node, "monitor_id", "minute", "car_count")
    )

    minute = col("minute")
    src = col("node").alias("src")
    adjacent_ids = array_except("neighbor_ids", array("target_id", lit(None)))
    neighbor_lists = relations.select(
        col("target_id").alias("monitor_id"), adjacent_ids.alias("others")
    )
    spatial_candidates = congested_minutes.join(neighbor_lists, "monitor_id").select(
        src, explode("others").alias("monitor_id"), minute
    )
    midnight_candidates = congested_minutes.filter(
        (minute + 1) % MINUTES_PER_DAY == 0
    ).select(src, "monitor_id", (minute + 1).alias("minute"))
    hot_sensors = find_hot_sensors(relations)
    destinations = replicate_for_salt(
        congested_minutes.withColumnRenamed("node", "dst"), hot_sensors
    )
    edges = (
        add_salt(
            spatial_candidates.unionByName(midnight_candidates), hot_sensors, ["src"]
        )
        .join(destinations, ["monitor_id", "minute", "shard"])
        .groupBy(least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
        .agg(F.min(minute).alias("minute"))
    )
    return (
        _with_component(congested_minutes, connected_components(edges, near=["minute"]))
        .groupBy("component", "monitor_id")
        .agg(
            F.min(minute).alias("first"),
            F.max(minute).alias("last"),
            count("*").alias("n_cells"),
            F.sum("car_count").alias("car_count"),
        )
        .groupBy("component")
        .agg(
            F.min(struct("first", "monitor_id"))["monitor_id"].alias("origin_id"),
            minute_start(F.min("first")).alias("start_ts"),
            minute_start(F.max("last") + 1).alias("end_ts"),
            count("*").alias("n_sensors"),
            F.sum("n_cells").alias("n_cells"),
            F.sum("car_count").alias("car_count"),
        )
        .drop("component")
    )


def hops_to_congestion(
    series: DataFrame, relations: DataFrame, monitors: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Return each registered sensor's hop count to the nearest congested sensor at ``as_of``."""
    congested = filter_congested_minutes(lookback(series, as_of, 0)).join(
        monitors, "monitor_id", "left_semi"
    )
    sources = congested.select(col("monitor_id").alias("node"))
    paths = find_nearest_sources(
        build_sensor_edges(monitors, relations), sources, near=["road_id"]
    )
    distances = paths.withColumnsRenamed(
        {"node": "monitor_id", "nearest": "nearest_id"}
    )
    return monitors.select("monitor_id").join(distances, "monitor_id", "left")


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))
