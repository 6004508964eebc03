"""Queries on the sensor graph defined by the neighbor lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamcast.operators import network
from jamcast.operators.spans import newest_minute
from jamcast.plans.shared_sql import neighbor_entries_sql
from jamcast.sources.tables import read_tables


def sensor_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of sensors, which can be trained and migrated independently."""
    return network.sensor_networks(
        *read_tables(spark, data_dir, "monitors", "monitor_relations")
    )


SENSOR_NETWORKS_SQL = f"""
WITH RECURSIVE listed AS (
    SELECT target_id, neighbor_id FROM {neighbor_entries_sql("monitor_relations")}
    WHERE target_id IN (SELECT monitor_id FROM monitors)
      AND neighbor_id IN (SELECT monitor_id FROM monitors)
),
links AS (SELECT * FROM listed UNION SELECT neighbor_id, target_id FROM listed),
reach(monitor_id, other_id) AS (
    SELECT monitor_id, monitor_id FROM monitors
    UNION
    SELECT monitor_id, neighbor_id FROM reach JOIN links ON target_id = other_id
)
SELECT monitor_id, min(other_id) AS network_id, count(*) AS n_sensors FROM reach GROUP BY ALL
"""


def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find congestion clusters across sensors and minutes, with origin, duration and extent."""
    tables = read_tables(spark, data_dir, "minute_series", "monitor_relations")
    return network.congestion_clusters(*tables)


def hops_to_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hops from each sensor to the nearest currently congested one, as an early warning."""
    table_names = ("minute_series", "monitor_relations", "monitors")
    series, relations, monitors = read_tables(spark, data_dir, *table_names)
    return network.hops_to_congestion(
        series, relations, monitors, newest_minute(series)
    )
