"""Tests for connected components and shortest paths, including mostly cross-block edges."""

import random
from collections import defaultdict
from unittest.mock import Mock

import pytest

from jamcast import schemas
from jamcast.operators import graph, network
from jamcast.plans import network as queries
from jamcast.plans.shared_sql import SERIES
from tests import brute_force
from tests.support import MINUTE, at, frame, collect_sorted_rows

EDGES_SCHEMA = "src string, dst string"


def expected_clusters(series, relations):
    car_counts = {(sensor, minute): count for sensor, minute, _, count in series}
    cells = {
        cell
        for cell, speed in brute_force.observed_mean_speeds(series).items()
        if speed < 40
    }
    edges = [
        ((sensor, minute), neighbor)
        for sensor, minute in cells
        for neighbor in [
            (sensor, minute + MINUTE),
            *((n, minute) for n in relations.get(sensor) or ()),
        ]
        if neighbor in cells
    ]
    clusters = []
    for component in brute_force.components(cells, edges):
        start, origin = min((minute, sensor) for sensor, minute in component)
        end = max(minute for _, minute in component) + MINUTE
        n_sensors = len({sensor for sensor, _ in component})
        clusters.append(
            (
                origin,
                start,
                end,
                n_sensors,
                len(component),
                sum(map(car_counts.get, component)),
            )
        )
    return sorted(clusters)


@pytest.mark.parametrize("block", [40, 100_000])
def test_connected_components_on_shuffled_chain_hub_and_random_edges(
    spark, monkeypatch, block
):
    monkeypatch.setattr(graph, "EDGES_PER_BLOCK", block)
    rng = random.Random(2)
    node_ids = [str(number) for number in rng.sample(range(10_000), 900)]
    edges = [
        *zip(node_ids[:400], node_ids[1:400]),
        *((node, node_ids[400]) for node in node_ids[401:700]),
    ]
    edges += [tuple(rng.sample(node_ids[700:], 2)) for _ in range(120)]
    actual = defaultdict(set)
    degenerate_edges = [("alone", "alone"), (node_ids[0], None), edges[0]]
    for node, component in collect_sorted_rows(
        graph.connected_components(frame(spark, EDGES_SCHEMA, edges + degenerate_edges))
    ):
        actual[component].add(node)
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in actual.items())


@pytest.mark.parametrize("block", [70, 100_000])
def test_shortest_paths_are_directed_and_break_ties_by_smallest_source(
    spark, monkeypatch, block
):
    monkeypatch.setattr(graph, "EDGES_PER_BLOCK", block)
    node_ids = [f"{number:03}" for number in range(201)]
    edges = [
        *zip(node_ids, node_ids[1:]),
        *zip(node_ids[1:101], node_ids),
        ("130", "020"),
        ("005", "170"),
    ]
    sources = ["000", "100", "180", "unlinked"]
    distances_df = graph.find_nearest_sources(
        frame(spark, EDGES_SCHEMA, edges),
        frame(spark, "node string", [(node,) for node in sources]),
    )
    expected = brute_force.shortest_distances(edges, sources)
    assert expected["050"] == (50, "000") and "181" not in expected
    assert collect_sorted_rows(distances_df) == sorted(
        (node, *nearest) for node, nearest in expected.items()
    )


def test_long_chain_with_hashed_ids_does_not_need_one_pass_per_hop(spark):
    chain_df = spark.range(60_000).selectExpr(
        "md5(string(id + 1)) AS src", "md5(string(id)) AS dst"
    )
    distances_df = graph.find_nearest_sources(
        chain_df, spark.sql("SELECT md5('0') AS node")
    )
    assert collect_sorted_rows(distances_df, "hops") == [
        (hops,) for hops in range(60_001)
    ]


def test_shuffled_chain_in_small_blocks_converges_in_few_passes(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_BLOCK", 150)
    monkeypatch.setattr(graph, "PASSES_BEFORE_CONTRACTION", 0)
    monkeypatch.setattr(
        graph, "_better_offers", pass_spy := Mock(wraps=graph._better_offers)
    )
    node_ids = [str(number) for number in random.Random(1).sample(range(10_000), 500)]
    edges = [edge for offset in (1, 2) for edge in zip(node_ids, node_ids[offset:])]
    edges += [edge[::-1] for edge in edges]
    sources = [node_ids[0], node_ids[80]]
    distances_df = graph.find_nearest_sources(
        frame(spark, EDGES_SCHEMA, edges),
        frame(spark, "node string", [(node,) for node in sources]),
    )
    expected = brute_force.shortest_distances(edges, sources)
    assert collect_sorted_rows(distances_df) == sorted(
        (node, *nearest) for node, nearest in expected.items()
    )
    assert pass_spy.call_count < max(expected.values())[0] / 10


def test_sensors_without_valid_edges_form_singleton_networks(spark):
    monitors_df = frame(
        spark, schemas.MONITORS, [(sensor, None, None) for sensor in "abc"]
    )
    relations = [("a", ["a", "x", None]), ("b", ["x"]), ("x", ["a", "b"]), ("c", None)]
    networks_df = network.sensor_networks(
        monitors_df, frame(spark, schemas.RELATIONS, relations)
    )
    assert collect_sorted_rows(networks_df) == [
        ("a", "a", 1),
        ("b", "b", 1),
        ("c", "c", 1),
    ]


def test_congestion_clusters_span_midnight_and_one_way_relations(spark):
    series = brute_force.random_series("abcde", range(-40, 40), density=0.95)
    series += [("f", at(minute), 5, 1) for minute in range(-3, 1443)]
    relations = {
        "a": ["b", "b", None],
        "b": ["b", "c"],
        "c": None,
        "d": ["f"],
        "x": ["a", "e"],
    }
    clusters_df = network.congestion_clusters(
        frame(spark, schemas.SERIES, series),
        frame(spark, schemas.RELATIONS, relations.items()),
    )
    assert collect_sorted_rows(clusters_df) == expected_clusters(series, relations)


def test_congestion_clusters_match_brute_force(spark, data_dir, duck):
    series = duck.sql(f"WITH {SERIES} FROM series").fetchall()
    relations = dict(duck.sql("FROM monitor_relations").fetchall())
    assert collect_sorted_rows(
        queries.congestion_clusters(spark, data_dir)
    ) == expected_clusters(series, relations)


def test_hops_to_congestion_match_brute_force(spark, data_dir, duck):
    series = duck.sql(f"WITH {SERIES} FROM series").fetchall()
    sensors = {
        sensor for (sensor,) in duck.sql("SELECT monitor_id FROM monitors").fetchall()
    }
    edges = duck.sql(
        "SELECT target_id, unnest(neighbor_ids) FROM monitor_relations"
    ).fetchall()
    speeds = brute_force.observed_mean_speeds(series)
    latest_minute = max(minute for _, minute, _, _ in series)
    congested_sensors = [
        sensor for sensor in sensors if speeds.get((sensor, latest_minute), 60) < 40
    ]
    expected = brute_force.shortest_distances(
        [edge for edge in edges if sensors.issuperset(edge)], congested_sensors
    )
    assert congested_sensors
    assert collect_sorted_rows(queries.hops_to_congestion(spark, data_dir)) == [
        (sensor, *expected.get(sensor, (None, None))) for sensor in sorted(sensors)
    ]


def test_hops_ignore_unregistered_sensors_and_congestion_in_other_minutes(spark):
    series = [
        ("a", at(0), 5, 1),
        ("x", at(0), 5, 1),
        ("d", at(-1), 5, 1),
        ("e", at(0), -5, 1),
    ]
    relations = [
        ("a", ["e"]),
        ("b", [None, "a", "a"]),
        ("c", ["b", "x"]),
        ("d", ["x"]),
        ("x", ["a"]),
    ]
    hops_df = network.hops_to_congestion(
        frame(spark, schemas.SERIES, series),
        frame(spark, schemas.RELATIONS, relations),
        frame(spark, schemas.MONITORS, [(sensor, None, None) for sensor in "abcde"]),
        at(0),
    )
    unreachable = [("d", None, None), ("e", None, None)]
    assert collect_sorted_rows(hops_df) == [
        ("a", 0, "a"),
        ("b", 1, "a"),
        ("c", 2, "a"),
        *unreachable,
    ]
