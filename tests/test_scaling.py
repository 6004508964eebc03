"""Tests for cluster scalability: data skew, pruning and shared scratch storage."""

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit, spark_partition_id

from jamcast.kernels.scoring import make_panel_scorer
from jamcast.operators import evaluation, neighbors, panels
from jamcast.plans import feed, series, windows
from jamcast.plans.inputs import read_series_and_models
from jamcast.session import (
    cached,
    get_shared_dir,
    run_concurrently,
    with_settings,
    write_scratch,
)
from tests.support import (
    count_shuffles,
    get_physical_plan,
    collect_sorted_rows,
    stages_run,
)


def test_hot_sensor_is_spread_across_partitions(spark):
    target_id = col("id").cast("string")
    relations_df = spark.range(12_000).select(
        target_id.alias("target_id"), array(lit("hub"), target_id).alias("neighbor_ids")
    )
    hot_sensor_df = spark.range(0, 50, 1, 1).selectExpr(
        "'hub' AS monitor_id",
        "timestamp_seconds(id * 60) AS bucket_ts",
        "id AS speed_sum",
        "1L AS car_count",
    )
    partition_counts_df = (
        neighbors.neighbor_series(hot_sensor_df, relations_df)
        .groupBy(spark_partition_id())
        .count()
    )
    counts = [count for (count,) in collect_sorted_rows(partition_counts_df, "count")]
    assert sum(counts) == 600_000
    assert max(counts) < 0.7 * sum(counts)


def test_shuffle_size_grows_sublinearly_with_shared_neighbors(spark):
    # Disable broadcast joins: production series blocks are too large to broadcast.
    spark = with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    series_df = spark.range(200 * 240).selectExpr(
        "string(id div 240) AS monitor_id",
        "timestamp_seconds(id % 240 * 60) AS bucket_ts",
        "pmod(xxhash64(id), 100000) AS speed_sum",
        "997L AS car_count",
    )

    def measure_shuffle_bytes(n_neighbors):
        neighbors_expr = f"sequence(id - id % {n_neighbors}, id - id % {n_neighbors} + {n_neighbors - 1})"
        relations_df = spark.range(200).selectExpr(
            "string(id) AS target_id",
            f"CAST({neighbors_expr} AS array<string>) AS neighbor_ids",
        )
        with stages_run(spark) as stages:
            panels_df = panels.build_panels(
                series_df, relations_df, panels.build_observed_masks(series_df), 3
            )
            assert panels_df.toArrow().num_rows == 200 * 4
        return stages[-1].shuffleReadBytes()

    assert measure_shuffle_bytes(10) < 3 * measure_shuffle_bytes(1)


@pytest.mark.parametrize("shared", ["'hub'", "string(NULL)"])
def test_hot_or_null_neighbor_does_not_skew_neighborhood_sizes(spark, shared):
    relations_df = spark.range(12_000).selectExpr(
        "string(id) AS target_id", f"array({shared}) AS neighbor_ids"
    )
    neighborhoods_df = neighbors.with_neighborhood(
        relations_df, neighbors.find_hot_sensors(relations_df), ["target_id"]
    )
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            neighborhoods_df.groupBy("neighborhood").count(), "count"
        )
    ]
    assert sum(sizes) == 12_000 and max(sizes) < 400


def test_changed_minutes_are_scanned_once_with_hot_sensor(spark):
    relations_df = spark.range(300).selectExpr(
        "string(id) AS target_id", "array('0') AS neighbor_ids"
    )
    changed_df = spark.range(60_000).selectExpr(
        "nullif(string(id div 60), '1') AS monitor_id",
        "timestamp_seconds(id % 60 * 60) AS bucket_ts",
        "50L AS speed_sum",
        "1L AS car_count",
    )
    with cached(changed_df) as changed_df:
        changed_df.count()
        with stages_run(spark) as stages:
            masks = collect_sorted_rows(
                panels.build_dependent_masks(changed_df, relations_df, 3),
                "block",
                "mask",
            )
    assert masks == [(0, 2**60 - 2)] * 300 + [(1, 7)] * 300
    assert sum(stage.inputBytes() > 0 for stage in stages) == 1


def test_requests_in_same_hour_aggregate_to_one_mask_row(spark):
    requests_df = spark.range(100_000).selectExpr(
        "'a' AS target_id", "timestamp_seconds(id % 3600) AS anchor_ts"
    )
    assert collect_sorted_rows(panels.build_anchor_masks(requests_df)) == [
        ("a", 0, 2**60 - 1)
    ]


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (feed.extract_readings, 0),
        (series.speed_levels, 0),
        (feed.arrival_time_shift, 1),
        (series.hourly_series_rollup, 1),
        (windows.sliding_window_stats, 1),
    ],
)
def test_simple_queries_avoid_unnecessary_shuffles(spark, tiny_dir, query, n_shuffles):
    assert count_shuffles(query(spark, tiny_dir)) == n_shuffles


def test_filtering_readings_does_not_duplicate_json_parsing(spark, tiny_dir):
    filtered_df = feed.extract_readings(spark, tiny_dir).filter("speed > 100")
    assert get_physical_plan(filtered_df).count("from_json") == 1


@pytest.mark.parametrize("name", ["model_accuracy", "score_unseen", "compare_versions"])
def test_evaluation_pushes_down_start_time_filter(spark, tiny_dir, monkeypatch, name):
    monkeypatch.setattr(evaluation, "materialize", lambda df: df)
    plan = get_physical_plan(
        getattr(evaluation, name)(*read_series_and_models(spark, tiny_dir))
    )
    scans = [line for line in plan.splitlines() if "minute_series" in line]
    assert scans and all("GreaterThanOrEqual(bucket_ts" in scan for scan in scans)


def test_scratch_tables_are_written_to_shared_dir(spark):
    files = write_scratch(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_dir(spark).removeprefix("file:") in file for file in files
    )


def make_session_without_checkpoint_dir(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_checkpoint_dir_is_required_except_in_local_mode():
    local_session = make_session_without_checkpoint_dir("local[2]")
    assert Path(get_shared_dir(local_session)).is_dir()
    assert get_shared_dir(local_session) == get_shared_dir(local_session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session_without_checkpoint_dir("yarn"))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_scoring_does_not_retain_copy_of_input_batch():
    def make_panel(n_neighbors):
        return {
            "block": 0,
            "mask": 1,
            "lags": 3,
            "panel": [[50.0] * 63] * n_neighbors,
            "own": [50.0] * 63,
            "weights": [
                [float(level == n_neighbors)] * 3 * n_neighbors for level in range(11)
            ],
            "fills": [60.0] * n_neighbors,
        }

    batch = pa.RecordBatch.from_pylist([make_panel(5), make_panel(3)]).take(
        ([0] * 9 + [1]) * 1000
    )
    baseline_bytes = pa.total_allocated_bytes()
    levels = []
    for scored_batch in make_panel_scorer([], 3, 60)([batch]):
        assert pa.total_allocated_bytes() - baseline_bytes < batch.nbytes / 10
        levels += scored_batch["level"].to_pylist()
    assert levels == [3] * 1000 + [5] * 9000
