"""Tests for neighbor lists, feature vectors and training samples."""

from datetime import datetime

import pytest

from jamcast import schemas
from jamcast.operators import neighbors, panels, samples
from jamcast.operators.samples import TrainingSettings
from tests import brute_force
from tests.support import MINUTE, at, frame, collect_sorted_rows

EDGE_CASE_NEIGHBORS = {
    "a": ["b", None, "a", "unknown", "b"],
    "b": ["b"],
    "c": ["a", "b", "c"],
}
SERIES = brute_force.random_series("abc", range(-70, 70), density=0.4)


@pytest.fixture
def odd_tables(spark):
    relations_df = frame(spark, schemas.RELATIONS, EDGE_CASE_NEIGHBORS.items())
    return frame(spark, schemas.SERIES, SERIES).repartition(5), relations_df


def test_features_are_ordered_by_time_then_neighbor_position(spark):
    minutes = [datetime(2019, 1, 26, 10, minute) for minute in (31, 32, 33, 34)]
    totals = zip(minutes, (190, 63, 93, 140), (2, 1, 2, 2))
    series_rows = [(sensor, *row) for row in totals for sensor in ("0003", "0005")]
    series_rows.append(("0007", minutes[2], 100, 3))
    relations = [(f"{t:04}", [f"{n:04}" for n in range(t - 2, t + 3)]) for t in (5, 15)]
    samples_df = samples.build_training_samples(
        frame(spark, schemas.SERIES, series_rows),
        frame(spark, schemas.RELATIONS, relations),
        minutes[3],
    )
    imputed = [60] * 5
    first_minute = [95, 60, 95, 60, 60]
    second_minute = [63, 60, 63, 60, 60]
    assert collect_sorted_rows(samples_df) == [
        ("0005", minutes[0], imputed * 3, 9),
        ("0005", minutes[1], imputed * 2 + first_minute, 6),
        ("0005", minutes[2], imputed + first_minute + second_minute, 4),
        (
            "0005",
            minutes[3],
            first_minute + second_minute + [46.5, 60, 46.5, 60, 33.33333206176758],
            7,
        ),
    ]


def test_panels_handle_null_empty_and_duplicate_neighbor_lists(spark):
    totals = [("a", 10), ("a", 15), ("b", 20), ("c", 30), (None, 40), ("d", None)]
    series_df = frame(
        spark, schemas.SERIES, [(sensor, at(-1), total, 1) for sensor, total in totals]
    )
    relations = [
        (None, ["a"]),
        ("x", None),
        ("c", []),
        ("d", [None, "d"]),
        *[("b", ["b"])] * 2,
    ]
    relations += [("a", ["a", neighbor]) for neighbor in "bcdefgh"]
    anchors = [(target, at(0)) for target, _ in relations]
    masks_df = panels.build_anchor_masks(
        frame(spark, "target_id string, anchor_ts timestamp", anchors)
    )
    panels_df = panels.build_panels(
        series_df, frame(spark, schemas.RELATIONS, relations), masks_df, depth=1
    )
    assert collect_sorted_rows(
        panels_df.selectExpr("target_id", "transform(panel, b -> b[0])", "own[0]")
    ) == [
        ("a", [15, 15], 15),
        ("b", [20], 20),
        ("c", [], 30),
        ("d", [None, None], None),
    ]


@pytest.mark.parametrize("depth", [0, 3, 15, 16, 60])
def test_speed_blocks_are_prefixed_with_requested_lookback(spark, depth):
    rows = [("a", at(minute), 100 + minute, 1) for minute in range(-70, 60)]
    blocks_df = panels.build_speed_blocks(frame(spark, schemas.SERIES, rows), depth)
    last_hour_df = blocks_df.filter(f"speeds[{depth}] = 100")
    assert collect_sorted_rows(last_hour_df, "speeds") == [
        (list(range(100 - depth, 160)),)
    ]


@pytest.mark.parametrize(
    ("settings", "count"),
    [(TrainingSettings(), 58), (TrainingSettings(lookback=10, lags=5), 6)],
)
def test_training_uses_only_samples_with_features_in_lookback_window(
    spark, settings, count
):
    series_df = frame(
        spark, schemas.SERIES, [("b", at(minute), 10, 1) for minute in range(-99, 99)]
    )
    relations_df = frame(spark, schemas.RELATIONS, [("b", ["b"])])
    anchors = [("b", at(20) - offset * MINUTE) for offset in reversed(range(count))]
    samples_df = samples.build_training_samples(
        series_df, relations_df, at(20, 30), settings
    )
    assert collect_sorted_rows(samples_df) == [
        (*anchor, [10] * settings.lags, 1) for anchor in anchors
    ]
    assert (
        collect_sorted_rows(
            samples.generate_anchor_times(relations_df, at(20, 30), settings)
        )
        == anchors
    )


def test_neighbor_list_must_contain_target_exactly_once(spark):
    relations = [
        ("a", ["a", None, "x", "x"]),
        ("b", ["b", "b"]),
        ("c", []),
        ("d", None),
    ]
    relations = frame(spark, schemas.RELATIONS, relations)
    targets_df = frame(spark, schemas.TARGETS, [(target,) for target in "aabcde"])
    monitors_df = frame(spark, schemas.MONITORS, [("a", 1, None), ("b", 1, None)])
    assert collect_sorted_rows(
        neighbors.validate_neighbor_lists(targets_df, relations, monitors_df)
    ) == [
        ("a", "ok", 4, 3),
        ("b", "self_repeated", 2, 0),
        ("c", "self_missing", 0, 0),
        ("d", "no_list", 0, 0),
        ("e", "no_list", 0, 0),
    ]
    assert collect_sorted_rows(
        neighbors.get_valid_neighbor_lists(relations, targets_df), "target_id"
    ) == [("a",)]


@pytest.mark.parametrize(
    "wrong", [{"lags": 0}, {"lags": 61}, {"train_share": 0}, {"fill": -1}]
)
def test_invalid_settings_raise_value_error(wrong):
    with pytest.raises(ValueError):
        TrainingSettings(**wrong)
