"""Tests for model scoring and forecasting."""

import math
import random

import pytest

from jamcast import schemas
from jamcast.jobs.forecast import forecast
from jamcast.operators import evaluation, fallback, skew
from jamcast.operators.models import (
    sweep_accuracy_thresholds,
    get_latest_accepted_models,
)
from jamcast.operators.samples import build_history_samples
from jamcast.operators.scoring import score_features
from jamcast.plans import forecasts
from jamcast.plans.shared_sql import MODELS as MODELS_SQL
from jamcast.plans.shared_sql import SERIES as SERIES_SQL
from tests import brute_force
from tests.brute_force import constant_weights, features, predict_level, random_weights
from tests.support import MINUTE, at, frame, collect_sorted_rows

SERIES = brute_force.random_series("abcd", range(-70, 70))
SPEEDS = brute_force.observed_mean_speeds(SERIES)
TUNED_SCHEMA = f"{schemas.MODELS}, lags int, fill double"
TUNED_MODELS = [
    ("a", at(-500), 0.5, ["b", None, "a", "b"], random_weights(12), 3, 60.0),
    ("b", at(-500), 0.5, ["a", "d", "c"], random_weights(15), 5, 120.0),
    ("c", at(-500), 0.5, ["c", "b"], random_weights(2), 1, 60.0),
    ("silent", at(-500), 0.5, ["a"], random_weights(3), 3, 60.0),
]


@pytest.fixture
def series(spark):
    return frame(spark, schemas.SERIES, SERIES)


def expected_outlook(speeds, models, as_of, horizon_minutes):
    speeds, predictions = {
        key: speed for key, speed in speeds.items() if key[1] <= as_of
    }, []
    for step in range(1, horizon_minutes + 1):
        anchor = as_of + step * MINUTE
        for target, neighbor_ids, weights, *settings in models:
            level = predict_level(
                weights, features(speeds, neighbor_ids, anchor, *settings)
            )
            speeds[target, anchor] = 10 * level + 5
            predictions.append((target, step, anchor, level, level >= 4))
    return sorted(predictions)


def test_scoring_uses_per_model_neighbors_lags_and_fill_value(spark, series):
    models = [*TUNED_MODELS, ("d", at(-500), 0.5, [], [[]] * 11, 3, 60.0)]
    expected = [
        (
            sensor,
            minute,
            predict_level(weights, features(SPEEDS, neighbor_ids, minute, lags, fill)),
        )
        for (sensor, minute) in sorted(SPEEDS)
        for target, _, _, neighbor_ids, weights, lags, fill in models
        if target == sensor
    ]
    scored_df = evaluation.score_history(series, frame(spark, TUNED_SCHEMA, models))
    assert collect_sorted_rows(scored_df, "target_id", "anchor_ts", "level") == expected


def test_vector_scoring_matches_panel_scoring(spark, series):
    rng = random.Random(3)
    weights = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(6)]
    models_df = frame(
        spark, schemas.MODELS, [("a", at(), 0.5, ["a", "b"], weights + weights[:5])]
    )
    columns = ("target_id", "anchor_ts", "level", "label")
    vector_scores = collect_sorted_rows(
        score_features(build_history_samples(series, models_df), models_df), *columns
    )
    assert vector_scores == collect_sorted_rows(
        evaluation.score_history(series, models_df), *columns
    )
    assert max(level for _, _, level, _ in vector_scores) < 6


def test_forecast_returns_status_per_request_and_is_idempotent(spark, series, store):
    models = [
        ("a", at(-30), 0.8, ["a"], constant_weights(9, 3)),
        ("a", at(-20), 0.4, ["a"], constant_weights(3, 3)),
        ("a", at(-10), 0.0, ["a"], constant_weights(7, 3)),
        ("b", at(-10), math.nan, ["b"], constant_weights(7, 3)),
        ("c", at(-10), 0.1, ["c"], constant_weights(4, 3)),
    ]
    requests = [
        (1, "a", "2025-6-5 0:1:0"),
        (2, "a", "2025-06-05 00:01:59"),
        (3, "c", "2019-1-26 21:00:00"),
        (4, "b", "2025-6-5 0:1:0"),
        (5, None, "2025-6-5 0:1:0"),
        (6, "a", "soon"),
    ]
    latest_models_df = get_latest_accepted_models(frame(spark, schemas.MODELS, models))
    for _ in range(2):
        responses_df = forecast(
            frame(spark, schemas.REQUESTS, requests), series, latest_models_df, store
        )
        assert collect_sorted_rows(store.forecasts.read(), "target_id", "level") == [
            ("a", 3),
            ("c", 4),
        ]
    assert collect_sorted_rows(
        responses_df, "request_id", "level", "is_clear", "status"
    ) == [
        (1, 3, False, "congested"),
        (2, 3, False, "congested"),
        (3, 4, True, "clear"),
        (4, None, None, "no_model"),
        (5, None, None, "bad_request"),
        (6, None, None, "bad_request"),
    ]


def test_model_versions_of_skewed_target_are_ranked_on_same_test_set(
    spark, series, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 2)
    models = [("a", at(i), None, ["a"], constant_weights(i % 11, 3)) for i in range(14)]
    labels = [
        brute_force.level_of(v)
        for (s, m), v in SPEEDS.items()
        if s == "a" and m > at(13)
    ]
    expected_ranking = sorted(
        ((labels.count(i % 11), at(i)) for i in range(14)), reverse=True
    )
    comparison_df = evaluation.compare_versions(
        series, frame(spark, schemas.MODELS, models)
    )
    assert collect_sorted_rows(
        comparison_df, "place", "n_test", "n_correct", "trained_at"
    ) == [
        (rank, len(labels), *entry)
        for rank, entry in enumerate(expected_ranking, start=1)
    ]


def test_sweep_includes_thresholds_with_no_accepted_models(spark):
    models = [
        ("a", at(i), accuracy, [], [])
        for i, accuracy in enumerate((0.7, 0.3, math.nan))
    ]
    requests_df = frame(spark, schemas.REQUESTS, [(1, "a", None), (2, None, None)])
    sweep_df = sweep_accuracy_thresholds(
        frame(spark, schemas.MODELS, models), requests_df, [0, 30, 70]
    )
    assert collect_sorted_rows(sweep_df) == [
        (0, 2, 1, 0.3, 1),
        (30, 1, 1, 0.7, 1),
        (70, 0, 0, None, 0),
    ]


def test_ten_minute_forecast_matches_brute_force(spark, data_dir, duck):
    series_rows = duck.sql(f"WITH {SERIES_SQL} FROM series").fetchall()
    models = duck.sql(
        f"WITH {MODELS_SQL} SELECT target_id, neighbor_ids, weights FROM in_force"
    )
    as_of = max(minute for _, minute, _, _ in series_rows)
    expected = expected_outlook(
        brute_force.observed_mean_speeds(series_rows), models.fetchall(), as_of, 10
    )
    assert (
        collect_sorted_rows(forecasts.forecast_ten_minutes(spark, data_dir)) == expected
    )


def test_each_sensor_falls_back_to_best_available_source(spark):
    series_df = frame(
        spark, schemas.SERIES, [(sensor, at(0), 15, 1) for sensor in "abc"]
    )
    relations = [("a", [*"xxaxx"]), ("b", [*"xabcx"]), ("c", [*"cxxxx"])]
    inputs = (
        frame(spark, schemas.TARGETS, [(sensor,) for sensor in "abcd"]),
        series_df,
        frame(spark, schemas.RELATIONS, relations),
        frame(
            spark, schemas.MODELS, [("a", at(-9), 0.5, ["a"], constant_weights(8, 3))]
        ),
    )
    schema = "weights array<array<double>>, intercepts array<double>"
    shared_model = [
        (constant_weights(5, 15), [800.0 * (level == 2) for level in range(11)])
    ]
    assert collect_sorted_rows(
        fallback.forecast_with_fallback(
            *inputs, frame(spark, schema, shared_model), at(0)
        )
    ) == [
        ("a", at(1), 8, "clear", "own_model"),
        ("b", at(1), 2, "congested", "shared_model"),
        ("c", at(1), 1, "congested", "last_minute"),
        ("d", at(1), 6, "clear", "free_flow"),
    ]
    no_shared_model_df = fallback.forecast_with_fallback(
        *inputs, frame(spark, schema, []), at(0)
    )
    assert collect_sorted_rows(no_shared_model_df, "target_id", "source")[1] == (
        "b",
        "last_minute",
    )


def test_congestion_risk_is_sigmoid_of_margin(spark, series):
    relations_df = frame(
        spark, schemas.RELATIONS, [(sensor, [sensor]) for sensor in "abc"]
    )
    weights = [0.01, -0.02, -0.03]
    models = [("a", weights, 2.0), ("b", [-1e6] * 3, 0.0)]
    models = frame(
        spark, "target_id string, weights array<double>, intercept double", models
    )
    margin = 2.0 + sum(w * x for w, x in zip(weights, features(SPEEDS, ["a"], at(1))))
    congestion_flags = [
        speed < 40
        for (s, minute), speed in SPEEDS.items()
        if s == "c" and minute <= at(0)
    ]
    assert collect_sorted_rows(
        fallback.predict_congestion_risk(series, relations_df, models, at(0)),
        "target_id",
        "risk",
    ) == [
        ("a", pytest.approx(1 / (1 + math.exp(-margin)))),
        ("b", 0.0),
        (
            "c",
            pytest.approx(
                sum(congestion_flags) / len(congestion_flags),
                abs=1 / len(congestion_flags),
            ),
        ),
    ]
