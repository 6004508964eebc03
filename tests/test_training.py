"""Tests for training queries: sample counts, near-optimal loss and reported test accuracy."""

from collections import defaultdict
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from jamcast.operators.fallback import predict_congestion_risk
from jamcast.plans import forecasts, models, streams, training
from jamcast.plans.shared_sql import IS_TRAIN, LIVE_SERIES, SERIES
from tests import brute_force
from tests.brute_force import log_loss, min_log_loss, predict_level
from tests.support import at, frame, collect_records, collect_sorted_rows

HOUR = timedelta(hours=1)


class TrainTestSplit:
    """The training and test samples of one model."""

    def __init__(self):
        self.x, self.labels, self.test = [], [], []

    def add(self, vector, label, is_train):
        if is_train:
            self.x.append(vector)
            self.labels.append(label)
        else:
            self.test.append((vector, label))

    def accuracy(self, weights):
        hits = [predict_level(weights, vector) == label for vector, label in self.test]
        return pytest.approx(np.mean(hits)) if hits else None


def build_train_test_splits(samples):
    splits = defaultdict(TrainTestSplit)
    for key, *sample in samples:
        splits[key].add(*sample)
    return {key: split for key, split in splits.items() if len(split.x) >= 2}


def assert_fits(fits, splits, max_excess_loss=0.005):
    """Assert that each fit matches its split's counts and accuracy, with near-optimal mean loss."""
    assert fits and set(fits) == set(splits)
    excess_loss = 0.0
    for key, split in splits.items():
        fit = fits[key]
        assert (fit["n_train"], fit["n_test"]) == (len(split.x), len(split.test))
        assert fit.get("accuracy", "not given") in (
            "not given",
            split.accuracy(fit["weights"]),
        )
        loss = log_loss(fit["weights"], split.x, split.labels)
        excess_loss += max(0.0, loss - min_log_loss(split.x, split.labels))
    assert (
        excess_loss / sum(len(split.x) for split in splits.values()) < max_excess_loss
    )


@pytest.fixture(scope="module")
def as_of(odd_duck):
    return odd_duck.sql(f"WITH {SERIES} SELECT max(bucket_ts) FROM series").fetchall()[
        0
    ][0]


@pytest.fixture(scope="module")
def lists(odd_duck):
    return dict(odd_duck.sql("FROM monitor_relations").fetchall())


@pytest.fixture(scope="module")
def speeds(odd_duck):
    return brute_force.observed_mean_speeds(
        odd_duck.sql(f"WITH {SERIES} FROM series").fetchall()
    )


def index_by_target(df):
    return {row["target_id"]: row for row in collect_records(df)}


def test_trains_models_from_topic_messages(spark, odd_dir, odd_duck, lists):
    sql = f"""WITH {LIVE_SERIES}
        SELECT monitor_id AS target_id, bucket_ts AS anchor_ts, avg_speed, level, {IS_TRAIN}
        FROM observed"""
    minute_rows = odd_duck.sql(sql).fetchall()
    speeds = {(sensor, minute): speed for sensor, minute, speed, _, _ in minute_rows}
    results = index_by_target(streams.messages_to_forecasts(spark, odd_dir))
    assert {row["anchor_ts"] for row in results.values()} == {at(14)}
    splits = build_train_test_splits(
        (target, brute_force.features(speeds, lists[target], anchor), label, is_train)
        for target, anchor, _, label, is_train in minute_rows
        if target in results and anchor < at(14)
    )
    assert_fits(
        {target: row for target, row in results.items() if row["weights"]}, splits
    )
    for target, row in results.items():
        vector = brute_force.features(speeds, lists[target], at(14))
        assert row["level"] == (
            predict_level(row["weights"], vector) if row["accuracy"] else None
        )
