"""Tests for column expressions: speeds, levels, timestamps and model calculations."""

import hashlib
import math
from datetime import datetime

from pyspark.sql.functions import col

from jamcast.functions import clock, model, speed
from tests.support import at, frame, collect_records


def evaluate(spark, schema, rows, expression):
    # coalesce(1) stops Spark from evaluating the expression on the local relation before optimizing.
    result_df = frame(spark, schema, rows).coalesce(1).select(expression.alias("value"))
    return [row["value"] for row in collect_records(result_df)]


def test_average_speed_uses_single_precision_division(spark):
    totals = [(100, 3), (200, 3), (1872, 15), (190, 2), (10_737_427_928, 185), (5, 0)]
    means = evaluate(
        spark, "speed_sum bigint, car_count bigint", totals, speed.average_speed()
    )
    assert means == [
        33.33333206176758,
        66.66666412353516,
        124.80000305175781,
        95,
        58_040_148,
        None,
    ]


def test_speed_level_and_congestion_status_boundaries(spark):
    speeds = [(value,) for value in (0, 9.99, 10, 39.9, 40, 99.9, 100, 189, 1e18, None)]
    level = speed.speed_level()
    levels = evaluate(spark, "avg_speed double", speeds, level)
    assert levels == [0, 0, 1, 3, 4, 9, 10, 10, 10, None]
    statuses = evaluate(
        spark, "avg_speed double", speeds, speed.congestion_status(level)
    )
    assert statuses == ["congested"] * 4 + ["clear"] * 5 + ["no_model"]


def test_only_missing_speeds_are_imputed(spark):
    rows = [(0.0, "highway"), (None, "highway"), (None, "Highway"), (None, None)]
    imputed = speed.impute_speed("avg_speed", speed.free_flow_speed("road_class"))
    speeds = evaluate(spark, "avg_speed double, road_class string", rows, imputed)
    assert speeds == [0, 120, 60, 60]


def test_request_times_are_parsed_strictly(spark):
    valid_times = {
        "2019-1-26 21:00:00": datetime(2019, 1, 26, 21, 0),
        "2025-06-04 09:05:59": datetime(2025, 6, 4, 9, 5),
        "2024-2-29 0:0:0": datetime(2024, 2, 29),
        "2025-3-9 2:30:00": datetime(2025, 3, 9, 2, 30),
        "1969-12-31 23:59:30": datetime(1969, 12, 31, 23, 59),
    }
    invalid_times = [
        *(None, "", "2025-6-4", "2025-6-4 9:05", "25-6-4 9:05:00", "0000-1-1 0:0:0"),
        *(
            "2025-2-29 9:05:00",
            "2025-13-4 9:05:00",
            "2025-6-4 24:00:00",
            "2025-6-4 9:05:60",
        ),
        *(
            " 2025-6-4 9:05:00",
            "2025-6-4 9:05:00\n",
            "2025-6-4T9:05:00",
            "２０２５-6-4 9:05:00",
        ),
    ]
    texts = [(text,) for text in (*valid_times, *invalid_times)]
    parsed = evaluate(
        spark, "text string", texts, clock.parse_request_time(col("text"))
    )
    assert parsed == [*valid_times.values()] + [None] * len(invalid_times)


def test_model_version_combines_target_id_and_utc_timestamp(spark):
    models = [
        ("0005", datetime(2019, 1, 26, 20, 30)),
        ("a_b", datetime(1969, 12, 31, 0, 0, 7)),
    ]
    schema = "target_id string, trained_at timestamp"
    versions = evaluate(spark, schema, models, model.model_version())
    assert versions == ["0005_20190126203000", "a_b_19691231000007"]


def test_accuracy_threshold_is_exclusive_and_rejects_null_and_nan(spark):
    accuracies = [(0.71,), (0.7,), (None,), (math.nan,)]
    passed = evaluate(
        spark, "a double", accuracies, model.exceeds_min_accuracy(col("a"), 0.7)
    )
    assert passed == [True, False, False, False]


def test_train_test_split_is_determined_by_key_hash(spark):
    samples = [
        (target, at(minute)) for target in ("0142", "é") for minute in range(100)
    ]
    keys = [
        f"7|{target}|{1749081600 + (anchor - at()).seconds}"
        for target, anchor in samples
    ]
    expected = [
        int(hashlib.md5(key.encode()).hexdigest()[:8], 16) < 0.3 * 2**32 for key in keys
    ]
    is_train = model.is_training_row(train_share=0.3, seed=7)
    assert (
        evaluate(spark, "target_id string, anchor_ts timestamp", samples, is_train)
        == expected
    )


def test_prediction_uses_max_margin_and_breaks_ties_by_lowest_level(spark):
    weights = [[-float(level**2), 12.0 * level] for level in range(11)]
    cases = {
        (60, 60): 6,
        (60, 95): 9,
        (95, 63): 4,
        (63, 46.5): 4,
        (60, 20): 2,
        (0, 0): 0,
    }
    rows = [(weights, list(vector)) for vector in cases] + [(None, [1.0, 2.0])]
    schema = "weights array<array<double>>, features array<double>"
    assert evaluate(spark, schema, rows, model.predict_level()) == [
        *cases.values(),
        None,
    ]
