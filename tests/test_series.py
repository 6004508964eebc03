"""Tests for time series gaps and islands, especially those spanning midnight or whole days."""

from jamcast import schemas
from jamcast.operators import series as operators
from jamcast.operators.evaluation import persistence_baseline
from tests.support import at, frame, get_physical_plan, collect_sorted_rows

MINUTES_PER_DAY = 1440


def test_congestion_episode_spans_multiple_days(spark):
    series = [("a", at(minute), 30, 2) for minute in range(-5, MINUTES_PER_DAY + 7)]
    series += [
        ("a", at(MINUTES_PER_DAY + 7), -1, 1),
        ("a", at(MINUTES_PER_DAY + 8), 39, 1),
        ("a", at(MINUTES_PER_DAY + 9), 40, 1),
    ]
    series += [
        ("b", at(-MINUTES_PER_DAY), 0, 1),
        ("b", at(-1), 5, 1),
        ("b", at(MINUTES_PER_DAY), 25, 1),
    ]
    assert collect_sorted_rows(
        operators.congestion_episodes(frame(spark, schemas.SERIES, series))
    ) == [
        (
            "a",
            at(-5),
            at(MINUTES_PER_DAY + 7),
            MINUTES_PER_DAY + 12,
            2 * (MINUTES_PER_DAY + 12),
            1,
        ),
        ("a", at(MINUTES_PER_DAY + 8), at(MINUTES_PER_DAY + 9), 1, 1, 3),
        ("b", at(-MINUTES_PER_DAY), at(1 - MINUTES_PER_DAY), 1, 1, 0),
        ("b", at(-1), at(0), 1, 1, 0),
        ("b", at(MINUTES_PER_DAY), at(MINUTES_PER_DAY + 1), 1, 1, 2),
    ]


def test_multi_day_gaps_are_filled_by_road_class(spark):
    observed_speeds = {-3: 50, -1: 0, 3 * MINUTES_PER_DAY + 1: 70}
    series = [("a", at(minute), speed, 1) for minute, speed in observed_speeds.items()]
    series += [
        ("b", at(0), 10, 1),
        ("b", at(1), 5, 0),
        ("b", at(2), 20, 1),
        ("c", at(0), -1, 1),
    ]
    monitors_df = frame(spark, schemas.MONITORS, [("a", 1, "highway")])
    filled_df = operators.fill_missing_minutes(
        frame(spark, schemas.SERIES, series), monitors_df
    )
    assert collect_sorted_rows(filled_df) == [
        *(
            ("a", at(m), observed_speeds.get(m, 120), m not in observed_speeds)
            for m in range(-3, 3 * MINUTES_PER_DAY + 2)
        ),
        ("b", at(0), 10, False),
        ("b", at(1), 60, True),
        ("b", at(2), 20, False),
    ]


def test_outages_require_thirty_minutes_and_include_leading_and_trailing_gaps(spark):
    series = [("a", at(minute), 50, 1) for minute in (-10, 20, 51, 2 * MINUTES_PER_DAY)]
    series += [
        ("b", at(-40), 50, 1),
        ("unregistered", at(0), 50, 1),
        ("dead", at(0), -1, 1),
    ]
    monitors_df = frame(
        spark, schemas.MONITORS, [(sensor, 1, None) for sensor in ("a", "b", "dead")]
    )
    assert collect_sorted_rows(
        operators.find_sensor_outages(frame(spark, schemas.SERIES, series), monitors_df)
    ) == [
        ("a", at(-40), at(-10), 30, False),
        ("a", at(21), at(51), 30, False),
        ("a", at(52), at(2 * MINUTES_PER_DAY), 2 * MINUTES_PER_DAY - 52, False),
        ("b", at(-39), at(2 * MINUTES_PER_DAY + 1), 2 * MINUTES_PER_DAY + 40, True),
        ("dead", at(-40), at(2 * MINUTES_PER_DAY + 1), 2 * MINUTES_PER_DAY + 41, True),
    ]
    assert (
        collect_sorted_rows(
            operators.find_sensor_outages(frame(spark, schemas.SERIES, []), monitors_df)
        )
        == []
    )


def test_persistence_baseline_uses_exact_one_minute_lag(spark):
    series = [
        ("a", at(-1), 20, 1),
        ("a", at(0), 25, 1),
        ("a", at(2), 20, 1),
        ("a", at(9), 65, 1),
    ]
    series += [("a", at(10), 45, 1)]
    baseline_df = persistence_baseline(frame(spark, schemas.SERIES, series))
    assert collect_sorted_rows(baseline_df) == [("a", 5, 2, 0.4, 0.6)]


def test_congestion_ranking_breaks_ties_and_applies_limit_before_shuffle(spark):
    series = [
        ("9", at(0), 1, 1),
        ("10", at(0), 1, 1),
        ("z", at(0), 1, 5),
        ("clear", at(0), 99, 1),
    ]
    ranked_df = operators.rank_congested_sensors(
        frame(spark, schemas.SERIES, series), top=2
    )
    assert "Partial" in get_physical_plan(ranked_df)
    assert collect_sorted_rows(ranked_df, "place", "monitor_id") == [
        (1, "z"),
        (2, "10"),
    ]
