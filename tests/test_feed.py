"""Approximate aggregates in the feed reports stay within their error bounds."""

from jamcast.plans import feed
from jamcast.plans.shared_sql import MESSAGES, READINGS
from tests.support import collect_records, collect_sorted_rows


def assert_percentile(estimate, values, quantile, tolerance):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (quantile + tolerance) * len(
        values
    )
    assert sum(value <= estimate for value in values) >= (quantile - tolerance) * len(
        values
    )


def test_speed_percentile_rank_error_is_within_one_percent(spark, odd_dir, odd_duck):
    sql = f"""WITH {READINGS}
        SELECT monitor_id, date_trunc('hour', ts), list(speed) FROM readings GROUP BY ALL"""
    speeds = {
        (sensor, hour): values for sensor, hour, values in odd_duck.sql(sql).fetchall()
    }
    result = collect_records(feed.speed_percentiles(spark, odd_dir))
    assert len(result) == len(speeds)
    for row in result:
        values = speeds[row["monitor_id"], row["hour_ts"]]
        assert row["n_readings"] == len(values)
        for column, quantile in (("p15", 0.15), ("p50", 0.5), ("p85", 0.85)):
            assert_percentile(row[column], values, quantile, 0.01)


def test_delay_percentile_rank_error_is_within_one_tenth_percent(
    spark, odd_dir, odd_duck
):
    sql = f"""WITH {MESSAGES}
        SELECT time_bucket(INTERVAL 10 MINUTE, received_at),
               list(epoch_us(received_at) - epoch_us(sent_at))
        FROM checked GROUP BY ALL"""
    delays = dict(odd_duck.sql(sql).fetchall())
    result = collect_records(feed.delivery_delay_percentiles(spark, odd_dir))
    assert len(result) == len(delays)
    for row in result:
        values = delays[row["window_start"]]
        assert row["n_messages"] == len(values)
        for column, quantile in (("p50_us", 0.5), ("p95_us", 0.95), ("p99_us", 0.99)):
            assert_percentile(row[column], values, quantile, 0.001)


def test_active_sensor_counts_are_within_five_percent(spark, odd_dir, odd_duck):
    exact = odd_duck.sql(
        f"""WITH {READINGS}
        SELECT grain, date_trunc(grain, ts) AS start, count(*) AS n, count(DISTINCT monitor_id) AS d
        FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM readings) GROUP BY ALL"""
    )
    approx_df = feed.active_sensor_counts(spark, odd_dir)
    for (*actual, approx_count), (*expected, exact_count) in zip(
        collect_sorted_rows(approx_df), collect_sorted_rows(exact), strict=True
    ):
        assert actual == expected
        assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)
