"""Streaming results match batch results regardless of ordering, batch boundaries and restarts."""

import random
from datetime import timedelta
from functools import partial
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from jamcast import schemas
from jamcast.jobs.end_to_end import run_forecast_pipeline
from jamcast.jobs.recovery import recover
from jamcast.plans import streams
from jamcast.plans.feed import QUARANTINE_MESSAGES_SQL
from jamcast.plans.shared_sql import IS_TRAIN, LIVE_SERIES
from jamcast.plans.storage import RECOVER_AFTER_DOWNTIME_SQL
from jamcast.sources.files import HadoopDirectory
from jamcast.sources.tables import stream_files
from jamcast.sources.topic import Topic
from jamcast.streaming import alerts, status, totals
from tests import brute_force
from tests.brute_force import random_series, random_weights
from tests.support import (
    MINUTE,
    make_arrow_table,
    assert_same_rows,
    at,
    write_stream_input,
    frame,
    get_physical_plan,
    collect_records,
    collect_sorted_rows,
)

MODELS = [
    ("a", at(-99), 0.5, ["b", "a", None], random_weights(9)),
    ("b", at(-99), 0.5, ["c"], random_weights(3)),
    ("c", at(-99), 0.0, ["c"], random_weights(3)),
]


def make_message(message_id, sensor, speed, sent_at, delay_seconds=1):
    payload = f'{{"monitorId":"{sensor}","speed":"{speed:03}"}}'
    return (message_id, payload, sent_at, sent_at + timedelta(seconds=delay_seconds))


def generate_out_of_order_messages():
    """Generate a shuffled feed around midnight with late, duplicate and malformed messages."""
    rng = random.Random(4)
    timestamps = [at(0, rng.uniform(-900, 900)) for _ in range(170)] + [
        at(-9000),
        at(3000),
    ]
    delays = [1, 2, 70, 7200]
    messages = [
        make_message(
            i, rng.choice("aabc"), rng.randint(-3, 85), sent_at, rng.choice(delays)
        )
        for i, sent_at in enumerate(timestamps)
    ]
    messages += [
        (-1, None, at(), at()),
        (-2, "{", at(), at()),
        make_message(-3, "a", 9, at(), 120),
    ]
    messages += messages[::5]
    rng.shuffle(messages)
    return messages


class StreamingRestartHarness:
    """Feeds rows to a streaming job in three micro-batches, restarting it after each."""

    def __init__(self, spark, folder, monkeypatch):
        self.spark = spark
        self.folder = str(folder)
        self.monkeypatch = monkeypatch
        self.duck = duckdb.connect()

    def provide(self, table_name, rows):
        self.duck.register(
            table_name, make_arrow_table(schemas.INPUT_TABLES[table_name], rows)
        )
        return frame(self.spark, schemas.INPUT_TABLES[table_name], rows)

    def run(self, start_query, table_name, rows, stop_after):
        """Run the job, crashing the second batch right after each ``stop_after`` table commits."""
        self.provide(table_name, rows)
        schema = schemas.INPUT_TABLES[table_name]

        def run_once():
            query = start_query(stream_files(self.spark, self.folder, schema))
            query.awaitTermination()
            return sum(progress.numInputRows for progress in query.recentProgress)

        for batch_id in range(3):
            write_stream_input(self.folder, schema, rows[batch_id::3])
            for table in stop_after if batch_id == 1 else ():
                with self.monkeypatch.context() as patch:
                    patch.setattr(
                        HadoopDirectory, "create_text", inject_crash_after(table)
                    )
                    with pytest.raises(StreamingQueryException, match="stopped after"):
                        run_once()
            n_read = run_once()
            # Each batch is read once. A replay already committed to every table may skip the read.
            assert n_read == len(rows[batch_id::3]) or (batch_id, n_read) == (1, 0)

    def assert_matches(self, actual_df, sql):
        expected = self.duck.sql(sql)
        assert len(expected) > 0
        assert_same_rows(actual_df.select(*expected.columns), expected)


def inject_crash_after(table_name, create_text=HadoopDirectory.create_text):
    def create_then_crash(directory, name, text):
        is_created = create_text(directory, name, text)
        if Path(directory.path).name == table_name:
            raise RuntimeError(f"stopped after {table_name}")
        return is_created

    return create_then_crash


@pytest.fixture
def rehearsal(spark, tmp_path, monkeypatch):
    return StreamingRestartHarness(spark, tmp_path / "inbox", monkeypatch)


def test_sliding_stats(rehearsal, store):
    rehearsal.run(
        lambda stream: totals.start_sliding_stats(stream, store, interval=None),
        "topic_messages",
        generate_out_of_order_messages(),
        stop_after=["windows"],
    )
    rehearsal.assert_matches(store.windows.read(), streams.STREAM_SLIDING_STATS_SQL)


def test_deduplicates_when_every_message_is_redelivered(rehearsal, store):
    rehearsal.run(
        lambda stream: totals.start_deduplicated_ingest(stream, store, interval=None),
        "topic_messages",
        generate_out_of_order_messages() + generate_out_of_order_messages()[::-1],
        stop_after=["series", "seen_messages"],
    )
    rehearsal.assert_matches(store.series.read(), streams.STREAM_DEDUP_TOTALS_SQL)


def test_deduplicates_ordered_topic_without_seen_messages_table(rehearsal, store):
    deduped = sorted(set(generate_out_of_order_messages()), key=lambda row: row[3])
    size = len(deduped) // 3
    batches = [
        deduped[i * size : (i + 1) * size] + deduped[size - 9 : size] for i in range(3)
    ]
    rehearsal.run(
        partial(
            totals.start_deduplicated_ingest,
            store=store,
            interval=None,
            disorder="1 minute",
        ),
        "topic_messages",
        [row for interleaved_rows in zip(*batches) for row in interleaved_rows],
        stop_after=["series"],
    )
    rehearsal.assert_matches(store.series.read(), streams.STREAM_DEDUP_TOTALS_SQL)
    assert store.seen_messages.is_new()


def test_late_cutoff_records_each_late_message_exactly_once(rehearsal, store):
    rehearsal.run(
        lambda stream: totals.start_late_cutoff(stream, store, interval=None),
        "topic_messages",
        generate_out_of_order_messages(),
        stop_after=["late_messages"],
    )
    rehearsal.assert_matches(
        store.closed_minutes.read(), streams.STREAM_LATE_CUTOFF_SQL
    )
    late_ids = collect_sorted_rows(store.late_messages.read(), "message_id")
    assert (-3,) in late_ids
    n_late = sum(
        n for (n,) in collect_sorted_rows(store.closed_minutes.read(), "n_late")
    )
    assert len(late_ids) == len(set(late_ids)) == n_late


def test_sensor_status(rehearsal, store):
    rng = random.Random(6)
    readings = [
        (
            rng.choice(["a", "b", "b ", None]),
            rng.randint(-5, 90),
            at(0, rng.uniform(-150, 110)),
        )
        for _ in range(120)
    ]
    rehearsal.run(
        lambda stream: status.start_sensor_status(stream, store, interval=None),
        "vehicle_readings",
        [
            ("c", 10, at(5)),
            ("c", 99, at(-5)),
            ("c", None, at(9)),
            ("c", 1, None),
            *readings,
        ],
        stop_after=["sensor_status"],
    )
    rehearsal.assert_matches(
        status.get_latest_sensor_status(store), streams.STREAM_SENSOR_STATUS_SQL
    )


def test_watermarked_stats_resume_and_drop_only_late_data(
    spark, store, tmp_path, monkeypatch
):
    def run(*readings):
        if readings:
            write_stream_input(
                tmp_path / "inbox", schemas.READINGS, [("a", *row) for row in readings]
            )
        stream = stream_files(spark, str(tmp_path / "inbox"), schemas.READINGS)
        query = totals.start_watermarked_stats(
            stream, store, interval=None, size=60, slide=60
        )
        query.awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(HadoopDirectory, "create_text", inject_crash_after("windows"))
        run((10, at(0)), (20, at(5)))
    run()
    run((1, at(0, 30)), (2, at(4, 30)), (3, at(5, 30)))
    assert collect_sorted_rows(store.windows.read(), "window_start", "speed_sum") == [
        (at(0), 10),
        (at(4), 2),
        (at(5), 23),
    ]
    assert collect_sorted_rows(store.window_ledger.read().drop("stream")) == [(5, 4, 1)]


def test_counted_and_dropped_entries_reconcile_across_six_batches(
    spark, store, tmp_path
):
    rng = random.Random(3)
    for batch_id in range(6):
        readings = [
            (rng.choice("ab"), 50, at(batch_id - rng.expovariate(0.7)))
            for _ in range(30)
        ]
        write_stream_input(tmp_path / "inbox", schemas.READINGS, readings)
    stream = stream_files(
        spark, f"{tmp_path}/inbox", schemas.READINGS, options={"maxFilesPerTrigger": 1}
    )
    totals.start_watermarked_stats(stream, store, interval=None).awaitTermination()
    n_counted = sum(
        count for (count,) in collect_sorted_rows(store.windows.read(), "car_count")
    )
    assert n_counted < 360
    assert collect_sorted_rows(store.window_ledger.read().drop("stream")) == [
        (360, n_counted, 360 - n_counted)
    ]


def test_stale_timestamp_scans_history_only_for_affected_sensor(spark, store):
    history = [(sensor, at(minute), 5, 1) for sensor in "ab" for minute in (-9000, 500)]
    store.series.upsert(frame(spark, schemas.SERIES, history))
    changed_rows = [("a", at().replace(year=2000), 5, 1), ("b", at(500), 5, 1)]
    tail_df = alerts.make_tail_reader(frame(spark, schemas.SERIES, changed_rows))(
        store.series
    )
    assert collect_sorted_rows(tail_df) == [*history[:2], history[3]]
    scans = [
        line
        for line in get_physical_plan(tail_df).splitlines()
        if "day=2025-05-29" in line
    ]
    assert scans and all("EqualTo(monitor_id,a)" in scan for scan in scans)


def test_recovery_uses_bounded_batches_and_resumes_after_crash(
    rehearsal, store, monkeypatch
):
    messages = generate_out_of_order_messages()
    rehearsal.provide("topic_messages", messages)
    write_stream_input(rehearsal.folder, schemas.MESSAGES, messages)
    store.series.upsert(
        rehearsal.provide("minute_series", random_series("abd", range(-30, 30)))
    )
    readings_df = rehearsal.provide(
        "vehicle_readings", [("a", 7, at(m)) for m in range(-5, 5)]
    )
    run = partial(
        recover, Topic(rehearsal.folder), readings_df, store, batch_messages=80
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(HadoopDirectory, "create_text", inject_crash_after("quarantine"))
        run()
    topic_df = store.series.read_with_capture().filter("capture = 'topic'")
    assert (
        0 < sum(count for (count,) in collect_sorted_rows(topic_df, "car_count")) <= 80
    )
    run()
    recovered_df = store.series.read_with_capture().withColumnRenamed(
        "capture", "origin"
    )
    rehearsal.assert_matches(recovered_df, RECOVER_AFTER_DOWNTIME_SQL)
    rehearsal.assert_matches(store.quarantine.read(), QUARANTINE_MESSAGES_SQL)


def generate_predictable_traffic():
    """Generate 70 minutes of periodic speeds determined by three lags, then a partial minute."""
    messages = [
        make_message(m, "a", 75 if m // 3 % 2 else 25, at(m, 30))
        for m in range(-40, 30)
    ]
    return [*messages, make_message(99, "a", 5, at(30, 10))]


def test_forecast_pipeline_runs_and_resumes_between_stages(
    spark, rehearsal, store, monkeypatch
):
    rehearsal.provide("topic_messages", generate_predictable_traffic())
    write_stream_input(
        rehearsal.folder, schemas.MESSAGES, generate_predictable_traffic()
    )
    relations_df = frame(
        spark, schemas.RELATIONS, [("a", ["x", "a"]), ("b", ["b"]), ("c", ["a"])]
    )
    targets_df = frame(spark, schemas.TARGETS, [(target,) for target in "aabc"])

    def run():
        stream = stream_files(spark, rehearsal.folder, schemas.MESSAGES)
        return run_forecast_pipeline(stream, relations_df, targets_df, store)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(HadoopDirectory, "create_text", inject_crash_after("versions"))
        run()
    trained_row, no_model_row = sorted(
        collect_records(run()), key=lambda row: row["target_id"]
    )

    assert tuple(no_model_row.values()) == (
        "b",
        at(30),
        0,
        0,
        None,
        None,
        None,
        "no_model",
    )
    sql = f"""WITH {LIVE_SERIES}
        SELECT monitor_id AS target_id, bucket_ts AS anchor_ts, avg_speed, level, {IS_TRAIN}
        FROM observed"""
    minute_rows = rehearsal.duck.sql(sql).fetchall()
    speeds = {(sensor, minute): speed for sensor, minute, speed, _, _ in minute_rows}
    recent = [row for row in minute_rows if at(30) - 58 * MINUTE <= row[1] < at(30)]

    def predict(anchor):
        vector = brute_force.features(speeds, ["x", "a"], anchor)
        return brute_force.predict_level(trained_row["weights"], vector)

    hits = [
        predict(anchor) == level
        for _, anchor, _, level, is_train in recent
        if not is_train
    ]
    assert (trained_row["n_train"], trained_row["n_test"]) == (
        58 - len(hits),
        len(hits),
    )
    assert trained_row["accuracy"] == sum(hits) / len(hits) == 1.0
    assert (trained_row["level"], trained_row["status"]) == (
        predict(at(30)),
        "congested",
    )
    assert collect_sorted_rows(store.forecasts.read().drop("day")) == [("a", at(30), 2)]
    assert store.registry.load_models().count() == 1
