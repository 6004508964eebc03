"""Tests for keyed tables, the model registry and the jobs that maintain them."""

import math
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from jamcast import schemas
from jamcast.jobs import transfer
from jamcast.operators.spans import MAX_SPANS, lookback, compute_covering_spans, within
from jamcast.session import cached, run_concurrently, with_settings
from jamcast.sources import keyed_table
from jamcast.sources.files import HadoopDirectory
from jamcast.sources.keyed_table import MicroBatch, SourcePriority
from jamcast.sources.store import Store
from tests.brute_force import random_series, random_weights
from tests.support import at, frame, get_physical_plan, collect_sorted_rows

MINUTES_PER_DAY = 1440


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@pytest.fixture
def series(spark):
    return lambda *rows: frame(spark, schemas.SERIES, rows)


@pytest.fixture
def interrupted(monkeypatch):
    """Return a runner that crashes an action just before it commits a table matched by path suffix."""

    def run_with_crash(action, ending=""):
        original_create_text = HadoopDirectory.create_text

        def create_text_or_crash(directory, name, text):
            if directory.path.endswith(ending):
                raise SimulatedCrash
            return original_create_text(directory, name, text)

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(HadoopDirectory, "create_text", create_text_or_crash)
            action()

    return run_with_crash


def read_series_rows(store):
    return collect_sorted_rows(Store(store.spark, store.path).series.read().drop("day"))


def test_unwritten_table_is_empty(store):
    assert read_series_rows(store) == []
    assert store.series.newest_minute() is None


def test_backfill_upserts_rows_and_is_idempotent(spark, store, series):
    store.series.upsert(
        series(("0001", at(-1), 5, 1), ("0001", at(0), 7, 1), ("1", at(0), -9, 0))
    )
    readings_df = frame(
        spark,
        schemas.READINGS,
        [("0001", 7, at(0, 5)), ("0001", 3, at(MINUTES_PER_DAY))],
    )
    transfer.backfill_series(readings_df, store)
    assert collect_sorted_rows(store.series.read_with_origin()) == [
        ("0001", at(-1), 5, 1, "kept"),
        ("0001", at(0), 7, 1, "replaced"),
        ("0001", at(MINUTES_PER_DAY), 3, 1, "inserted"),
        ("1", at(0), -9, 0, "kept"),
    ]
    rows_before = read_series_rows(store)
    transfer.backfill_series(readings_df, store)
    assert read_series_rows(store) == rows_before


def test_uncommitted_write_is_invisible_and_can_be_retried(store, series, interrupted):
    store.series.upsert(series(("a", at(0), 5, 1)))
    increments_df = series(("a", at(0), 1, 1), ("a", at(-1), 2, 1))
    interrupted(lambda: store.series.add(increments_df, MicroBatch("stream", 0)))
    assert read_series_rows(store) == [("a", at(0), 5, 1)]
    for _ in range(2):
        store.series.add(increments_df, MicroBatch("stream", 0))
    assert read_series_rows(store) == [("a", at(-1), 2, 1), ("a", at(0), 6, 2)]
    assert {
        Path(directory).parent.name for directory in store.series.unused_folders()
    } == {"write_id=2"}


def test_micro_batches_are_deduplicated_per_stream(store, series):
    for batch in (
        MicroBatch("one", 0),
        MicroBatch("one", 1),
        MicroBatch("one", 0),
        MicroBatch("two", 0),
    ):
        store.series.add(series(("a", at(0), 10, 1)), batch)
    assert read_series_rows(store) == [("a", at(0), 30, 3)]


def test_frequent_upserts_are_compacted_without_restoring_deleted_rows(
    store, series, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FOLD_WIDTH", 2)
    expected = {}
    for step in range(11):
        row = (str(step % 4), at(0), step, 1)
        is_deleted = step in (5, 7)
        store.series.upsert(series(row).withColumn("is_deleted", lit(is_deleted)))
        expected[row[0]] = None if is_deleted else row
        assert read_series_rows(store) == sorted(filter(None, expected.values()))
    assert len(store.series.read().inputFiles()) == 3


@pytest.mark.parametrize("fold_width", [2, 100])
def test_increments_accumulate_from_latest_upsert(
    store, series, monkeypatch, fold_width
):
    monkeypatch.setattr(keyed_table, "FOLD_WIDTH", fold_width)
    store.series.add(series(*[(sensor, at(0), 1, 1) for sensor in "abc"]))
    store.series.upsert(series(("a", at(0), 10, 1)))
    store.series.upsert(series(("b", at(0), 7, 7)).withColumn("is_deleted", lit(True)))
    for _ in range(4):
        store.series.add(series(*[(sensor, at(0), 100, 1) for sensor in "abc"]))
    assert read_series_rows(store) == [
        ("a", at(0), 410, 5),
        ("b", at(0), 400, 4),
        ("c", at(0), 401, 5),
    ]


def test_log_table_preserves_duplicate_rows_and_can_be_overwritten(
    spark, store, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FOLD_WIDTH", 2)
    duplicates_df = frame(
        spark, store.quarantine.schema, [(1, None, at(), at(), "not_json_object")] * 2
    )
    for batch_id in (0, 1, 1, 2):
        store.quarantine.upsert(duplicates_df, MicroBatch("stream", batch_id))
    assert store.quarantine.read().count() == 6
    store.quarantine.replace(duplicates_df)
    assert store.quarantine.read().count() == 2


def test_spans_cover_all_timestamps_and_skip_largest_gaps(spark, series):
    series_df = series(
        *[("a", at(day * day * MINUTES_PER_DAY + 5), 1, 1) for day in range(30)]
    )
    spans = compute_covering_spans(series_df, "bucket_ts", before=3)
    assert len(spans) == MAX_SPANS
    assert within(series_df, spans).count() == 30
    assert spans[-1].last - spans[-1].first == 3
    assert compute_covering_spans(series(), "bucket_ts") == []


def test_registry_selects_latest_accepted_model_regardless_of_publish_order(
    spark, store
):
    accuracies = {0: 0.8, 30: 0.4, 45: 0.0, 50: None, 55: math.nan}
    models = [
        ("a", at(m), a, [None, "a"], random_weights(6, m))
        for m, a in accuracies.items()
    ]
    for model_batch in (models[1:], models[:1], models):
        store.registry.publish(frame(spark, schemas.MODELS, model_batch))
        assert collect_sorted_rows(store.registry.current_models(), "version") == [
            ("a_20250605003000",)
        ]
    columns = ("target_id", "trained_at", "accuracy", "neighbor_ids", "weights")
    assert collect_sorted_rows(store.registry.load_models(), *columns) == models[:2]
    assert spark.read.parquet(*store.registry.load_models().inputFiles()).count() == 2


def test_crash_during_publish_keeps_previous_model_current(spark, store, interrupted):
    old_model_df, new_model_df = (
        frame(spark, schemas.MODELS, [("a", at(m), 0.5, [], [[]] * 11)]) for m in (0, 1)
    )
    store.registry.publish(old_model_df)
    for table in ("versions", "current"):
        interrupted(lambda: store.registry.publish(new_model_df), ending=table)
        assert collect_sorted_rows(store.registry.current_models(), "trained_at") == [
            (at(0),)
        ]
    store.registry.publish(new_model_df)
    assert collect_sorted_rows(store.registry.current_models(), "trained_at") == [
        (at(1),)
    ]


def test_days_are_merged_before_collect_when_over_limit(series, monkeypatch):
    monkeypatch.setattr("jamcast.operators.spans.MAX_DAYS_COLLECTED", 3)
    series_df = series(
        *[("a", at(day * 2 * MINUTES_PER_DAY), 1, 1) for day in range(9)]
    )
    spans = compute_covering_spans(series_df, "bucket_ts")
    assert len(spans) == 3 and within(series_df, spans).count() == 9


def test_cached_context_uses_in_memory_scan(series):
    with cached(series(("a", at(), 1, 1)).distinct()) as cached_df:
        assert "InMemoryTableScan" in get_physical_plan(cached_df.select("monitor_id"))


def test_write_does_not_modify_session_config(spark, store):
    session = spark.newSession()
    conf_key = "spark.sql.parquet.outputTimestampType"
    session.conf.set(conf_key, "INT96")
    Store(session, store.path).series.upsert(
        frame(session, schemas.SERIES, [("a", at(), 1, 1)])
    )
    assert session.conf.get(conf_key) == "INT96" and read_series_rows(store) == [
        ("a", at(), 1, 1)
    ]


def test_concurrent_writers_apply_each_batch_exactly_once(
    spark, store, series, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FOLD_WIDTH", 4)

    def write_batches(stream):
        table = Store(spark, store.path).series
        for batch_id in range(3):
            table.add(
                series(("a", at(0), 10, 1), (stream, at(-1), 1, 1)),
                MicroBatch(stream, batch_id),
            )
            table.compact(table.days()[:1] if stream == "z" else [])

    run_concurrently(spark, *(partial(write_batches, stream) for stream in "xxyz"))
    assert read_series_rows(store) == [
        ("a", at(0), 90, 9),
        *((stream, at(-1), 3, 3) for stream in "xyz"),
    ]


def test_write_during_compaction_takes_precedence(spark, store, series, monkeypatch):
    store.series.add(series(("a", at(0), 1, 1), ("b", at(0), 1, 1)))
    store.series.add(series(("a", at(0), 2, 1), ("b", at(0), 2, 1)))
    original_create_text = HadoopDirectory.create_text

    def commit_after_concurrent_write(directory, name, text):
        monkeypatch.undo()
        Store(spark, store.path).series.upsert(series(("a", at(0), 50, 5)))
        return original_create_text(directory, name, text)

    monkeypatch.setattr(HadoopDirectory, "create_text", commit_after_concurrent_write)
    store.series.compact(store.series.days())
    assert read_series_rows(store) == [("a", at(0), 50, 5), ("b", at(0), 3, 2)]
    assert len(store.series.read().inputFiles()) == 2


@pytest.mark.parametrize(
    ("fold_width", "order"), [(2, "tlts"), (2, "sttl"), (100, "ltst")]
)
def test_values_are_not_summed_across_sources_in_any_write_order(
    store, series, monkeypatch, fold_width, order
):
    monkeypatch.setattr(keyed_table, "FOLD_WIDTH", fold_width)
    writes = {
        "s": (store.series.upsert, "abc", SourcePriority.STORED),
        "t": (store.series.add, "ab", SourcePriority.TOPIC),
        "l": (store.series.upsert, "a", SourcePriority.LOG),
    }
    for write, sensors, priority in map(writes.get, order):
        write(
            series(*[(sensor, at(), 10**priority, 1) for sensor in sensors]),
            capture=priority,
        )
    actual = collect_sorted_rows(
        store.series.read_with_capture(), "monitor_id", "speed_sum", "capture"
    )
    assert actual == [("a", 100, "log"), ("b", 20, "topic"), ("c", 1, "stored")]


def test_republishing_overwrites_model_version(spark, store):
    def publish(minute, accuracy, seed):
        model = ("a", at(minute), accuracy, ["a"], random_weights(3, seed))
        store.registry.publish(frame(spark, schemas.MODELS, [model]))
        current_df = store.registry.current_models()
        assert not any("/versions/" in file for file in current_df.inputFiles())
        return (
            collect_sorted_rows(current_df, "weights"),
            store.registry.load_models().count(),
        )

    initial_weights, _ = publish(0, 0.5, 1)
    publish(9, 0.5, 2)
    assert publish(9, 0.5, 3) == ([(random_weights(3, 3),)], 2)
    assert publish(9, 0.0, 4) == (initial_weights, 1)


def count_rows_per_file(df):
    return [
        pq.read_metadata(file.removeprefix("file://")).num_rows
        for file in df.inputFiles()
    ]


def test_read_merges_only_time_ranges_affected_by_later_writes(
    store, series, monkeypatch
):
    table = store.series
    table.upsert(series(*[("a", at(minute), 10, 1) for minute in range(-300, 300)]))
    table.add(
        series(("a", at(-1), 5, 1), ("b", at(0), 7, 1)), capture=SourcePriority.TOPIC
    )
    table.add(series(("a", at(0), 3, 1)))
    table.upsert(series(("a", at(200), 0, 0)).withColumn("is_deleted", lit(True)))
    readers = (table.read, table.read_with_origin, table.read_with_capture)
    expected = [collect_sorted_rows(read()) for read in readers]
    original_merge = table._newest
    merged_row_counts = []

    def merge_spy(layers_df):
        merged_row_counts.append(layers_df.count())
        return original_merge(layers_df)

    monkeypatch.setattr(keyed_table, "MERGE_WHOLE_BYTES", 0)
    monkeypatch.setattr(table, "_newest", merge_spy)
    assert [collect_sorted_rows(read()) for read in readers] == expected
    # Of 604 rows, merge only the 4 later rows and the base rows in their half-hour ranges
    # (minutes -1 to 29 and 180 to 200).
    assert merged_row_counts == [4 + 31 + 21] * 3


def test_with_settings_inherits_config_without_modifying_original_session(spark):
    original_session = spark.newSession()
    original_session.conf.set("spark.sql.shuffle.partitions", "3")
    original_conf = original_session.conf.getAll
    overrides = {"spark.sql.parquet.aggregatePushdown": "true"}
    assert (
        with_settings(original_session, overrides).conf.getAll
        == original_conf | overrides
    )
    assert original_session.conf.getAll == original_conf
