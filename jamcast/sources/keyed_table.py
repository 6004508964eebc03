"""Merge-on-read upserts on plain Parquet, for clusters without a table format supporting ``MERGE``.

Each write is a regular Spark write to its own directory, ``write_id=N/day=D``, and becomes visible
only once a small commit file references it. Readers take the latest row per key, plus any later
increments. As a result, write cost is proportional to the data changed, an interrupted write leaves
the table unchanged, and files are never modified or deleted.

Any number of jobs may upsert, add, compact and read concurrently. Commits are numbered and use
optimistic concurrency control: on conflict, a writer reads the conflicting commit and retries with
the next number. ``merge`` is a read-modify-write, so only one job at a time should merge into the
same keys.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from enum import IntEnum
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_json,
    isnull,
    lit,
    max_by,
    pmod,
    shiftleft,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from jamcast.functions.clock import (
    HOUR,
    MINUTE,
    MINUTES_PER_DAY,
    as_utc,
    floor_time,
    timestamp_literal,
    utc_day,
)
from jamcast.operators.spans import (
    Span,
    is_within,
    newest_minute,
    open_ended_spans,
    compute_covering_spans,
    within,
)
from jamcast.session import (
    TIMESTAMP_STATS_SETTINGS,
    cached,
    estimate_input_bytes,
    with_settings,
)
from jamcast.sources.files import HadoopDirectory

FOLD_WIDTH = 8
TARGET_FILE_BYTES = 64 * 2**20
TINY_FILE_BYTES = 2**20
# Each file is sorted by a single task, and its rows can take 40x their on-disk size in memory.
MAX_FILE_ROWS = 4_000_000
# Up to this size, fully merging partitions with multiple writes is faster than finding the overlap.
MERGE_WHOLE_BYTES = 4 * 2**20
# Only the DataSource V2 Parquet reader can push counts down to file footers.
_FOOTER_COUNTS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
_FILE = "path string, modificationTime timestamp, length bigint, content binary"
_UNDATED = "undated"
_FLAGS = {"is_deleted": "boolean", "is_increment": "boolean", "capture": "int"}
_ORDER_BITS = 48


class SourcePriority(IntEnum):
    """Priority of a data source. Sources that capture the same traffic must never be summed.

    For each key, only writes from the highest-priority source apply, regardless of write order.
    """

    STORED = 0
    TOPIC = 1
    LOG = 2


class Write(NamedTuple):
    """A write's directory ID, its upsert count and the commit number of its latest upsert."""

    write_id: int
    n_upserts: int
    order: int


# Maps each day partition to its writes, oldest first.
Writes = dict[str, list[Write]]


class MicroBatch(NamedTuple):
    """Identifies a micro-batch by streaming query ID (stable across restarts) and batch number."""

    stream: str
    number: int


@dataclass
class _Commit:
    number: int = 0
    last_write: int = 0
    last_upsert: int = 0
    has_increments: bool = False
    writes: Writes = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    def holds(self, batch: MicroBatch | None) -> bool:
        return batch is not None and batch.number <= self.batches.get(batch.stream, -1)


class KeyedTable:
    """A Parquet table with ``keys`` as its primary key. Without keys, it is an append-only log.

    If ``time_column`` is set, the table is partitioned by UTC day, and the keys must determine
    that column's value to the minute.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        time_column: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = HadoopDirectory(spark, path)
        self.schema = schema
        self.keys = list(keys)
        self.time_column = time_column
        self._types = {
            c.name: c.dataType.simpleString() for c in StructType.fromDDL(schema)
        }
        self.columns = list(self._types)
        self._partitions = ["day"] if time_column else []
        self._known_commit = 0

    def read(self, spans: Sequence[Span] | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to ``spans``. Prunes days before listing files."""
        return self._resolve(self._latest().writes, spans).select(
            *self.columns, *self._partitions
        )

    def read_with_origin(self) -> DataFrame:
        """Read the current rows, labeled as ``inserted``, ``replaced`` or ``kept`` by the latest write."""
        commit = self._latest()
        origin = (
            when(col("write_order") < commit.last_upsert, "kept")
            .when(col("first_order") < commit.last_upsert, "replaced")
            .otherwise("inserted")
        )
        return self._resolve(commit.writes).select(
            *self.columns, origin.alias("origin")
        )

    def read_with_capture(self) -> DataFrame:
        """Read the current rows with a ``capture`` column naming each row's source."""
        source_name = lit([source.name.lower() for source in SourcePriority])[
            col("capture")
        ]
        return self._resolve(self._latest().writes).select(
            *self.columns, source_name.alias("capture")
        )

    def lookup(self, wanted: DataFrame) -> DataFrame:
        """Return the current rows matching the keys in ``wanted``, scanning only its time ranges."""
        spans = (
            compute_covering_spans(wanted, self.time_column)
            if self.time_column
            else None
        )
        return self._resolve(self._latest().writes, spans, wanted).select(*self.columns)

    def is_new(self) -> bool:
        """Return whether the table has no committed writes."""
        return not self._latest().writes

    def revision(self) -> int:
        """Return the latest commit number."""
        return self._latest().number

    def holds(self, batch: MicroBatch | None) -> bool:
        """Return whether the micro-batch has already been committed."""
        return self._latest().holds(batch)

    def upsert(
        self,
        df: DataFrame,
        batch: MicroBatch | None = None,
        capture: SourcePriority = SourcePriority.STORED,
        rebalance: bool = True,
    ) -> None:
        """Insert or replace rows, which must be unique by key. A replayed ``batch`` is skipped.

        A row with ``is_deleted`` set to true is a tombstone for its key. With ``rebalance=False``,
        the partitioning of ``df`` determines the output files.
        """
        if self.holds(batch):
            return
        self._fold()
        has_increments = "is_increment" in df.columns
        df = self._conform(df.withColumn("capture", lit(int(capture))))
        write_id, days = self._write(self._rebalance(df) if rebalance else df)

        def append_write(commit: _Commit) -> bool:
            if commit.holds(batch):
                return False
            for day in days:
                commit.writes.setdefault(day, []).append(
                    Write(write_id, 1, commit.number)
                )
            if batch is not None:
                commit.batches[batch.stream] = batch.number
            commit.has_increments |= has_increments
            commit.last_upsert = commit.number
            return True

        self._commit(write_id, append_write)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: MicroBatch | None = None,
    ) -> None:
        """Union ``df`` with the stored rows for its keys, apply ``combine`` and upsert the result."""
        if self.holds(batch):
            return
        if self.is_new():
            self.upsert(df, batch)
            return
        with cached(df) as df:
            self.upsert(
                combine(self.lookup(df).unionByName(df.select(*self.columns))), batch
            )

    def add(
        self,
        df: DataFrame,
        batch: MicroBatch | None = None,
        capture: SourcePriority = SourcePriority.STORED,
    ) -> None:
        """Increment counters without reading them. Each non-key column is treated as a delta."""
        self.upsert(df.withColumn("is_increment", lit(True)), batch, capture)

    def replace(self, df: DataFrame, expected_revision: int | None = None) -> bool:
        """Overwrite the table with ``df``. Return False if ``expected_revision`` is stale."""
        write_id, days = self._write(self._rebalance(self._conform(df)))

        def overwrite(commit: _Commit) -> bool:
            commit.writes = {day: [Write(write_id, 1, commit.number)] for day in days}
            commit.last_upsert = commit.number
            return expected_revision in (None, commit.number - 1)

        return self._commit(write_id, overwrite)

    def expire(self, before: datetime, spared: DataFrame | None = None) -> None:
        """Remove rows older than ``before`` from the active files, except for keys in ``spared``.

        Only day partitions that start before the cutoff are rewritten. Without ``spared``, those
        that also end before it are dropped without being read.
        """
        cutoff_minute = as_utc(before).timestamp() / MINUTE
        is_recent = col(self.time_column) >= timestamp_literal(before)
        while True:
            snapshot = self._latest()
            old_writes = {
                day: writes
                for day, writes in snapshot.writes.items()
                if _day_start_minute(day) < cutoff_minute
            }
            retained_df = self._resolve(
                old_writes,
                open_ended_spans([Span(int(cutoff_minute), int(cutoff_minute))]),
            ).filter(is_recent)
            if spared is not None:
                retained_df = retained_df.unionByName(
                    self._resolve(old_writes, wanted=spared).filter(~is_recent)
                )
            if not old_writes or self._rewrite(
                old_writes, self._rebalance(retained_df), snapshot
            ):
                return

    def days(self) -> list[str]:
        """List the day partitions as ISO dates, oldest first."""
        return sorted(self._latest().writes, key=_day_start_minute)

    def newest_minute(self) -> datetime | None:
        """Return the latest minute with data, scanning only the last day partition."""
        day_spans = [
            Span(start, start + MINUTES_PER_DAY - 1)
            for start in map(_day_start_minute, self.days())
        ]
        return newest_minute(self.read(day_spans[-1:]), self.time_column)

    def compact(
        self, days: Collection[str], target_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Compact the given day partitions into fewer files where needed, in a single job.

        Each task writes one file of up to about ``target_bytes`` or ``MAX_FILE_ROWS``. Files span
        a whole day, so timestamp statistics are written for data skipping regardless of the
        session's settings.
        """
        commit = self._latest()
        candidate_writes = {
            day: commit.writes[day] for day in days if day in commit.writes
        }
        file_counts = self._compacted_file_counts(candidate_writes, target_bytes)
        if not file_counts:
            return

        def lookup_by_day(values: Iterable[int]) -> Column:
            mapping_json = json.dumps(dict(zip(file_counts, values)))
            return from_json(lit(mapping_json), "map<string, int>")[
                col("day").cast("string")
            ]

        writes_to_compact = {day: commit.writes[day] for day in file_counts}
        hash_columns = [
            name for name in self.keys if name != self.time_column
        ] or self.columns
        bucket = pmod(
            xxhash64(*hash_columns), lookup_by_day(file_counts.values())
        ).cast("int")
        partition_id = (
            lookup_by_day(itertools.accumulate(file_counts.values(), initial=0))
            + bucket
        )
        df = self._with_settings(TIMESTAMP_STATS_SETTINGS)._resolve(writes_to_compact)
        self._rewrite(
            writes_to_compact,
            df.repartitionById(sum(file_counts.values()), partition_id),
            commit,
        )

    def files(self, days: Collection[str] | None = None) -> DataFrame:
        """List the active data files for ``days`` (default: all), with their ``length`` in bytes."""
        writes = self._latest().writes
        selected_writes = writes if days is None else {day: writes[day] for day in days}
        return self._load(selected_writes, "binaryFile", _FILE).drop("content")

    def unused_folders(self) -> list[str]:
        """List directories the latest commit does not reference. Safe to delete if no job is running."""
        commit = self._latest()
        referenced_dirs = set(self._folders(commit.writes))
        write_ids = map(int, self.folder.partition_values("write_id"))
        existing_dirs = [
            self._folder_name(write_id, day)
            for write_id in sorted(write_ids)
            if write_id <= commit.last_write
            for day in self._days_in(write_id)
        ]
        return [
            f"{self.folder.path}/{name}"
            for name in existing_dirs
            if name not in referenced_dirs
        ]

    def _compacted_file_counts(
        self, writes: Writes, target_bytes: int
    ) -> dict[str, int]:
        """Return the target file count for each day with multiple writes or small files to compact."""
        day_col = col("day").cast("string")
        length = col("length")
        small_file_counts = [
            count_if(length < limit) for limit in (target_bytes / 2, TINY_FILE_BYTES)
        ]
        files_by_day = self._load(writes, "binaryFile", _FILE).groupBy(day_col)
        file_stats = files_by_day.agg(
            count("*"), F.sum(length), *small_file_counts
        ).collect()
        candidates = {
            day: (n_files, n_bytes, n_tiny)
            for day, n_files, n_bytes, n_small, n_tiny in file_stats
            if n_small > 1 or len(writes[day]) > 1
        }
        target_counts = {}
        for day, n_rows in self._row_counts(
            {day: writes[day] for day in candidates}
        ).collect():
            n_files, n_bytes, n_tiny = candidates[day]
            min_files = math.ceil(n_rows / MAX_FILE_ROWS)
            if min_files < n_files or n_tiny > 1 or len(writes[day]) > 1:
                target_counts[day] = min(
                    max(min_files, math.ceil(n_bytes / target_bytes)), n_files - 1
                )
        return target_counts

    def _row_counts(self, writes: Writes) -> DataFrame:
        """Count the stored rows per day using only Parquet footers."""
        df = self._with_settings(_FOOTER_COUNTS)._load(writes, "parquet", self.schema)
        # Aggregate pushdown requires grouping by all partition columns.
        partition_counts = df.groupBy("write_id", "day").count()
        return partition_counts.groupBy(col("day").cast("string")).agg(F.sum("count"))

    def _with_settings(self, settings: Mapping[str, str]) -> KeyedTable:
        """Return this table in an isolated session, since other writers may share the caller's."""
        spark = with_settings(self.spark, settings)
        return KeyedTable(
            spark, self.folder.path, self.schema, self.keys, self.time_column
        )

    def _resolve(
        self,
        writes: Writes,
        spans: Sequence[Span] | None = None,
        wanted: DataFrame | None = None,
    ) -> DataFrame:
        """Merge ``writes`` into the current rows, applying time and key filters before shuffling."""

        def scan(selected_writes: Writes) -> DataFrame:
            df = self._scan(selected_writes)
            if spans is not None:
                df = within(df, spans, self.time_column)
            return df if wanted is None else df.join(wanted, self.keys, "left_semi")

        single_write_days, multi_write_days = {}, {}
        for day, day_writes in writes.items():
            if spans is None or _day_overlaps_spans(day, spans):
                (multi_write_days if len(day_writes) > 1 else single_write_days)[
                    day
                ] = day_writes
        # A partition with a single write has no superseded rows, so it needs no shuffle.
        df = scan(single_write_days)
        base_writes = {
            day: day_writes[:1] for day, day_writes in multi_write_days.items()
        }
        if (
            multi_write_days
            and wanted is None
            and self._is_costly_to_merge(base_writes)
        ):
            # Time ranges that no later write updates can also skip the shuffle.
            base_df = scan(base_writes)
            delta_df = scan(
                {day: day_writes[1:] for day, day_writes in multi_write_days.items()}
            )
            delta_spans = compute_covering_spans(delta_df, self.time_column)
            needs_merge = is_within(delta_spans, self.time_column) | isnull(
                self.time_column
            )
            merged_df = self._newest(base_df.filter(needs_merge).unionByName(delta_df))
            df = df.unionByName(base_df.filter(~needs_merge)).unionByName(merged_df)
        elif multi_write_days:
            df = df.unionByName(self._newest(scan(multi_write_days)))
        return df.filter(~col("is_deleted"))

    def _is_costly_to_merge(self, writes: Writes) -> bool:
        is_keyed_by_time = bool(self.keys and self.time_column)
        return (
            is_keyed_by_time
            and estimate_input_bytes(self._scan(writes)) > MERGE_WHOLE_BYTES
        )

    def _scan(self, writes: Writes) -> DataFrame:
        storage_schema = ", ".join(
            [self.schema, *(f"{name} {dtype}" for name, dtype in _FLAGS.items())]
        )
        order_by_id = {
            write.write_id: write.order
            for day_writes in writes.values()
            for write in day_writes
        }
        map_entries = ", ".join(
            f"{write_id}L, {order}L"
            for write_id, order in (order_by_id or {0: 0}).items()
        )
        order = f"map({map_entries})[write_id]"
        df = self._load(writes, "parquet", storage_schema)
        return df.selectExpr(
            "*", f"{order} AS write_order", f"{order} AS first_order"
        ).drop("write_id")

    def _load(self, writes: Writes, file_format: str, schema: str) -> DataFrame:
        schema += ", write_id bigint" + (", day date" if self.time_column else "")
        paths = [f"{self.folder.path}/{name}" for name in self._folders(writes)]
        if not paths:
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0"
            )
        return self.spark.read.load(
            paths, file_format, schema, basePath=self.folder.path
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        """Reduce to one row per key, applying upserts, increments and deletes in precedence order."""
        if not self.keys:
            return df
        group_columns = [*self.keys, *self._partitions]
        value_columns = [name for name in self.columns if name not in self.keys]
        base_precedence = shiftleft(col("capture").cast("bigint"), _ORDER_BITS)
        df = df.withColumn("precedence", base_precedence + col("write_order"))
        last_set = F.max(
            when(col("is_increment"), base_precedence).otherwise(col("precedence"))
        )
        agg_exprs = [max_by(name, "precedence").alias(name) for name in value_columns]
        if self._latest().has_increments:
            df = df.withColumn(
                "last_set", last_set.over(Window.partitionBy(*group_columns))
            )
            include_in_sum = (col("precedence") >= col("last_set")) & ~col("is_deleted")
            agg_exprs = [
                F.sum(when(include_in_sum, col(name))).alias(name)
                for name in value_columns
            ]
        return df.groupBy(*group_columns).agg(
            *agg_exprs,
            max_by("is_deleted", "precedence").alias("is_deleted"),
            (last_set == F.max(base_precedence)).alias("is_increment"),
            F.max("capture").alias("capture"),
            max_by("write_order", "precedence").alias("write_order"),
            F.min("first_order").alias("first_order"),
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        flag_exprs = [
            name if name in df.columns else f"CAST(0 AS {dtype}) AS {name}"
            for name, dtype in _FLAGS.items()
        ]
        cast_exprs = [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self._types.items()
        ]
        df = df.selectExpr(*cast_exprs, *flag_exprs)
        return (
            df.withColumn("day", utc_day(self.time_column)) if self.time_column else df
        )

    def _rebalance(self, df: DataFrame) -> DataFrame:
        """Let Spark size the output files, clustering rows by time to enable data skipping."""
        if not self.time_column:
            return df.hint("rebalance", *self.keys or self.columns[:1])
        bucketed_df = df.withColumn(
            "quarter_hour", floor_time(self.time_column, HOUR // 4)
        )
        return bucketed_df.hint("rebalance", "quarter_hour").drop("quarter_hour")

    def _write(self, df: DataFrame) -> tuple[int, list[str]]:
        """Write to an exclusively reserved directory. Return the write ID and its day partitions."""
        write_id = self._latest().last_write + 1
        while not self.folder.claim(f"_claims/{write_id}"):
            write_id += 1
        df = df.select(*self.columns, *_FLAGS, *self._partitions)
        if self.time_column:
            # Precompute the sort key so it is evaluated once per row, not twice per comparison.
            df = (
                df.withColumn("quarter_hour", floor_time(self.time_column, HOUR // 4))
                .sortWithinPartitions(
                    "day", "quarter_hour", *self.keys or [self.time_column]
                )
                .drop("quarter_hour")
            )
        df.write.partitionBy(*self._partitions).parquet(
            f"{self.folder.path}/write_id={write_id}"
        )
        return write_id, self._days_in(write_id)

    def _fold(self) -> None:
        """Run tiered compaction, merging a day's latest writes once a tier has ``FOLD_WIDTH`` of them.

        This keeps read amplification (files opened) and write amplification (rewrites per row)
        logarithmic in the number of upserts.
        """
        while True:
            snapshot = self._latest()
            writes_to_compact = {
                day: writes[-FOLD_WIDTH:]
                for day, writes in snapshot.writes.items()
                if len(writes) >= FOLD_WIDTH
                and writes[-FOLD_WIDTH].n_upserts <= writes[-1].n_upserts
            }
            if not writes_to_compact:
                return
            self._rewrite(
                writes_to_compact,
                self._rebalance(self._newest(self._scan(writes_to_compact))),
                snapshot,
            )

    def _rewrite(
        self, writes_to_replace: Writes, df: DataFrame, snapshot: _Commit
    ) -> bool:
        """Replace the given writes, the latest for their days as of ``snapshot``, with ``df``.

        Writes committed since the snapshot remain ordered after the replacement. Return False if
        a conflicting rewrite committed first.
        """
        write_id, written_days = self._write(df)

        def replace_writes(commit: _Commit) -> bool:
            for day, old_writes in writes_to_replace.items():
                writes = commit.writes.pop(day, [])
                if not set(old_writes) <= set(writes):
                    return False
                merged_write = Write(
                    write_id,
                    sum(write.n_upserts for write in old_writes),
                    snapshot.last_upsert,
                )
                start = writes.index(old_writes[0])
                writes[start : start + len(old_writes)] = (
                    [merged_write] if day in written_days else []
                )
                if writes:
                    commit.writes[day] = writes
            return True

        return self._commit(write_id, replace_writes)

    def _days_in(self, write_id: int) -> list[str]:
        if not self.time_column:
            return [_UNDATED]
        return self.folder.partition_values("day", f"write_id={write_id}")

    def _folder_name(self, write_id: int, day: str) -> str:
        return f"write_id={write_id}" + (f"/day={day}" if self.time_column else "")

    def _folders(self, writes: Writes) -> Iterable[str]:
        return (
            self._folder_name(write.write_id, day)
            for day in writes
            for write in writes[day]
        )

    def _latest(self) -> _Commit:
        """Find the latest commit by exponential search, since listing slows as the commit log grows."""
        commit_number, step = self._known_commit, 1
        while step:
            if self.folder.exists(_commit_path(commit_number + step)):
                commit_number = commit_number + step
                step = step * 2
            else:
                step //= 2
        self._known_commit = commit_number
        if commit_number == 0:
            return _Commit()
        commit = _Commit(
            **json.loads(self.folder.read_text(_commit_path(commit_number)))
        )
        commit.writes = {
            day: [Write(*write) for write in commit.writes[day]]
            for day in commit.writes
        }
        return commit

    def _commit(self, write_id: int, apply_change: Callable[[_Commit], bool]) -> bool:
        """Commit a change on top of the latest commit, retrying on conflict.

        Abort and return False if ``apply_change`` returns False.
        """
        while True:
            commit = self._latest()
            commit.number += 1
            commit.last_write = max(commit.last_write, write_id)
            if not apply_change(commit):
                return False
            if self.folder.create_text(
                _commit_path(commit.number), json.dumps(asdict(commit))
            ):
                return True


def _commit_path(commit_number: int) -> str:
    return f"_commits/{commit_number:010d}.json"


def _day_start_minute(day: str) -> int:
    # Unlike Python dates, NumPy dates support the out-of-range years a faulty clock can report.
    return int(np.datetime64(day, "m").astype(int))


def _day_overlaps_spans(day: str, spans: Sequence[Span]) -> bool:
    day_start = _day_start_minute(day)
    return any(
        span.first < day_start + MINUTES_PER_DAY and span.last >= day_start
        for span in spans
    )
