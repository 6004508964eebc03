"""Vectorized conversions between Arrow list columns and NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
TableFunction = Callable[[pa.Table], pa.Table]


def flatten_to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a column of any nesting depth to a 1-D array in row order. Nulls become NaN."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    while pa.types.is_list(column.type):
        column = column.flatten()
    return column.to_numpy(zero_copy_only=False)


def to_speed_matrix(blocks: pa.ListArray, length: int) -> np.ndarray:
    """Convert speed blocks to a matrix with one row per block. Missing minutes or blocks are NaN."""
    matrix = np.full((len(blocks), length), np.nan)
    matrix[flatten_to_numpy(blocks.is_valid())] = flatten_to_numpy(blocks).reshape(
        -1, length
    )
    return matrix


def to_arrow_column(values: np.ndarray | list) -> pa.Array:
    """Convert an array to an Arrow column. Axis 0 becomes rows and other axes become nested lists."""
    values = np.asarray(values)
    column = pa.array(values.ravel())
    for axis in reversed(range(1, values.ndim)):
        n_lists = int(np.prod(values.shape[:axis]))
        offsets = np.arange(n_lists + 1, dtype=np.int32) * values.shape[axis]
        column = pa.ListArray.from_arrays(offsets, column)
    return column


def build_keyed_table(
    source: pa.Table | pa.RecordBatch,
    keys: Sequence[str],
    row_indices: np.ndarray | Sequence[int] = (0,),
    **values: np.ndarray | list,
) -> pa.Table:
    """Build a table from the ``keys`` of ``source`` at ``row_indices``, followed by ``values``."""

    def take_key_column(name: str) -> pa.Array:
        column = source.column(name).take(np.asarray(row_indices, np.int64))
        # Spark sends timestamps in the session time zone but expects them back in UTC.
        is_timestamp = pa.types.is_timestamp(column.type)
        return column.cast(pa.timestamp("us", "UTC")) if is_timestamp else column

    columns = {name: take_key_column(name) for name in keys}
    return pa.table(
        columns | {name: to_arrow_column(value) for name, value in values.items()}
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield single-row batches. Intended for rows that each hold a full matrix."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1)


def group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal keys. Keys must be non-null."""
    changes = [
        flatten_to_numpy(pc.not_equal(table[key][1:], table[key][:-1])) for key in keys
    ]
    return np.flatnonzero(np.concatenate([[True], np.any(changes, axis=0)]))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch key-sorted input into tables of about ``target_bytes`` without splitting groups."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            table = pa.Table.from_batches(buffered)
            if last_start := group_starts(table, keys)[-1]:
                yield table.slice(0, last_start)
            buffered = table.slice(last_start).to_batches()
            buffered_bytes = 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def reduce_sums(batches: Iterable[pa.RecordBatch]) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return a group's last batch (for its keys) and the element-wise total of all its ``sums``."""
    total = 0.0
    for batch in batches:
        total = total + flatten_to_numpy(batch.column("sums")).reshape(
            batch.num_rows, -1
        ).sum(axis=0)
    return batch, total


def make_sum_reducer(keys: Sequence[str]) -> BatchFunction:
    """Build a grouped map function that reduces ``sums`` to one row, one batch at a time."""

    def reduce_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, total = reduce_sums(batches)
        yield from build_keyed_table(source, keys, sums=[total]).to_batches()

    return reduce_group
