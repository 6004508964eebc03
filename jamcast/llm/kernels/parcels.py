"""Batch small fixed-width records into compressed blocks for shuffling.

A task writes all its records for one destination partition as a single *shuffle block*. This avoids
Spark's per-row overhead, and splitting records into byte planes compresses sorted and small-valued
fields well. When a high partition count produces very small blocks, they are stored uncompressed,
so a record never costs more than an ordinary row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from jamcast.llm.kernels.ragged import lengths_to_offsets, concat_ranges, run_offsets
from jamcast.llm.kernels.text import Texts, mix64

SHUFFLE_BLOCK_SCHEMA = "destination int, sender int, n_records int, content binary"
MIN_RECORDS_TO_COMPRESS = 32

_CODEC = "zstd"
_HEADER_BYTES = 8


def hash_partition(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    """Hash integer keys to uniformly distributed partition IDs."""
    scaled = (mix64(keys.astype(np.uint64)) >> 32) * np.uint64(n_partitions) >> 32
    return scaled.astype(np.min_scalar_type(n_partitions))


def serialize_records(records: np.ndarray) -> bytes:
    """Serialize records as a record-count header followed by compressed byte planes."""
    planes = (
        np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize).T
    )
    compressed = pa.compress(np.ascontiguousarray(planes).ravel(), _CODEC, asbytes=True)
    return len(records).to_bytes(_HEADER_BYTES) + compressed


def deserialize_records(content: bytes, dtype: np.dtype) -> np.ndarray:
    """Decode records written by ``serialize_records``."""
    n_records = int.from_bytes(content[:_HEADER_BYTES])
    width = np.dtype(dtype).itemsize
    planes = pa.decompress(
        memoryview(content)[_HEADER_BYTES:], n_records * width, _CODEC
    )
    return (
        np.frombuffer(planes, np.uint8)
        .reshape(width, n_records)
        .T.flatten()
        .view(dtype)
    )


def build_shuffle_blocks(
    destinations: np.ndarray, sender: int, n_records: np.ndarray, contents: pa.Array
) -> pa.Table:
    """Build a table of blocks matching ``SHUFFLE_BLOCK_SCHEMA``."""
    return pa.table(
        {
            "destination": destinations.astype(np.int32),
            "sender": np.full(len(contents), sender, np.int32),
            "n_records": n_records.astype(np.int32),
            "content": contents,
        }
    )


def partition_records(
    records: np.ndarray, destinations: np.ndarray, sender: int = 0
) -> pa.Table:
    """Group records into one shuffle block per destination, preserving order within each block."""
    order = np.argsort(destinations, kind="stable")
    offsets = run_offsets(destinations[order])
    starts, counts = offsets[:-1], np.diff(offsets)
    small, large = _split_by_size(counts)
    raw_bytes = records.take(order[concat_ranges(starts[small], counts[small])]).view(
        np.uint8
    )
    byte_offsets = lengths_to_offsets(counts[small] * records.itemsize).astype(np.int32)
    compressed = [
        serialize_records(records.take(order[offsets[i] : offsets[i + 1]]))
        for i in large
    ]
    contents = [
        pa.Array.from_buffers(
            pa.binary(),
            len(small),
            [None, *map(pa.py_buffer, (byte_offsets, raw_bytes))],
        ),
        pa.array(compressed, pa.binary()),
    ]
    block_order = np.concatenate([small, large])
    block_destinations = destinations[order[starts[block_order]]]
    return build_shuffle_blocks(
        block_destinations, sender, counts[block_order], pa.concat_arrays(contents)
    )


def read_shuffle_blocks(
    blocks: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode shuffle blocks and return their records, sorted by sender, and each one's sender."""
    blocks = blocks.sort_by("sender")
    contents = blocks["content"].combine_chunks()
    counts = blocks["n_records"].to_numpy()
    offsets = lengths_to_offsets(counts)
    records = np.empty(offsets[-1], (np.void, np.dtype(dtype).itemsize))
    small, large = _split_by_size(counts)
    raw_bytes = Texts(contents.take(small)).data
    records[concat_ranges(offsets[small], counts[small])] = raw_bytes.view(
        records.dtype
    )
    for i in large:
        records[offsets[i] : offsets[i + 1]] = deserialize_records(
            contents[i].as_py(), records.dtype
        )
    return records.view(dtype), np.repeat(blocks["sender"].to_numpy(), counts)


def _split_by_size(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_small = counts < MIN_RECORDS_TO_COMPRESS
    return np.flatnonzero(is_small), np.flatnonzero(~is_small)
