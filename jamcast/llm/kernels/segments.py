"""Select the text positions whose suffixes need to be ranked.

A *window* is the ``width`` bytes starting at a position. Its *anchor* is a minimizer: a substring
chosen only by content, so equal windows have equal anchors (Roberts et al., "Reducing storage
requirements for biological sequence comparison", 2004). Consecutive windows with the same anchor
form a *segment*. A segment needs no ranking unless a different segment shares its anchor, and an
exact duplicate of a segment in an earlier document is represented by that earlier segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from jamcast.llm.kernels.parcels import (
    hash_partition,
    read_shuffle_blocks,
    partition_records,
)
from jamcast.llm.kernels.ragged import (
    to_list_array,
    to_struct_array,
    run_start_mask,
    concat_ranges,
    run_offsets,
)
from jamcast.llm.kernels.text import GOLDEN_RATIO_64, Texts, iter_slices

PLACE = np.dtype(
    [
        ("doc_id", "i8"),
        ("variant", "i8"),
        ("start", "i4"),
        ("n_windows", "u2"),
        ("state", "u1"),
    ]
)
SEGMENT = np.dtype([("anchor", "u4"), ("digest", "u8"), ("place", PLACE)])
VERDICT = np.dtype([("anchor", "u4"), ("place", PLACE)])
UNDECIDED, COPY, CONTESTED = range(3)

RUNS_SCHEMA = (
    "doc_id long, variant long, "
    "runs array<struct<start: int, n_windows: int, is_copy: boolean, anchor: long>>"
)
BYTES_PER_DISPATCH = 2**22

_BYTES_PER_SCAN = 2**16
_MAX_FORMS_PER_DISPATCH = 4


def count_anchor_positions(width: int) -> int:
    """Return the number of candidate anchor start positions in a window."""
    return max(1, 3 * width // 8)


def find_segments(
    batches: Iterator[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Extract segments from documents and partition them into buckets by anchor.

    Segments that can be classified map-side are distributed evenly instead. This limits skew: each
    input slice sends a bucket only a few distinct segments per anchor, even for hot anchors.
    """
    for batch in batches:
        row_offset = 0
        for column in iter_slices(batch["text"], BYTES_PER_DISPATCH):
            texts = Texts(column)
            docs = batch.slice(row_offset, len(column))
            row_offset += len(column)
            for start in range(0, len(texts.data), 2 * BYTES_PER_DISPATCH):
                stop = min(start + 2 * BYTES_PER_DISPATCH, len(texts.data))
                yield from _partition_segments(
                    texts, docs, range(start, stop), width, n_buckets
                ).to_batches()


def judge_bucket(rows: pa.Table, n_buckets: int) -> pa.Table:
    """Classify a bucket's segments and repartition ``COPY`` and ``CONTESTED`` ones by document."""
    segments, _ = read_shuffle_blocks(rows, SEGMENT)
    locations = segments["place"]
    undecided = np.flatnonzero(locations["state"] == UNDECIDED)
    keys = (
        column[undecided]
        for column in (segments["anchor"], segments["digest"], locations["doc_id"])
    )
    shared, is_copy, _, n_distinct = _compare_segments(*keys)
    locations["state"][undecided[shared]] = np.where(
        is_copy, COPY, (n_distinct > 1) * CONTESTED
    )

    segments = segments.take(np.flatnonzero(locations["state"]))
    results = np.empty(len(segments), VERDICT)
    results["place"] = locations = segments["place"]
    results["anchor"] = segments["anchor"] * (locations["state"] == CONTESTED)
    return partition_records(
        results, hash_partition(locations["doc_id"] ^ locations["variant"], n_buckets)
    )


def gather_runs(rows: pa.Table) -> pa.Table:
    """Merge adjacent segments with the same state into ``runs`` for each document."""
    results, _ = read_shuffle_blocks(rows, VERDICT)
    locations = results["place"]
    results = results.take(
        np.lexsort([locations[key] for key in ("start", "variant", "doc_id")])
    )
    locations = results["place"]
    ends = locations["start"] + locations["n_windows"]
    run_starts = run_start_mask(
        locations["doc_id"], locations["variant"], locations["state"]
    )
    run_starts[1:] |= locations["start"][1:] != ends[:-1]
    run_starts = np.flatnonzero(run_starts)
    run_heads = locations.take(run_starts)
    runs = to_struct_array(
        start=run_heads["start"],
        n_windows=np.add.reduceat(locations["n_windows"], run_starts, dtype=np.int32),
        is_copy=run_heads["state"] == COPY,
        anchor=np.minimum.reduceat(results["anchor"], run_starts).astype(np.int64),
    )
    offsets = run_offsets(run_heads["doc_id"], run_heads["variant"])
    docs = run_heads.take(offsets[:-1])
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "variant": docs["variant"],
            "runs": to_list_array(runs, offsets),
        }
    )


def _partition_segments(
    texts: Texts, docs: pa.RecordBatch, byte_range: range, width: int, n_buckets: int
) -> pa.Table:
    scans = [
        _scan(texts, offset, min(offset + _BYTES_PER_SCAN, byte_range.stop), width)
        for offset in byte_range[::_BYTES_PER_SCAN]
    ]
    rows, starts, n_windows, anchors, digests = map(np.concatenate, zip(*scans))
    doc_ids, variants = (docs[key].to_numpy()[rows] for key in ("doc_id", "variant"))
    shared, is_copy, digest_rank, _ = _compare_segments(anchors, digests, doc_ids)
    states = np.zeros(len(rows), np.uint8)
    states[shared] = np.where(
        is_copy, COPY, (digest_rank >= _MAX_FORMS_PER_DISPATCH) * CONTESTED
    )

    segments = np.empty(len(rows), SEGMENT)
    segments["anchor"] = np.choose(states, [anchors, np.uint64(0), digests]) >> 32
    segments["digest"] = digests * (states == UNDECIDED)
    for name, values in zip(
        PLACE.names, (doc_ids, variants, starts, n_windows, states)
    ):
        segments["place"][name] = values
    salted_doc_keys = (doc_ids ^ variants).view(np.uint64) * GOLDEN_RATIO_64 + (
        starts >> 12
    ).view(np.uint64)
    return partition_records(
        segments, hash_partition(np.where(states, salted_doc_keys, anchors), n_buckets)
    )


def _scan(texts: Texts, start: int, stop: int, width: int) -> tuple[np.ndarray, ...]:
    """Return the text index, start, window count, anchor hash and digest per segment in a range."""
    n_candidates = count_anchor_positions(width)
    anchor_bytes = width - n_candidates + 1
    stop = max(start, min(stop, len(texts.data) - width + 1))
    # A position's priority is a hash of its first bytes, with the position itself in the low bits.
    priorities = texts.octets[start : stop + n_candidates - 1] << 8 * max(
        8 - anchor_bytes, 0
    )
    priorities ^= priorities >> 32
    priorities *= GOLDEN_RATIO_64
    priorities &= ~np.uint64(2**24 - 1)
    priorities |= np.arange(len(priorities), dtype=np.uint64)
    covered = 1
    while step := min(covered, n_candidates - covered):
        priorities = np.minimum(priorities[:-step], priorities[step:])
        covered += step
    anchor_starts = (priorities[: stop - start] & 2**24 - 1).view(np.int64)
    ends = (
        texts.offsets[slice(*np.searchsorted(texts.offsets, [start + 1, stop + width]))]
        - start
    )
    invalid_ranges = np.clip([ends - width + 1, ends], 0, len(anchor_starts))
    anchor_starts[
        concat_ranges(invalid_ranges[0], invalid_ranges[1] - invalid_ranges[0])
    ] = -1

    offsets = run_offsets(anchor_starts)
    valid = np.flatnonzero(anchor_starts[offsets[:-1]] >= 0)
    segment_starts = start + offsets[valid]
    n_windows = np.diff(offsets)[valid]
    rows = np.searchsorted(texts.offsets, segment_starts, "right") - 1
    octets = np.ascontiguousarray(texts.octets[start : stop + width])
    anchors = _hash_strings(
        octets, anchor_starts[offsets[valid]], anchor_bytes, anchor_bytes
    )
    digests = _hash_strings(
        octets, offsets[valid], n_windows + width - 1, n_candidates + width - 1
    )
    return rows, segment_starts - texts.offsets[rows], n_windows, anchors, digests


def _hash_strings(
    octets: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, max_length: int
) -> np.ndarray:
    """Hash strings of similar length, reading eight bytes at a time up to the end of each."""
    hashes = np.full(len(starts), lengths, np.uint64) * GOLDEN_RATIO_64
    tail_starts = starts + np.maximum(lengths - 8, 0)
    unused_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    for offset in range(0, max_length, 8):
        hashes ^= octets[np.minimum(starts + offset, tail_starts)] << unused_bits
        hashes ^= hashes >> 32
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> 29
        hashes *= GOLDEN_RATIO_64
    return hashes


def _compare_segments(
    anchors: np.ndarray, digests: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find segments that share an anchor and compare their digests.

    Return their indices and, for each one, whether an earlier document has the same segment, its
    index among the anchor's distinct digests, and the anchor's distinct digest count.
    """
    by_anchor = np.argsort(anchors)
    sizes = np.diff(run_offsets(anchors[by_anchor]))
    shared = by_anchor[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    # Codes are assigned in order of appearance, so each anchor's codes end up consecutive.
    codes, distinct = pd.factorize(digests[shared])
    offsets = run_offsets(anchors[shared])[:-1]
    codes, distinct = pd.factorize(np.repeat(offsets, sizes) * len(distinct) + codes)
    min_doc_ids = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids[shared])
    n_distinct = np.diff(codes[offsets], append=len(distinct))
    is_copy = doc_ids[shared] > min_doc_ids[codes]
    return (
        shared,
        is_copy,
        codes - np.repeat(codes[offsets], sizes),
        np.repeat(n_distinct, sizes),
    )
