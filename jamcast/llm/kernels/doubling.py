"""The two stages of each round of distributed prefix doubling (Manber and Myers, 1993).

A *block* holds text spans and the current rank of their positions. It pairs each rank with the
rank at a given offset ahead, then shuffles the deduplicated pairs to *buckets*. A bucket sorts its
pairs and returns their dense ranks, which represent prefixes extended by that offset. Ranks are
only compared for equality, so pairs are hash-partitioned, which keeps buckets balanced. Positions
whose prefix occurs in no other document are discarded (Dementiev et al., "Better external memory
suffix array construction", 2008).

Every stage sorts its input first, so the output is deterministic when a lost task is recomputed.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from jamcast.llm.kernels.parcels import (
    hash_partition,
    serialize_records,
    build_shuffle_blocks,
    read_shuffle_blocks,
    partition_records,
    deserialize_records,
)
from jamcast.llm.kernels.ragged import lengths_to_offsets, concat_ranges, run_offsets
from jamcast.llm.kernels.text import GOLDEN_RATIO_64, Texts

# The initial rank of a position is its leading bytes read as an integer.
FIRST_PREFIX_BYTES = 8

PAIR_DTYPE = np.dtype(
    [("left", "u8"), ("right", "u8"), ("first_doc", "i8"), ("in_several", "?")]
)
SPAN_DTYPE = np.dtype(
    [("doc_id", "i8"), ("variant", "i8"), ("start", "i4"), ("n_bytes", "i4")]
)
REPEATS_SCHEMA = "doc_id long, variant long, start int, n_windows int"

_UNIQUE = 0
# Sentinel sender id for the shuffle row that carries a block's state to the next round.
_STATE = -1


def doubling_offsets(width: int) -> list[int]:
    """Return each round's offset, capping the last so the prefix length is exactly ``width``."""
    offsets, prefix_length = [], FIRST_PREFIX_BYTES
    while prefix_length < width:
        offsets.append(min(prefix_length, width - prefix_length))
        prefix_length += offsets[-1]
    return offsets


@dataclass
class _Block:
    """Block state: concatenated spans, candidate duplicate windows and the last emitted pairs."""

    number: int
    stretches: np.ndarray
    is_open: np.ndarray
    pair_numbers: np.ndarray | None = None
    pair_buckets: np.ndarray | None = None

    def positions(self, remaining_offsets: list[int]) -> np.ndarray:
        """Return the positions whose ranks the candidate windows need in the remaining rounds."""
        is_needed = self.is_open.copy()
        for offset in remaining_offsets:
            is_needed[offset:] |= is_needed[:-offset]
        return np.flatnonzero(is_needed)

    def send_pairs(
        self, ranks: np.ndarray, offsets: list[int], n_buckets: int
    ) -> pa.Table:
        """Emit the block state and the distinct rank pairs for the round using ``offsets[0]``."""
        positions = self.positions(offsets[1:])
        codes, n_codes = _factorize(ranks)
        self.pair_numbers, n_pairs = _factorize(
            codes[positions] * np.int64(n_codes) + codes[positions + offsets[0]]
        )
        # Spans are sorted by doc_id, so a pair's first and last positions give its min and max id.
        first_pos = np.full(n_pairs, len(ranks))
        last_pos = np.zeros(n_pairs, np.int64)
        np.minimum.at(first_pos, self.pair_numbers, positions)
        np.maximum.at(last_pos, self.pair_numbers, positions)
        doc_ids = np.repeat(self.stretches["doc_id"], self.stretches["n_bytes"])
        pairs = np.empty(n_pairs, PAIR_DTYPE)
        pairs["left"], pairs["right"] = ranks[first_pos], ranks[first_pos + offsets[0]]
        pairs["first_doc"], pairs["in_several"] = (
            doc_ids[first_pos],
            doc_ids[first_pos] != doc_ids[last_pos],
        )
        self.pair_buckets = hash_partition(_hash_pairs(pairs), n_buckets)
        pair_deltas = np.diff(self.pair_numbers, prepend=np.int32(0))
        arrays = self.stretches, self.is_open, pair_deltas, self.pair_buckets
        state = pickle.dumps(
            [(serialize_records(array), array.dtype) for array in arrays]
        )
        state_row = build_shuffle_blocks(
            np.array([self.number]), _STATE, np.zeros(1), pa.array([state])
        )
        return pa.concat_tables(
            [state_row, partition_records(pairs, self.pair_buckets, self.number)]
        )


def start_block(rows: pa.Table, width: int, n_buckets: int) -> pa.Table:
    """Initialize ranks from each position's leading bytes and emit the first round's pairs."""
    rows = rows.sort_by([(key, "ascending") for key in ("doc_id", "variant", "start")])
    texts = Texts(rows["content"].combine_chunks())
    spans = np.empty(len(rows), SPAN_DTYPE)
    for key in ("doc_id", "variant", "start"):
        spans[key] = rows[key].to_numpy()
    spans["n_bytes"] = np.diff(texts.offsets)
    is_candidate = np.zeros(len(texts.data), bool)
    is_candidate[concat_ranges(texts.offsets[:-1], spans["n_bytes"] - width + 1)] = True
    block = _Block(rows["block"][0].as_py(), spans, is_candidate)
    return block.send_pairs(
        texts.octets[:-1].copy(), doubling_offsets(width), n_buckets
    )


def rank_pairs(rows: pa.Table, is_last_round: bool) -> pa.Table:
    """Sort a bucket's pairs and return each one's new rank, or its min doc_id in the last round."""
    bucket = rows["destination"][0].as_py()
    is_state = pc.equal(rows["sender"], _STATE)
    pairs, senders = read_shuffle_blocks(rows.filter(pc.invert(is_state)), PAIR_DTYPE)
    order = np.lexsort([pairs["right"], pairs["left"]])
    pairs = pairs.take(order)
    offsets = run_offsets(pairs["left"], pairs["right"])
    values = np.minimum.reduceat(pairs["first_doc"], offsets[:-1])
    if not is_last_round:
        in_multiple_docs = np.logical_or.reduceat(pairs["in_several"], offsets[:-1])
        in_multiple_docs |= values != np.maximum.reduceat(
            pairs["first_doc"], offsets[:-1]
        )
        values = np.where(
            in_multiple_docs, (bucket << 32) + np.cumsum(in_multiple_docs), _UNIQUE
        )
    results = np.empty(len(pairs), np.int64)
    results[order] = np.repeat(values, np.diff(offsets))
    responses = partition_records(
        results, senders.astype(np.min_scalar_type(senders.max(initial=0))), bucket
    )
    return pa.concat_tables([rows.filter(is_state).cast(responses.schema), responses])


def double_block(rows: pa.Table, offsets: list[int], n_buckets: int) -> pa.Table:
    """Update ranks, prune windows with a substring unique to one document, and emit new pairs."""
    block, new_ranks = _restore_block(rows)
    ranks = np.full(len(block.is_open), _UNIQUE, np.uint64)
    ranks[block.positions(offsets)] = new_ranks
    is_candidate = ranks != _UNIQUE
    for offset in offsets:
        is_candidate[:-offset] &= is_candidate[offset:]
    block.is_open &= is_candidate
    return (
        block.send_pairs(ranks, offsets, n_buckets) if block.is_open.any() else rows[:0]
    )


def finish_block(rows: pa.Table) -> pa.Table:
    """Return runs of consecutive windows that duplicate text from an earlier document."""
    block, first_doc_ids = _restore_block(rows)
    positions = block.positions([])
    offsets = lengths_to_offsets(block.stretches["n_bytes"])
    span_indices = np.searchsorted(offsets, positions, "right") - 1
    is_duplicate = first_doc_ids < block.stretches["doc_id"][span_indices]
    positions = positions[is_duplicate]
    span_indices = span_indices[is_duplicate]
    run_bounds = run_offsets(positions - np.arange(len(positions)))
    positions = positions[run_bounds[:-1]]
    span_indices = span_indices[run_bounds[:-1]]
    spans = block.stretches.take(span_indices)
    return pa.table(
        {
            "doc_id": spans["doc_id"],
            "variant": spans["variant"],
            "start": (spans["start"] + positions - offsets[span_indices]).astype(
                np.int32
            ),
            "n_windows": np.diff(run_bounds).astype(np.int32),
        }
    )


def _restore_block(rows: pa.Table) -> tuple[_Block, np.ndarray]:
    """Deserialize the previous round's block state and the result for each requested position."""
    is_state = pc.equal(rows["sender"], _STATE)
    serialized = pickle.loads(rows.filter(is_state)["content"][0].as_py())
    spans, is_candidate, pair_deltas, pair_buckets = (
        deserialize_records(*array) for array in serialized
    )
    results = np.empty(len(pair_buckets), np.int64)
    responses, _ = read_shuffle_blocks(rows.filter(pc.invert(is_state)), np.int64)
    results[np.argsort(pair_buckets, kind="stable")] = responses
    return (
        _Block(rows["destination"][0].as_py(), spans, is_candidate),
        results[np.cumsum(pair_deltas)],
    )


def _hash_pairs(pairs: np.ndarray) -> np.ndarray:
    left_hash = pairs["left"] * GOLDEN_RATIO_64
    return (left_hash ^ left_hash >> 29) * GOLDEN_RATIO_64 + pairs["right"]


def _factorize(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Return integer codes assigned in order of first appearance, and the distinct count."""
    codes, uniques = pd.factorize(values.view(np.uint64) * GOLDEN_RATIO_64)
    return codes.astype(np.int32), len(uniques)
