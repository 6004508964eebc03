"""Shingle sets, MinHash half keys, and exact Jaccard comparison of the sets in a pair of tiles."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa

from jamcast.llm.kernels.ragged import (
    to_list_array,
    to_struct_array,
    run_start_mask,
    list_offsets,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
)
from jamcast.llm.kernels.text import GOLDEN_RATIO_64, Texts, mix64, window_hashes

HASHES_PER_HALF_KEY = 3

_COLUMNS_PER_PRODUCT = 2048


def shingle_sets(column: pa.Array, width: int) -> pa.ListArray:
    """Return each text's sorted, distinct shingle hashes.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    texts = Texts(column, lower_ascii=True)
    starts, ends, word_offsets = texts.words()
    n_words = np.diff(word_offsets)
    # Zero-pad the end of each text so that shingles do not cross text boundaries.
    padded_offsets = lengths_to_offsets(n_words + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = texts.hash(starts, ends)
    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    hashes = mix64(
        window_hashes(padded, width)[concat_ranges(padded_offsets[:-1], n_windows)]
    ).view(np.int64)
    offsets = lengths_to_offsets(n_windows)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    distinct = np.flatnonzero(run_start_mask(hashes, parent_indices(offsets)))
    return to_list_array(hashes[distinct], np.searchsorted(distinct, offsets))


def compute_minhash_sketch(
    column: pa.Array, width: int, n_half_keys: int
) -> pa.StructArray:
    """Compute the size, 128-bit digest and MinHash half keys of each text's shingle set."""
    sets = shingle_sets(column, width)
    hashes = sets.values.to_numpy()
    offsets = list_offsets(sets)
    low = hashes.astype(np.uint32)
    high = (hashes >> 32).astype(np.uint32)
    seeds = mix64(
        np.arange(1, n_half_keys * HASHES_PER_HALF_KEY + 1, dtype=np.uint64)
        * GOLDEN_RATIO_64
    )
    keys = np.tile(seeds[:n_half_keys, None], len(column))
    permuted = np.empty_like(low)
    for i, multiplier in enumerate(seeds.astype(np.uint32) | 1):
        np.add(np.multiply(low, multiplier, out=permuted), high, out=permuted)
        row = i % n_half_keys
        keys[row] = mix64(keys[row] + reduce_lists(np.minimum, permuted, offsets))
    digests = [
        hashlib.blake2b(part, digest_size=16).digest()
        for part in np.split(hashes, offsets[1:])
    ]
    return to_struct_array(
        n_shingles=np.diff(offsets),
        set_id=pa.array(digests[:-1], pa.binary()),
        half_keys=to_list_array(
            keys.T.ravel().view(np.int64), np.arange(len(offsets)) * n_half_keys
        ),
    )


def link_tiles(tiles: pa.Table, threshold_pct: int) -> pa.Table:
    """Return a spanning forest over labels of Jaccard-similar sets in one tile or between two."""
    is_second = tiles["is_second"].to_numpy()
    left = np.flatnonzero(~is_second)
    right = np.flatnonzero(is_second)
    right = right if len(right) else left
    sets = tiles["shingles"].combine_chunks()
    sizes = np.diff(list_offsets(sets))
    intersections = _intersection_sizes(
        sets.take(left), sets.take(right), same=right is left
    )
    rows, columns = np.nonzero(
        100 * intersections
        >= threshold_pct * (sizes[left, None] + sizes[right] - intersections)
    )

    labels, codes = np.unique(tiles["label"].to_numpy(), return_inverse=True)
    src = codes[left[rows]]
    dst = codes[right[columns]]
    root = np.arange(len(labels))
    while len(src):
        np.maximum.at(root, np.minimum(src, dst), np.maximum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    is_non_root = labels != labels[root]
    return pa.table({"src": labels[root][is_non_root], "dst": labels[is_non_root]})


def _intersection_sizes(
    left: pa.ListArray, right: pa.ListArray, same: bool
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices.

    Only shingles that occur in at least two different sets are counted.
    """
    values = pd.Index(left.values.to_numpy())
    shared = values[
        values.duplicated() if same else values.isin(right.values.to_numpy())
    ].unique()
    sides = []
    for sets in (left, right):
        columns = shared.get_indexer(sets.values.to_numpy())
        order = np.argsort(columns)
        sides.append(
            (len(sets), parent_indices(list_offsets(sets))[order], columns[order])
        )
    intersections = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared), _COLUMNS_PER_PRODUCT):
        n_columns = min(_COLUMNS_PER_PRODUCT, len(shared) - start)
        matrices = []
        for n_rows, rows, columns in sides:
            block = slice(*np.searchsorted(columns, [start, start + n_columns]))
            matrices.append(np.zeros((n_rows, n_columns), np.float32))
            matrices[-1][rows[block], columns[block] - start] = 1
        intersections += (matrices[0] @ matrices[1].T).astype(np.int64)
    return intersections
