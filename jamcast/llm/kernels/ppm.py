"""Prediction by partial matching, with escape method C and symbol exclusion (Moffat, 1990).

An *n-gram* is a byte and the ``order`` bytes before it, packed into an integer with the predicted
byte in the lowest position. The n-gram counts are the leaves of the context trie, and masking off
the high bytes gives the shorter contexts closer to the root.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from jamcast.llm.kernels.ragged import (
    to_list_array,
    list_offsets,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from jamcast.llm.kernels.text import Texts

# Words never contain a newline, so it is safe as both the end-of-text marker and context padding.
END_OF_TEXT = "\n"


def split_words(column: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters and split each text on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(column))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return to_list_array(words.flatten(), list_offsets(words))


def extract_ngrams(words: pa.ListArray, order: int) -> pa.ListArray:
    """Return one n-gram per byte of the space-joined words, plus one for the end-of-text marker."""
    texts = Texts(
        pc.binary_join_element_wise(
            END_OF_TEXT * order, pc.binary_join(words, " "), END_OF_TEXT, ""
        )
    )
    is_complete = np.ones(len(texts.data), bool)
    is_complete[
        concat_ranges(texts.offsets[1:] - order, np.full(len(words), order))
    ] = False
    ngrams = texts.octets[:-1][is_complete].byteswap(inplace=True)
    ngrams >>= 8 * (7 - order)
    return to_list_array(
        ngrams.view(np.int64), lengths_to_offsets(np.diff(texts.offsets) - order)
    )


def log_probabilities(
    queries: np.ndarray,
    ngrams: np.ndarray,
    counts: np.ndarray,
    bigram_counts: np.ndarray,
    order: int,
) -> np.ndarray:
    """Return the log10 probability of the last byte of each n-gram in ``queries``.

    ``ngrams`` and ``counts`` must contain the full subtrees under the last two context bytes of the
    queries. ``bigram_counts`` is the top of the trie: the count of every byte bigram.

    A byte seen in a context was also seen in all shorter ones. Excluding the bytes of the next
    longer context therefore excludes those of all longer ones.
    """
    result = np.zeros(len(queries))
    is_pending = np.ones(len(queries), bool)
    longer_ngrams = np.empty(0, np.int64)
    for length in range(order, -1, -1):
        if length == 1:
            ngrams = np.flatnonzero(bigram_counts)
            counts = bigram_counts[ngrams]
        mask = 256 ** (length + 1) - 1
        ngrams, codes = np.unique(ngrams & mask, return_inverse=True)
        counts = np.bincount(codes, counts, len(ngrams))
        count, _ = _sum_and_count_by_key(ngrams, counts, queries & mask)
        total, n_seen = _sum_and_count_by_key(
            ngrams >> 8, counts, (queries & mask) >> 8
        )
        excluded_counts, _ = _sum_and_count_by_key(ngrams, counts, longer_ngrams & mask)
        excluded_total, n_excluded = _sum_and_count_by_key(
            longer_ngrams >> 8, excluded_counts, queries >> 8 & mask
        )

        n_symbols = n_seen - n_excluded
        is_scored = is_pending & (n_symbols > 0)
        mass = np.where(count > 0, count, n_symbols)
        result[is_scored] += np.log10(
            mass[is_scored] / (total - excluded_total + n_symbols)[is_scored]
        )
        is_pending &= count == 0
        longer_ngrams = ngrams
    result[is_pending] -= np.log10(256 - n_seen[is_pending])
    return result


def adaptive_log_probabilities(ngrams: pa.ListArray, order: int) -> np.ndarray:
    """Return each text's log10 probability under its own trie, updated after each byte is coded.

    The trie's counts at any position equal the number of matching events before it, so all
    positions can be scored at once, from the longest context to the shortest.
    """
    keys = ngrams.flatten().to_numpy()
    text_indices = parent_indices(list_offsets(ngrams))
    n, symbols = len(keys), keys & 0xFF
    positions = pending = np.arange(n)
    result = np.zeros(n)
    # For each pending position, the bytes excluded by its longer context are a slice of `excluded`.
    excluded = symbols[:0]
    first_excluded = np.zeros(n, int)
    n_excluded = np.zeros(n, int)
    for length in range(order, -1, -1):
        prefix_codes = pd.factorize((keys >> 8) & (256**length - 1))[0]
        contexts = pd.factorize(prefix_codes * len(ngrams) + text_indices)[0]
        leaves = contexts << 8 | symbols
        first_positions = np.unique(leaves, return_index=True)[1]
        leaf_index = _EventIndex(leaves, positions, n)
        new_symbol_index = _EventIndex(contexts[first_positions], first_positions, n)
        _, total = _EventIndex(contexts, positions, n).before(
            contexts[pending], pending
        )
        _, count = leaf_index.before(leaves[pending], pending)
        first_seen, n_seen = new_symbol_index.before(contexts[pending], pending)
        for rank in range(n_excluded.max(initial=0)):
            rows = np.flatnonzero(n_excluded > rank)
            sibling = (
                contexts[pending[rows]] << 8 | excluded[first_excluded[rows] + rank]
            )
            total[rows] -= leaf_index.before(sibling, pending[rows])[1]

        n_symbols = n_seen - n_excluded
        is_escape = count == 0
        is_scored = n_symbols > 0
        mass = np.where(is_escape, n_symbols, count)
        result[pending[is_scored]] += np.log10(
            mass[is_scored] / (total + n_symbols)[is_scored]
        )
        pending = pending[is_escape]
        first_excluded = first_seen[is_escape]
        n_excluded = n_seen[is_escape]
        excluded = symbols[new_symbol_index.positions()]
    result[pending] -= np.log10(256 - n_excluded)
    return np.bincount(text_indices, result, len(ngrams))


class _EventIndex:
    """Events sorted by (key, position), for range lookups of a key's events before a position."""

    def __init__(
        self, keys: np.ndarray, positions: np.ndarray, n_positions: int
    ) -> None:
        if (int(keys.max(initial=0)) + 1) * n_positions >= 2**63:
            raise OverflowError(
                "The text has too many contexts to be scored adaptively."
            )
        self._n_positions = n_positions
        self._stamps = np.sort(keys * n_positions + positions)

    def before(
        self, keys: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and count of each key's events before the given position."""
        lower_bounds = keys * self._n_positions
        starts = np.searchsorted(self._stamps, lower_bounds)
        return starts, np.searchsorted(self._stamps, lower_bounds + positions) - starts

    def positions(self) -> np.ndarray:
        """Return the positions of all events in index order."""
        return self._stamps % self._n_positions


def _sum_and_count_by_key(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sum and count of values for each query key. ``keys`` must be sorted ascending."""
    starts = np.searchsorted(keys, queries)
    ends = np.searchsorted(keys, queries, "right")
    prefix_sums = np.append(0.0, np.cumsum(values))
    return prefix_sums[ends] - prefix_sums[starts], ends - starts
