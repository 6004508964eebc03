"""Plan sequence packing from a histogram of chunk lengths. Cost depends only on sequence capacity.

Based on Krell et al., "Efficient sequence packing without cross-contamination", 2021.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAX_CANDIDATES = 500_000
PATTERNS_PER_LENGTH = 6
SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "times",
    "first_offset",
]

_COARSE_STEPS = 60
_FINE_STEPS = 600


class Pattern(NamedTuple):
    """A layout shared by ``repeats`` sequences. ``parts`` holds (chunk length, count) pairs."""

    parts: tuple[tuple[int, int], ...]
    repeats: int


def plan_patterns(histogram: np.ndarray) -> list[Pattern]:
    """Return patterns with exactly ``histogram[n]`` slots of each length ``n`` up to capacity."""
    candidates = enumerate_patterns(histogram)
    repeats = fit_repeats(candidates, histogram, _COARSE_STEPS)
    if repeats.any():
        # The solution is dense. A small sample of candidates, weighted by it, fits just as well.
        n_samples = PATTERNS_PER_LENGTH * np.count_nonzero(histogram)
        candidates = candidates[
            _round_cumulative(repeats * n_samples / repeats.sum()) > 0
        ]
        repeats = fit_repeats(candidates, histogram, _FINE_STEPS)

    remaining = histogram.tolist()
    patterns = []
    rounded = _round_cumulative(repeats)
    for row in np.argsort(-repeats, kind="stable"):
        parts = tuple(Counter(filter(None, candidates[row].tolist())).items())
        if count := min(
            int(rounded[row]),
            *(remaining[length] // n_slots for length, n_slots in parts),
        ):
            patterns.append(Pattern(parts, count))
            for length, n_slots in parts:
                remaining[length] -= count * n_slots
    return patterns + best_fit_decreasing(remaining)


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Enumerate combinations of two or three observed lengths that fill a sequence exactly.

    Each row is in descending order and zero-padded. For large capacities, triples are evenly
    subsampled to about ``MAX_CANDIDATES``; chunks they miss are packed with the remainder.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram[:capacity])
    stride = 1 + len(lengths) ** 2 // 12 // MAX_CANDIDATES
    candidates = [np.empty((0, 3), np.int64)]
    for shortest in [0, *lengths[lengths <= capacity // 3]]:
        middle = lengths[(lengths >= shortest) & (2 * lengths <= capacity - shortest)]
        middle = middle[histogram[capacity - shortest - middle] > 0]
        middle = middle[shortest % stride :: stride] if shortest else middle
        candidates.append(
            np.c_[capacity - shortest - middle, middle, np.full(len(middle), shortest)]
        )
    return np.concatenate(candidates)


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, n_steps: int
) -> np.ndarray:
    """Fit pattern repeat counts to the histogram using weighted non-negative least squares.

    The multiplicative update of Daube-Witherspoon and Muehllehner (1986) keeps counts non-negative.
    Long chunks get the highest weights, because leftover short chunks still pack efficiently.
    """
    lengths = np.arange(len(histogram))
    weights = (lengths / lengths[-1]) ** 2 / np.maximum(histogram, 1)
    slots = np.ascontiguousarray(patterns.T)
    target = (weights * histogram)[slots].sum(axis=0)
    repeats = np.where(slots > 0, histogram[slots] / max(histogram.sum(), 1), 1.0).prod(
        axis=0
    )
    for _ in range(n_steps):
        fitted = sum(np.bincount(slot, repeats, len(histogram)) for slot in slots)
        repeats *= target / (weights * fitted)[slots].sum(axis=0)
    return repeats


def best_fit_decreasing(histogram: list[int]) -> list[Pattern]:
    """Pack chunks, longest first, into the tightest fit. Identical sequences are filled in bulk."""
    capacity = len(histogram) - 1
    bins = [(capacity, Pattern((), sum(histogram)))]
    for length in range(capacity, 0, -1):
        n_chunks = histogram[length]
        while n_chunks:
            free_space, (parts, repeats) = bins.pop(bisect_left(bins, (length,)))
            n_slots = min(free_space // length, n_chunks)
            n_filled = min(repeats, n_chunks // n_slots)
            n_chunks -= n_filled * n_slots
            insort(
                bins,
                (
                    free_space - n_slots * length,
                    Pattern((*parts, (length, n_slots)), n_filled),
                ),
            )
            if n_filled < repeats:
                insort(bins, (free_space, Pattern(parts, repeats - n_filled)))
    return [pattern for _, pattern in bins if pattern.parts]


def build_slot_table(patterns: list[Pattern]) -> pa.Table:
    """Build a lookup table that assigns chunks to slots by length and rank within that length.

    Ranks in ``[first_rank, end_rank)`` fill consecutive sequences from ``first_sequence``, with
    ``times`` chunks per sequence, starting at ``first_offset``.
    """
    slots, ranks, sequence = [], Counter(), 0
    for parts, repeats in patterns:
        offset = 0
        for length, n_slots in parts:
            end_rank = ranks[length] + repeats * n_slots
            slots.append((length, ranks[length], end_rank, sequence, n_slots, offset))
            ranks[length] = end_rank
            offset += length * n_slots
        sequence += repeats
    return pa.table(list(np.array(slots, np.int64).T), SLOT_COLUMNS)


def _round_cumulative(values: np.ndarray) -> np.ndarray:
    """Round values so that every cumulative sum stays within 0.5 of its exact value."""
    return np.diff(np.round(np.cumsum(values)), prepend=0).astype(np.int64)
