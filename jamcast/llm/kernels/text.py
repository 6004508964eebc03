"""Vectorized word splitting and hashing over raw UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jamcast.llm.kernels.ragged import lengths_to_offsets, concat_ranges

SLICE_BYTES = 2**20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges in text order. The ranges of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Texts:
    """A string column as one contiguous byte buffer. Nulls are treated as empty strings."""

    def __init__(self, column: pa.Array, lower_ascii: bool = False) -> None:
        column = pc.ascii_lower(column) if lower_ascii else column
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, content = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        content = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]]
        padded = np.concatenate([content, np.zeros(8, np.uint8)])
        self.offsets = offsets - offsets[0]
        self.data = padded[:-8]
        # Strided view that reads the eight bytes at each position as a little-endian uint64.
        self.octets = np.ndarray(len(content) + 1, "<u8", padded, strides=(1,))

    def is_word_byte(self) -> np.ndarray:
        """Return a mask that is False for ASCII whitespace (space, and tab to carriage return)."""
        return (self.data != 32) & (self.data - np.uint8(9) > 4)

    def starts_character(self) -> np.ndarray:
        """Return a mask that is True for the first byte of each code point."""
        return self.data & 0xC0 != 0x80

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(self.is_word_byte())

    def head(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes from each start position as a uint64."""
        return self.octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each range."""
        lengths = ends - starts
        hashes = mix64(
            self.head(starts, lengths) - lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_ranges = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_ranges] - 1) >> 3
        block_indices = concat_ranges(1, n_tail_blocks)
        positions = np.repeat(starts[long_ranges], n_tail_blocks) + 8 * block_indices
        blocks = self.head(
            positions, np.repeat(ends[long_ranges], n_tail_blocks) - positions
        )
        blocks += block_indices.view(np.uint64) * GOLDEN_RATIO_64
        hashes[long_ranges] += np.add.reduceat(
            mix64(blocks), lengths_to_offsets(n_tail_blocks)[:-1]
        )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    result = hashes[:n_windows].copy()
    for offset in range(1, width):
        result ^= result >> 29
        result *= GOLDEN_RATIO_64
        result += hashes[offset : offset + n_windows]
    return result


def iter_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` bytes or list values, without splitting rows."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(column).fill_null(0).to_numpy())
    boundaries = (np.flatnonzero(np.diff(offsets[:-1] // size)) + 1).tolist()
    for start, stop in zip([0, *boundaries], [*boundaries, len(column)]):
        yield column[start:stop]
