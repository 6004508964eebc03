"""Document-level text metrics used by the quality rules."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa

from jamcast.llm.kernels.ragged import to_struct_array, parent_indices, reduce_lists
from jamcast.llm.kernels.text import GOLDEN_RATIO_64, Spans, Texts, window_hashes

REPEAT_WINDOW_WORDS = 5

# The ASCII characters counted by each metric.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_punctuation": string.punctuation,
    "n_digits": string.digits,
    "n_capitals": string.ascii_uppercase,
    "n_exclamations": "!",
}
_SENTENCE_ENDS = b".!?"

METRIC_NAMES = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
    "n_plain_words",
    "n_sentence_ends",
)


def measure(column: pa.Array) -> pa.StructArray:
    """Compute the metrics in ``METRIC_NAMES`` for each text."""
    texts = Texts(column)
    words = texts.words()
    text_indices = parent_indices(words.offsets)
    hashes = _hashes_per_text(texts, words)
    byte_counts = np.zeros((len(column), 256), np.int64)
    for row, (start, end) in enumerate(zip(texts.offsets, texts.offsets[1:])):
        byte_counts[row] = np.bincount(texts.data[start:end], minlength=256)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return reduce_lists(np.add, values, words.offsets)

    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = hashes[1:] == hashes[:-1]
    # A plain word starts with a letter and has at most one character after its last letter.
    first_byte = texts.data[words.starts]
    last_byte = texts.data[words.ends - 1]
    second_last_byte = texts.data[np.maximum(words.ends - 2, words.starts)]
    is_plain_word = _is_letter(first_byte) & (
        _is_letter(last_byte) | _is_letter(second_last_byte)
    )
    n_lines, n_dup_lines = _count_lines(texts, words)
    return to_struct_array(
        n_words=np.diff(words.offsets),
        word_chars=sum_per_text(words.ends - words.starts)
        - byte_counts[:, 0x80:0xC0].sum(axis=1),
        **{
            name: byte_counts[:, list(characters.encode())].sum(axis=1)
            for name, characters in _CHARACTER_CLASSES.items()
        },
        n_lines=n_lines,
        n_dup_lines=n_dup_lines,
        n_repeat_words=sum_per_text(_in_repeated_window(hashes, text_indices)),
        n_echo_words=sum_per_text(repeats_previous),
        n_plain_words=sum_per_text(is_plain_word),
        n_sentence_ends=sum_per_text(np.isin(last_byte, list(_SENTENCE_ENDS))),
    )


def _hashes_per_text(texts: Texts, spans: Spans) -> np.ndarray:
    """Hash spans, salted with the text index so that they only match within the same text."""
    return (
        texts.hash(spans.starts, spans.ends)
        + parent_indices(spans.offsets).view(np.uint64) * GOLDEN_RATIO_64
    )


def _count_lines(texts: Texts, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of those duplicate an earlier line."""
    lines = texts.runs(texts.data != ord("\n"))
    first_words, next_words = np.searchsorted(words.starts, [lines.starts, lines.ends])
    has_word = next_words > first_words
    is_duplicate = has_word & pd.Index(_hashes_per_text(texts, lines)).duplicated()
    return tuple(
        reduce_lists(np.add, flags, lines.offsets) for flags in (has_word, is_duplicate)
    )


def _in_repeated_window(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    windows = window_hashes(hashes, REPEAT_WINDOW_WORDS)
    starts = np.flatnonzero(pd.Index(windows).duplicated(keep=False))
    starts = starts[
        text_indices[starts] == text_indices[starts + REPEAT_WINDOW_WORDS - 1]
    ]
    covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        covered[starts + offset] = True
    return covered


def _is_letter(data: np.ndarray) -> np.ndarray:
    """Return True for ASCII letters, and for all non-ASCII bytes to support other scripts."""
    return ((data | 32) - np.uint8(ord("a")) < 26) | (data >= 0x80)
