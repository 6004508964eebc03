"""Sequence packing assigns every token exactly once, with no gaps and minimal padding."""

import random
import struct
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest

from jamcast.llm import packing, queries
from jamcast.llm.kernels import patterns
from jamcast.llm.tables import load_corpus_tokenizer
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.llm.test_bpe import library_ids
from tests.support import collect_records, collect_sorted_rows


def count_sequences(pieces_df, capacity):
    """Return the sequence count, asserting that each sequence is contiguous and within capacity."""
    placements = collect_sorted_rows(pieces_df, "sequence_id", "offset", "length")
    sequences = [list(group) for _, group in groupby(placements, lambda row: row[0])]
    for sequence in sequences:
        *offsets, end = accumulate((length for _, _, length in sequence), initial=0)
        assert offsets == [offset for _, offset, _ in sequence] and end <= capacity
    return len(sequences)


@pytest.mark.parametrize(
    "capacity, n_pieces", [(1, 5), (7, 3), (128, 300), (512, 10**11)]
)
def test_plan_assigns_every_piece_with_near_minimal_sequence_count(capacity, n_pieces):
    weights = np.exp(-np.arange(capacity) / capacity * 2.5)
    histogram = np.append(
        0, np.random.default_rng(1).multinomial(n_pieces, weights / weights.sum())
    )
    plan = patterns.plan_patterns(histogram)
    assigned_counts = Counter()
    for pattern, repeats in plan:
        assert sum(length * count for length, count in pattern) <= capacity
        for length, count in pattern:
            assigned_counts[length] += count * repeats
    assert assigned_counts == Counter(dict(enumerate(histogram.tolist())))
    lower_bound = histogram @ np.arange(capacity + 1) / capacity
    assert sum(repeats for _, repeats in plan) <= 1.002 * lower_bound + 2


def test_least_squares_packing_outperforms_best_fit_decreasing():
    histogram = np.bincount([40, 30, 30, 45, 28, 27] * 1000, minlength=101)
    assert sum(repeats for _, repeats in patterns.plan_patterns(histogram)) <= 2005
    assert (
        sum(repeats for _, repeats in patterns.best_fit_decreasing(histogram.tolist()))
        > 2200
    )


def test_packing_and_assembly_preserve_tokens_of_edge_case_rows(spark):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [random_text(rng, rng.randint(1, 70)) for _ in range(80)]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (None, "no id"),
        (4, "One  two"),
        (4, "other"),
    ]
    rows += [(100, "a " * 63), (101, "a " * 64)]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "-1 AS length", "'x' AS sequence_id"
    )
    pieces_df = packing.pack_documents(
        docs_df, load_corpus_tokenizer(spark), capacity=64
    ).cache()
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*library_ids(text), 0]
        for piece_index, start in enumerate(range(0, len(token_ids), 64)):
            piece = token_ids[start : start + 64]
            crc = zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            expected[doc_id, piece_index, start, len(piece), crc, tuple(piece)] += 1
    actual = collect_records(pieces_df)
    assert (
        Counter((*list(row.values())[:5], tuple(row["ids"])) for row in actual)
        == expected
    )

    sequences = dict(
        collect_sorted_rows(packing.assemble_sequences(pieces_df), "sequence_id", "ids")
    )
    assert sorted(sequences) == list(range(count_sequences(pieces_df, 64)))
    for row in actual:
        assert (
            sequences[row["sequence_id"]][row["offset"] :][: row["length"]]
            == row["ids"]
        )
    pieces_df.unpersist()


def test_empty_input_returns_no_pieces(spark):
    assert not collect_sorted_rows(
        packing.pack_documents(
            make_documents_df(spark, []), load_corpus_tokenizer(spark)
        )
    )


def test_full_table_sequence_count_is_near_lower_bound(spark, tiny_dir):
    pieces_df = queries.packed_pieces(spark, tiny_dir)
    n_tokens = sum(length for (length,) in collect_sorted_rows(pieces_df, "length"))
    assert count_sequences(pieces_df, 2048) <= n_tokens // 2048 + 2
