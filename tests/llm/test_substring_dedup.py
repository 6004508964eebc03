"""Substring deduplication matches a brute-force sliding-window search over every document."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from jamcast.llm import queries, substring_dedup
from jamcast.llm.kernels import doubling, parcels, segments
from jamcast.llm.tables import read_corpus
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
)
from tests.support import sort_nulls_first, collect_records, collect_sorted_rows


def brute_force_duplicate_spans(rows, width):
    """Return each row's byte spans covered by windows that also occur under a lower doc_id."""
    encoded_docs = [
        (doc_id, (text or "").encode() * (doc_id is not None)) for doc_id, text in rows
    ]
    first_doc_by_window = {}
    for doc_id, content in sort_nulls_first(encoded_docs):
        for offset in range(len(content) - width + 1):
            first_doc_by_window.setdefault(content[offset : offset + width], doc_id)
    spans = []
    for doc_id, content in encoded_docs:
        duplicate_mask = bytearray(len(content))
        for offset in range(len(content) - width + 1):
            if first_doc_by_window[content[offset : offset + width]] < doc_id:
                duplicate_mask[offset : offset + width] = b"x" * width
        spans.append([match.span() for match in re.finditer(b"x+", duplicate_mask)])
    return spans


def build_edge_case_corpus(width):
    """Build exact and near duplicates, a shared passage, near-threshold excerpts and edge cases."""
    rng = random.Random(width)
    base = random_text(rng, 300)
    passage = random_text(rng, 25)
    long_text = random_text(rng, 25_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "\x00" * 200,
        "\x00" * 120,
        long_text,
        replace_random_words(rng, long_text, 200),
        *[base] * 20,
    ]
    texts += [replace_random_words(rng, base, rng.randint(1, 40)) for _ in range(30)]
    texts += [
        f"{random_text(rng, 9)} {passage} {random_text(rng, 9)}" for _ in range(100)
    ]
    texts += [f"<{long_text[n * 200 :][:n]}>" for n in range(width - 8, width + 8)]
    texts += ["".join(rng.choices(["ab", "aab" * 9], k=30)) for _ in range(30)]
    rows = list(zip(rng.sample(range(-50, 2**40), len(texts)), texts))
    split_passage_rows = [
        (-100, base[: width - 1]),
        (-99, base[width - 1 :][: width - 1]),
    ]
    return [
        *rows,
        *split_passage_rows,
        *rows[-3:],
        (None, base),
        (rows[-1][0], replace_random_words(rng, base, 5)),
    ]


@pytest.mark.parametrize("width", [9, 50, 100])
def test_duplicate_spans_match_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr(substring_dedup, "WINDOWS_PER_STRETCH", 40)
    monkeypatch.setattr(segments, "BYTES_PER_DISPATCH", 50_000)
    rows = build_edge_case_corpus(width)
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "'mine' AS key", "'x' AS repeats"
    )
    marked_rows = collect_records(substring_dedup.mark_duplicate_spans(docs_df, width))
    assert {row["key"] for row in marked_rows} == {"mine"}
    actual = [
        (
            row["doc_id"],
            row["text"],
            [(span["start"], span["end"]) for span in row["repeats"]],
        )
        for row in marked_rows
    ]
    expected = [
        (*row, spans)
        for row, spans in zip(rows, brute_force_duplicate_spans(rows, width))
    ]
    assert sort_nulls_first(actual) == sort_nulls_first(expected)


def test_empty_input_returns_no_rows(spark):
    assert not collect_sorted_rows(
        substring_dedup.mark_duplicate_spans(make_documents_df(spark, []))
    )


def test_small_and_large_shuffle_blocks_are_read_in_source_order():
    values = np.arange(1000)
    shuffle_blocks = [
        parcels.partition_records(values[20:], values[20:] % 3, 7),
        parcels.partition_records(values[:20], values[:20] % 3, 2),
    ]
    partition_blocks = pa.concat_tables(shuffle_blocks).filter(
        pc.field("destination") == 1
    )
    actual, source_ids = parcels.read_shuffle_blocks(partition_blocks, values.dtype)
    assert actual.tolist() == values[1::3].tolist()
    assert source_ids.tolist() == [2 if value < 20 else 7 for value in actual]


def test_offsets_double_up_to_threshold():
    assert doubling.doubling_offsets(50) == [8, 16, 18]
    assert doubling.doubling_offsets(128) == [8, 16, 32, 64]


def test_span_removal_respects_utf8_character_boundaries(spark):
    passage = random_text(random.Random(0), 30)
    # The characters around the passage differ from those in the first document by only one byte.
    rows = [
        (1, f"é{passage}😀"),
        (2, f"ĩ{passage}😁"),
        (3, passage),
        (4, None),
        (5, "short"),
    ]
    deduped_df = substring_dedup.remove_duplicate_spans(
        make_documents_df(spark, rows).selectExpr("*", "1 AS content")
    )
    expected = [rows[0], (2, "ĩ😁"), (3, ""), (4, None), (5, "short")]
    assert collect_sorted_rows(deduped_df) == [(*row, 1) for row in expected]


def test_removes_many_spans_from_long_text(spark):
    passage = random_text(random.Random(1), 12)
    rows = [(1, passage), (2, "".join(f"{passage}<{n}>" for n in range(40_000)))]
    deduped_df = substring_dedup.remove_duplicate_spans(make_documents_df(spark, rows))
    assert collect_sorted_rows(deduped_df) == [
        (1, passage),
        (2, rows[1][1].replace(passage, "")),
    ]


def test_byte_span_removal_preserves_invalid_utf8(spark):
    df = spark.sql(
        "SELECT binary('é😀é') AS content, array(struct(1 AS start, 4 AS end)) AS spans"
    )
    remaining_bytes = substring_dedup.remove_byte_spans(df["content"], df["spans"])
    assert collect_sorted_rows(df.select(remaining_bytes)) == [
        (b"\xc3\x98\x80\xc3\xa9",)
    ]


def test_full_table_digests_match_brute_force(spark, tiny_dir):
    rows = collect_sorted_rows(
        read_corpus(spark, tiny_dir, "documents"), "doc_id", "text"
    )
    expected = []
    for (doc_id, text), spans in zip(rows, brute_force_duplicate_spans(rows, 50)):
        remaining_bytes = bytearray(content := text.encode())
        for start, end in reversed(spans):
            del remaining_bytes[start:end]
        n_removed = len(content) - len(remaining_bytes)
        expected.append(
            (
                doc_id,
                len(content),
                n_removed,
                len(spans),
                sha256(remaining_bytes).hexdigest(),
            )
        )
    assert collect_sorted_rows(queries.repeated_passages(spark, tiny_dir)) == expected
