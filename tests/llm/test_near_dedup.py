"""Test near-duplicate grouping against a brute-force pairwise comparison of full shingle sets."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from jamcast.llm import near_dedup, queries
from jamcast.llm.kernels.shingles import compute_minhash_sketch
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, sort_nulls_first, collect_sorted_rows


def get_shingles(text, width):
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_duplicate_groups(rows, width, percent):
    sets = [get_shingles(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    candidates = [
        i for i, (doc_id, _) in enumerate(rows) if doc_id is not None and sets[i]
    ]
    for a, b in itertools.combinations(candidates, 2):
        if b not in groups[a] and 100 * len(sets[a] & sets[b]) >= percent * len(
            sets[a] | sets[b]
        ):
            for i in (merged := groups[a] | groups[b]):
                groups[i] = merged
    canonical_ids = [min(rows[i][0] for i in group) for group in groups]
    return sort_nulls_first(
        (doc_id, len(shingles), canonical_id, doc_id == canonical_id)
        for (doc_id, _), shingles, canonical_id in zip(rows, sets, canonical_ids)
    )


def build_edge_case_corpus():
    """Build ``(doc_id, text)`` rows that stress near-duplicate detection.

    Includes exact duplicates, a cluster near the similarity threshold, a long transitive chain, a
    shared passage, very long documents and edge-case texts and IDs.
    """
    rng = random.Random(0)
    base = random_text(rng, 200)
    passage = random_text(rng, 100)
    chain = [random_text(rng, 200)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 3))
    texts = [
        *chain,
        *EDGE_CASE_TEXTS * 2,
        "ONE two",
        "one two three",
        *[random_text(rng, 30)] * 100,
    ]
    texts += [replace_random_words(rng, base, rng.randint(2, 6)) for _ in range(150)]
    texts += [" ".join(base.split()[:length]) for length in range(120, 200, 7)]
    texts += [f"{passage} {random_text(rng, rng.randint(6, 40))}" for _ in range(60)]
    texts += [
        long_text := random_text(rng, 40_000),
        replace_random_words(rng, long_text, 500),
        replace_random_words(rng, long_text, 2500),
    ]
    rows = list(zip(rng.sample(range(-50, 2000), len(texts)), texts))
    return [*rows, *rows[:3], (None, base), (None, base), (rows[0][0], passage)]


@pytest.mark.parametrize("width, percent, nodes_per_tile", [(3, 85, 1024), (5, 80, 16)])
def test_duplicate_groups_match_brute_force(
    spark, monkeypatch, width, percent, nodes_per_tile
):
    monkeypatch.setattr(near_dedup, "NODES_PER_TILE", nodes_per_tile)
    rows = build_edge_case_corpus()
    docs = make_documents_df(spark, rows).selectExpr(
        "*", "'x' AS node", "'x' AS kept", "1 AS sketch"
    )
    groups = near_dedup.near_duplicate_groups(docs, width, percent)
    assert collect_sorted_rows(
        groups.drop("text_hash")
    ) == brute_force_duplicate_groups(rows, width, percent)


def test_half_key_collision_rate_matches_theory():
    rng = random.Random(1)
    texts = [random_text(rng, 200) for _ in range(300)]
    edited_texts = [replace_random_words(rng, text, 6) for text in texts]
    original_keys, edited_keys = (
        compute_minhash_sketch(pa.array(corpus), 3, 19).field("half_keys")
        for corpus in (texts, edited_texts)
    )
    n_equal = (
        np.array(original_keys.to_pylist()) == np.array(edited_keys.to_pylist())
    ).sum(axis=1)
    sets = [
        (get_shingles(a, 3), get_shingles(b, 3)) for a, b in zip(texts, edited_texts)
    ]
    collision_prob = np.mean([(len(a & b) / len(a | b)) ** 3 for a, b in sets])
    assert n_equal.mean() == pytest.approx(19 * collision_prob, rel=0.03)
    assert n_equal.var() == pytest.approx(
        19 * collision_prob * (1 - collision_prob), rel=0.25
    )
    assert near_dedup.min_half_keys(0.85, 1e-6) == 19


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    words = random_text(random.Random(2), 104).split()
    full_text, at_threshold, below_threshold = (
        " ".join(words[:n]) for n in (104, 84, 67)
    )
    rows = [
        (5, full_text),
        (3, at_threshold),
        (3, at_threshold),
        (4, below_threshold),
        (7, None),
        (None, full_text),
    ]
    docs = make_documents_df(spark, rows).selectExpr(
        "*", "'mine' AS identity", "2 AS number"
    )
    expected = [(None, full_text), (3, at_threshold), (4, below_threshold), (7, None)]
    assert collect_sorted_rows(near_dedup.drop_near_duplicates(docs)) == [
        (*row, "mine", 2) for row in expected
    ]


def test_empty_table_returns_no_rows(spark):
    assert not collect_sorted_rows(
        near_dedup.near_duplicate_groups(make_documents_df(spark, []))
    )


def test_near_duplicates_query_matches_reference_sql(spark, tiny_dir, tiny_duck):
    expected = tiny_duck.sql(queries.NEAR_DUPLICATES_SQL)
    assert_same_rows(queries.near_duplicates(spark, tiny_dir), expected)
