"""Test that sketches estimate containment and similarity, merge, and run without Python UDFs."""

import random

import pytest
from pyspark.sql.functions import size

from jamcast.llm import fingerprints
from jamcast.llm.fingerprints import (
    containment,
    merge,
    jaccard_similarity,
    compute_sketch,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
    split_words,
)
from tests.support import frame, get_physical_plan, collect_records, collect_sorted_rows

PAIRS_SCHEMA = "n int, a string, b string"


def shingles(text):
    words = [""] * 4 + split_words(text.lower()) + [""] * 4
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("scale, tolerance", [(1, 1e-12), (8, 0.08)])
def test_estimates_match_exact_values_regardless_of_text_length(
    spark, scale, tolerance
):
    rng = random.Random(0)
    short_text = random_text(rng, 2000)
    unrelated = random_text(rng, 2000)
    long_text = random_text(rng, 100_000)
    prefix = short_text[: len(short_text) // 2]
    texts = [
        short_text.upper(),
        unrelated,
        replace_random_words(rng, short_text, 100),
        f"{long_text} {short_text}",
        f"{prefix} {long_text}",
    ]
    pairs = frame(
        spark, PAIRS_SCHEMA, [(n, short_text, text) for n, text in enumerate(texts)]
    )
    sketches = pairs.withColumns(
        {name: compute_sketch(name, scale=scale) for name in "ab"}
    )
    estimates = sketches.select(
        "n", containment("a", "b"), jaccard_similarity("a", "b")
    )
    assert "Python" not in get_physical_plan(estimates)
    for n, containment_estimate, jaccard_estimate in collect_sorted_rows(estimates):
        a, b = shingles(short_text), shingles(texts[n])
        assert containment_estimate == pytest.approx(len(a & b) / len(a), abs=tolerance)
        assert jaccard_estimate == pytest.approx(len(a & b) / len(a | b), abs=tolerance)


def test_merged_sketch_is_union_of_hashes_below_threshold(spark):
    rng = random.Random(1)
    pair = frame(
        spark, PAIRS_SCHEMA, [(0, random_text(rng, 300), random_text(rng, 50))]
    )
    merged_col = merge(compute_sketch("a"), compute_sketch("b"))
    [(a, b, merged_hashes)] = pair.select(
        compute_sketch("a", scale=1), compute_sketch("b", scale=1), merged_col
    ).collect()
    assert merged_hashes == sorted(value for value in {*a, *b} if value < 2**60) != []


def test_edge_case_sketches_round_trip_through_fingerprints(spark):
    docs = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS * 2)).withColumn(
        "sketch", compute_sketch("text", scale=2)
    )
    round_tripped = docs.withColumn(
        "fingerprint", fingerprints.to_fingerprint("sketch")
    ).withColumns(
        {
            "again": fingerprints.from_fingerprint("fingerprint"),
            "own": jaccard_similarity("sketch", "sketch"),
        }
    )
    rows = collect_records(
        round_tripped.withColumn("n_single", size(compute_sketch("text", 1, 1)))
    )
    assert len({(row["text"], row["fingerprint"]) for row in rows}) == len(
        EDGE_CASE_TEXTS
    )
    for row in rows:
        assert (row["again"], row["own"]) == (row["sketch"], 1.0)
        assert row["n_single"] == len(set(split_words(row["text"])))
        assert split_words(row["text"]) or row["fingerprint"] == ""
    assert not collect_sorted_rows(
        make_documents_df(spark, []).select(compute_sketch("text"))
    )
