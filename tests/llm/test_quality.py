"""Quality metrics are exact, and the unsupervised label model recovers rule accuracies and labels."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from jamcast.llm import quality, queries
from jamcast.llm.kernels.measures import measure
from jamcast.llm.tables import read_corpus
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, collect_records, collect_sorted_rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    covered = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    ]


TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "a ", "b ", "\n", "\r", "é#", "\x00", "long_enough_word", " "]
)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS, max_size=60).map("".join)
        | st.sampled_from(EDGE_CASE_TEXTS)
    )
)
def test_metrics_match_reference_counts(texts):
    metrics = measure(pa.array(texts, pa.string())).to_pylist()
    assert [[row[name] for name in COUNT_COLUMNS] for row in metrics] == list(
        map(plain_counts, texts)
    )


def test_recovers_rule_accuracies_from_unlabeled_votes():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.6, 0.9, 0.98])
    accuracy_on_bad = np.array([0.8, 0.9, 0.5, 0.6, 0.4])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    patterns_and_counts = np.unique(votes, axis=0, return_counts=True)
    model = quality.estimate_accuracies(quality.QUALITY_RULES[:5], *patterns_and_counts)
    np.testing.assert_allclose(model.good_share, 0.7, atol=0.01)
    np.testing.assert_allclose(model.accuracy_on_good, accuracy_on_good, atol=0.01)
    np.testing.assert_allclose(model.accuracy_on_bad, accuracy_on_bad, atol=0.02)


def test_rejects_low_quality_rows_but_tolerates_one_weak_rule_failure(spark):
    rng = random.Random(0)
    good_texts = [
        random_text(rng, 15),
        random_text(rng, 200_000),
        *(random_text(rng, 120) for _ in range(80)),
    ]
    bad_texts = [
        random_text(rng, 90).replace(" ", " | "),
        random_text(rng, 90).upper().replace(" ", "!! "),
    ]
    bad_texts += [
        text
        for text in EDGE_CASE_TEXTS
        if len(set(split_words(text))) < quality.MIN_WORDS
    ]
    rows = [(None, text) for text in [*good_texts, good_texts[0], *bad_texts]]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "'x' AS n_words", "'x' AS kept", "7 AS fields"
    )
    metrics_df = quality.add_quality_metrics(docs_df)
    scored_rows = collect_records(
        quality.score_quality(metrics_df, quality.fit_label_model(metrics_df))
    )
    assert Counter(row["text"] for row in scored_rows if row["kept"]) == Counter(
        [*good_texts, good_texts[0]]
    )
    assert [
        row["failed_rules"] for row in scored_rows if row["text"] == good_texts[0]
    ] == [["length"]] * 2
    assert all(0 <= row["quality"] <= 1 and row["fields"] == 7 for row in scored_rows)


def test_empty_input_returns_no_rows(spark):
    metrics_df = quality.add_quality_metrics(make_documents_df(spark, []))
    assert not collect_sorted_rows(
        quality.score_quality(metrics_df, quality.fit_label_model(metrics_df))
    )


def test_full_table_matches_reference_sql_and_ground_truth_labels(
    spark, data_dir, duck
):
    scored_df = queries.quality_verdicts(spark, data_dir)
    counts_df = scored_df.select("doc_id", *COUNT_COLUMNS, "base_failed")
    assert_same_rows(counts_df, duck.sql(queries.QUALITY_COUNTS_SQL))
    labels_df = read_corpus(spark, data_dir, "labels")
    labeled_df = (
        scored_df.filter("NOT base_failed")
        .select("doc_id", "kept")
        .join(labels_df, "doc_id")
    )
    assert (
        np.mean(
            [
                kept == label
                for kept, label in collect_sorted_rows(labeled_df, "kept", "quality")
            ]
        )
        > 0.98
    )
