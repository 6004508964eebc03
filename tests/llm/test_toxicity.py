"""CRF marginals match brute-force enumeration, and the tagger detects insults in unseen text.

The test data is synthetic text with insults inserted.
"""

import itertools
import random
import re

import numpy as np

from jamcast.llm import queries, toxicity
from jamcast.llm.kernels.crf import ChainModel, Chains
from jamcast.llm.tables import read_corpus
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.support import frame, collect_records, collect_sorted_rows

INSULTS = ["dolt", "nitwit", "buffoon"]
LABELS_SCHEMA = "doc_id long, toxic int, marks array<struct<start: long, end: long>>"


def generate_toxic_text(rng):
    return " ".join(f"{random_text(rng, 20)} {rng.choice(INSULTS)}," for _ in range(3))


def extract_span_texts(row):
    return [row["text"][span["start"] : span["end"]] for span in row["spans"]]


def test_crf_marginals_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    chains = Chains(rng.integers(-1, 4, (2, 13)), np.array([0, 7, 7, 8, 13]))
    params = rng.normal(0, 2, 10)
    tags = rng.random(13) < 0.4

    def tagging_probs(params, start, end):
        scores = np.append(params[:4], 0)[chains.features[:, start:end]].sum(axis=0)
        potentials = {
            tagging: np.exp(
                scores @ tagging
                + params[4:].reshape(3, 2)[(2, *tagging[:-1]), tagging].sum()
            )
            for tagging in itertools.product(range(2), repeat=end - start)
        }
        return {
            tagging: value / sum(potentials.values())
            for tagging, value in potentials.items()
        }

    def loss(params):
        return -sum(
            np.log(tagging_probs(params, a, b)[tuple(tags[a:b].tolist())])
            for a, b in sequences
        )

    sequences = [(0, 7), (7, 8), (8, 13)]
    model = ChainModel(params[:4], params[4:].reshape(3, 2))
    expected = [
        sum(np.array(t) * p for t, p in tagging_probs(params, *s).items())
        for s in sequences
    ]
    np.testing.assert_allclose(model.marginals(chains), np.concatenate(expected))
    numerical_gradient = [
        (loss(params + step) - loss(params - step)) / 2e-5 for step in 1e-5 * np.eye(10)
    ]
    np.testing.assert_allclose(
        model.gradient(chains, tags), numerical_gradient, atol=1e-6
    )


def test_model_fit_on_document_labels_tags_unseen_and_edge_case_texts(spark):
    rng = random.Random(0)
    texts = [
        generate_toxic_text(rng) if n % 4 == 0 else random_text(rng, 60)
        for n in range(240)
    ]
    labels = [(n, int(n % 4 == 0), None) for n in range(242)] + [
        (None, 1, None),
        (1, None, None),
    ]
    train_df = make_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (241, None), (None, "x")]
    )
    model = toxicity.fit_toxicity_model(
        train_df, frame(spark, LABELS_SCHEMA, labels * 2)
    )

    toxic = [generate_toxic_text(rng) for _ in range(20)] + [
        "😀 é “DOLT” and nitwit, and buffoon"
    ]
    text_with_toxic_suffix = f"{random_text(rng, 150_000)} {generate_toxic_text(rng)}"
    clean = [random_text(rng, 60) for _ in range(20)] + EDGE_CASE_TEXTS
    docs_df = make_documents_df(
        spark,
        [(None, text) for text in [*toxic, toxic[0], text_with_toxic_suffix, *clean]],
    )
    scored_rows = collect_records(
        toxicity.score_toxicity(docs_df.selectExpr("*", "'x' AS score"), model)
    )
    assert len(scored_rows) == len(toxic) + 2 + len(clean)
    for row in scored_rows:
        assert extract_span_texts(row) == re.findall(
            "|".join(INSULTS), row["text"] or "", re.IGNORECASE
        )
        assert row["predicted"] == (row["score"] >= 0.5) and 0 <= row["score"] <= 1
        assert (
            row["predicted"] == (row["text"] in toxic)
            or row["text"] == text_with_toxic_suffix
        )


def test_model_learns_exact_annotated_spans(spark):
    rng = random.Random(1)
    texts = [
        f"{random_text(rng, 9)} utter dolt {random_text(rng, 9)} dear sir"
        for _ in range(30)
    ]
    starts = [text.index("utter") for text in texts]
    labels = [
        (n, 1, [{"start": start, "end": start + 10}]) for n, start in enumerate(starts)
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    model = toxicity.fit_toxicity_model(
        docs_df, frame(spark, LABELS_SCHEMA, labels[:20]), spans_column="marks"
    )
    assert all(
        extract_span_texts(row) == ["utter dolt"]
        for row in collect_records(toxicity.score_toxicity(docs_df, model))
    )


def test_model_fit_on_empty_input_predicts_no_toxicity(spark):
    empty_df = make_documents_df(spark, [])
    model = toxicity.fit_toxicity_model(empty_df, frame(spark, LABELS_SCHEMA, []))
    assert not collect_sorted_rows(toxicity.score_toxicity(empty_df, model))
    scored_df = toxicity.score_toxicity(
        make_documents_df(spark, enumerate([*EDGE_CASE_TEXTS, "a " * 10**6])), model
    )
    assert set(collect_sorted_rows(scored_df, "predicted")) == {(0,)}


def test_full_table_holdout_meets_accuracy_and_recall_thresholds(spark, data_dir):
    holdout_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    predictions_and_labels = collect_sorted_rows(
        holdout_df.join(read_corpus(spark, data_dir, "labels"), "doc_id"),
        "predicted",
        "toxic",
    )
    assert (
        np.mean([predicted == label for predicted, label in predictions_and_labels])
        > 0.94
    )
    assert (
        np.mean([predicted for predicted, label in predictions_and_labels if label])
        > 0.6
    )
