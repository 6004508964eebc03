"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on a bounded sample of labelled documents. Scoring is a narrow transformation
over full texts: forward-backward computes each token's probability of being toxic, consecutive
high-probability tokens form spans, and the document score is derived from the expected number of
toxic tokens relative to the text length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from jamcast.llm.frames import (
    fit_on_sample,
    apply_in_slices,
    materialize,
    with_struct_fields,
)
from jamcast.llm.kernels.tagger import BATCH_BYTES, SpanTagger, fit_tagger

MAX_DOCUMENTS_PER_CLASS = 2000
MAX_SAMPLE_BYTES = 2**24

_RESULT_FIELDS = (
    "score double, spans array<struct<start: long, end: long, probability: double>>"
)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents_per_class: int = MAX_DOCUMENTS_PER_CLASS,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
    spans_column: str | None = None,
) -> SpanTagger:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    ``spans_column`` optionally names a column of ``labels`` with the ``start`` and ``end`` code
    point offsets of annotated spans. Without annotations, token labels are inferred from the
    document labels.

    Full texts are sampled by hash, within both the document and byte limits. Null ids and labels
    are ignored, conflicting labels resolve to toxic, and identical texts are deduplicated. A model
    trained without toxic examples flags nothing.
    """
    annotated_spans = (
        F.max(spans_column) if spans_column else lit(None).cast("array<int>")
    )
    labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
    labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic"),
        annotated_spans.alias("marks"),
    )
    labels = materialize(labels.join(docs.select("doc_id").distinct(), "doc_id"))
    label_counts = dict(labels.groupBy("toxic").count().collect())
    class_sizes = np.array([label_counts.get(label, 0) for label in (False, True)])
    non_toxic, toxic = (
        labels.filter(condition)
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents_per_class)
        for condition in ("NOT toxic", "toxic")
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    examples = materialize(
        texts.join(broadcast(non_toxic.union(toxic)), "doc_id").drop("doc_id")
    )

    def fit(sample: pa.Table) -> SpanTagger:
        is_toxic = sample["toxic"].to_numpy().astype(bool)
        # Reweight to undo balanced sampling, so that scores reflect the true class distribution.
        class_weights = class_sizes / np.maximum(np.bincount(is_toxic, minlength=2), 1)
        weights = (
            class_weights[is_toxic.astype(int)]
            * len(sample)
            / max(class_sizes.sum(), 1)
        )
        sample_texts = sample["text"].combine_chunks()
        return fit_tagger(sample_texts, is_toxic, weights, sample["marks"].to_pylist())

    return fit_on_sample(
        examples, "text", 2 * max_documents_per_class, max_sample_bytes, fit
    )


def score_toxicity(docs: DataFrame, model: SpanTagger) -> DataFrame:
    """Add or replace ``score``, ``predicted`` and ``spans``, using only each row's ``text``.

    ``score`` is the probability that the document is toxic, and ``predicted`` is 1 if the score is
    at least 0.5. Each span has ``[start, end)`` code point offsets and its maximum token
    ``probability``. Text that is null or has no letters or digits gets a score of 0 and no spans.
    """
    scored = with_struct_fields(
        docs, apply_in_slices(model.tag, "text", _RESULT_FIELDS, 2 * BATCH_BYTES)
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
