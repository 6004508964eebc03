"""Queries that run each text operator on a full table in a data directory with production settings.

Where a result can be expressed fully or partly in SQL, the DuckDB equivalent follows the query.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, coalesce, col, length, lit, sha2, size

from jamcast.llm import (
    bpe,
    html_extraction,
    language_model,
    near_dedup,
    packing,
    quality,
    substring_dedup,
    toxicity,
)
from jamcast.llm.frames import apply_in_slices, materialize, with_struct_fields
from jamcast.llm.kernels.ragged import to_struct_array, list_offsets
from jamcast.llm.kernels.text import Texts, iter_slices
from jamcast.llm.tables import load_corpus_tokenizer, is_held_out, read_corpus

TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS_SQL = _WORDS_SQL.format(
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page."""
    pages = read_corpus(spark, data_dir, "pages")
    extracted = html_extraction.extract_main_text(
        pages, html_extraction.fit_block_labeller(pages)
    )
    return extracted.select(
        "page_id", "url", "text", "n_chars", "n_blocks", "n_kept_blocks"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 85%."""
    docs = read_corpus(spark, data_dir, "documents")
    return near_dedup.near_duplicate_groups(docs, shingle_words=3, percent=85).drop(
        "text_hash"
    )


NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE
words AS (SELECT doc_id, {_LOWER_WORDS_SQL} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT doc_id, unnest(list_transform(
            range(1, greatest(len(w) - 1, 2)), lambda i: concat_ws(' ', w[i], w[i + 1], w[i + 2])
        )) AS shingle
        FROM words WHERE len(w) > 0
    )
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT src, dst
    FROM common JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * common.n >= 85 * (a.n + b.n - common.n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, with 20% held out from training."""
    docs = read_corpus(spark, data_dir, "documents")
    labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out(TOXICITY_FOLDS))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))
    held_out = is_held_out(TOXICITY_FOLDS).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", "spans")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 50-byte substring dedup statistics and a hash of the retained text."""
    marked = substring_dedup.mark_duplicate_spans(
        read_corpus(spark, data_dir, "documents")
    )
    marked = marked.withColumn("content", coalesce("text", lit("")).cast("binary"))
    n_removed = aggregate(
        "repeats", lit(0), lambda acc, span: acc + span.end - span.start
    )
    deduplicated = substring_dedup.remove_byte_spans(col("content"), col("repeats"))
    return marked.select(
        "doc_id",
        length("content").cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2(deduplicated, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, quality score and filter result."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    metrics = materialize(quality.add_quality_metrics(docs).drop("text"))
    scored = quality.score_quality(metrics, quality.fit_label_model(metrics))
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality", "failed_rules"
    )


QUALITY_COUNTS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format("text")} AS w,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 3)) AS place, unnest(list_transform(
        range(1, len(w) - 3), lambda i: concat_ws(' ', w[i], w[i + 1], w[i + 2], w[i + 3], w[i + 4])
    )) AS phrase
    FROM texts
),
covered AS (
    SELECT doc_id, unnest(range(place, place + 5)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
),
repeats AS (SELECT doc_id, count(DISTINCT place) AS n FROM covered GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each document chunk."""
    docs = read_corpus(spark, data_dir, "documents")
    return packing.pack_documents(docs, load_corpus_tokenizer(spark), keep_ids=False)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = load_corpus_tokenizer(spark)

    def tokenize_and_hash(texts: pa.Array) -> pa.StructArray:
        return pa.concat_arrays(
            [compute_digests(ids) for ids in iter_slices(codec.encode(texts), 2**18)]
        )

    def compute_digests(ids: pa.ListArray) -> pa.StructArray:
        offsets = list_offsets(ids)
        decoded = Texts(codec.decode(ids))
        return to_struct_array(
            n_tokens=np.diff(offsets),
            ids_sha256=_sha256(ids.flatten().to_numpy().astype("<u4"), offsets),
            decoded_sha256=_sha256(decoded.data, decoded.offsets),
        )

    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    digests = apply_in_slices(tokenize_and_hash, "text", fields, bpe.ENCODE_SLICE_BYTES)
    return with_struct_fields(docs, digests).drop("text")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language model log10 probability, with 10% held out from training."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = language_model.train_language_model(docs.filter(~held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def _sha256(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    parts = (values[start:end] for start, end in zip(offsets, offsets[1:]))
    return pa.array([hashlib.sha256(part).hexdigest() for part in parts], pa.string())
