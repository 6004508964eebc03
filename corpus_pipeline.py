"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All but the last preserve their input columns, so
extra columns pass through unchanged regardless of name. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from jamcast.llm import near_dedup, packing, quality, substring_dedup, toxicity
from jamcast.llm.frames import materialize
from jamcast.llm.tables import load_corpus_tokenizer, read_corpus

# High enough to ignore common phrases, and low enough to catch any passage over fifty words.
MIN_PASSAGE_BYTES = 100


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Null texts are kept."""
    examples, labels = (
        read_corpus(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scored = toxicity.score_toxicity(
        _wrap_rows(docs), toxicity.fit_toxicity_model(examples, labels)
    )
    return scored.filter(col("predicted") == 0).select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, null and empty texts, using rule weights fitted on the input documents."""
    with_metrics = quality.add_quality_metrics(_wrap_rows(docs))
    scored = quality.score_quality(with_metrics, quality.fit_label_model(with_metrics))
    return scored.filter("kept").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the first document per group."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left blank."""
    deduplicated = substring_dedup.remove_duplicate_spans(docs, MIN_PASSAGE_BYTES)
    has_words = col("text").rlike(r"\S")
    return deduplicated.filter(has_words).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and its position in a 2048-token sequence."""
    return packing.pack_documents(docs, load_corpus_tokenizer(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all input columns in ``row`` so operators cannot overwrite them."""
    return docs.select("text", struct("*").alias("row"))
