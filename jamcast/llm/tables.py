"""Input table schemas and shared helpers for text corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from jamcast.llm.bpe import load_codec
from jamcast.llm.kernels.codec import Codec
from jamcast.sources.tables import table_path

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the ``CORPUS_TABLES`` with its declared schema."""
    return spark.read.schema(CORPUS_TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def is_held_out(n_folds: int) -> Column:
    """Flag one in ``n_folds`` documents as held out from training. Null ids return null."""
    return crc32(col("doc_id").cast("string")) % n_folds == 0


def load_corpus_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Codec:
    """Load the corpus tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return load_codec(spark, os.path.join(directory, TOKENIZER_FILE))
