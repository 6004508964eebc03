"""Score texts by code length under pretrained or adaptive prediction by partial matching (PPM).

The pretrained model is a byte-context trie over all training text. It is never pruned or collected
to the driver: it is stored as a table of counts, and probabilities are computed per subtree. A word
unigram model with additive smoothing serves as a baseline.

Only the most frequent n-grams and words, bounded in number and size, are broadcast to tasks. They
cover most of any text and are the hot keys that would skew a join. All other keys are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
)

from jamcast.llm.frames import apply_in_slices, materialize, with_struct_fields
from jamcast.llm.kernels.ppm import (
    adaptive_log_probabilities,
    extract_ngrams,
    log_probabilities,
    split_words,
)
from jamcast.llm.kernels.ragged import to_struct_array, list_offsets
from jamcast.llm.kernels.tallies import KeyCounter, lookup_totals
from jamcast.llm.kernels.text import iter_slices
from jamcast.operators.skew import salted_join

NGRAM_ORDER = 4
SMOOTHING = 0.1
MAX_BROADCAST_KEYS = 400_000
MAX_BROADCAST_WORD_BYTES = 32
GRAMS_PER_SHARD = 250_000

_SLICE_BYTES = 2**21
_ADAPTIVE_SLICE_BYTES = 2**16
_LOG10_OF_2 = float(np.log10(2))


@dataclass(frozen=True)
class LanguageModel:
    """Training counts (``key``, ``n``) for n-grams and words, plus corpus totals."""

    order: int
    grams: DataFrame
    words: DataFrame
    pair_counts: np.ndarray
    n_distinct_grams: int
    n_texts: int
    n_tokens: int
    n_distinct_tokens: int

    def price_grams(self, query_grams: DataFrame) -> DataFrame:
        """Return the log10 probability of each distinct n-gram ``key``, including unseen ones."""
        order, pair_counts = self.order, self.pair_counts

        def score_shard(shard: pa.Table) -> pa.Table:
            keys = shard["key"].to_numpy()
            counts = shard["n"].to_numpy()
            query_keys, seen = keys[counts == 0], counts > 0
            log_probs = log_probabilities(
                query_keys, keys[seen], counts[seen], pair_counts, order
            )
            return pa.table({"key": query_keys, "value": log_probs})

        parallelism = query_grams.sparkSession.sparkContext.defaultParallelism
        n_shards = max(self.n_distinct_grams // GRAMS_PER_SHARD, parallelism)
        subtree = shiftright("key", 8).bitwiseAND(0xFFFF)
        return (
            self.grams.union(
                query_grams.select("key").distinct().withColumn("n", lit(0))
            )
            .withColumn("shard", pmod(F.hash(subtree), lit(n_shards)))
            .groupBy("shard")
            .applyInArrow(score_shard, "key long, value double")
        )

    def price_word(self, count: Column) -> Column:
        """Return the baseline log10 probability of a token with the given training count."""
        smoothed_total = self.n_tokens + SMOOTHING * (self.n_distinct_tokens + 1)
        return log10((count + SMOOTHING) / smoothed_total)


def train_language_model(docs: DataFrame, order: int = NGRAM_ORDER) -> LanguageModel:
    """Count the n-grams and words in each full ``text``. Duplicate rows are counted every time.

    Texts are normalized by splitting on ASCII whitespace, lowercasing A-Z, joining with single
    spaces and appending an end marker. A null text becomes just the end marker. Each trie subtree
    must fit in one task and holds at most ``256 ** (order - 1)`` counts regardless of corpus size.
    """
    _check_order(order)
    partial_counts = docs.select("text").mapInArrow(
        lambda batches: _count_ngrams_and_words(batches, order),
        "gram long, word string, n long",
    )
    counts = materialize(
        partial_counts.groupBy("gram", "word").agg(F.sum("n").alias("n"))
    )
    pair = col("gram").bitwiseAND(0xFFFF).alias("pair")
    totals = {
        row[0]: row[1:]
        for row in counts.groupBy(pair).agg(F.sum("n"), F.count("*")).collect()
    }
    n_words, n_distinct_words = totals.pop(None, (0, 0))
    pair_counts = np.zeros(256**2)
    pair_counts[list(totals)] = [total for total, _ in totals.values()]
    n_texts = docs.count()
    grams, words = (
        counts.filter(col(key_col).isNotNull()).select(col(key_col).alias("key"), "n")
        for key_col in ("gram", "word")
    )
    return LanguageModel(
        order,
        grams,
        words,
        pair_counts,
        n_distinct_grams=sum(n_distinct for _, n_distinct in totals.values()),
        n_texts=n_texts,
        n_tokens=n_words + n_texts,
        n_distinct_tokens=n_distinct_words + (n_texts > 0),
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return ``doc_id`` and scores for each row's full ``text``, normalized as in training.

    ``score`` is the text's log10 probability, and ``bits_per_byte`` is its code length per byte,
    including the end marker. ``n_tokens`` counts the words and end marker, ``n_known`` counts the
    tokens seen in training, and ``base_score`` is the text's log10 probability under the baseline.

    A null or empty text is scored as just the end marker. Rows with null or duplicate ids are
    preserved. A model trained on no data assigns eight bits per byte. Other columns are ignored.
    ``max_broadcast_keys`` trades memory for shuffle volume and does not affect the result.
    """
    order = model.order
    short_words = model.words.filter(octet_length("key") <= MAX_BROADCAST_WORD_BYTES)
    word_log_prob = model.price_word(col("n")).alias("value")
    word_lookup = _collect_record_batch(
        _most_frequent(short_words, max_broadcast_keys).select("key", word_log_prob)
    )
    gram_lookup = _collect_record_batch(
        model.price_grams(_most_frequent(model.grams, max_broadcast_keys))
    )

    def score_frequent_keys(texts: pa.Array) -> pa.StructArray:
        words = split_words(texts)
        grams = extract_ngrams(words, order)
        return to_struct_array(
            words=lookup_totals(words, word_lookup),
            grams=lookup_totals(grams, gram_lookup),
        )

    totals_type = "struct<n_keys: long, total: double, missing: array<{}>>".format
    partial_sums = apply_in_slices(
        score_frequent_keys,
        "text",
        f"words {totals_type('string')}, grams {totals_type('long')}",
        2 * _SLICE_BYTES,
    )
    partial_scores = docs.select("doc_id", partial_sums.alias("sums")).select(
        "doc_id", "sums.*"
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )

    unmatched_words = partial_scores.select(
        "row", explode("words.missing").alias("key")
    )
    remaining_word_scores = (
        salted_join(unmatched_words, model.words, "key", ["row"], "left")
        .groupBy("row")
        .agg(
            F.sum(model.price_word(coalesce("n", lit(0)))).alias("word_rest"),
            count_if(col("n").isNull()).alias("n_unknown"),
        )
    )
    unmatched_grams = partial_scores.select(
        "row", explode("grams.missing").alias("key")
    )
    remaining_gram_scores = (
        salted_join(unmatched_grams, model.price_grams(unmatched_grams), "key", ["row"])
        .groupBy("row")
        .agg(F.sum("value").alias("gram_rest"))
    )
    n_words = col("words.n_keys")
    score = col("grams.total") + col("gram_rest")
    end_log_prob = model.price_word(lit(model.n_texts))
    return (
        partial_scores.join(remaining_word_scores, "row", "left")
        .join(remaining_gram_scores, "row", "left")
        .fillna(0, ["word_rest", "n_unknown", "gram_rest"])
        .select(
            "doc_id",
            (n_words + 1).alias("n_tokens"),
            (n_words - col("n_unknown") + int(model.n_texts > 0)).alias("n_known"),
            (col("words.total") + col("word_rest") + end_log_prob).alias("base_score"),
            score.alias("score"),
            (-score / _LOG10_OF_2 / col("grams.n_keys")).alias("bits_per_byte"),
        )
    )


def score_adaptively(docs: DataFrame, order: int = NGRAM_ORDER) -> DataFrame:
    """Add or replace ``score`` and ``bits_per_byte`` using an adaptive model of each ``text``.

    The trie starts empty for every row, so this measures how compressible a text is on its own:
    repeated boilerplate takes few bits per byte and noise takes many. It requires no training or
    shuffle, and memory use is proportional to the longest text.

    Texts are normalized as in training, so a null or empty text costs eight bits for the end
    marker. All rows and other columns are preserved, and empty input returns no rows.
    """
    _check_order(order)

    def score_texts(texts: pa.Array) -> pa.StructArray:
        grams = extract_ngrams(split_words(texts), order)
        scores = adaptive_log_probabilities(grams, order)
        n_bytes = np.diff(list_offsets(grams))
        return to_struct_array(
            score=scores, bits_per_byte=-scores / _LOG10_OF_2 / n_bytes
        )

    schema = "score double, bits_per_byte double"
    return with_struct_fields(
        docs, apply_in_slices(score_texts, "text", schema, _ADAPTIVE_SLICE_BYTES)
    )


def _check_order(order: int) -> None:
    if not 2 <= order <= 6:
        raise ValueError("The order must lie between 2 and 6.")


def _count_ngrams_and_words(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts for one partition. Each row has either ``gram`` or ``word`` set."""
    counters = {"gram": KeyCounter(), "word": KeyCounter()}

    def to_batch(key_col: str, counts: pa.StructArray) -> pa.RecordBatch:
        null_columns = {
            "gram": pa.nulls(len(counts), pa.int64()),
            "word": pa.nulls(len(counts), pa.string()),
        }
        return pa.record_batch(
            {
                **null_columns,
                key_col: counts.field("values"),
                "n": counts.field("counts"),
            }
        )

    for batch in batches:
        for texts in iter_slices(batch["text"], _SLICE_BYTES):
            words = split_words(texts)
            for key_col, keys in (
                ("gram", extract_ngrams(words, order)),
                ("word", words),
            ):
                yield from (
                    to_batch(key_col, counts)
                    for counts in counters[key_col].add(keys.values)
                )
    for key_col, counter in counters.items():
        yield from (to_batch(key_col, counts) for counts in counter.rest())


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``n``, using a threshold to avoid a sort."""
    bucket = floor(8 * log2("n"))
    histogram = sorted(counts.groupBy(bucket).count().collect(), reverse=True)
    over_limit = np.cumsum([n_keys for _, n_keys in histogram]) > limit
    return (
        counts.filter(bucket > histogram[over_limit.argmax()][0])
        if over_limit.any()
        else counts
    )


def _collect_record_batch(df: DataFrame) -> pa.RecordBatch:
    table = df.toArrow()
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in table.column_names}
    )
