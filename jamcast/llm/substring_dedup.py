"""Exact substring deduplication across documents, using distributed prefix doubling.

Two suffixes share their first ``min_bytes`` bytes if and only if they have the same rank once
prefixes have been doubled to that length. Each round takes two shuffles: text blocks send rank
pairs to buckets, which sort them and return new ranks. Positions are pruned as soon as they are
unique, and iteration stops at ``min_bytes``. Each block deduplicates its pairs before the shuffle,
so even a passage shared by a third of all documents causes no bucket skew.

Ranking every byte would shuffle many times the corpus size in each round. A cheaper prefilter drops
text that cannot have a matching suffix elsewhere, and represents identical segments by their first
occurrence (``kernels/segments.py``). Neither step changes the result, except that two different
segments with the same anchor have a 2 ** -64 probability of a hash collision.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from jamcast.llm.columns import evaluate_once
from jamcast.llm.frames import materialize, unique_column_name
from jamcast.llm.kernels import doubling, segments
from jamcast.llm.kernels.parcels import SHUFFLE_BLOCK_SCHEMA

MIN_BYTES = 50

SEGMENTS_PER_BUCKET = 750_000
POSITIONS_PER_BLOCK = 750_000
WINDOWS_PER_STRETCH = 2**14

_LONGEST_THRESHOLD = 2**12
_SPANS = "array<struct<start: int, end: int>>"


def mark_duplicate_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, output: str = "repeats"
) -> DataFrame:
    """Add or replace ``output`` with the spans of ``text`` duplicated from an earlier document.

    A byte of the UTF-8 text is in a span if it is part of a ``min_bytes``-byte substring that also
    occurs in a document with a smaller ``doc_id``. Spans are ``[start, end)`` byte ranges that are
    sorted, non-overlapping and non-adjacent. Duplicates within a document are ignored.

    Null, empty and short texts have no spans. Rows with the same id are evaluated independently and
    are not matched against each other. Rows with a null id never match any other row. All rows and
    other columns are preserved, and empty input returns no rows.
    """
    if not doubling.FIRST_PREFIX_BYTES < min_bytes <= _LONGEST_THRESHOLD:
        raise ValueError(f"min_bytes must lie between 9 and {_LONGEST_THRESHOLD}.")
    by_id = docs.filter(col("doc_id").isNotNull()).groupBy("doc_id")
    sizes = by_id.agg(
        F.sum(octet_length("text")).alias("n_bytes"), count("*").alias("n_rows")
    )
    n_bytes, has_duplicate_ids = sizes.agg(
        F.sum("n_bytes"), F.max("n_rows") > 1
    ).first()
    # The variant distinguishes texts with the same id. A constant adds no shuffle overhead.
    variant = xxhash64("text") if has_duplicate_ids else lit(0).cast("long")
    doc_key = struct(
        col("doc_id").cast("long").alias("doc_id"), variant.alias("variant")
    )
    is_eligible = col("doc_id").isNotNull() & (octet_length("text") >= min_bytes)
    texts = (
        docs.filter(is_eligible)
        .select(doc_key.alias("key"), "text")
        .select("key.*", "text")
    )
    texts = texts.distinct() if has_duplicate_ids else texts

    runs = _find_candidate_runs(texts, n_bytes or 0, min_bytes)
    exact_copies = runs.select("doc_id", "variant", inline("runs")).filter("is_copy")
    matches = _find_duplicates_by_prefix_doubling(
        _extract_candidate_chunks(texts, runs, min_bytes), min_bytes
    )
    span = struct(
        "start", (col("start") + col("n_windows") + min_bytes - 1).alias("end")
    )
    spans = materialize(
        matches.unionByName(exact_copies.select(*matches.columns))
        .groupBy(struct("doc_id", "variant").alias("key"))
        .agg(sort_array(collect_set(span)).alias("spans"))
        .withColumn("spans", _merge_spans(col("spans")))
    )
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, f"{output}_found")
    # Null ids never match. Salt them so that a large number of them does not create a hot key.
    salted_key = doc_key.withField("variant", xxhash64("text"))
    join_key = when(col("doc_id").isNull(), salted_key).otherwise(doc_key)
    return (
        docs.withColumn(key_col, join_key)
        .join(spans.toDF(key_col, spans_col), key_col, "left")
        .withColumn(output, coalesce(spans_col, array().cast(_SPANS)))
        .drop(key_col, spans_col)
    )


def remove_duplicate_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by ``mark_duplicate_spans`` from ``text``.

    Characters only partly covered by a span are kept, so the text remains valid UTF-8. All rows and
    columns are preserved, and null text stays null.
    """
    spans_col = unique_column_name(docs, "repeats")

    def remove_spans(content: Column) -> Column:
        spans = transform(
            spans_col, lambda span: _align_to_utf8_boundaries(content, span)
        )
        return remove_byte_spans(content, spans).cast("string")

    deduplicated = when(
        size(spans_col) > 0, evaluate_once(col("text").cast("binary"), remove_spans)
    )
    marked = mark_duplicate_spans(docs, min_bytes, spans_col)
    return marked.withColumn("text", coalesce(deduplicated, "text")).drop(spans_col)


def remove_byte_spans(content: Column, spans: Column) -> Column:
    """Return ``content`` with the byte ranges in ``spans`` removed."""

    def extract_gaps(content: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(content))
        return zip_with(
            starts, ends, lambda start, end: substr(content, start + 1, end - start)
        )

    # array_join only accepts strings. Casting to string and back preserves arbitrary bytes.
    return array_join(
        evaluate_once(content, extract_gaps).cast("array<string>"), ""
    ).cast("binary")


def _align_to_utf8_boundaries(content: Column, span: Column) -> Column:
    """Shrink a span to character boundaries by skipping UTF-8 continuation bytes at both ends."""

    def align_offset(offset: Column, direction: int) -> Column:
        aligned = offset + 3 * direction
        for distance in (2, 1, 0):
            byte = substr(content, offset + distance * direction + 1, lit(1))
            is_continuation = byte.between(lit(b"\x80"), lit(b"\xbf"))
            aligned = when(is_continuation, aligned).otherwise(
                offset + distance * direction
            )
        return aligned

    return struct(
        align_offset(span.start, 1).alias("start"),
        align_offset(span.end, -1).alias("end"),
    )


def _find_candidate_runs(texts: DataFrame, n_bytes: int, width: int) -> DataFrame:
    """Find each document's runs of windows that are either exact copies or need ranking."""
    n_segments = 2 * n_bytes / (segments.count_anchor_positions(width) + 1)
    n_buckets = _get_group_count(texts, n_segments / SEGMENTS_PER_BUCKET)
    segment_blocks = texts.mapInArrow(
        partial(segments.find_segments, width=width, n_buckets=n_buckets),
        SHUFFLE_BLOCK_SCHEMA,
    )
    classified = _apply_per_group(
        segment_blocks, n_buckets, partial(segments.judge_bucket, n_buckets=n_buckets)
    )
    return materialize(
        _apply_per_group(
            classified, n_buckets, segments.gather_runs, segments.RUNS_SCHEMA
        )
    )


def _extract_candidate_chunks(
    texts: DataFrame, runs: DataFrame, width: int
) -> DataFrame:
    """Extract the bytes of the windows that need ranking, in chunks of bounded length."""

    def split_run(content: Column, run: Column) -> Column:
        def build_chunk(offset: Column) -> Column:
            n_windows = least(run.n_windows - offset, lit(WINDOWS_PER_STRETCH))
            return struct(
                (run.start + offset).alias("start"),
                substr(content, run.start + offset + 1, n_windows + width - 1).alias(
                    "content"
                ),
                (run.anchor + offset).alias("likeness"),
            )

        offsets = sequence(lit(0), run.n_windows - 1, lit(WINDOWS_PER_STRETCH))
        return transform(offsets, build_chunk)

    chunks = evaluate_once(
        col("text").cast("binary"),
        lambda content: flatten(transform("runs", lambda run: split_run(content, run))),
    )
    runs_to_rank = runs.withColumn("runs", F.filter("runs", lambda run: ~run.is_copy))
    joined = texts.join(runs_to_rank, ["doc_id", "variant"])
    return materialize(joined.select("doc_id", "variant", inline(chunks)))


def _find_duplicates_by_prefix_doubling(chunks: DataFrame, width: int) -> DataFrame:
    """Run prefix doubling up to ``width`` bytes and return the runs of duplicate windows."""
    n_positions = chunks.agg(F.sum(length("content"))).first()[0] or 0
    n_blocks = _get_group_count(chunks, n_positions / POSITIONS_PER_BLOCK)
    # Co-locate similar chunks so that each block has fewer distinct pairs to shuffle.
    blocks = chunks.withColumn("block", pmod(xxhash64("likeness"), lit(n_blocks)))
    init_block = partial(doubling.start_block, width=width, n_buckets=n_blocks)
    pairs = _apply_per_group(blocks.drop("likeness"), n_blocks, init_block, key="block")
    offsets = doubling.doubling_offsets(width)
    for round_index in range(1, len(offsets)):
        ranks = _apply_per_group(
            pairs, n_blocks, partial(doubling.rank_pairs, is_last_round=False)
        )
        double_prefixes = partial(
            doubling.double_block, offsets=offsets[round_index:], n_buckets=n_blocks
        )
        pairs = _apply_per_group(ranks, n_blocks, double_prefixes)
    first_docs = _apply_per_group(
        pairs, n_blocks, partial(doubling.rank_pairs, is_last_round=True)
    )
    return _apply_per_group(
        first_docs, n_blocks, doubling.finish_block, doubling.REPEATS_SCHEMA
    )


def _apply_per_group(
    df: DataFrame,
    n_groups: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str = SHUFFLE_BLOCK_SCHEMA,
    key: str = "destination",
) -> DataFrame:
    """Distribute ``n_groups`` keys evenly across partitions and apply ``func`` to each group."""
    n_partitions = min(
        n_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = df.withColumn(key, col(key).cast("int")).repartitionById(
        n_partitions, key
    )
    # Wrap in a lambda because Spark inspects the function's signature and would reject a partial.
    return partitioned.groupBy(key).applyInArrow(lambda group: func(group), schema)


def _get_group_count(df: DataFrame, min_groups: float) -> int:
    return max(math.ceil(min_groups), df.sparkSession.sparkContext.defaultParallelism)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (get(spans, i - 1).end < span.start)
    )
    last_spans = F.filter(
        spans, lambda span, i: coalesce(get(spans, i + 1).start > span.end, lit(True))
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: struct(first.start, last.end)
    ).cast(_SPANS)
