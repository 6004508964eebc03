"""FracMinHash document sketches, implemented as native column expressions.

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the hash range (Irber et al.,
"Lightweight compositional analysis of metagenomes with FracMinHash", 2022). Sketch size grows with
document length, and all documents use the same threshold. Sketches can therefore be merged by union,
and containment estimates stay equally accurate when documents differ greatly in length.

A text of ``n`` words yields about ``n / scale`` hashes, so choose a smaller scale for short texts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_repeat,
    array_size,
    array_union,
    coalesce,
    concat,
    conv,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from jamcast.llm.columns import evaluate_once

SHINGLE_WORDS = 5
SCALE = 8

_HEX_DIGITS = 16


def compute_sketch(
    text: Column | str, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> Column:
    """Compute the sketch of the full text as a sorted array of distinct 63-bit hashes.

    Text is lowercased and split on ASCII whitespace. Both ends are padded, so every word appears in
    the same number of shingles. Null or blank text yields an empty sketch.
    """
    if shingle_words < 1 or scale < 1:
        raise ValueError("shingle_words and scale must be at least 1.")
    words = array_remove(split(lower(coalesce(text, lit(""))), r"[\x20\x09-\x0D]+"), "")
    padding = array_repeat(lit(""), shingle_words - 1)

    def sample_hashes(padded: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = (padded[start + offset] for offset in range(shingle_words))
            return shiftrightunsigned(xxhash64(*shingle), 1)

        hashes = transform(sequence(lit(0), size(padded) - shingle_words), hash_shingle)
        sampled = F.filter(hashes, lambda value: value <= (2**63 - 1) // scale)
        has_words = size(padded) > 2 * (shingle_words - 1)
        return when(has_words, sort_array(array_distinct(sampled))).otherwise(array())

    return evaluate_once(concat(padding, words, padding), sample_hashes)


def merge(left: Column | str, right: Column | str) -> Column:
    """Return the union of two sketches. Both must have been computed with the same settings."""
    return sort_array(array_union(left, right))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``; null if ``query`` is empty."""
    return try_divide(array_size(array_intersect(query, reference)), array_size(query))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity. Identical sketches score 1, even if both are empty."""
    union_size = array_size(array_union(left, right))
    intersection_size = array_size(array_intersect(left, right))
    return when(union_size == 0, 1.0).otherwise(
        try_divide(intersection_size, union_size)
    )


def to_fingerprint(hashes: Column | str) -> Column:
    """Serialize a sketch as a string with 16 hex digits per hash."""
    digits = transform(hashes, lambda value: lpad(F.hex(value), _HEX_DIGITS, "0"))
    return lower(array_join(digits, ""))


def from_fingerprint(fingerprint: Column | str) -> Column:
    """Deserialize a sketch written by ``to_fingerprint``."""
    digits = regexp_extract_all(fingerprint, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(digits, lambda value: conv(value, 16, 10).cast("long"))
