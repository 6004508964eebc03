"""Pack tokenized documents into as few fixed-size training sequences as possible.

Spark builds a histogram of piece lengths. Length patterns that fill a sequence are fitted to it by
non-negative least squares and rounded, and the remainder is packed with best fit. The plan has a few
rows per possible length regardless of corpus size, and each piece is assigned a slot by its rank
among pieces of the same length. Packing is therefore global, but each task sees only a partition.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from jamcast.llm.bpe import ENCODE_SLICE_BYTES
from jamcast.llm.columns import integer_divide
from jamcast.llm.frames import apply_in_slices, materialize
from jamcast.llm.kernels.codec import Codec
from jamcast.llm.kernels.patterns import SLOT_COLUMNS, plan_patterns, build_slot_table
from jamcast.llm.kernels.ragged import (
    to_list_array,
    to_struct_array,
    list_offsets,
    lengths_to_offsets,
    concat_ranges,
)

SEQUENCE_TOKENS = 2048

_PIECE_FIELDS = "piece int, start long, length long, ids_crc32 long"


def pack_documents(
    docs: DataFrame,
    codec: Codec,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize each document's ``text`` and return one row per piece with its sequence position.

    A document is encoded as its tokens followed by ``eos_id``. It is split only if longer than
    ``capacity``, into full pieces and a remainder. The columns are ``doc_id``, ``piece`` (0-based),
    ``start`` (in the document), ``length``, ``ids_crc32`` (over little-endian 32-bit ids), ``ids``
    (if ``keep_ids``), ``sequence_id`` (0-based) and ``offset`` (in the sequence, contiguous from 0).

    A null or empty text becomes just the EOS token. Every row is packed, including duplicates and
    rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    fields = _PIECE_FIELDS + (", ids array<int>" if keep_ids else "")
    pieces_col = apply_in_slices(
        lambda texts: _split_into_pieces(
            codec.encode(texts), capacity, eos_id, keep_ids
        ),
        "text",
        f"array<struct<{fields}>>",
        ENCODE_SLICE_BYTES,
    )
    pieces = docs.select("doc_id", pieces_col.alias("pieces")).select(
        "doc_id", inline("pieces")
    )
    return _assign_to_sequences(materialize(pieces), capacity)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into ``ids``, ``doc_ids`` and ``offsets`` per ``sequence_id``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            flatten("pieces.ids").alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _assign_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    def plan_slots(counts: pa.Table) -> pa.Table:
        histogram = np.zeros(capacity + 1, np.int64)
        histogram[counts["length"].to_numpy()] = counts["count"].to_numpy()
        return build_slot_table(plan_patterns(histogram))

    # The histogram and slot table are bounded by the capacity, regardless of corpus size.
    schema = ", ".join(f"{name} long" for name in SLOT_COLUMNS)
    slots = materialize(
        pieces.groupBy("length").count().groupBy().applyInArrow(plan_slots, schema)
    )
    slot_rank = col("rank") - col("first_rank")
    return (
        _rank_within_length(pieces)
        .join(broadcast(slots), "length")
        .filter((slot_rank >= 0) & (col("rank") < col("end_rank")))
        .select(
            *pieces.columns,
            (col("first_sequence") + integer_divide(slot_rank, col("times"))).alias(
                "sequence_id"
            ),
            (col("first_offset") + slot_rank % col("times") * col("length")).alias(
                "offset"
            ),
        )
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a 0-based ``rank`` within each length, salting to spread each length across tasks."""
    key_cols = ["doc_id", "piece", "ids_crc32"]
    n_salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("share", pmod(xxhash64(*key_cols), lit(n_salts)))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("share"))
    buckets = salted.groupBy("length", "share").count()
    buckets = buckets.select(
        "length", "share", (running_count - col("count")).alias("n_before")
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "share").orderBy(*key_cols)
    )
    with_offsets = salted.join(buckets, ["length", "share"])
    return with_offsets.withColumn("rank", col("n_before") + local_rank - 1)


def _split_into_pieces(
    encoded: pa.ListArray, capacity: int, eos_id: int, keep_ids: bool
) -> pa.ListArray:
    offsets = list_offsets(encoded)
    ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], eos_id).astype(
        "<i4", copy=False
    )
    offsets += np.arange(len(offsets))
    n_pieces = -(-np.diff(offsets) // capacity)
    piece_indices = concat_ranges(0, n_pieces)
    bounds = np.append(
        np.repeat(offsets[:-1], n_pieces) + piece_indices * capacity, len(ids)
    )
    pieces = to_struct_array(
        piece=piece_indices.astype(np.int32),
        start=piece_indices * capacity,
        length=np.diff(bounds),
        ids_crc32=np.array(
            [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])], np.int64
        ),
        **({"ids": to_list_array(ids, bounds)} if keep_ids else {}),
    )
    return to_list_array(pieces, lengths_to_offsets(n_pieces))
