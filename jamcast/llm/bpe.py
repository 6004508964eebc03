"""Byte-pair encoding and decoding with a tokenization automaton.

The merges are compiled once into lookup tables that are serialized with the tasks. Table size
depends only on the vocabulary. Encoding and decoding are narrow transformations with no shuffle.
"""

from __future__ import annotations

import functools
import json
from pathlib import Path

from pyspark.sql import Column, SparkSession

from jamcast.llm.frames import build_in_task, apply_in_slices
from jamcast.llm.kernels.codec import Codec

# Each distinct word is encoded once per slice, so larger slices trade memory for speed.
ENCODE_SLICE_BYTES = 2**24


@functools.cache
def load_codec(spark: SparkSession, path: str) -> Codec:
    """Compile a ``tokenizers`` JSON file into a codec. The file only needs to exist on the driver."""
    tokenizer_json = Path(path).read_bytes()
    return build_in_task(spark.range(1), lambda _: Codec(json.loads(tokenizer_json)))


def encode(text: Column | str, codec: Codec) -> Column:
    """Encode text as token ids, without truncating or adding special tokens.

    Null or empty text yields no ids. A special token's string in the text is encoded as that token.
    """
    return apply_in_slices(codec.encode, text, "array<int>", ENCODE_SLICE_BYTES)


def decode(ids: Column | str, codec: Codec) -> Column:
    """Decode token ids to space-separated vocabulary entries, including special tokens.

    Null and unknown ids are skipped. A null or empty list yields an empty string.
    """
    return apply_in_slices(codec.decode, ids, "string")
