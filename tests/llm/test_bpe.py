"""Test the BPE automaton against the merge rules and the codec against the tokenizers library."""

import itertools
import json
import os
import random
import struct
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jamcast.llm import bpe, queries
from jamcast.llm.kernels.automaton import MergeAutomaton
from jamcast.llm.kernels.codec import Codec
from jamcast.llm.kernels.ragged import lengths_to_offsets
from jamcast.llm.tables import TOKENIZER_FILE, load_corpus_tokenizer, read_corpus
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df
from tests.support import count_shuffles, frame, collect_sorted_rows

TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def apply_merges(tokens, n_symbols, merges):
    for token, pair in enumerate(merges, n_symbols):
        i = 0
        while i < len(tokens) - 1:
            if tuple(tokens[i : i + 2]) == pair:
                tokens[i : i + 2] = [token]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_reference_for_random_merges(seed):
    rng, merges = random.Random(seed), []
    while len(merges) < 14:
        pair = tuple(
            rng.randrange(2 + len(merges)) // rng.randint(1, 2) for _ in range(2)
        )
        merges += [pair] * (pair not in merges)
    words = [
        list(word) for n in range(9) for word in itertools.product(range(2), repeat=n)
    ]
    symbols = np.array([symbol for word in words for symbol in word])
    tokens, offsets = MergeAutomaton(2, merges).encode(
        symbols, lengths_to_offsets(list(map(len, words)))
    )
    encoded = [part.tolist() for part in np.split(tokens, offsets[1:-1])]
    assert encoded == [apply_merges(word, 2, merges) for word in words]


FRAGMENTS = st.sampled_from(
    ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "'s", "'LL", " "]
)
LATIN = st.text(st.characters(max_codepoint=0x36F))


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.lists(st.text() | LATIN | FRAGMENTS).map("".join), max_size=4))
def test_encode_and_decode_match_reference_tokenizer(spark, texts):
    ids = load_corpus_tokenizer(spark).encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library_ids(text) for text in texts]
    decoded = REFERENCE_TOKENIZER.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )
    assert load_corpus_tokenizer(spark).decode(ids).to_pylist() == decoded


def test_latin_character_splitting_matches_reference_tokenizer(spark):
    texts = [f"a{c}b 1{c}2 !{c}? {c}{c} '{c}" for c in map(chr, range(0x300))]
    assert load_corpus_tokenizer(spark).encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


def test_column_functions_handle_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "one", "the quick brown fox " * 60_000]
    encoded = make_documents_df(spark, enumerate(texts)).withColumn(
        "ids", bpe.encode("text", load_corpus_tokenizer(spark))
    )
    result = encoded.withColumn("text", bpe.decode("ids", load_corpus_tokenizer(spark)))
    assert collect_sorted_rows(result, "doc_id", "ids", "text") == [
        (doc_id, ids, REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False))
        for doc_id, ids in enumerate(map(library_ids, texts))
    ]
    assert not collect_sorted_rows(
        make_documents_df(spark, []).select(
            bpe.encode("text", load_corpus_tokenizer(spark))
        )
    )


def test_decoding_skips_null_and_unknown_ids(spark):
    ids_df = frame(
        spark, "n int, ids array<int>", [(0, None), (1, [None, 0, -5, 10**6, 49407])]
    )
    decoded = ids_df.select("n", bpe.decode("ids", load_corpus_tokenizer(spark)))
    assert collect_sorted_rows(decoded) == [(0, ""), (1, "! <|endoftext|>")]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="supported"):
        Codec(json.loads(TOKENIZER_PATH.read_text()) | {"normalizer": None})


def test_token_digests_match_reference_tokenizer(spark, tiny_dir):
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_corpus(spark, tiny_dir, "documents"), "doc_id", "text"
    ):
        ids = library_ids(text)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            REFERENCE_TOKENIZER.decode(ids, False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    digests = queries.token_digests(spark, tiny_dir)
    assert count_shuffles(digests) == 0
    assert collect_sorted_rows(digests) == expected
