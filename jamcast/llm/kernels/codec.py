"""Encode and decode text with byte-level BPE vocabularies that use an end-of-word suffix."""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from jamcast.llm.kernels.automaton import MergeAutomaton
from jamcast.llm.kernels.ragged import to_list_array, list_offsets
from jamcast.llm.kernels.text import Texts, iter_slices

# The only supported normalizer sequence. It never acts across whitespace boundaries.
_SUPPORTED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Printable Latin characters: already in NFC, and classified the same in every Unicode version.
_LATIN_ONLY_PATTERN = r"^[!-~\x{A1}-\x{24F}]*$"
_WORD_SLICE_BYTES = 2**18


class Codec:
    """A BPE encoder and decoder built from a ``tokenizers`` JSON config.

    Raises ``ValueError`` for unsupported configs rather than producing incorrect token ids.
    """

    def __init__(self, config: dict) -> None:
        self.pattern = _split_pattern(config)
        model = config["model"]
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.byte_of = {char: byte for byte, char in enumerate(_byte_alphabet())}
        base_tokens = [
            char + suffix
            for suffix in ("", model["end_of_word_suffix"])
            for char in self.byte_of
        ]
        token_to_index = {token: index for index, token in enumerate(base_tokens)}
        merges = []
        for left, right in model["merges"]:
            if (
                left not in token_to_index
                or right not in token_to_index
                or left + right in token_to_index
            ):
                raise ValueError(
                    f"Merge {left} {right} must join two known tokens into a new one."
                )
            merges.append((token_to_index[left], token_to_index[right]))
            token_to_index[left + right] = len(token_to_index)
        self.automaton = MergeAutomaton(len(base_tokens), merges)
        self.ids = np.array(
            [model["vocab"][token] for token in token_to_index], np.int32
        )
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self.special).items()
        }
        self.labels = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        empty_vocab_overrides = {
            "model": {**model, "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self.splitter = Tokenizer.from_str(json.dumps(config | empty_vocab_overrides))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Each distinct word is split and encoded only once."""
        return _flat_map(
            pc.ascii_split_whitespace(texts.fill_null("")), self._encode_chunks
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids into space-separated tokens, skipping unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.labels.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.labels)))
        )
        offsets = list_offsets(ids)
        unknown_indices = np.flatnonzero(
            tokens.is_null().to_numpy(zero_copy_only=False)
        )
        known_tokens = to_list_array(
            tokens.drop_null(), offsets - np.searchsorted(unknown_indices, offsets)
        )
        return pc.binary_join(known_tokens, " ")

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode text chunks that contain no ASCII whitespace."""
        is_latin = pc.match_substring_regex(chunks, _LATIN_ONLY_PATTERN)
        for special_token in self.special:
            is_latin = pc.and_not(is_latin, pc.match_substring(chunks, special_token))
        needs_fallback = pc.invert(is_latin)
        words = [
            split_fn(batch)
            for mask, split_fn in (
                (is_latin, self._split_latin),
                (needs_fallback, self._split_any),
            )
            for batch in iter_slices(chunks.filter(mask), _WORD_SLICE_BYTES)
        ]
        order = np.argsort(needs_fallback.to_numpy(zero_copy_only=False), kind="stable")
        ids = _flat_map(pa.concat_arrays(words), self._encode_words)
        return ids.take(np.argsort(order, kind="stable"))

    def _split_latin(self, chunks: pa.Array) -> pa.ListArray:
        """Split Latin-only chunks into words with a single regex pass over the batch."""
        joined_text = "\n".join([*chunks.to_numpy(zero_copy_only=False), ""]).lower()
        matches = pa.array(
            regex.findall(f"\n|{self.pattern}", joined_text), pa.string()
        )
        is_separator = pc.equal(matches, "\n").to_numpy(zero_copy_only=False)
        ends = np.flatnonzero(is_separator) - np.arange(len(chunks))
        return to_list_array(
            matches.filter(~is_separator).cast(pa.binary()), np.append(0, ends)
        )

    def _split_any(self, chunks: pa.Array) -> pa.ListArray:
        """Normalize and pre-tokenize any chunks as configured, keeping special tokens intact."""
        longest_first = sorted(self.special, key=len, reverse=True)
        special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        def pre_tokenize(part: str) -> list[bytes]:
            if part in self.special:
                return [_mark_special_token(part)]
            normalized = self.splitter.normalizer.normalize_str(part)
            words = self.splitter.pre_tokenizer.pre_tokenize_str(normalized)
            return [bytes(map(self.byte_of.get, word)) for word, _ in words]

        words = [
            [
                word
                for part in special_pattern.split(chunk)
                for word in pre_tokenize(part)
            ]
            for chunk in chunks.to_pylist()
        ]
        return pa.array(words, pa.list_(pa.binary()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoded = []
        for batch in iter_slices(words, _WORD_SLICE_BYTES):
            texts = Texts(batch)
            symbols = texts.data.astype(np.int16)
            symbols[texts.offsets[1:] - 1] += 256
            tokens, offsets = self.automaton.encode(symbols, texts.offsets)
            encoded.append(to_list_array(self.ids[tokens], offsets))
        encoded.append(
            pa.array(
                [[token_id] for token_id in self.special.values()], encoded[0].type
            )
        )
        special_indices = pc.index_in(
            words, pa.array(map(_mark_special_token, self.special), pa.binary())
        )
        row_indices = pc.coalesce(
            pc.add(special_indices, len(words)), pa.array(np.arange(len(words)))
        )
        return pa.concat_arrays(encoded).take(row_indices)


def _flat_map(
    lists: pa.ListArray, map_fn: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Flat-map the values of each list, evaluating each distinct value only once."""
    dict_encoded = lists.flatten().dictionary_encode()
    offsets = list_offsets(lists)
    del lists
    mapped = map_fn(dict_encoded.dictionary).take(dict_encoded.indices)
    return to_list_array(mapped.values, mapped.offsets.to_numpy()[offsets])


def _mark_special_token(content: str) -> bytes:
    """Prefix a special token with a space to distinguish it from words, which never contain one."""
    return f" {content}".encode()


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    visible_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    replacements = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in visible_bytes else next(replacements))
        for byte in range(256)
    ]


def _split_pattern(config: dict) -> str:
    """Validate that the tokenizer config is supported and return its pre-tokenizer regex."""
    match config:
        case {
            "normalizer": {"normalizers": normalizers},
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
            "model": {
                "type": "BPE",
                "dropout": None,
                "continuing_subword_prefix": None | "",
                "end_of_word_suffix": str(suffix),
                "ignore_merges": False,
            },
            "decoder": None,
        } if (
            suffix and normalizers == _SUPPORTED_NORMALIZERS
        ):
            if " " not in "".join(regex.findall(pattern, " a 1 . ")):
                return pattern
    raise ValueError(
        "Only lower-casing byte-level BPE with an end-of-word suffix is supported."
    )
