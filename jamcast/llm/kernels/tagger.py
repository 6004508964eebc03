"""Tokenization, token labelling and document scoring for the toxic span CRF tagger."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from jamcast.llm.kernels.crf import ChainModel, Chains, fit_chain_model
from jamcast.llm.kernels.ragged import (
    to_list_array,
    to_struct_array,
    parent_indices,
    reduce_lists,
)
from jamcast.llm.kernels.text import Texts, iter_slices

STEM_BYTES = (4, 5, 6, 7)
BATCH_BYTES = 2**17

_NO_CUE = 0
_ATTRIBUTION_STEPS = 15
_ATTRIBUTION_PRIOR_DOCUMENTS = 3.0
_MIN_ATTRIBUTION = 0.02
_BACKGROUND_ATTRIBUTION = 0.01
_SCORE_PENALTY = 0.02
_SCORE_STEPS = 40


class Tokens:
    """Alphanumeric tokens of a text batch. Cues (candidate features) are words and their stems."""

    def __init__(self, column: pa.Array) -> None:
        self.texts = texts = Texts(column, lower_ascii=True)
        data = texts.data
        mask = (
            (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data > 127)
        )
        # Exclude Latin-1 signs, general punctuation and symbols by their UTF-8 lead bytes.
        for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
            symbol_positions = np.flatnonzero(data == lead_byte)[:, None] + np.arange(
                width
            )
            mask[np.minimum(symbol_positions, len(data) - 1)] = False
        self.starts, self.ends, self.offsets = texts.runs(mask)

    def cues(self) -> np.ndarray:
        """Return the cue matrix: one row of word hashes, then one row per stem length."""
        lengths = self.ends - self.starts
        prefixes = self.texts.head(self.starts, lengths)
        stems = [
            (prefixes & np.uint64(256**n - 1)) * (lengths >= n) for n in STEM_BYTES
        ]
        return np.stack([self.texts.hash(self.starts, self.ends), *stems])

    def chains(self, features: pd.Index) -> Chains:
        """Encode each token's cues as indices into ``features``."""
        cues = self.cues()
        feature_indices = features.get_indexer(cues.ravel()).astype(np.int32)
        return Chains(feature_indices.reshape(cues.shape), self.offsets)

    def code_points(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions to code point offsets from the start of each text."""
        trailing = np.flatnonzero(~self.texts.starts_character())
        text_starts = self.texts.offsets[text_indices]
        n_trailing = np.searchsorted(trailing, positions) - np.searchsorted(
            trailing, text_starts
        )
        return positions - text_starts - n_trailing


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF and the logistic ``score_weights`` that map its marginals to a score."""

    features: pd.Index
    field: ChainModel
    score_weights: np.ndarray

    def tag(self, column: pa.Array) -> pa.StructArray:
        """Return each text's ``score`` and its ``spans`` of tokens with P(toxic) >= 0.5."""
        tokens = Tokens(column)
        chains = tokens.chains(self.features)
        marginals = self.field.marginals(chains)
        toxic = np.flatnonzero(marginals >= 0.5)
        span_starts = np.flatnonzero(
            (np.diff(toxic, prepend=-2) > 1) | chains.is_first()[toxic]
        )
        span_offsets = np.append(span_starts, len(toxic))
        first_tokens = toxic[span_offsets[:-1]]
        last_tokens = toxic[span_offsets[1:] - 1]
        text_indices = np.searchsorted(tokens.offsets, first_tokens, "right") - 1
        spans = to_struct_array(
            start=tokens.code_points(tokens.starts[first_tokens], text_indices),
            end=tokens.code_points(tokens.ends[last_tokens], text_indices),
            probability=reduce_lists(np.maximum, marginals[toxic], span_offsets),
        )
        scores = _sigmoid(
            _document_features(marginals, tokens.offsets) @ self.score_weights
        )
        return to_struct_array(
            score=scores * (np.diff(tokens.offsets) > 0),
            spans=to_list_array(spans, np.searchsorted(first_tokens, tokens.offsets)),
        )


def fit_tagger(
    texts: pa.Array,
    is_toxic: np.ndarray,
    weights: np.ndarray,
    annotations: Sequence[list[dict] | None],
) -> SpanTagger:
    """Fit the CRF on token labels, then fit the document scorer on the CRF's marginals.

    A token is labelled toxic if it overlaps a span in its text's ``annotations``. In a toxic text
    without annotations, it is labelled toxic if the total attribution of its cues reaches
    ``_MIN_ATTRIBUTION``. ``weights`` give the number of documents each text represents.
    """
    candidates, attributions = compute_cue_attributions(texts, is_toxic)
    text_batches = list(iter_slices(texts, BATCH_BYTES))
    label_batches, toxic_cues, batch_start = [], [], 0
    for batch in text_batches:
        tokens = Tokens(batch)
        cues = tokens.cues()
        text_indices = parent_indices(tokens.offsets)
        scores = np.append(attributions, 0.0)[
            candidates.get_indexer(cues.ravel())
        ].reshape(cues.shape)
        labels = (scores.sum(axis=0) >= _MIN_ATTRIBUTION) & is_toxic[
            batch_start + text_indices
        ]
        _apply_span_labels(
            labels, tokens, annotations[batch_start : batch_start + len(batch)]
        )
        label_batches.append(labels)
        toxic_cues.append(cues[:, labels].ravel())
        batch_start += len(batch)

    features = pd.Index(np.setdiff1d(np.concatenate(toxic_cues), np.uint64(_NO_CUE)))
    chains = [Tokens(batch).chains(features) for batch in text_batches]
    crf = fit_chain_model(list(zip(chains, label_batches)), len(features))
    doc_features = np.concatenate(
        [_document_features(crf.marginals(c), c.offsets) for c in chains]
    )
    return SpanTagger(
        features, crf, _fit_score_weights(doc_features, is_toxic, weights)
    )


def compute_cue_attributions(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[pd.Index, np.ndarray]:
    """Return the candidate cues for the toxic label and their attribution scores.

    Each toxic document distributes one unit of attribution among its cues, in proportion to their
    mean attribution per containing document. Iterating shifts attribution away from words that
    merely co-occur and towards cues that recur in toxic documents and are rare elsewhere.
    """
    toxic_cues, text_indices = _distinct_cues(texts.filter(is_toxic))
    codes, cues = pd.factorize(toxic_cues)
    clean_codes = pd.Index(cues).get_indexer(_distinct_cues(texts.filter(~is_toxic))[0])
    n_toxic = np.bincount(codes, minlength=len(cues))
    n_clean = np.bincount(clean_codes + 1, minlength=len(cues) + 1)[1:]
    n_documents = n_toxic + n_clean + _ATTRIBUTION_PRIOR_DOCUMENTS
    # A candidate cue must be at least three times as frequent in toxic documents as in clean ones.
    is_candidate = (n_toxic > 1) & (
        n_toxic * (~is_toxic).sum() >= 3 * n_clean * is_toxic.sum()
    )
    text_indices = text_indices[is_candidate[codes]]
    codes = codes[is_candidate[codes]]
    attributions = is_candidate * n_toxic / n_documents
    for _ in range(_ATTRIBUTION_STEPS):
        totals = np.bincount(text_indices, attributions[codes]) + _MIN_ATTRIBUTION
        attributions *= (
            np.bincount(codes, 1 / totals[text_indices], len(cues)) / n_documents
        )
    return pd.Index(cues[is_candidate]), attributions[is_candidate]


def _distinct_cues(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct cues as a flat array, along with the text index of each cue."""
    cues_per_text = []
    for batch in iter_slices(texts, BATCH_BYTES):
        tokens = Tokens(batch)
        for cues in np.split(tokens.cues(), tokens.offsets[1:-1], axis=1):
            cues_per_text.append(pd.unique(cues[cues != _NO_CUE]))
    indices = np.arange(len(cues_per_text), dtype=np.int32)
    return np.concatenate(cues_per_text), np.repeat(
        indices, [len(cues) for cues in cues_per_text]
    )


def _apply_span_labels(
    labels: np.ndarray, tokens: Tokens, annotations: Sequence[list[dict] | None]
) -> None:
    if all(spans is None for spans in annotations):
        return
    text_indices = parent_indices(tokens.offsets)
    starts, ends = (
        tokens.code_points(pos, text_indices) for pos in (tokens.starts, tokens.ends)
    )
    for spans, start, stop in zip(annotations, tokens.offsets, tokens.offsets[1:]):
        if spans is not None:
            doc_slice = slice(start, stop)
            labels[doc_slice] = False
            for span in spans:
                labels[doc_slice] |= (starts[doc_slice] < span["end"]) & (
                    ends[doc_slice] > span["start"]
                )


def _document_features(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build per-text features: an intercept and log-scaled expected toxic and total token counts."""
    # Drop the small probabilities of ordinary words, which would accumulate in a long text.
    expected = reduce_lists(
        np.add, marginals * (marginals > _BACKGROUND_ATTRIBUTION), offsets
    )
    return np.c_[
        np.ones(len(expected)), np.log1p(expected), np.log1p(np.diff(offsets) / 1000)
    ]


def _fit_score_weights(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit logistic regression by damped Newton steps, with a prior that one toxic token suffices."""
    prior = np.array([-4.0, 8.0, 0.0])
    penalty = _SCORE_PENALTY * np.eye(len(prior))
    coefficients = prior.copy()
    for _ in range(_SCORE_STEPS):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - is_toxic)) + penalty @ (
            coefficients - prior
        )
        hessian = (features.T * (weights * probs * (1 - probs))) @ features + penalty
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
