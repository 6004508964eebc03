"""A linear-chain conditional random field with two tags (Lafferty, McCallum and Pereira, 2001).

Token sequences are concatenated into a single chain whose state resets at the first token of each
sequence. Forward and backward messages are cumulative products of 2 x 2 matrices, computed exactly
by a pairwise prefix scan in linear time and without a loop over tokens.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

TRAINING_STEPS = 240

_LEARNING_RATE = 0.7
_L2_PENALTY = 0.05
_MAX_LOG_POTENTIAL = 30.0


class Chains(NamedTuple):
    """Token sequences. ``features`` has one row of feature ids per template, with -1 for none."""

    features: np.ndarray
    offsets: np.ndarray

    def is_first(self) -> np.ndarray:
        """Return a boolean mask marking the first token of each sequence."""
        mask = np.zeros(self.features.shape[1] + 1, bool)
        mask[self.offsets] = True
        return mask[:-1]


@dataclass(frozen=True)
class ChainModel:
    """Feature weights for tag 1, and transition weights from tag 0, tag 1 and the start state."""

    weights: np.ndarray
    transitions: np.ndarray

    def pair_marginals(self, chains: Chains) -> np.ndarray:
        """Return pairwise marginals, where ``[a, b, t]`` is ``P(tag[t - 1] = a, tag[t] = b)``."""
        emissions = np.append(self.weights, 0.0)[chains.features].sum(axis=0)
        transition_factors = np.exp(self.transitions)
        potentials = np.repeat(transition_factors[:2, :, None], len(emissions), axis=2)
        potentials[:, :, chains.is_first()] = transition_factors[2, :, None]
        potentials[:, 1] *= np.exp(
            np.clip(emissions, -_MAX_LOG_POTENTIAL, _MAX_LOG_POTENTIAL)
        )
        forward = _forward_messages(potentials)
        backward = _forward_messages(potentials.transpose(1, 0, 2)[:, :, ::-1])[:, ::-1]
        potentials *= forward[:, None]
        potentials *= backward
        potentials /= potentials.sum(axis=(0, 1))
        return potentials

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return the marginal probability of tag 1 at each token, given its whole sequence."""
        return np.minimum(self.pair_marginals(chains)[:, 1].sum(axis=0), 1.0)

    def gradient(self, chains: Chains, tags: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood: expected minus observed counts.

        Feature weights come first, followed by transition weights.
        """
        residuals = self.pair_marginals(chains)
        tags = tags.astype(np.int64)
        residuals[np.roll(tags, 1), tags, np.arange(len(tags))] -= 1
        emission_grad = residuals[:, 1].sum(axis=0)
        start_grad = residuals[:, :, chains.is_first()].sum(axis=2)
        n_bins = len(self.weights) + 1
        feature_grad = sum(
            np.bincount(row + 1, emission_grad, n_bins) for row in chains.features
        )
        transition_grad = residuals.sum(axis=2) - start_grad
        return np.concatenate(
            [feature_grad[1:], transition_grad.ravel(), start_grad.sum(axis=0)]
        )


def fit_chain_model(
    batches: Sequence[tuple[Chains, np.ndarray]], n_features: int
) -> ChainModel:
    """Fit an L2-regularized CRF to tagged batches with AdaGrad, starting from the tag base rate."""
    params = np.zeros(n_features + 6)
    model = ChainModel(params[:n_features], params[n_features:].reshape(3, 2))
    n_positive = sum(int(tags.sum()) for _, tags in batches)
    n_tokens = sum(len(tags) for _, tags in batches)
    model.transitions[:, 1] = np.log((n_positive + 1e-6) / (n_tokens - n_positive + 1))
    squared_grad_sum = np.full(len(params), 0.01)
    n_steps = max(TRAINING_STEPS, 3 * len(batches))
    for chains, tags in itertools.islice(itertools.cycle(batches), n_steps):
        gradient = model.gradient(chains, tags)
        gradient[:n_features] += _L2_PENALTY / len(batches) * model.weights
        squared_grad_sum += gradient**2
        params -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return model


def _forward_messages(potentials: np.ndarray) -> np.ndarray:
    """Compute forward messages, each normalized to sum to 1.

    Column ``t`` is a uniform row vector multiplied by all matrices before ``t``.
    """
    n_steps = potentials.shape[2]
    messages = np.full((2, n_steps), 0.5)
    if n_steps > 1:
        even = potentials[:, :, : n_steps - 1 : 2]
        odd = potentials[:, :, 1::2]
        pair_products = np.ones((2, 2, (n_steps + 1) // 2))
        pair_products[:, :, : n_steps // 2] = (
            even[:, :1] * odd[0] + even[:, 1:] * odd[1]
        )
        pair_products /= pair_products.sum(axis=(0, 1))
        messages[:, ::2] = even_msgs = _forward_messages(pair_products)
        odd_msgs = (
            even_msgs[0, : n_steps // 2] * even[0]
            + even_msgs[1, : n_steps // 2] * even[1]
        )
        messages[:, 1::2] = odd_msgs / odd_msgs.sum(axis=0)
    return messages
