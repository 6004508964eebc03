"""A bidirectional LSTM for sequence labeling, trained with backpropagation through time.

Sequences are concatenated into one array. Each time step processes all active sequences, longest
first, so no padding or truncation is needed. Axis 0 of the recurrent arrays is the direction.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from jamcast.llm.kernels.ragged import lengths_to_offsets, parent_indices, concat_ranges

EMBEDDING_SIZE = 32
HIDDEN_SIZE = 16

_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.05
_MOMENT_DECAYS = 0.9, 0.99


class Network(NamedTuple):
    """Parameters of a ReLU embedding, one LSTM per direction, and a sigmoid head over all three."""

    embedding: np.ndarray
    embedding_bias: np.ndarray
    input_gates: np.ndarray
    hidden_gates: np.ndarray
    gate_bias: np.ndarray
    hidden_output: np.ndarray
    embedding_output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, vectors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each item, given its full sequence."""
        return _ForwardPass(self, vectors, offsets).probabilities

    def gradient(
        self,
        vectors: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> Network:
        """Compute the gradient of the weighted log loss."""
        forward = _ForwardPass(self, vectors, offsets)
        return forward.backward(
            ((forward.probabilities - labels) * weights).astype(vectors.dtype)
        )


def init_network(n_inputs: int, rng: np.random.Generator) -> Network:
    """Initialize a network with LeCun normal weights, which preserve input variance."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

    return Network(
        init_weights(n_inputs, EMBEDDING_SIZE),
        np.zeros(EMBEDDING_SIZE, np.float32),
        init_weights(2, EMBEDDING_SIZE, 4 * HIDDEN_SIZE),
        init_weights(2, HIDDEN_SIZE, 4 * HIDDEN_SIZE),
        np.zeros((2, 1, 4 * HIDDEN_SIZE), np.float32),
        init_weights(2, HIDDEN_SIZE, 1),
        init_weights(EMBEDDING_SIZE, 1),
        np.zeros(1, np.float32),
    )


def train(network: Network, batches: Iterable[tuple], n_steps: int) -> Network:
    """Train ``network`` in place with AdamW. Each batch holds the arguments to ``gradient``."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    beta1, beta2 = _MOMENT_DECAYS
    for step, batch in zip(range(1, n_steps + 1), batches):
        lr = _LEARNING_RATE * min(1, 2 * (1 - step / (n_steps + 1)))
        lr *= (1 - beta2**step) ** 0.5 / (1 - beta1**step)
        for param, grad, m, v in zip(
            network, network.gradient(*batch), first_moments, second_moments
        ):
            m += (1 - beta1) * (grad - m)
            v += (1 - beta2) * (grad**2 - v)
            param -= lr * (m / (np.sqrt(v) + 1e-7) + _WEIGHT_DECAY * param)
    return network


class _ForwardPass:
    """A forward pass that caches the activations needed for backpropagation."""

    def __init__(
        self, network: Network, vectors: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.network, self.vectors = network, vectors
        lengths = np.diff(offsets)
        n_active = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
        step_offsets = lengths_to_offsets(n_active)
        seq_ids = np.argsort(-lengths, kind="stable")[concat_ranges(0, n_active)]
        timesteps = parent_indices(step_offsets)
        self.order = np.stack(
            [offsets[seq_ids] + timesteps, offsets[seq_ids + 1] - 1 - timesteps]
        )
        # Row slices for each time step and for the same sequences at the previous step. The first
        # step reads its initial state from the zero rows after the data rows.
        prev_offsets = np.append(len(vectors), step_offsets[:-2])
        self.steps = [
            (slice(a, a + n), slice(b, b + n))
            for a, b, n in zip(step_offsets, prev_offsets, n_active)
        ]

        self.embedded = np.maximum(
            vectors @ network.embedding + network.embedding_bias, 0
        )
        self.gates = self.embedded[self.order] @ network.input_gates + network.gate_bias
        self.cells = np.zeros(
            (2, len(vectors) + len(lengths), HIDDEN_SIZE), self.gates.dtype
        )
        self.hidden = np.zeros_like(self.cells)
        for curr, prev in self.steps:
            gates = self.gates[:, curr]
            gates += self.hidden[:, prev] @ network.hidden_gates
            gates[..., :-HIDDEN_SIZE] = _sigmoid(gates[..., :-HIDDEN_SIZE])
            in_gate, forget_gate, out_gate, candidate = _split_gates(gates)
            self.cells[:, curr] = forget_gate * self.cells[:, prev] + in_gate * np.tanh(
                candidate, out=candidate
            )
            self.hidden[:, curr] = out_gate * np.tanh(self.cells[:, curr])
        logits = self.embedded @ network.embedding_output + network.output_bias
        for order, context in zip(self.order, self.hidden @ network.hidden_output):
            logits[order] += context[: len(order)]
        self.probabilities = _sigmoid(logits[:, 0])

    def backward(self, d_logits: np.ndarray) -> Network:
        """Backpropagate the loss gradient from the logits and return the parameter gradients."""
        network = self.network
        d_logits = d_logits[:, None]
        n_items = len(d_logits)
        d_ordered = d_logits[self.order]
        d_hidden = np.zeros_like(self.hidden)
        d_cells = np.zeros_like(self.cells)
        d_hidden[:, :n_items] = d_ordered @ network.hidden_output.mT
        d_gates = self.gates * (1 - self.gates)
        d_gates[..., -HIDDEN_SIZE:] = 1 - self.gates[..., -HIDDEN_SIZE:] ** 2
        d_hidden_gates = np.zeros_like(network.hidden_gates)
        tanh_cells = np.tanh(self.cells)
        for curr, prev in reversed(self.steps):
            in_gate, forget_gate, out_gate, candidate = _split_gates(
                self.gates[:, curr]
            )
            d_cell = d_cells[:, curr] + d_hidden[:, curr] * out_gate * (
                1 - tanh_cells[:, curr] ** 2
            )
            d_in_gate, d_forget_gate, d_out_gate, d_candidate = _split_gates(
                d_gates[:, curr]
            )
            d_in_gate *= d_cell * candidate
            d_forget_gate *= d_cell * self.cells[:, prev]
            d_out_gate *= d_hidden[:, curr] * tanh_cells[:, curr]
            d_candidate *= d_cell * in_gate
            d_cells[:, prev] = d_cell * forget_gate
            d_hidden[:, prev] += d_gates[:, curr] @ network.hidden_gates.mT
            d_hidden_gates += self.hidden[:, prev].mT @ d_gates[:, curr]
        d_embedded = d_logits @ network.embedding_output.T
        for order, d_inputs in zip(self.order, d_gates @ network.input_gates.mT):
            d_embedded[order] += d_inputs
        d_embedded *= self.embedded > 0
        return Network(
            self.vectors.T @ d_embedded,
            d_embedded.sum(axis=0),
            self.embedded[self.order].mT @ d_gates,
            d_hidden_gates,
            d_gates.sum(axis=1, keepdims=True),
            self.hidden[:, :n_items].mT @ d_ordered,
            self.embedded.T @ d_logits,
            d_logits.sum(axis=0),
        )


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return [
        gates[..., i : i + HIDDEN_SIZE] for i in range(0, 4 * HIDDEN_SIZE, HIDDEN_SIZE)
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
