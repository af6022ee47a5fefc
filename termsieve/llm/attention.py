"""A multiple instance learning (MIL) classifier trained on bag-level labels.

Each instance is encoded, the encodings of a bag are pooled with gated attention, and a logistic
layer scores the result. See Ilse et al., "Attention-based Deep Multiple Instance Learning" (2018).
Bag ``i`` consists of rows ``offsets[i]:offsets[i + 1]`` of a feature matrix and must not be empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from termsieve.llm.batches import lengths_to_offsets

_ENCODING_DIM = 32
_ATTENTION_DIM = 16

_BAGS_PER_BATCH = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4


class ForwardOutput(NamedTuple):
    """Forward pass outputs. ``pooled`` and ``scores`` are per bag; the rest are per instance."""

    encodings: np.ndarray
    contents: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention(NamedTuple):
    """Model weights. The same structure is used to hold their gradients."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, n_features: int, rng: np.random.Generator) -> GatedAttention:
        """Initialize a model with a zeroed output layer, so every bag scores 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        return cls(
            encoder=init_weights(n_features, _ENCODING_DIM),
            encoder_bias=np.zeros(_ENCODING_DIM),
            content=init_weights(_ENCODING_DIM, _ATTENTION_DIM),
            gate=init_weights(_ENCODING_DIM, _ATTENTION_DIM),
            relevance=init_weights(_ATTENTION_DIM),
            output=np.zeros(_ENCODING_DIM),
            output_bias=np.zeros(1),
        )

    def forward(self, features: np.ndarray, offsets: np.ndarray) -> ForwardOutput:
        """Run a forward pass and return the bag scores and intermediate activations."""
        starts, sizes = offsets[:-1], np.diff(offsets)
        encodings = np.tanh(features @ self.encoder + self.encoder_bias)
        contents = np.tanh(encodings @ self.content)
        gates = _sigmoid(encodings @ self.gate)
        logits = (contents * gates) @ self.relevance
        attention = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, starts), sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, starts), sizes)
        pooled = np.add.reduceat(attention[:, None] * encodings, starts)
        scores = _sigmoid(pooled @ self.output + self.output_bias)
        return ForwardOutput(encodings, contents, gates, attention, pooled, scores)

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> GatedAttention:
        """Compute the gradients of the cross-entropy loss, averaged over bags."""
        encodings, contents, gates, attention, pooled, scores = self.forward(
            features, offsets
        )
        bag_indices = np.repeat(np.arange(len(labels)), np.diff(offsets))
        bag_errors = (scores - labels) / len(labels)
        errors = attention * bag_errors[bag_indices]

        d_logits = errors * ((encodings - pooled[bag_indices]) @ self.output)
        d_product = np.outer(d_logits, self.relevance)
        d_content = d_product * gates * (1 - contents**2)
        d_gate = d_product * contents * gates * (1 - gates)
        d_encoding = (1 - encodings**2) * (
            np.outer(errors, self.output)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        return GatedAttention(
            encoder=features.T @ d_encoding,
            encoder_bias=d_encoding.sum(axis=0),
            content=encodings.T @ d_content,
            gate=encodings.T @ d_gate,
            relevance=d_logits @ (contents * gates),
            output=bag_errors @ pooled,
            output_bias=bag_errors.sum(keepdims=True),
        )


def train(
    bags: Sequence[np.ndarray],
    labels: np.ndarray,
    n_features: int,
    n_steps: int,
    seed: int,
) -> GatedAttention:
    """Train with mini-batch Adam, decaying the learning rate linearly to zero over ``n_steps``."""
    rng = np.random.default_rng(seed)
    model = GatedAttention.untrained(n_features, rng)
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, n_steps + 1 if bags else 0):
        batch_indices = rng.choice(
            len(bags), min(len(bags), _BAGS_PER_BATCH), replace=False
        )
        features = np.concatenate([bags[i] for i in batch_indices], dtype=float)
        offsets = lengths_to_offsets([len(bags[i]) for i in batch_indices])
        gradients = model.gradients(features, offsets, labels[batch_indices])
        lr = (
            _LEARNING_RATE
            * (1 - step / n_steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, exp_avg, exp_avg_sq in zip(
            model, gradients, exp_avgs, exp_avg_sqs
        ):
            gradient += _WEIGHT_DECAY * weights
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            weights -= lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
