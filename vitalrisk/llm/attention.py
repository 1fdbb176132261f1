"""Gated attention pooling for multiple instance learning, trained on bag-level labels only.

Implements Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018).
Bags are stored contiguously in an instance matrix and must be non-empty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from vitalrisk.llm.arrays import lengths_to_offsets, parent_indices, ranges, sums

Weights = dict[str, np.ndarray]


class ForwardResult(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2


def init_weights(n_features: int, hidden_dim: int, rng: np.random.Generator) -> Weights:
    shapes = {
        "encoder": (n_features, hidden_dim),
        "content": (hidden_dim, hidden_dim // 2),
        "gate": (hidden_dim, hidden_dim // 2),
        "attention": (hidden_dim // 2,),
        "output": (hidden_dim,),
    }
    kernels = {
        name: rng.normal(0, 0.5 / np.sqrt(dims[0]), dims)
        for name, dims in shapes.items()
    }
    return kernels | {"encoder_bias": np.zeros(hidden_dim), "output_bias": np.zeros(1)}


def forward(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray
) -> ForwardResult:
    bag_idx = parent_indices(np.diff(offsets))
    encoded = np.maximum(instances @ weights["encoder"] + weights["encoder_bias"], 0)
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    scores = (content * gate) @ weights["attention"]
    exp_scores = np.exp(scores - np.maximum.reduceat(scores, offsets[:-1])[bag_idx])
    attention = exp_scores / sums(exp_scores, offsets)[bag_idx]
    pooled = sums(attention[:, None] * encoded, offsets)
    probability = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return ForwardResult(encoded, content, gate, attention, pooled, probability)


def compute_gradients(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy over all bags."""
    encoded, content, gate, attention, pooled, probability = forward(
        weights, instances, offsets
    )
    bag_idx = parent_indices(np.diff(offsets))
    d_logits = (probability - labels) / len(labels)
    weighted_d_logits = attention * d_logits[bag_idx]
    d_scores = weighted_d_logits * ((encoded - pooled[bag_idx]) @ weights["output"])
    d_gated = np.outer(d_scores, weights["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded_attn = d_content @ weights["content"].T + d_gate @ weights["gate"].T
    d_encoded = (np.outer(weighted_d_logits, weights["output"]) + d_encoded_attn) * (
        encoded > 0
    )
    return {
        "encoder": instances.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": d_scores @ (content * gate),
        "output": d_logits @ pooled,
        "output_bias": d_logits.sum(keepdims=True),
    }


def fit(
    instances: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    hidden_dim: int,
    steps: int,
    seed: int,
    batch_size: int = 32,
    learning_rate: float = 0.01,
    l2: float = 1e-3,
) -> Weights:
    """Train with Adam on random batches of bags, with an L2 penalty and linear LR decay to zero."""
    rng = np.random.default_rng(seed)
    weights = init_weights(instances.shape[1], hidden_dim, rng)
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        bags = rng.integers(len(labels), size=batch_size)
        sizes = offsets[bags + 1] - offsets[bags]
        batch = (
            instances[ranges(offsets[bags], sizes)],
            lengths_to_offsets(sizes),
            labels[bags],
        )
        step_size = (
            learning_rate
            * (1 - step / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(weights, *batch).items():
            gradient += l2 * weights[name]
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights
