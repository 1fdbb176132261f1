"""Fine-tune a saved model on new data with full-batch Adam.

Every step uses the exact gradient over all rows, so the result does not depend on partitioning.
The scaler and the normalisation layer are frozen, and dropout is disabled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from vitalrisk.learning.blocks import Block, CachedBlocks
from vitalrisk.learning.descent import AdamState, adam_step
from vitalrisk.learning.model import RiskModel
from vitalrisk.learning.network import Network, log_softmax
from vitalrisk.learning.settings import L2
from vitalrisk.operators.classes import balanced_weights, class_sizes
from vitalrisk.spec import SEED, TableSpec

# Small enough for a block's activations to fit in the CPU cache.
BLOCK_ROWS = 4096
STEPS_SCHEMA = "step int, objective double, accuracy double"


class StepMetrics(NamedTuple):
    """Objective (class-weighted cross-entropy plus L2) and unweighted accuracy after a step."""

    step: int
    objective: float
    accuracy: float


def refit(
    df: DataFrame,
    spec: TableSpec,
    model: RiskModel,
    steps: int = 20,
    learning_rate: float = 0.001,
    l2: float = L2,
) -> tuple[RiskModel, list[StepMetrics]]:
    """Fine-tune on the usable rows in `df`. Return the model and metrics for steps 0 to `steps`."""
    counts = class_sizes(df, spec)
    if not counts:
        raise ValueError("there are no usable training rows")
    n = sum(counts.values())
    weight_by_class = balanced_weights(counts)
    class_weights = np.array(
        [weight_by_class.get(c, 0.0) for c in range(spec.n_classes)]
    )
    optimiser = AdamState.start(model.network)
    history = []
    with CachedBlocks.pack(
        df, spec, model.scaler, n, BLOCK_ROWS, SEED, dtype=np.float64
    ) as blocks:
        for step in range(steps + 1):
            network = optimiser.network
            means = blocks.total(partial(gradient_sums, network, class_weights)) / n
            loss, accuracy = means[:2].tolist()
            history.append(StepMetrics(step, loss + network.penalty(l2), accuracy))
            if step < steps:
                gradient, penalised = means[2:], network.shape.penalised
                gradient[penalised] += 2 * l2 * network.weights[penalised]
                adam_step(optimiser.state, gradient, learning_rate, step + 1)
    return RiskModel(model.scaler, optimiser.network), history


def gradient_sums(
    network: Network, class_weights: np.ndarray, blocks: Iterator[Block]
) -> np.ndarray:
    """Return `[weighted cross-entropy, correct predictions, *gradient]`, summed over `blocks`."""
    sums = np.zeros(2 + network.shape.size)
    tensors = network.tensors
    grads = network.shape.views(sums[2:])
    scale, offset = network.normalisation()
    for block in blocks:
        hidden1, hidden2, logits = network.forward(block.features)
        log_p = log_softmax(logits)
        weights = class_weights[block.labels]
        label_idx = (block.labels, np.arange(block.labels.size))
        sums[:2] += (
            -weights @ log_p[label_idx],
            (log_p.argmax(axis=0) == block.labels).sum(),
        )
        delta = np.exp(log_p)
        delta[label_idx] -= 1
        delta *= weights
        grads["w3"] += hidden2 @ delta.T
        grads["b3"] += delta.sum(axis=1)
        delta = (tensors["w3"] @ delta) * (hidden2 > 0)
        bias_grad = delta.sum(axis=1)
        grads["w2"] += scale[:, None] * (hidden1 @ delta.T) + np.outer(
            offset, bias_grad
        )
        grads["b2"] += bias_grad
        delta = ((scale[:, None] * tensors["w2"]) @ delta) * (hidden1 > 0)
        grads["w1"] += block.features @ delta.T
        grads["b1"] += delta.sum(axis=1)
    return sums
