"""Per-task training: one epoch of mini-batch Adam over a partition's blocks.

Each block trains its own replica of the network. A 32-row batch is too small to use NumPy
efficiently, so replicas are stacked along a leading axis and updated together. They share no rows
or gradients, so a replica's result does not depend on the others in its stack.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from vitalrisk.functions.probabilities import PROBABILITY_CLIP
from vitalrisk.learning.blocks import Block
from vitalrisk.learning.network import (
    BATCH_NORM_EPSILON,
    Network,
    NetworkShape,
    softmax,
)
from vitalrisk.learning.settings import TrainingSettings

# Adam's decay rates and epsilon, and the decay of batch normalisation's moving statistics.
BETA_1, BETA_2, ADAM_EPSILON = 0.9, 0.999, 1e-7
BATCH_NORM_MOMENTUM = 0.99
# Number of batches prepared at a time, small enough that they are still in the CPU cache when used.
BATCHES_AT_ONCE = 32
# Per-stack limits: the maximum replica count and the approximate size of their rows in bytes.
STACK_COPIES, STACK_BYTES = 64, 96 * 2**20


@dataclass(frozen=True, eq=False)
class AdamState:
    """Adam optimiser state: a (3, size) array of weights and both moments, plus the step count."""

    shape: NetworkShape
    state: np.ndarray
    steps: int = 0

    @classmethod
    def start(cls, network: Network) -> AdamState:
        moments = np.zeros((2, network.shape.size))
        return cls(network.shape, np.vstack([network.weights, moments]))

    @property
    def network(self) -> Network:
        return Network(self.shape, self.state[0])


def adam_step(
    state: np.ndarray, gradient: np.ndarray, learning_rate: float, step: int
) -> None:
    """Apply a bias-corrected Adam update to `state` in place. `step` is one-based."""
    weights, first_moment, second_moment = state
    delta = gradient - first_moment
    delta *= 1 - BETA_1
    first_moment += delta
    np.square(gradient, out=delta)
    delta -= second_moment
    delta *= 1 - BETA_2
    second_moment += delta
    bias_correction = math.sqrt(1 - BETA_2**step)
    denominator = np.sqrt(second_moment)
    denominator += ADAM_EPSILON * bias_correction
    np.multiply(
        first_moment, learning_rate * bias_correction / (1 - BETA_1**step), out=delta
    )
    delta /= denominator
    weights -= delta


class ReplicaStack:
    """A stack of network replicas run in training mode on batches of `rows` records each.

    Steps are memory-bound rather than compute-bound, so they work in place on a few buffers.
    """

    def __init__(
        self,
        shape: NetworkShape,
        weights: np.ndarray,
        rows: int,
        settings: TrainingSettings,
    ):
        def allocate_buffer(units: int, fill_value: float = 0.0) -> np.ndarray:
            return np.full((len(weights), units, rows), fill_value, weights.dtype)

        self.gradient = np.zeros_like(weights)
        self._layers, self._layer_slopes = shape.layers(weights), shape.layers(
            self.gradient
        )
        self._norm, self._norm_slopes = (
            {name: view[..., None] for name, view in shape.views(stack).items()}
            for stack in (weights, self.gradient)
        )
        self._batch_norm = settings.batch_norm
        self._rows = rows
        self._boosts = [1 / (1 - rate) for rate in settings.dropout]
        self._mean_of = np.full((rows, 1), 1 / rows, weights.dtype)
        # Input buffers for the second and output layers. The last row stays 1 for the bias term.
        self._inputs = [
            allocate_buffer(units + 1, 1.0) for units in settings.hidden_units
        ]
        self._kept = [allocate_buffer(units) for units in settings.hidden_units]
        # `np.maximum` is several times faster against an array than against a scalar.
        self._zeros = allocate_buffer(shape.first)

    def backpropagate(
        self,
        z: np.ndarray,
        targets: np.ndarray,
        sample_weights: np.ndarray,
        keep_mask: np.ndarray,
    ) -> np.ndarray:
        """Run a forward and backward pass on one batch per replica and return the probabilities.

        All arrays have shape (replicas, units, rows): the features `z` with a final row of ones,
        the one-hot `targets`, the per-row loss weights `sample_weights`, and the dropout
        `keep_mask`. Writes the cross-entropy gradient to `gradient` and updates the batch
        normalisation moving statistics.
        """
        (w1, w2, w3), layer_grads, (input2, input3) = (
            self._layers,
            self._layer_slopes,
            self._inputs,
        )
        (mask1, mask2), first_units = self._kept, w1.shape[-1]

        hidden1 = w1.mT @ z
        relu_mask = hidden1 > 0
        np.maximum(hidden1, self._zeros, out=hidden1)
        normalised, *bn_cache = (
            self._normalise(hidden1) if self._batch_norm else (hidden1,)
        )
        mask1[:] = keep_mask[:, :first_units]
        mask1 *= self._boosts[0]
        normalised *= mask1
        input2[:, :-1] = normalised
        hidden2 = w2.mT @ input2
        mask2[:] = (hidden2 > 0) & keep_mask[:, first_units:]
        mask2 *= self._boosts[1]
        hidden2 *= mask2
        input3[:, :-1] = hidden2
        probs = softmax(w3.mT @ input3)

        grad = (probs - targets) * sample_weights
        np.matmul(input3, grad.mT, out=layer_grads[2])
        grad = np.matmul(w3[:, :-1], grad, out=hidden2)
        grad *= mask2
        np.matmul(input2, grad.mT, out=layer_grads[1])
        grad = w2[:, :-1] @ grad
        grad *= mask1
        if self._batch_norm:
            self._back_through_normalisation(grad, *bn_cache)
        grad *= relu_mask
        np.matmul(z, grad.mT, out=layer_grads[0])
        return probs

    def _per_row(self, per_unit: np.ndarray) -> np.ndarray:
        """Repeat per-unit values for every row, which is faster than broadcasting over few rows."""
        return per_unit.repeat(self._rows, axis=-1)

    def _scaled(
        self, x_hat: np.ndarray, scale: np.ndarray, offset: np.ndarray
    ) -> np.ndarray:
        scaled = self._per_row(scale)
        scaled *= x_hat
        scaled += self._per_row(offset)
        return scaled

    def _normalise(
        self, activations: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply batch normalisation and update its moving statistics.

        Return the layer output, `activations` standardised in place, and the inverse standard
        deviation.
        """
        bn_params = self._norm
        mean = activations @ self._mean_of
        activations -= self._per_row(mean)
        variance = np.square(activations) @ self._mean_of
        inverse_std = 1 / np.sqrt(variance + BATCH_NORM_EPSILON)
        activations *= self._per_row(inverse_std)
        bn_params["bn_mean"] += (1 - BATCH_NORM_MOMENTUM) * (
            mean - bn_params["bn_mean"]
        )
        bn_params["bn_var"] += (1 - BATCH_NORM_MOMENTUM) * (
            variance - bn_params["bn_var"]
        )
        return (
            self._scaled(activations, bn_params["bn_gamma"], bn_params["bn_beta"]),
            activations,
            inverse_std,
        )

    def _back_through_normalisation(
        self, grad: np.ndarray, x_hat: np.ndarray, inverse_std: np.ndarray
    ) -> None:
        mean_grad_x_hat = (grad * x_hat) @ self._mean_of
        mean_grad = grad @ self._mean_of
        np.multiply(mean_grad_x_hat, self._rows, out=self._norm_slopes["bn_gamma"])
        np.multiply(mean_grad, self._rows, out=self._norm_slopes["bn_beta"])
        grad -= self._scaled(x_hat, mean_grad_x_hat, mean_grad)
        grad *= self._per_row(self._norm["bn_gamma"] * inverse_std)


class MiniBatches:
    """A block's rows shuffled for one epoch, with dropout masks generated on demand."""

    def __init__(self, block: Block, epoch: int, settings: TrainingSettings):
        rng = np.random.default_rng([settings.seed, epoch, block.number])
        self.rows, self._taken = block.labels.size, 0
        order = rng.permutation(self.rows)
        self._features = block.features.take(order, axis=1)
        self._labels = block.labels.take(order)
        self._noise = rng.bit_generator
        self._words = math.ceil(settings.batch_size / 4)
        dropout_rates = np.repeat(settings.dropout, settings.hidden_units)[:, None]
        self._cuts = np.tile(
            (dropout_rates * 2**16).astype(np.uint16), settings.batch_size
        )

    def fill(self, features: np.ndarray, labels: np.ndarray, masks: np.ndarray) -> None:
        """Write the next batches into arrays of shape (batches, units, rows)."""
        n_batches, units, rows = masks.shape
        row_slice = slice(self._taken, self._taken + n_batches * rows)
        self._taken = row_slice.stop
        features[:] = (
            self._features[:, row_slice].reshape(-1, n_batches, rows).swapaxes(0, 1)
        )
        labels[:] = self._labels[row_slice].reshape(labels.shape)
        random_values = self._noise.random_raw((n_batches, units, self._words)).view(
            np.uint16
        )
        masks[:] = random_values[..., :rows] >= self._cuts[:, :rows]


@dataclass(frozen=True, eq=False)
class EpochContext:
    """The state and settings a task needs to train its blocks for one epoch."""

    number: int
    rate: float
    optimiser: AdamState
    class_weights: np.ndarray
    settings: TrainingSettings

    @property
    def stack_size(self) -> int:
        """Number of blocks to train together. Larger stacks amortise the per-step overhead."""
        block_bytes = 4 * (self.optimiser.shape.features + 1) * self.settings.block_rows
        return min(STACK_COPIES, math.ceil(STACK_BYTES / block_bytes))

    def train(self, blocks: Iterable[Block]) -> tuple[np.ndarray, np.ndarray]:
        """Train on each block and return its final optimiser state, total loss and correct count.

        Blocks are stacked in descending size order, and each is removed from the stack once its
        full batches are exhausted. Only a final partial batch is processed on its own.
        """
        loaders = [MiniBatches(block, self.number, self.settings) for block in blocks]
        order = np.argsort([-loader.rows for loader in loaders])
        loaders = [loaders[i] for i in order]
        state = np.repeat(
            self.optimiser.state[:, None].astype(np.float32), len(loaders), axis=1
        )
        totals = np.zeros((len(loaders), 2))
        steps_done = 0
        for last in reversed(range(len(loaders))):
            n_full_batches, remainder = divmod(
                loaders[last].rows, self.settings.batch_size
            )
            active_slice = slice(last + 1)
            last_slice = slice(last, last + 1)
            while n_batches := min(n_full_batches - steps_done, BATCHES_AT_ONCE):
                batch_data = self._draw(
                    loaders[active_slice], n_batches, self.settings.batch_size
                )
                totals[active_slice] += self._descend(
                    state[:, active_slice], steps_done, *batch_data
                )
                steps_done += n_batches
            if remainder:
                batch_data = self._draw(loaders[last_slice], 1, remainder)
                totals[last_slice] += self._descend(
                    state[:, last_slice], steps_done, *batch_data
                )
        inverse_order = np.argsort(order)
        return state.swapaxes(0, 1)[inverse_order], totals[inverse_order]

    def _draw(
        self, loaders: Sequence[MiniBatches], n_batches: int, rows: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Load the next features, labels and dropout masks as (batches, replicas, units, rows)."""
        shape = self.optimiser.shape
        leading_dims = (n_batches, len(loaders))
        z = np.ones((*leading_dims, shape.features + 1, rows), np.float32)
        labels = np.empty((*leading_dims, 1, rows), np.int32)
        masks = np.empty((*leading_dims, shape.first + shape.second, rows), bool)
        for i, loader in enumerate(loaders):
            loader.fill(z[:, i, :-1], labels[:, i], masks[:, i])
        return z, labels, masks

    def _descend(
        self,
        state: np.ndarray,
        steps_done: int,
        z: np.ndarray,
        labels: np.ndarray,
        masks: np.ndarray,
    ) -> np.ndarray:
        """Run one Adam step per batch and return each replica's total loss and correct count.

        The batch arrays have shape (batches, replicas, units, rows). `steps_done` is the number of
        batches already processed in this epoch.
        """
        shape = self.optimiser.shape
        weights = state[0]
        rows = labels.shape[-1]
        replicas = ReplicaStack(shape, weights, rows, self.settings)
        classes = np.arange(shape.classes, dtype=labels.dtype)[:, None]
        targets = (labels == classes).astype(np.float32)
        sample_weights = (self.class_weights / rows).astype(np.float32).take(labels)
        decay = np.tile(
            np.float32(2 * self.settings.l2) * shape.penalised, (len(weights), 1)
        )
        probs = np.empty_like(targets)
        penalties = np.empty(labels.shape[:2])
        for i, batch in enumerate(zip(z, targets, sample_weights, masks)):
            probs[i] = replicas.backpropagate(*batch)
            gradient = decay * weights
            penalties[i] = np.vecdot(gradient, weights)
            gradient += replicas.gradient
            adam_step(
                state, gradient, self.rate, self.optimiser.steps + steps_done + i + 1
            )
        label_probs = (probs * targets).sum(axis=2, keepdims=True)
        losses = penalties / 2 - (
            sample_weights * np.log(label_probs.clip(PROBABILITY_CLIP))
        ).sum(axis=(2, 3))
        outranks_label = (probs > label_probs) | (
            (probs == label_probs) & (classes < labels)
        )
        n_correct = np.count_nonzero(~outranks_label.any(axis=2), axis=(0, 2))
        return np.column_stack([rows * losses.sum(axis=0), n_correct])
