"""Run one Spark job over the blocks to train an epoch, validate a network, or both."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import numpy as np

from vitalrisk.functions.probabilities import PROBABILITY_CLIP
from vitalrisk.learning.blocks import Block, CachedBlocks
from vitalrisk.learning.descent import EpochContext, AdamState
from vitalrisk.learning.network import Network, softmax


class TrainingResult(NamedTuple):
    """The optimiser state averaged across blocks after an epoch, and the epoch's mean metrics."""

    optimiser: AdamState
    loss: float
    accuracy: float


class ValidationResult(NamedTuple):
    """The unweighted mean cross-entropy and the accuracy over the held-out blocks."""

    log_loss: float
    accuracy: float


def run_pass(
    blocks: CachedBlocks, epoch: EpochContext | None, validate: Network | None
) -> tuple[TrainingResult | None, ValidationResult | None]:
    """Train `epoch` on the training blocks and evaluate `validate` on the held-out blocks.

    Either step is skipped if its argument is None.
    """
    selected_blocks = blocks
    if epoch is None or validate is None:
        selected_blocks = blocks.where("held_out" if epoch is None else "NOT held_out")
    sums = selected_blocks.total(partial(_compute_partition_sums, epoch, validate))
    (n_val, *val_sums), (n_train, *train_sums) = sums[:6].reshape(2, 3).tolist()

    train_result = val_result = None
    if epoch is not None:
        steps = math.ceil(n_train / blocks.count / epoch.settings.batch_size)
        state = sums[6:].reshape(3, -1) / n_train
        optimiser = AdamState(
            epoch.optimiser.shape, state, epoch.optimiser.steps + steps
        )
        train_result = TrainingResult(
            optimiser, *(total / n_train for total in train_sums)
        )
    if validate is not None:
        if n_val == 0:
            raise ValueError("there are no validation rows")
        val_result = ValidationResult(*(total / n_val for total in val_sums))
    return train_result, val_result


def _validate(network: Network, block: Block) -> tuple[int, float, int]:
    probs = softmax(network.logits(block.features))
    label_probs = np.take_along_axis(probs, block.labels[None], axis=0)
    loss = -np.log(label_probs.clip(PROBABILITY_CLIP, 1 - PROBABILITY_CLIP)).sum()
    return block.labels.size, loss, (probs.argmax(axis=0) == block.labels).sum()


def _compute_partition_sums(
    epoch: EpochContext | None, validate: Network | None, blocks: Iterator[Block]
) -> np.ndarray:
    """Return a partition's partial sums as a single vector.

    The vector holds the row count, loss and correct count for validation, the same for training,
    and the sum of optimiser states weighted by block size. Blocks are consumed lazily, so a task
    holds only one stack's rows in memory at a time.
    """
    val_sums, train_sums = np.zeros(3), np.zeros(3)
    state_sums = np.zeros(epoch.optimiser.state.size if epoch else 0)
    block_sizes = []

    def iter_training_blocks() -> Iterator[Block]:
        for block in blocks:
            if block.held_out:
                val_sums[:] += _validate(validate, block)
            else:
                block_sizes.append(block.labels.size)
                yield block

    training_blocks = iter_training_blocks()
    for first_block in training_blocks:
        results = epoch.train(
            chain([first_block], islice(training_blocks, epoch.stack_size - 1))
        )
        for block_size, state, totals in zip(block_sizes, *results, strict=True):
            train_sums += (block_size, *totals)
            state_sums += block_size * state.ravel().astype(float)
        block_sizes.clear()
    return np.concatenate([val_sums, train_sums, state_sums])
