"""Tests for the gradient descent computations within a training task."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from vitalrisk.learning.blocks import Block
from vitalrisk.learning.descent import ReplicaStack, EpochContext, AdamState, adam_step
from vitalrisk.learning.network import Network, NetworkShape, log_softmax
from vitalrisk.learning.passes import _compute_partition_sums
from vitalrisk.learning.progress import ScheduleState
from vitalrisk.learning.settings import TrainingSchedule, TrainingSettings

SHAPE = NetworkShape(features=3, first=5, second=4, classes=3)
SETTINGS = TrainingSettings(hidden_units=(5, 4))
CLASS_WEIGHTS = np.array([0.5, 1.0, 3.0])


def random_block(block_id: int, n_rows: int) -> Block:
    rng = np.random.default_rng(block_id)
    features = rng.normal(size=(3, n_rows)).astype(np.float32)
    return Block(block_id, False, features, features.argmax(axis=0))


@pytest.mark.parametrize("batch_norm", [True, False])
def test_gradient_matches_finite_differences(batch_norm):
    rng = np.random.default_rng(0)
    weights = Network.random(SHAPE, 1).weights + rng.normal(scale=0.2, size=SHAPE.size)
    z = np.vstack([rng.normal(size=(3, 11)), np.ones(11)])[None]
    labels = rng.integers(3, size=(1, 1, 11))
    mask = rng.random((1, 9, 11)) > 0.3
    targets = labels == np.arange(3)[:, None]
    sample_weights = CLASS_WEIGHTS[labels] / 11
    settings = replace(SETTINGS, batch_norm=batch_norm)

    def loss_and_gradient(params):
        replicas = ReplicaStack(SHAPE, params[None].copy(), 11, settings)
        p = replicas.backpropagate(z, targets, sample_weights, mask)
        return -(sample_weights * np.log(p) * targets).sum(), replicas.gradient[0]

    perturbations = 1e-6 * np.eye(SHAPE.size)
    loss_deltas = [
        loss_and_gradient(weights + d)[0] - loss_and_gradient(weights - d)[0]
        for d in perturbations
    ]
    np.testing.assert_allclose(
        loss_and_gradient(weights)[1], np.array(loss_deltas) / 2e-6, atol=1e-7
    )


@pytest.mark.parametrize("batch", [1, 7, 1008, 1500])
def test_logits_are_independent_of_batch_size(batch):
    network = Network.random(SHAPE, 1)
    z = random_block(0, 2016).features
    batch_logits = [
        network.logits(z[:, start : start + batch]) for start in range(0, 2016, batch)
    ]
    np.testing.assert_array_equal(np.hstack(batch_logits), network.logits(z))


def test_adam_is_bias_corrected():
    state = np.zeros((3, 2))
    weights = np.zeros(2)
    m = 0
    v = 0
    for step, gradient in enumerate(
        np.array([[1.0, 1e-7], [-2.0, 0.0], [0.5, 3e-7]]), 1
    ):
        adam_step(state, gradient, 0.001, step)
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        weights -= (
            0.001 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
        )
    np.testing.assert_allclose(state[0], weights, rtol=1e-12)


def test_stacked_training_matches_single_block_training():
    blocks = [
        random_block(block_id, n_rows)
        for block_id, n_rows in enumerate([200, 97, 64, 161])
    ]
    epoch = EpochContext(
        3, 0.01, AdamState.start(Network.random(SHAPE, 1)), CLASS_WEIGHTS, SETTINGS
    )
    for group in (blocks, [*blocks, random_block(9, 1)]):
        for block, state, totals in zip(group, *epoch.train(group)):
            (expected_state,), (expected_totals,) = epoch.train([block])
            np.testing.assert_allclose(state, expected_state, rtol=1e-5, atol=1e-7)
            np.testing.assert_allclose(totals, expected_totals, rtol=1e-6)


def test_full_batches_are_stacked_across_uneven_blocks(monkeypatch):
    steps = []
    backpropagate = ReplicaStack.backpropagate

    def spy_backpropagate(replicas, z, *args):
        steps.append((len(z), z.shape[-1]))
        return backpropagate(replicas, z, *args)

    monkeypatch.setattr(ReplicaStack, "backpropagate", spy_backpropagate)
    blocks = (
        random_block(block_id, n_rows)
        for block_id, n_rows in enumerate([64, 128] * 20 + [101])
    )
    epoch = EpochContext(
        1, 0.01, AdamState.start(Network.random(SHAPE, 1)), CLASS_WEIGHTS, SETTINGS
    )
    _compute_partition_sums(epoch, None, blocks)
    assert steps == [(41, 32), (41, 32), (21, 32), (1, 5), (20, 32)]


@pytest.mark.parametrize("batch_size", [7, 32])
def test_results_are_independent_of_buffer_and_stack_sizes(monkeypatch, batch_size):
    network = Network.random(SHAPE, 1)
    settings = replace(SETTINGS, batch_size=batch_size)
    epoch = EpochContext(2, 0.01, AdamState.start(network), CLASS_WEIGHTS, settings)
    blocks = [
        random_block(i, 1 + 37 * i)._replace(held_out=i % 3 == 2) for i in range(12)
    ]
    expected = _compute_partition_sums(epoch, network, iter(blocks))
    assert expected[0] + expected[3] == sum(block.labels.size for block in blocks)
    monkeypatch.setattr("vitalrisk.learning.descent.BATCHES_AT_ONCE", 2)
    monkeypatch.setattr("vitalrisk.learning.descent.STACK_COPIES", 3)
    np.testing.assert_allclose(
        _compute_partition_sums(epoch, network, iter(blocks)), expected, rtol=1e-6
    )


def test_epoch_peak_memory_stays_close_to_input_size():
    blocks = [random_block(block_id, 24_000) for block_id in range(8)]
    epoch = EpochContext(
        1, 0.01, AdamState.start(Network.random(SHAPE, 1)), CLASS_WEIGHTS, SETTINGS
    )
    tracemalloc.start()
    try:
        epoch.train(blocks)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 1.5 * sum(
        block.features.nbytes + block.labels.nbytes for block in blocks
    )


def test_ties_resolve_to_lowest_class():
    block = random_block(0, 32)
    zero_network = Network(SHAPE, np.zeros(SHAPE.size))
    _, ((_, n_correct),) = EpochContext(
        1, 0.01, AdamState.start(zero_network), CLASS_WEIGHTS, SETTINGS
    ).train([block])
    assert n_correct == (block.labels == 0).sum()


def test_single_batch_reports_weighted_loss_plus_l2_penalty():
    block = random_block(0, 20)
    network = Network.random(SHAPE, 1)
    settings = replace(SETTINGS, dropout=(0.0, 0.0), batch_norm=False, l2=0.05)
    epoch = EpochContext(1, 0.001, AdamState.start(network), CLASS_WEIGHTS, settings)
    _, ((loss, n_correct),) = epoch.train([block])
    log_p = log_softmax(network.logits(block.features))
    expected = -(
        CLASS_WEIGHTS[block.labels] * log_p[block.labels, np.arange(20)]
    ).mean()
    assert loss / 20 == pytest.approx(expected + network.penalty(0.05), rel=1e-5)
    assert n_correct == (log_p.argmax(axis=0) == block.labels).sum()


def test_l2_shrinks_only_hidden_kernels_and_batch_norm_updates_running_stats():
    block = random_block(0, 32)
    network = Network.random(SHAPE, 1)
    (state,), _ = EpochContext(
        1, 1e-4, AdamState.start(network), np.zeros(3), SETTINGS
    ).train([block])
    old, new = network.tensors, SHAPE.views(state[0])
    assert all((np.abs(new[name]) < np.abs(old[name])).all() for name in ("w1", "w2"))
    np.testing.assert_allclose(new["w3"], old["w3"], rtol=1e-6)
    activations = np.maximum(block.features.T @ old["w1"], 0)
    np.testing.assert_allclose(
        new["bn_mean"], 0.01 * activations.mean(axis=0), rtol=1e-4
    )
    expected_var = 0.99 * old["bn_var"] + 0.01 * activations.var(axis=0)
    np.testing.assert_allclose(new["bn_var"], expected_var, rtol=1e-5)


def test_small_improvements_delay_early_stopping_but_not_learning_rate_decay():
    state = ScheduleState(rate=3e-6)
    learning_rates = []
    for val_loss in [1 - 1e-6 * epoch for epoch in range(8)] + [1.0] * 12:
        assert not state.finished(TrainingSettings())
        learning_rates.append(state.rate)
        state = state.after(val_loss, TrainingSchedule())
    assert state.finished(TrainingSettings())
    assert learning_rates == [3e-6] * 7 + [1.5e-6] * 6 + [1e-6] * 7


@pytest.mark.parametrize(
    "options", [{"batch_size": 0}, {"dropout": (1.0, 0.0)}, {"l2": -1.0}]
)
def test_rejects_invalid_settings(options):
    with pytest.raises(ValueError):
        TrainingSettings(**options)
