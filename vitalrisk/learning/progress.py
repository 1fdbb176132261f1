"""Training state and checkpoints for resuming a run between epochs."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np

from vitalrisk.learning.descent import AdamState
from vitalrisk.learning.network import Network, NetworkShape
from vitalrisk.learning.settings import TrainingSchedule, TrainingSettings
from vitalrisk.operators.scaling import Scaler
from vitalrisk.sources.files import Folder
from vitalrisk.sources.outputs import new_version, iter_committed_versions

PROGRESS_FILE = "progress.json"


class EpochMetrics(NamedTuple):
    """Metrics for one epoch. Both losses include the L2 penalty; only `loss` is class-weighted."""

    epoch: int
    loss: float
    accuracy: float
    val_loss: float
    val_accuracy: float
    lr: float


HISTORY_SCHEMA = "epoch int, " + ", ".join(
    f"{name} double" for name in EpochMetrics._fields[1:]
)


class ScheduleState(NamedTuple):
    """Early stopping and learning rate reduction state for a `TrainingSchedule`.

    `stale` counts the epochs since the `lowest` loss. `mark` is the loss at the last improvement
    greater than `min_delta`, and `flat` counts the plateau epochs since that improvement or the
    last learning rate reduction.
    """

    rate: float
    epochs: int = 0
    lowest: float = math.inf
    stale: int = 0
    mark: float = math.inf
    flat: int = 0

    def after(self, loss: float, schedule: TrainingSchedule) -> ScheduleState:
        best_loss, stale_epochs = (
            (loss, 0) if loss < self.lowest else (self.lowest, self.stale + 1)
        )
        improved = loss < self.mark - schedule.min_delta
        reference_loss, plateau_epochs = (
            (loss, 0) if improved else (self.mark, self.flat + 1)
        )
        lr = self.rate
        if plateau_epochs == schedule.flat_patience:
            lr = min(lr, max(lr * schedule.rate_factor, schedule.min_rate))
            plateau_epochs = 0
        return ScheduleState(
            lr, self.epochs + 1, best_loss, stale_epochs, reference_loss, plateau_epochs
        )

    def finished(self, settings: TrainingSettings) -> bool:
        return (
            self.epochs >= settings.max_epochs
            or self.stale >= settings.schedule.stop_patience
        )


@dataclass(frozen=True, eq=False)
class TrainingState:
    """Current weights and optimiser state, best weights, schedule state and metric history."""

    optimiser: AdamState
    best: Network
    counters: ScheduleState
    history: tuple[EpochMetrics, ...] = ()

    @classmethod
    def start(cls, shape: NetworkShape, settings: TrainingSettings) -> TrainingState:
        network = Network.random(shape, settings.seed)
        return cls(
            AdamState.start(network), network, ScheduleState(settings.learning_rate)
        )

    def after(
        self, optimiser: AdamState, metrics: EpochMetrics, schedule: TrainingSchedule
    ) -> TrainingState:
        counters = self.counters.after(getattr(metrics, schedule.monitor), schedule)
        best_network = optimiser.network if counters.stale == 0 else self.best
        return TrainingState(
            optimiser, best_network, counters, (*self.history, metrics)
        )

    def document(self) -> dict[str, object]:
        return {
            "shape": self.best.shape,
            "state": self.optimiser.state.tolist(),
            "steps": self.optimiser.steps,
            "best": self.best.weights.tolist(),
            "counters": self.counters._asdict(),
            "history": [metrics._asdict() for metrics in self.history],
        }

    @classmethod
    def from_document(cls, document: dict) -> TrainingState:
        shape = NetworkShape(*document["shape"])
        return cls(
            AdamState(shape, np.array(document["state"]), document["steps"]),
            Network(shape, np.array(document["best"])),
            ScheduleState(**document["counters"]),
            tuple(EpochMetrics(**metrics) for metrics in document["history"]),
        )


class CheckpointStore:
    """Per-epoch checkpoints, stored as committed versions so partial writes are never read.

    Each checkpoint also records the settings and training data statistics, to prevent resuming
    from a different run. Only `max_epochs` may change when resuming.
    """

    def __init__(
        self,
        root: Folder,
        settings: TrainingSettings,
        class_counts: Mapping[int, int],
        scaler: Scaler,
    ):
        options = {
            name: value
            for name, value in asdict(settings).items()
            if name != "max_epochs"
        }
        self._root = root
        self._run = json.loads(
            json.dumps({"settings": options, "classes": class_counts})
        )
        self._scaler = [*scaler.mean, *scaler.scale]

    def latest(self) -> TrainingState | None:
        version_dir = next(iter_committed_versions(self._root), None)
        if version_dir is None:
            return None
        checkpoint = version_dir.read_json(PROGRESS_FILE)
        scaler_matches = len(checkpoint["scaler"]) == len(self._scaler) and np.allclose(
            checkpoint["scaler"], self._scaler, rtol=1e-9, atol=1e-12
        )
        if checkpoint["run"] != self._run or not scaler_matches:
            raise ValueError(
                f"{self._root.path} holds a run with other settings or other rows"
            )
        return TrainingState.from_document(checkpoint["progress"])

    def add(self, state: TrainingState) -> None:
        checkpoint = {
            "run": self._run,
            "scaler": self._scaler,
            "progress": state.document(),
        }
        with new_version(self._root) as version_dir:
            version_dir.write_json(PROGRESS_FILE, checkpoint)
