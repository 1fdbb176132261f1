"""Training configuration."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from vitalrisk.spec import SEED

L2 = 0.001


@dataclass(frozen=True)
class TrainingSchedule:
    """Learning rate reduction on plateau and early stopping, both based on the `monitor` loss.

    An epoch counts as an improvement if it beats the last improving epoch by more than `min_delta`.
    After `flat_patience` consecutive epochs without improvement, the learning rate is multiplied by
    `rate_factor`, down to `min_rate`. Training stops after `stop_patience` consecutive epochs
    without a new minimum loss.
    """

    stop_patience: int = 12
    flat_patience: int = 6
    min_delta: float = 1e-4
    rate_factor: float = 0.5
    min_rate: float = 1e-6
    monitor: Literal["val_loss", "loss"] = "val_loss"


@dataclass(frozen=True)
class TrainingSettings:
    """Network shape, regularisation and optimiser options.

    If `restore_best` is false, the last epoch's weights are kept regardless of validation loss.
    `block_rows` is the number of rows each model replica trains on before the replicas are
    averaged. It determines how the work is partitioned, independently of cluster size.
    """

    hidden_units: tuple[int, int] = (32, 16)
    dropout: tuple[float, float] = (0.3, 0.2)
    batch_norm: bool = True
    l2: float = L2
    class_weighted: bool = True
    learning_rate: float = 0.001
    batch_size: int = 32
    max_epochs: int = 80
    schedule: TrainingSchedule = TrainingSchedule()
    restore_best: bool = True
    block_rows: int = 24_576
    seed: int = SEED

    def __post_init__(self) -> None:
        if (
            min(*self.hidden_units, self.batch_size, self.max_epochs, self.block_rows)
            < 1
        ):
            raise ValueError(
                "layer, batch and block sizes and the epoch limit must be positive"
            )
        if not all(0 <= rate < 1 for rate in self.dropout):
            raise ValueError(f"dropout rates must lie in [0, 1), got {self.dropout}")
        if self.learning_rate <= 0 or self.l2 < 0:
            raise ValueError(
                "the learning rate must be positive and l2 must not be negative"
            )
