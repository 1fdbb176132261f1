"""Data-parallel training by model averaging.

Each epoch runs mini-batch Adam on every block of training rows from the same initial state. The
weights, Adam's moments and the normalisation statistics are then averaged by row count (McMahan et
al., "Communication-Efficient Learning of Deep Networks from Decentralized Data", 2017). With one
block this is plain mini-batch training. Only these few thousand values ever leave the executors.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrisk.learning.blocks import CachedBlocks
from vitalrisk.learning.descent import EpochContext
from vitalrisk.learning.model import RiskModel
from vitalrisk.learning.network import NetworkShape
from vitalrisk.learning.passes import TrainingResult, run_pass
from vitalrisk.learning.progress import (
    HISTORY_SCHEMA,
    EpochMetrics,
    TrainingState,
    CheckpointStore,
)
from vitalrisk.learning.settings import TrainingSettings
from vitalrisk.operators.classes import balanced_weights, class_sizes
from vitalrisk.operators.scaling import Scaler
from vitalrisk.operators.splitting import TRAIN, VAL
from vitalrisk.runtime import run_concurrently, create_local_df
from vitalrisk.sources.files import Folder
from vitalrisk.spec import TableSpec

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class FitResult:
    """The selected model, settings and per-epoch metrics of a training run."""

    model: RiskModel
    settings: TrainingSettings
    epochs: tuple[EpochMetrics, ...]

    @property
    def penalty(self) -> float:
        return self.model.network.penalty(self.settings.l2)

    def history(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, self.epochs, HISTORY_SCHEMA)


@dataclass(frozen=True)
class TrainingSet:
    """Cached blocks of training and validation rows, reusable across training runs."""

    spec: TableSpec
    scaler: Scaler
    class_sizes: dict[int, int]
    blocks: CachedBlocks

    def fit(
        self,
        settings: TrainingSettings,
        progress_dir: str | None = None,
        pause_after: int | None = None,
    ) -> FitResult:
        """Train until early stopping, `max_epochs` or epoch `pause_after`, whichever comes first.

        If `progress_dir` is set, write a checkpoint there after every epoch, and resume from the
        latest complete checkpoint if one exists.
        """
        shape = NetworkShape(
            len(self.spec.features), *settings.hidden_units, self.spec.n_classes
        )
        store = self._store(settings, progress_dir) if progress_dir else None
        state = (store and store.latest()) or TrainingState.start(shape, settings)
        run_settings = replace(
            settings, max_epochs=min(settings.max_epochs, pause_after or math.inf)
        )
        next_result = None
        while not state.counters.finished(run_settings):
            state, next_result = self._advance(state, next_result, run_settings)
            if store:
                store.add(state)
        network = state.best if settings.restore_best else state.optimiser.network
        return FitResult(RiskModel(self.scaler, network), settings, state.history)

    def _advance(
        self,
        state: TrainingState,
        train_result: TrainingResult | None,
        settings: TrainingSettings,
    ) -> tuple[TrainingState, TrainingResult | None]:
        """Train and validate one epoch, skipping training if `train_result` is provided.

        If validation cannot stop the run or reduce the learning rate, the Spark job that validates
        this epoch also trains the next one. That result is returned for use in the next call.
        """
        epoch_num = state.counters.epochs + 1
        lr = state.counters.rate
        epoch = EpochContext(
            epoch_num, lr, state.optimiser, self._weights(settings), settings
        )
        if train_result is None:
            train_result, _ = run_pass(self.blocks, epoch, None)

        next_epoch = None
        worst_case = state.counters.after(math.inf, settings.schedule)
        if worst_case.rate == lr and not worst_case.finished(settings):
            next_epoch = replace(
                epoch, number=epoch_num + 1, optimiser=train_result.optimiser
            )
        network = train_result.optimiser.network
        next_result, val_result = run_pass(self.blocks, next_epoch, network)

        val_loss = val_result.log_loss + network.penalty(settings.l2)
        if not math.isfinite(train_result.loss + val_loss):
            raise FloatingPointError(f"training diverged in epoch {epoch_num}")
        metrics = EpochMetrics(
            epoch_num,
            train_result.loss,
            train_result.accuracy,
            val_loss,
            val_result.accuracy,
            lr,
        )
        _LOG.info("%s", metrics)
        return (
            state.after(train_result.optimiser, metrics, settings.schedule),
            next_result,
        )

    def _weights(self, settings: TrainingSettings) -> np.ndarray:
        weights = balanced_weights(self.class_sizes) if settings.class_weighted else {}
        return np.array([weights.get(c, 1.0) for c in range(self.spec.n_classes)])

    def _store(self, settings: TrainingSettings, progress_dir: str) -> CheckpointStore:
        root = Folder(self.blocks.table.sparkSession, progress_dir)
        return CheckpointStore(root, settings, self.class_sizes, self.scaler)


@contextmanager
def training_set(
    rows: DataFrame,
    spec: TableSpec,
    settings: TrainingSettings,
    sizes: dict[int, int] | None = None,
) -> Iterator[TrainingSet]:
    """Fit the scaler and pack the usable `rows` into cached blocks, excluding the test split.

    `rows` must have a `split` column. Pass the training split's class counts as `sizes`, if known,
    to avoid a scan.
    """
    train_df = rows.where(F.col("split") == TRAIN)
    scaler, sizes = run_concurrently(
        rows.sparkSession,
        [
            partial(Scaler.fit, train_df, spec),
            lambda: sizes or class_sizes(train_df, spec),
        ],
    )
    if not sizes:
        raise ValueError("there are no usable training rows")
    with CachedBlocks.pack(
        rows.where(F.col("split").isin(TRAIN, VAL)),
        spec,
        scaler,
        sum(sizes.values()),
        settings.block_rows,
        settings.seed,
        held_out=F.col("split") == VAL,
    ) as blocks:
        yield TrainingSet(spec, scaler, sizes, blocks)


def train(
    rows: DataFrame,
    spec: TableSpec,
    settings: TrainingSettings = TrainingSettings(),
    progress_dir: str | None = None,
    pause_after: int | None = None,
) -> FitResult:
    """Train one network on usable rows with a `split` column; see `TrainingSet.fit`."""
    with training_set(rows, spec, settings) as dataset:
        return dataset.fit(settings, progress_dir, pause_after)
