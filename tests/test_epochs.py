import math

import pytest

from tests.support import assert_matches_sql, assert_same_rows
from vitalrisk.learning.progress import ScheduleState
from vitalrisk.learning.settings import TrainingSchedule
from vitalrisk.operators.epochs import (
    audit_rates,
    get_latest_epochs,
    replay_early_stopping,
)
from vitalrisk.plans import runs_sql
from vitalrisk.sources.tables import read_table


@pytest.fixture(scope="module")
def epochs(spark, awkward_dir):
    return get_latest_epochs(read_table(spark, awkward_dir, "epoch_logs"))


@pytest.fixture(scope="module")
def register(spark, awkward_dir):
    return read_table(spark, awkward_dir, "training_runs")


@pytest.mark.parametrize("page_epochs", [1, 5, 64])
def test_early_stopping_state_carries_across_pages(epochs, awkward_dir, page_epochs):
    replay_df = replay_early_stopping(epochs, page_epochs=page_epochs)
    assert_matches_sql(replay_df, runs_sql.EARLY_STOPPING_REPLAY, awkward_dir)
    assert not replay_df.where("missed_better").isEmpty()


@pytest.mark.parametrize("page_epochs", [17, 64])
def test_lr_schedule_state_carries_across_pages(
    epochs, register, awkward_dir, page_epochs
):
    audit_df = audit_rates(epochs, register, page_epochs=page_epochs)
    assert_matches_sql(audit_df, runs_sql.LR_SCHEDULE_AUDIT, awkward_dir)


def test_sparse_epochs_need_no_extra_iterations(epochs, register):
    dense_df = epochs.where("epoch <= 300")
    audit_df = audit_rates(
        dense_df.withColumn("epoch", dense_df.epoch * 1_000_000), register
    )
    assert {
        path.split("/")[-2] for path in audit_df.inputFiles() if "turn=" in path
    } == {"turn=0"}
    rescaled_df = audit_df.withColumn("epoch", (audit_df.epoch / 1_000_000).cast("int"))
    assert_same_rows(rescaled_df, audit_rates(dense_df, register))


def test_lr_audit_matches_trainer_schedule(epochs, register):
    schedule = TrainingSchedule(
        flat_patience=3, min_delta=0.002, rate_factor=0.3, min_rate=1e-5
    )
    states = {
        run.run_id: ScheduleState(run.learning_rate) for run in register.collect()
    }
    expected = []
    for row in epochs.sort("epoch").collect():
        if row.run_id in states:
            expected.append((row.run_id, row.epoch, states[row.run_id].rate))
            val_loss = math.nan if row.val_loss is None else row.val_loss
            states[row.run_id] = states[row.run_id].after(val_loss, schedule)
    assert_same_rows(
        audit_rates(epochs, register, schedule).drop("as_expected"), expected
    )
