import json
import os
import re
import tracemalloc
from contextlib import ExitStack
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    reference_forward,
    setting,
    read_stored_rows,
    load_valid_checkups,
    write_rows,
)
from vitalrisk.learning.blocks import CachedBlocks, tree_sum_vectors
from vitalrisk.learning.passes import run_pass
from vitalrisk.learning.settings import TrainingSchedule, TrainingSettings
from vitalrisk.learning.stages import RiskClassifier
from vitalrisk.learning.training import train, training_set
from vitalrisk.operators import metrics
from vitalrisk.operators.predictions import get_valid_outcomes
from vitalrisk.operators.scaling import Scaler
from vitalrisk.operators.scoring import score_labelled
from vitalrisk.plans import releases
from vitalrisk.plans.inputs import split_checkups, usable_checkups
from vitalrisk.runtime import (
    BATCH_BYTES_SETTING,
    SMALL_BATCH_BYTES,
    small_arrow_batches,
)
from vitalrisk.sources.models import load_model
from vitalrisk.sources.outputs import current_version
from vitalrisk.spec import CHECKUPS, TableSpec

SHORT_RUN_SETTINGS = TrainingSettings(max_epochs=4, block_rows=300)


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return split_checkups(spark, small_dir)


@pytest.fixture(scope="module")
def short_fit(rows):
    return train(rows, CHECKUPS, SHORT_RUN_SETTINGS)


def evaluate_on_split(rows, split, model):
    scored = score_labelled(rows.where(F.col("split") == split), model, CHECKUPS)
    return metrics.quality(get_valid_outcomes(scored, 3)).first()


def unpack_features(packed_row):
    return np.frombuffer(
        packed_row.features, float if packed_row.held_out else np.float32
    )


def assert_same_run(actual, expected):
    np.testing.assert_allclose(actual.epochs, expected.epochs, rtol=1e-6)
    np.testing.assert_allclose(
        actual.model.network.weights, expected.model.network.weights, atol=1e-6
    )


def test_block_averaging_meets_accuracy_and_recall_thresholds(spark, medium_dir):
    rows = split_checkups(spark, medium_dir)
    fit = train(rows, CHECKUPS, TrainingSettings(max_epochs=25, block_rows=700))
    test_metrics = evaluate_on_split(rows, "test", fit.model)
    assert test_metrics.accuracy >= 0.85 and test_metrics.high_risk_recall >= 0.7


def test_best_epoch_is_restored_and_its_metrics_match_scoring(rows):
    settings = TrainingSettings(
        learning_rate=0.05, schedule=TrainingSchedule(stop_patience=3, flat_patience=2)
    )
    fit = train(rows, CHECKUPS, settings)
    best = min(fit.epochs, key=lambda epoch: epoch.val_loss)
    assert best.epoch == len(fit.epochs) - 3 and fit.epochs[-1].lr < 0.05
    val_metrics = evaluate_on_split(rows, "val", fit.model)
    assert val_metrics.log_loss + fit.penalty == pytest.approx(best.val_loss, rel=1e-6)
    assert val_metrics.accuracy == pytest.approx(best.val_accuracy)


def test_training_is_independent_of_partitioning_and_test_rows(spark, rows, short_fit):
    modified_df = rows.withColumns(
        {
            name: F.expr(f"if(split = 'test', 0, {name})")
            for name in ("age", "risk_level")
        }
    )
    with setting(spark, "spark.sql.shuffle.partitions", 3):
        assert_same_run(
            train(modified_df.repartition(5), CHECKUPS, SHORT_RUN_SETTINGS), short_fit
        )


def test_training_is_independent_of_task_count(rows, short_fit):
    with training_set(rows, CHECKUPS, SHORT_RUN_SETTINGS) as data:
        single_task_blocks = replace(
            data.blocks, table=data.blocks.table.coalesce(1), tasks=1
        )
        assert data.blocks.tasks > 1
        assert_same_run(
            replace(data, blocks=single_task_blocks).fit(SHORT_RUN_SETTINGS), short_fit
        )


def test_packing_sorts_by_one_key_and_colocates_training_and_validation_blocks(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(
        "vitalrisk.learning.blocks.materialize", lambda df: df.explain() or df
    )
    spec = TableSpec(key="id", features=("x",), label="y", class_names=("no", "yes"))
    df = spark.range(2200).selectExpr("id", "double(id) AS x", "int(id % 2) AS y")
    identity_scaler = Scaler(("x",), (0.0,), (1.0,))
    with CachedBlocks.pack(
        df, spec, identity_scaler, 1100, 100, 1, F.col("id") >= 1100
    ) as blocks:
        packed = blocks.table.withColumn("task", F.spark_partition_id()).collect()
    assert re.search(r"Sort \[[^,]+\]", capsys.readouterr().out)
    expected = [
        (n, held_out, n % blocks.tasks) for n in range(11) for held_out in (False, True)
    ]
    assert sorted((row.number, row.held_out, row.task) for row in packed) == expected
    unpacked = [(x, row.held_out) for row in packed for x in unpack_features(row)]
    assert sorted(unpacked) == [(x, x >= 1100) for x in range(2200)]


def test_worker_streams_blocks_with_bounded_memory(spark):
    def measure_count_and_peak_bytes(blocks):
        baseline_bytes = pa.total_allocated_bytes()
        tracemalloc.start()
        memory_samples = [
            tracemalloc.get_traced_memory()[1] + pa.total_allocated_bytes()
            for _ in blocks
        ]
        tracemalloc.stop()
        return np.array(
            [len(memory_samples), max(memory_samples) - baseline_bytes], float
        )

    payload_expr = f"binary(repeat(string(id % 10), {2**19}))"
    df = spark.range(0, 48, 1, 1).selectExpr(
        "id AS number",
        "false AS held_out",
        f"{payload_expr} AS features",
        f"{payload_expr} AS labels",
    )
    count, peak_bytes = CachedBlocks(df, 48, 1, np.float32).total(
        measure_count_and_peak_bytes
    )
    assert count == 48 and peak_bytes < 16 * 2**20
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None


def test_arrow_batch_size_is_restored_after_last_overlapping_context_exits(spark):
    with setting(spark, BATCH_BYTES_SETTING, "32m"):
        with ExitStack() as stack:
            with small_arrow_batches(spark):
                stack.enter_context(small_arrow_batches(spark))
            assert spark.conf.get(BATCH_BYTES_SETTING) == str(SMALL_BATCH_BYTES)
        assert spark.conf.get(BATCH_BYTES_SETTING) == "32m"


def test_passes_recover_from_worker_crash_and_cache_eviction(rows):
    def compute_checksum(blocks):
        weighted = [block.features @ np.arange(block.labels.size) for block in blocks]
        return np.sum(weighted, axis=0)

    def compute_checksum_after_crash(blocks):
        task = TaskContext.get()
        if (task.partitionId(), task.attemptNumber()) == (0, 0):
            os._exit(1)
        return compute_checksum(blocks)

    with training_set(rows, CHECKUPS, SHORT_RUN_SETTINGS) as data:
        expected = data.blocks.total(compute_checksum)
        data.blocks.table.unpersist(blocking=True)
        np.testing.assert_array_equal(
            data.blocks.total(compute_checksum_after_crash), expected
        )


@pytest.mark.parametrize("fan_in", [2, 4, 64])
def test_tree_aggregation_combines_partial_sums(spark, fan_in):
    partial_sums = spark.range(0, 11, 1, 11).selectExpr("array(1D, double(id)) AS sums")
    assert tree_sum_vectors(partial_sums, 11, fan_in).tolist() == [11, 55]


def test_resume_skips_partial_checkpoint_and_completed_epochs(
    rows, short_fit, tmp_path, monkeypatch
):
    assert (
        len(
            train(
                rows, CHECKUPS, SHORT_RUN_SETTINGS, str(tmp_path), pause_after=2
            ).epochs
        )
        == 2
    )
    # Simulate a partially written checkpoint.
    (tmp_path / "v00000003").mkdir()
    (tmp_path / "v00000003" / "progress.json").write_text('{"run": {"sett')

    trained_epochs = []

    def run_pass_spy(blocks, epoch, validate):
        trained_epochs.extend([epoch.number] if epoch else [])
        return run_pass(blocks, epoch, validate)

    monkeypatch.setattr("vitalrisk.learning.training.run_pass", run_pass_spy)
    for _ in range(2):
        assert_same_run(
            train(rows, CHECKUPS, SHORT_RUN_SETTINGS, str(tmp_path)), short_fit
        )
        assert trained_epochs == [3, 4]


def test_resume_after_every_epoch_preserves_lr_reductions_and_best_weights(
    rows, tmp_path
):
    settings = TrainingSettings(
        learning_rate=0.05, schedule=TrainingSchedule(stop_patience=4, flat_patience=2)
    )
    with training_set(rows, CHECKUPS, settings) as data:
        uninterrupted = data.fit(settings)
        for epoch in range(1, len(uninterrupted.epochs) + 2):
            resumed = data.fit(settings, str(tmp_path), pause_after=epoch)
    assert uninterrupted.epochs[-1].lr < 0.05
    assert_same_run(resumed, uninterrupted)


def test_checkpoint_from_different_run_is_rejected(rows, tmp_path):
    train(rows, CHECKUPS, SHORT_RUN_SETTINGS, str(tmp_path), pause_after=1)
    with pytest.raises(ValueError, match="other settings or other rows"):
        train(
            rows,
            CHECKUPS,
            replace(SHORT_RUN_SETTINGS, learning_rate=0.5),
            str(tmp_path),
        )
    with pytest.raises(ValueError, match="other settings or other rows"):
        train(
            rows.withColumn("age", F.col("age") + 1),
            CHECKUPS,
            SHORT_RUN_SETTINGS,
            str(tmp_path),
        )


@pytest.mark.parametrize(
    ("absent", "message"), [("train", "training"), ("val", "validation")]
)
def test_missing_split_raises(rows, absent, message):
    with pytest.raises(ValueError, match=f"{message} rows"):
        train(rows.where(F.col("split") != absent), CHECKUPS, SHORT_RUN_SETTINGS)


def test_training_handles_missing_class_and_constant_feature(rows):
    degenerate_df = rows.where("risk_level != 0").withColumn("age", F.lit(30))
    fit = train(
        degenerate_df, CHECKUPS, replace(SHORT_RUN_SETTINGS, learning_rate=0.02)
    )
    assert fit.model.scaler.scale[0] == 1
    assert evaluate_on_split(degenerate_df, "test", fit.model).accuracy > 0.75


def test_refit_matches_reference_adam_with_numerical_gradients(
    spark, awkward_dir, model_rows, tmp_path
):
    model_row = next(row for row in model_rows if row["model_name"] == "previous")
    scaler, (_, x, y) = json.loads(model_row["scaler_json"]), load_valid_checkups(
        awkward_dir
    )
    sample_weights = (len(y) / (3 * np.bincount(y)))[y]
    params = {
        name: np.array(model_row[name]) for name in ("w1", "b1", "w2", "b2", "w3", "b3")
    }

    def compute_objective(tensors):
        log_p = reference_forward(scaler, model_row | tensors, x)
        penalty = 0.001 * ((tensors["w1"] ** 2).sum() + (tensors["w2"] ** 2).sum())
        return -(sample_weights * log_p[np.arange(len(y)), y]).mean() + penalty

    def compute_derivative(name, index):
        perturbed = params[name].astype(complex)
        perturbed[index] += 1e-30j
        return compute_objective(params | {name: perturbed}).imag / 1e-30

    expected = []
    m = dict.fromkeys(params, 0)
    v = dict.fromkeys(params, 0)
    for step in range(5):
        if step:
            grads = {
                n: [compute_derivative(n, i) for i in np.ndindex(t.shape)]
                for n, t in params.items()
            }
            for name, flat_grad in grads.items():
                g = np.reshape(flat_grad, params[name].shape)
                m[name], v[name] = (
                    0.9 * m[name] + 0.1 * g,
                    0.999 * v[name] + 0.001 * g * g,
                )
                denom = np.sqrt(v[name] / (1 - 0.999**step)) + 1e-7
                params[name] = params[name] - 0.001 * m[name] / (1 - 0.9**step) / denom
        is_correct = (
            reference_forward(scaler, model_row | params, x).argmax(axis=1) == y
        )
        expected.append(
            (step, float(compute_objective(params)), float(is_correct.mean()))
        )

    actual = releases.refit_saved_model(spark, awkward_dir, str(tmp_path), steps=4)
    assert_same_rows(actual, expected)
    saved_model = load_model(current_version(spark, str(tmp_path)) / "model")
    assert list(saved_model.scaler.mean) == scaler["mean"]
    for name, tensor in saved_model.network.tensors.items():
        np.testing.assert_allclose(tensor, (model_row | params)[name], atol=1e-9)


def test_classifier_fits_and_saves_in_ml_pipeline(spark, small_dir, tmp_path):
    checkups = usable_checkups(spark, small_dir)
    Pipeline(stages=[RiskClassifier(maxIter=5, stepSize=0.01)]).save(
        str(tmp_path / "recipe")
    )
    pipeline_model = Pipeline.load(str(tmp_path / "recipe")).fit(checkups)
    pipeline_model.save(str(tmp_path / "fitted"))
    scored = PipelineModel.load(str(tmp_path / "fitted")).transform(checkups)
    assert_same_rows(scored, pipeline_model.transform(checkups))
    evaluator = MulticlassClassificationEvaluator(
        labelCol="risk_level", metricName="accuracy"
    )
    assert evaluator.evaluate(scored) > 0.85


@pytest.mark.parametrize("reading", [3.4e38, 1e100])
def test_refit_does_not_clip_extreme_readings(
    spark, small_dir, model_rows, tmp_path, reading
):
    checkups = read_stored_rows(small_dir, "checkups")[:300]
    outliers = [
        row | {"blood_glucose": reading, "risk_level": 0} for row in checkups[:3]
    ]
    write_rows(tmp_path, "checkups", [*outliers, *checkups[3:]])
    write_rows(tmp_path, "risk_models", model_rows)
    model_row = next(row for row in model_rows if row["model_name"] == "previous")
    _, x, y = load_valid_checkups(tmp_path)
    log_p = reference_forward(json.loads(model_row["scaler_json"]), model_row, x)[
        np.arange(len(y)), y
    ]
    expected = -(log_p / (3 * np.bincount(y)[y])).sum()
    actual = releases.refit_saved_model(spark, str(tmp_path), steps=0).first().objective
    assert actual == pytest.approx(expected) and expected > reading / 1e6
