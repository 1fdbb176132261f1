"""Tests for packing records into per-group batches before a shuffle."""

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests.support import logged_stages, setting
from vitalrisk.learning.blocks import CachedBlocks
from vitalrisk.operators import importance
from vitalrisk.operators.parcels import pack_records, unpack_records
from vitalrisk.plans.end_to_end import COHORT
from vitalrisk.sources.cohort import draw_cohort
from vitalrisk.sources.models import load_stored_model
from vitalrisk.spec import TableSpec


@pytest.mark.parametrize("packed_in", [None, "both"])
def test_pack_unpack_round_trip_with_small_buffer(spark, monkeypatch, packed_in):
    monkeypatch.setattr("vitalrisk.operators.parcels.HELD_BYTES", 300 * 32)
    spec = TableSpec(
        key="id",
        features=("a", "b"),
        label="y",
        class_names=("no", "yes"),
        packed_in=packed_in,
    )
    df = spark.range(0, 1000, 1, 1).selectExpr(
        "id", "id / 7 AS a", "-id AS b", "id % 2 AS y"
    )
    df = df.withColumn("both", F.array("a", "b"))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 100):
        batches = pack_records(df, spec, -1 - F.col("id"), F.col("id") % 3).toArrow()
    assert batches["_group"].to_pylist() == [0, 1, 2] * 4
    for group in range(3):
        sort_keys, labels, x = unpack_records(
            batches.filter(pc.field("_group") == group), spec
        )
        ids = np.arange(group, 1000, 3)
        np.testing.assert_array_equal(
            [sort_keys, labels, *x], [-1 - ids, ids % 2, ids / 7, -ids]
        )


def test_block_packing_shuffles_batches_instead_of_rows(spark, small_dir):
    cohort_df = draw_cohort(spark, 4000).coalesce(2)
    scaler = load_stored_model(spark, small_dir).scaler
    with logged_stages(spark) as stages:
        with CachedBlocks.pack(cohort_df, COHORT, scaler, 12_000, 3000, 1) as blocks:
            assert (
                sum(len(block.labels) // 4 for block in blocks.table.collect())
                == 12_000
            )
    assert sum(stage.shuffled for stage in stages) == 2 * blocks.count


def test_importance_shuffles_batches_instead_of_rows(spark, small_dir):
    cohort_df = draw_cohort(spark, 4000).coalesce(2)
    models = {"m": load_stored_model(spark, small_dir)}
    with logged_stages(spark) as stages:
        accuracy_drops = importance.compute_accuracy_drops(
            cohort_df, models, COHORT
        ).collect()
    assert [row.n for row in accuracy_drops] == [12_000] * 6
    assert 0 < sum(stage.shuffled for stage in stages) < 100
