"""Permutation importance: the accuracy that a model loses when one feature is shuffled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalrisk.functions.values import constant
from vitalrisk.operators.parcels import pack_records, unpack_records
from vitalrisk.operators.records import with_feature_names
from vitalrisk.operators.scoring import Scorer
from vitalrisk.operators.shuffling import assign_rings
from vitalrisk.spec import SEED, TableSpec

IMPORTANCE_THRESHOLD = 0.005


def compute_accuracy_drops(
    rows: DataFrame, models: Mapping[str, Scorer], spec: TableSpec, seed: int = SEED
) -> DataFrame:
    """`n`, `baseline`, `permuted` and `accuracy_drop` per `model_name` and `feature`.

    The permutation is that of `shuffling.permute`, and one shuffle of the usable `rows` serves all
    features and models: each ring is scored as it is, and with each feature moved on by one row.
    """
    unpacked = replace(spec, packed_in=None)

    def count_right(ring: pa.Table) -> pa.Table:
        lots, labels, x = unpack_records(ring, unpacked)
        order = np.argsort(lots)
        x, labels = x.take(order, axis=1), labels[order]

        def right(model: Scorer, shuffled: int | None = None) -> int:
            variant = x.copy()
            if shuffled is not None:
                variant[shuffled] = np.roll(x[shuffled], -1)
            return int((model.probabilities(variant).argmax(axis=0) == labels).sum())

        return pa.table(
            {
                "model_name": list(models),
                "n": [labels.size] * len(models),
                "intact": [right(model) for model in models.values()],
                "shuffled": [
                    [right(model, i) for i in range(len(x))]
                    for model in models.values()
                ],
            }
        )

    parcels = pack_records(
        assign_rings(rows, spec.key, seed), unpacked, F.col("_lot"), F.col("_ring")
    )
    counts = parcels.groupBy("_group").applyInArrow(
        count_right,
        "model_name string, n bigint, intact bigint, shuffled array<bigint>",
    )
    drops = (
        counts.selectExpr("*", "posexplode(shuffled) AS (position, hits)")
        .groupBy("model_name", "position")
        .agg(
            F.sum("n").alias("n"),
            F.expr("sum(intact) / sum(n) AS baseline"),
            F.expr("sum(hits) / sum(n) AS permuted"),
        )
        .withColumn("accuracy_drop", F.expr("baseline - permuted"))
    )
    return with_feature_names(drops, spec.features)


def rank_features(
    drops: DataFrame, features: Sequence[str], threshold: float = IMPORTANCE_THRESHOLD
) -> DataFrame:
    """Add each feature's `rank` in its model, the later feature first on ties, and `important`."""
    position = F.array_position(
        constant(list(features), "array<string>"), F.col("feature")
    )
    order = Window.partitionBy("model_name").orderBy(
        F.desc("accuracy_drop"), position.desc()
    )
    return drops.withColumns(
        {
            "rank": F.row_number().over(order),
            "important": F.col("accuracy_drop") > threshold,
        }
    )
