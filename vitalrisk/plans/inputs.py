"""Views of the input tables shared across jobs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitalrisk.operators.records import is_usable, rejected_rows, usable_rows
from vitalrisk.operators.splitting import with_stratified_split
from vitalrisk.sources.files import Folder
from vitalrisk.sources.outputs import write_table
from vitalrisk.sources.tables import read_table
from vitalrisk.spec import CHECKUPS, N_RISK_CLASSES, SEED

# Synthetic cohorts are sized in multiples of this many rows per class.
COHORT_UNIT = 400


def usable_checkups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the checkups with six finite vitals and a known risk level."""
    return usable_rows(read_table(spark, input_dir, "checkups"), CHECKUPS)


def split_checkups(spark: SparkSession, input_dir: str, seed: int = SEED) -> DataFrame:
    """Return the valid checkups with a stratified 70/10/20 train/validation/test `split` column."""
    return with_stratified_split(usable_checkups(spark, input_dir), CHECKUPS, seed=seed)


def quarantine(
    df: DataFrame, spec: TableSpec, folder: Folder
) -> tuple[dict[int, int], int]:
    """Write the invalid rows to `quarantine`.

    Returns the valid row count per class and the rejected row count, observed in the same scan.
    """
    valid_label = F.when(is_usable(spec), F.col(spec.label))
    count_exprs = [
        F.count_if(F.col("_class") == c).alias(str(c)) for c in range(spec.n_classes)
    ]
    observation = Observation()
    observed_df = df.withColumn("_class", valid_label).observe(
        observation, *count_exprs, F.count("*").alias("n")
    )
    write_table(rejected_rows(observed_df.drop("_class"), spec), folder / "quarantine")
    counts = observation.get
    class_sizes = {c: counts[str(c)] for c in range(spec.n_classes) if counts[str(c)]}
    return class_sizes, counts["n"] - sum(class_sizes.values())


def matching_cohort_size(spark: SparkSession, input_dir: str) -> int:
    """Return rows per class for the smallest synthetic cohort at least as large as `checkups`."""
    n_rows = read_table(spark, input_dir, "checkups").count()
    return COHORT_UNIT * math.ceil(n_rows / (COHORT_UNIT * N_RISK_CLASSES))
