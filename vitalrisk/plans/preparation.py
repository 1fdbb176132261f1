"""Jobs that transform raw checkups and scoring requests into model-ready rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrisk.functions.values import is_valid_class
from vitalrisk.operators import records, shuffling, splitting
from vitalrisk.operators.classes import (
    class_weights_from_sizes,
    compute_class_weights,
    with_class_weight,
)
from vitalrisk.operators.requests import deduplicate_requests
from vitalrisk.operators.scaling import Scaler, scaler_stats
from vitalrisk.plans.inputs import matching_cohort_size, quarantine, usable_checkups
from vitalrisk.runtime import run_concurrently, create_local_df
from vitalrisk.sources.cohort import draw_cohort
from vitalrisk.sources.models import read_scaler, save_scaler
from vitalrisk.sources.outputs import (
    new_version,
    output_folder,
    write_table,
    write_tables,
)
from vitalrisk.sources.tables import read_table
from vitalrisk.spec import CHECKUPS, N_RISK_CLASSES, SEED, VITALS


def generate_cohort(spark: SparkSession, input_dir: str, seed: int = SEED) -> DataFrame:
    """Generate class-balanced synthetic checkups, sampled from each class's clinical ranges."""
    return draw_cohort(spark, matching_cohort_size(spark, input_dir), seed=seed)


def bind_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpack each request's vitals array into named columns."""
    requests = read_table(spark, input_dir, "scoring_requests")
    unpacked = records.unpack_features(requests, "vitals", VITALS)
    return unpacked.select("request_id", "well_formed", *VITALS)


def decode_label(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each checkup's risk level to its class name."""
    checkups = read_table(spark, input_dir, "checkups").select(
        "record_id", "risk_level"
    )
    return records.with_class_name(checkups, CHECKUPS, "risk_label")


def assemble_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assemble each checkup into an ordered feature array of unscaled vitals and a label."""
    checkups = read_table(spark, input_dir, "checkups")
    return records.with_model_input(checkups, CHECKUPS).select(
        "record_id", "features", "label"
    )


def shuffle_rows(spark: SparkSession, input_dir: str, seed: int = SEED) -> DataFrame:
    """Assign each checkup a position in a reproducible random order."""
    checkups = read_table(spark, input_dir, "checkups").select(
        "record_id", "risk_level"
    )
    return shuffling.with_position(checkups, "record_id", seed)


def permute_column(
    spark: SparkSession, input_dir: str, column: str = "systolic_bp", seed: int = SEED
) -> DataFrame:
    """Permute one vital across the usable checkups, recording each value's source in `donor_id`."""
    permuted = shuffling.permute(
        usable_checkups(spark, input_dir), "record_id", column, seed
    )
    return permuted.select("record_id", "donor_id", *VITALS, "risk_level")


def stratified_split(
    spark: SparkSession, input_dir: str, seed: int = SEED
) -> DataFrame:
    """Split labelled checkups into exactly 70% training, 10% validation and 20% test per class."""
    checkups = read_table(spark, input_dir, "checkups")
    split_df = splitting.with_stratified_split(checkups, CHECKUPS, seed=seed)
    return split_df.selectExpr("record_id", "risk_level AS label", "split")


def stable_split(spark: SparkSession, input_dir: str, seed: int = SEED) -> DataFrame:
    """Hash-split labelled checkups roughly 70/10/20, so rows keep their split as data grows."""
    labelled = read_table(spark, input_dir, "checkups").where(
        is_valid_class("risk_level", N_RISK_CLASSES)
    )
    split_df = splitting.with_hash_split(labelled, "record_id", seed=seed)
    return split_df.selectExpr("record_id", "risk_level AS label", "split")


def fit_scaler(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each vital's mean and scale over the usable checkups."""
    return scaler_stats(usable_checkups(spark, input_dir), CHECKUPS)


def standardize(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardize all checkups and requests with a scaler fitted only on the usable checkups."""
    checkups = read_table(spark, input_dir, "checkups")
    requests = deduplicate_requests(read_table(spark, input_dir, "scoring_requests"))
    combined = checkups.selectExpr(
        "'checkup' AS source", "record_id AS id", *VITALS
    ).union(requests.selectExpr("'request'", "request_id", *VITALS))
    scaler = Scaler.fit(records.usable_rows(checkups, CHECKUPS), CHECKUPS)
    return scaler.transform(combined, VITALS, prefix="z_").drop(*VITALS)


def export_scaler(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `scaler.json` for the mobile app, and return it as read back from the file."""
    folder = output_folder(spark, output_dir, "export_scaler")
    save_scaler(Scaler.fit(usable_checkups(spark, input_dir), CHECKUPS), folder)
    return read_scaler(folder)


def class_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute balanced class weights, which upweight the rare high-risk checkups in training."""
    return compute_class_weights(usable_checkups(spark, input_dir), CHECKUPS)


def attach_class_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add each checkup's class weight, or null if the row is unusable for training."""
    checkups = read_table(spark, input_dir, "checkups")
    weights = compute_class_weights(records.usable_rows(checkups, CHECKUPS), CHECKUPS)
    weighted = with_class_weight(
        checkups, weights, CHECKUPS, records.is_usable(CHECKUPS)
    )
    return weighted.select("record_id", "risk_level", "weight")


def prepare_training_data(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Validate, split, standardize and weight the checkups, and return the prepared rows.

    The scaler and class weights are fitted on the training split only. Writes `prepared`
    (partitioned by split), `quarantine`, `class_weights`, `split_sizes` and `scaler.json`.
    """
    checkups = read_table(spark, input_dir, "checkups")
    is_train = F.col("split") == splitting.TRAIN
    with new_version(
        output_folder(spark, output_dir, "prepare_training_data")
    ) as folder:
        sizes = splitting.split_sizes(quarantine(checkups, CHECKUPS, folder)[0])
        usable = records.usable_rows(checkups, CHECKUPS)
        split_df = splitting.with_split_from_sizes(usable, CHECKUPS, sizes, seed)
        scaler = Scaler.fit(split_df.where(is_train), CHECKUPS)
        save_scaler(scaler, folder)
        weights = class_weights_from_sizes(spark, splitting.training_sizes(sizes))
        prepared = with_class_weight(split_df, weights, CHECKUPS, is_train).select(
            "record_id",
            F.col("risk_level").alias("label"),
            "split",
            F.array(*scaler.scaled(VITALS)).alias("features"),
            "weight",
        )
        size_rows = [
            row
            for class_sizes in sizes.values()
            for row in zip(splitting.SPLITS, class_sizes)
        ]
        sizes_df = create_local_df(spark, size_rows, "split string, n bigint")
        totals = splitting.split_counts(sizes_df, weight="n")
        write_metadata = partial(
            write_tables, folder, {"class_weights": weights, "split_sizes": totals}
        )
        write_prepared = partial(
            write_table, prepared, folder / "prepared", partition_by="split"
        )
        return run_concurrently(spark, [write_prepared, write_metadata])[0]
