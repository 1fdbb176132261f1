"""Jobs that ingest raw uploads into the labelled checkups table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrisk.operators import uploads
from vitalrisk.operators.predictions import with_outcome
from vitalrisk.operators.scoring import score
from vitalrisk.plans.reports import write_checkup_profile
from vitalrisk.runtime import run_concurrently
from vitalrisk.sources import models
from vitalrisk.sources.files import Folder
from vitalrisk.sources.outputs import (
    new_version,
    output_folder,
    iter_committed_versions,
    write_table,
    write_tables,
)
from vitalrisk.sources.tables import merged_checkups, read_table, table_path
from vitalrisk.spec import HIGH_RISK, N_RISK_CLASSES, VITALS

SOURCE_FILE = "source.json"


def ingest_uploads(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw uploads into typed columns, and return each upload with its validation status.

    Writes `accepted`, and `quarantine` with the payload and status of rejected uploads.
    """
    raw_df = read_table(spark, input_dir, "checkup_uploads")
    tables = {
        "accepted": uploads.accepted_uploads(raw_df).dropDuplicates(["upload_id"]),
        "quarantine": uploads.rejected_uploads(raw_df),
    }
    with new_version(output_folder(spark, output_dir, "ingest_uploads")) as folder:
        written = write_tables(folder, tables)
    accepted_df = written["accepted"].withColumn("status", F.lit("ok"))
    combined_df = accepted_df.unionByName(
        written["quarantine"], allowMissingColumns=True
    )
    return combined_df.select(
        "upload_id", "record_id", "status", *uploads.PAYLOAD_FIELDS
    )


def _merge(input_dir: str, root: Folder, folder: Folder) -> DataFrame:
    """Upsert changes into `merged_checkups` under `root`, writing run artifacts to `folder`."""
    spark, target = root.spark, merged_checkups(root)
    raw_df, checkups_df = (
        read_table(spark, input_dir, name) for name in ("checkup_uploads", "checkups")
    )
    source_stats = Folder(spark, table_path(input_dir, "checkups")).extent()._asdict()
    last_run = next(iter_committed_versions(root), None)

    def sync_checkups() -> None:
        if not target.exists():
            target.replace(uploads.to_merged_schema(checkups_df))
        elif last_run is None or last_run.read_json(SOURCE_FILE) != source_stats:
            target.upsert(uploads.checkup_changes(checkups_df, target.read()))

    tables = {
        "winners": uploads.get_latest_versions(raw_df, "clinic_id", "received_at"),
        "quarantine": uploads.rejected_uploads(raw_df),
    }
    _, written = run_concurrently(
        spark, [sync_checkups, partial(write_tables, folder, tables)]
    )
    target.upsert(
        uploads.upload_changes(written["winners"], target.look_up(written["winners"]))
    )
    folder.write_json(SOURCE_FILE, source_stats)
    return target.read()


def merge_uploads(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each record's latest valid upload, and return the merged table read from storage.

    `merged_checkups` is initialised from the checkups, and reruns load any added since. Uploads
    that are not newer than the stored version are ignored. Other jobs read the merged table when
    given `output_dir` as their input. Also writes `winners` and `quarantine`.
    """
    root = output_folder(spark, output_dir, "merge_uploads")
    with new_version(root) as folder:
        merged_df = _merge(input_dir, root, folder)
    return merged_df.select("record_id", "action", "upload_id", *uploads.PAYLOAD_FIELDS)


def _build_pre_and_post_merge_rows(
    merged_df: DataFrame, checkups: DataFrame
) -> DataFrame:
    """Union the merged rows with the checkups they replaced, using the post-merge clinic for both.

    Unchanged rows are flagged `before` and `after`, so only updates are joined and scored twice.
    """
    updated_df = merged_df.where("action = 'updated'")
    replaced_df = checkups.drop("clinic_id").join(
        updated_df.selectExpr("record_id", "clinic_id", "risk_level AS new_level"),
        "record_id",
    )
    common_cols = ("clinic_id", *VITALS, "risk_level AS label")
    current_df = merged_df.selectExpr(
        *common_cols, "action", "action = 'kept' AS before", "true AS after"
    )
    previous_df = replaced_df.selectExpr(
        *common_cols,
        "NOT risk_level <=> new_level AS relabelled",
        "true AS before",
        "false AS after",
    )
    return current_df.unionByName(previous_df, allowMissingColumns=True)


def merge_and_reevaluate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_name: str = models.CURRENT,
    model_dir: str | None = None,
) -> DataFrame:
    """Merge the uploads, profile the result, and compare pre- and post-merge metrics per clinic.

    Writes everything `merge_uploads` does, the `profile_cohort` tables for the merged checkups,
    and `clinic_quality`. Both sets of metrics group records by their post-merge clinic.
    """
    model = models.resolve_model(spark, input_dir, model_name, model_dir)
    root = output_folder(spark, output_dir, "merge_and_reevaluate")
    predicates = {
        "accuracy_before": "before",
        "accuracy": "after",
        "high_risk_recall_before": f"before AND label = {HIGH_RISK}",
        "high_risk_recall": f"after AND label = {HIGH_RISK}",
    }
    agg_exprs = [
        "count_if(after) AS n",
        "count_if(action = 'inserted') AS n_inserted",
        "count_if(action = 'updated') AS n_updated",
        "count_if(relabelled) AS n_relabelled",
        "count_if(after AND correct IS NOT NULL) AS n_usable",
        *(
            f"avg(if({cond}, int(correct), NULL)) AS {name}"
            for name, cond in predicates.items()
        ),
    ]
    with new_version(root) as folder:
        merged_df = _merge(input_dir, root, folder)
        combined_df = _build_pre_and_post_merge_rows(
            merged_df, read_table(spark, input_dir, "checkups")
        )
        outcomes_df = with_outcome(score(combined_df, model, VITALS), N_RISK_CLASSES)
        clinic_quality_df = outcomes_df.groupBy("clinic_id").agg(
            *map(F.expr, agg_exprs)
        )
        evaluate = partial(write_table, clinic_quality_df, folder / "clinic_quality")
        return run_concurrently(
            spark, [evaluate, partial(write_checkup_profile, merged_df, folder)]
        )[0]
