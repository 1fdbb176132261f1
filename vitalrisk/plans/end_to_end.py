"""End-to-end pipelines, from labelled records to an evaluated and exported model.

All variants write the valid `records` by split, `quarantine`, the profile tables of
`profile_cohort`, `model` with its `scaler.json`, `history`, `test_scores`, `quality`, `report`,
`confusion`, `confusion_normalized`, `roc_curves`, `roc_areas` and `summary`. Diagnostic variants
add `confidence_histograms`, `probability_boxes` and `feature_importance`. If `progress_dir` is set,
training is checkpointed there after each epoch, and a restarted job resumes from the checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrisk.learning.model import RiskModel
from vitalrisk.learning.settings import TrainingSettings
from vitalrisk.learning.training import FitResult, training_set
from vitalrisk.operators import metrics, scoring, splitting
from vitalrisk.operators.classes import balanced_weights, class_counts_from_sizes
from vitalrisk.operators.profiling import Profile
from vitalrisk.operators.records import usable_rows
from vitalrisk.operators.requests import RESULT_COLUMNS
from vitalrisk.plans.inputs import (
    COHORT_UNIT,
    matching_cohort_size,
    quarantine,
    usable_checkups,
)
from vitalrisk.plans.reports import write_evaluation, write_importance, write_profile
from vitalrisk.plans.serving import write_answers
from vitalrisk.runtime import run_concurrently, create_local_df
from vitalrisk.sources.cohort import draw_cohort
from vitalrisk.sources.files import Folder
from vitalrisk.sources.models import (
    QUANTIZATION_BITS,
    load_model,
    save_model,
    save_quantized_model,
)
from vitalrisk.sources.outputs import (
    new_version,
    output_folder,
    write_table,
    write_tables,
)
from vitalrisk.sources.tables import read_table
from vitalrisk.spec import CHECKUPS, SEED, TableSpec

COHORT = replace(CHECKUPS, key="row_id")


@dataclass(frozen=True)
class StudyResult:
    """Result of `run_study`, including the fit, the reloaded model export and the output tables."""

    fit: FitResult
    exported: RiskModel
    test_rows: DataFrame
    split_sizes: dict[int, tuple[int, int, int]]
    tables: dict[str, DataFrame]


def _write_diagnostics(
    rows: DataFrame,
    model: RiskModel,
    spec: TableSpec,
    folder: Folder,
    scores: str,
    seed: int,
) -> dict[str, DataFrame]:
    evaluate = partial(
        write_evaluation, rows, model, spec, folder, scores, with_confidence=True
    )
    compute_importance = partial(write_importance, rows, model, spec, folder, seed)
    tables, importance_df = run_concurrently(
        folder.spark, [evaluate, compute_importance]
    )
    return tables | {"feature_importance": importance_df}


def run_study(
    df: DataFrame,
    spec: TableSpec,
    folder: Folder,
    settings: TrainingSettings = TrainingSettings(),
    progress_dir: str | None = None,
    diagnose: bool = False,
) -> StudyResult:
    """Profile and split a labelled table, then train, export and evaluate a model in `folder`.

    The table is scanned three times: to quarantine invalid rows, to compute the split, and to write
    `records`, from which later steps read only the partitions they need. The test set is scored
    with the reloaded export, so all test metrics describe the saved model.
    """
    spark = df.sparkSession
    class_sizes, n_rejected = quarantine(df, spec, folder)
    sizes = splitting.split_sizes(class_sizes)
    split_df = splitting.with_split_from_sizes(
        usable_rows(df, spec), spec, sizes, settings.seed
    )
    records_df = write_table(split_df, folder / "records", partition_by="split")

    def train_model() -> FitResult:
        with training_set(
            records_df, spec, settings, splitting.training_sizes(sizes)
        ) as dataset:
            return dataset.fit(settings, progress_dir)

    def profile_records() -> dict[str, DataFrame]:
        class_counts_df = class_counts_from_sizes(spark, class_sizes, spec)
        return write_profile(
            records_df, Profile(records_df, spec), spec, folder, class_counts_df
        )

    fit, tables = run_concurrently(spark, [train_model, profile_records])
    save_model(fit.model, folder / "model", settings)
    exported_model = load_model(folder / "model", spec)

    test_df = records_df.where(F.col("split") == splitting.TEST).drop("split")
    evaluate = (
        partial(_write_diagnostics, seed=settings.seed)
        if diagnose
        else write_evaluation
    )
    tables |= evaluate(test_df, exported_model, spec, folder, "test_scores")
    summary_df = _summary(fit, tables["quality"], sizes, n_rejected)
    tables |= write_tables(
        folder, {"history": fit.history(spark), "summary": summary_df}
    )
    return StudyResult(fit, exported_model, test_df, sizes, tables)


def _summary(
    fit: FitResult,
    quality: DataFrame,
    sizes: dict[int, tuple[int, int, int]],
    n_rejected: int,
) -> DataFrame:
    n_train, n_val, n_test = map(sum, zip(*sizes.values()))
    counts = {"n": n_train + n_val + n_test, "n_rejected": n_rejected}
    counts |= {"n_train": n_train, "n_val": n_val, "n_test": n_test}
    return quality.select(
        *[F.lit(count).cast("bigint").alias(name) for name, count in counts.items()],
        F.lit(len(fit.epochs)).alias("epochs_run"),
        F.lit(max(epoch.val_accuracy for epoch in fit.epochs)).alias(
            "best_val_accuracy"
        ),
        F.col("accuracy").alias("test_accuracy"),
        (F.col("log_loss") + fit.penalty).alias("test_loss"),
        "high_risk_recall",
        "grade",
    )


def train_evaluate_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    progress_dir: str | None = None,
) -> DataFrame:
    """Profile the checkups, train, evaluate and export the risk model, and return a summary row."""
    checkups_df = read_table(spark, input_dir, "checkups")
    with new_version(
        output_folder(spark, output_dir, "train_evaluate_export")
    ) as folder:
        return run_study(checkups_df, CHECKUPS, folder, settings, progress_dir).tables[
            "summary"
        ]


def train_diagnose_score(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    progress_dir: str | None = None,
    phone_bits: int = QUANTIZATION_BITS,
) -> DataFrame:
    """Train, write all diagnostics, verify the export, and return the requests scored with it.

    Also writes `scored_requests`, `unscorable_requests`, a `phone_model` with quantized kernels,
    and `phone_mismatches`, the test rows where that model predicts a different class. Nothing is
    published if the full-precision export disagrees with the trained model on any test row.
    """
    checkups_df = read_table(spark, input_dir, "checkups")
    requests_df = read_table(spark, input_dir, "scoring_requests")
    with new_version(
        output_folder(spark, output_dir, "train_diagnose_score")
    ) as folder:
        study = run_study(
            checkups_df, CHECKUPS, folder, settings, progress_dir, diagnose=True
        )
        save_quantized_model(study.fit.model, folder / "phone_model", phone_bits)
        candidates = {
            "exported": study.exported,
            "phone": load_model(folder / "phone_model"),
        }

        def verify_export() -> None:
            diff_df = scoring.find_disagreements(
                study.test_rows, study.fit.model, candidates, CHECKUPS
            )
            written_df = write_table(diff_df, folder / "phone_mismatches")
            if n_mismatches := written_df.where("candidate = 'exported'").count():
                raise RuntimeError(
                    f"the exported model differs on {n_mismatches} test rows"
                )

        score_requests = partial(write_answers, requests_df, study.exported, folder)
        scored_df, _ = run_concurrently(spark, [score_requests, verify_export])
    return scored_df.select("request_id", *RESULT_COLUMNS)


def _study_cohort(folder: Folder, rows_per_class: int, seed: int) -> StudyResult:
    cohort_df = draw_cohort(folder.spark, rows_per_class, seed=seed)
    return run_study(
        cohort_df, COHORT, folder, TrainingSettings(seed=seed), diagnose=True
    )


def study_synthetic_cohort(
    spark: SparkSession,
    rows_per_class: int = COHORT_UNIT,
    output_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Run the full pipeline without patient data, on a cohort sampled from the clinical ranges.

    Returns each class's split sizes and weight, and its test precision, recall and ROC AUC. The
    classes' blood pressure ranges do not overlap, so these metrics say nothing about real patients.
    """
    with new_version(
        output_folder(spark, output_dir, "study_synthetic_cohort")
    ) as folder:
        study = _study_cohort(folder, rows_per_class, seed)
        weights = balanced_weights(
            {c: sizes[0] for c, sizes in study.split_sizes.items()}
        )
        split_summary_df = create_local_df(
            spark,
            [(c, *sizes, weights[c]) for c, sizes in study.split_sizes.items()],
            "label int, n_train bigint, n_val bigint, n_test bigint, weight double",
        )
        class_summary_df = (
            metrics.class_metrics(study.tables["confusion"], COHORT.class_names)
            .join(
                study.tables["roc_areas"].withColumnRenamed("class_id", "label"),
                "label",
            )
            .join(split_summary_df, "label")
            .select(
                "label",
                "name",
                *split_summary_df.columns[1:],
                "precision",
                "recall",
                "auc",
            )
            .sortWithinPartitions("label")
        )
        return write_table(class_summary_df, folder / "class_summary")


def synthetic_cohort_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Run `study_synthetic_cohort` on a cohort sized to match the checkups table."""
    return study_synthetic_cohort(
        spark, matching_cohort_size(spark, input_dir), output_dir, seed
    )


def synthetic_model_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rows_per_class: int = 0,
    seed: int = SEED,
) -> DataFrame:
    """Train only on a synthetic cohort, and measure how the model generalises to recorded checkups.

    The cohort is sized to match the checkups unless `rows_per_class` is set. Returns quality
    metrics and feature importance on the `synthetic` test set and the valid `recorded` checkups.
    Writes `model`, `validation`, and all diagnostics in one folder per population.
    """
    recorded_df = usable_checkups(spark, input_dir)
    rows_per_class = rows_per_class or matching_cohort_size(spark, input_dir)

    def build_report(population: str, tables: dict[str, DataFrame]) -> DataFrame:
        pop_col = F.lit(population).alias("population")
        quality_df = tables["quality"].select(
            pop_col, "accuracy", "high_risk_recall", "mean_confidence"
        )
        return (
            tables["feature_importance"]
            .select(pop_col, "*")
            .join(quality_df, "population")
        )

    with new_version(
        output_folder(spark, output_dir, "synthetic_model_validation")
    ) as folder:
        study = _study_cohort(folder / "synthetic", rows_per_class, seed)
        model = study.exported
        save_model(model, folder / "model", study.fit.settings)
        tables = _write_diagnostics(
            recorded_df, model, CHECKUPS, folder / "recorded", "scores", seed
        )
        report_df = build_report("synthetic", study.tables).union(
            build_report("recorded", tables)
        )
        validation_df = report_df.fillna(0.0, "high_risk_recall").select(
            *(
                "population",
                "feature",
                "n",
                "accuracy",
                "high_risk_recall",
                "mean_confidence",
            ),
            *("accuracy_drop", "rank", "important"),
        )
        return write_table(validation_df, folder / "validation")
