"""Reports over the epoch logs of many training runs.

Runs can be arbitrarily long. Order-dependent operations split a run into pages (bounded ranges
of epoch numbers) and carry only summary state from one page to the next.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalrisk.functions.values import finite_or_null
from vitalrisk.learning.settings import TrainingSchedule
from vitalrisk.runtime import materialize
from vitalrisk.sources.outputs import output_folder, write_table

METRIC_COLUMNS = ("loss", "accuracy", "val_loss", "val_accuracy", "lr")
# Use small pages for parallel processing and large pages for sequential processing.
PAGE_EPOCHS, TURN_EPOCHS = 2_048, 131_072


def get_latest_epochs(logs: DataFrame) -> DataFrame:
    """Return the latest log record per run and epoch, with non-finite metrics set to null."""
    metrics = [
        F.max_by(finite_or_null(name), "logged_at").alias(name)
        for name in METRIC_COLUMNS
    ]
    return logs.groupBy("run_id", "epoch").agg(*metrics)


def summarize_history(epochs: DataFrame) -> DataFrame:
    """Return each run's epoch count, best validation metrics and first lowest-`val_loss` epoch."""
    return epochs.groupBy("run_id").agg(
        F.expr("int(count(*)) AS epochs_run"),
        F.max("val_accuracy").alias("best_val_accuracy"),
        F.min("val_loss").alias("best_val_loss"),
        F.expr(
            "min(if(val_loss IS NULL, NULL, struct(val_loss, epoch))).epoch AS best_epoch"
        ),
    )


def find_overfitting(epochs: DataFrame) -> DataFrame:
    """Compare losses at each run's best and last epochs, ignoring epochs missing either loss."""
    best_and_final = (
        epochs.where("loss IS NOT NULL AND val_loss IS NOT NULL")
        .groupBy("run_id")
        .agg(
            F.expr("min(struct(val_loss, epoch, loss)) AS best"),
            F.expr("max(struct(epoch, val_loss, loss)) AS final"),
        )
    )
    return best_and_final.selectExpr(
        "run_id",
        "best.epoch AS best_epoch",
        "final.epoch AS last_epoch",
        "final.val_loss - final.loss AS final_gap",
        "final.val_loss - best.val_loss AS val_rise",
        "best.loss - final.loss AS loss_fall",
        "final.val_loss > best.val_loss AND best.loss > final.loss AS overfitting",
    )


def _page_number(page_epochs: int) -> Column:
    # A non-nullable join key avoids an inferred null filter that would prevent shuffle reuse.
    return F.expr(f"coalesce(floor(epoch / {page_epochs}), 0)").alias("page")


def replay_early_stopping(
    epochs: DataFrame,
    schedule: TrainingSchedule = TrainingSchedule(),
    page_epochs: int = PAGE_EPOCHS,
) -> DataFrame:
    """Simulate early stopping for each run.

    Returns the stop epoch, the restored epoch and its validation loss, the number of epochs saved,
    and whether a better epoch would have been missed.

    The latest improvement is the first epoch with the lowest loss so far, so the rule needs only
    a running count and a running minimum, and all pages can be processed in parallel.
    """
    page_window = (
        Window.partitionBy("run_id", "page")
        .orderBy("epoch")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    paged = epochs.select("run_id", "epoch", "val_loss", _page_number(page_epochs))
    paged = paged.withColumn("place", F.row_number().over(page_window))
    candidate = F.expr("if(val_loss IS NULL, NULL, struct(val_loss, epoch, place))")
    paged = paged.withColumn("best", F.min(candidate).over(page_window))
    best_in_run = F.expr(
        "if(best IS NULL, NULL, struct(best.val_loss, best.epoch, skipped + best.place AS place))"
    )

    run_window = Window.partitionBy("run_id").orderBy("page")
    preceding_pages = run_window.rowsBetween(Window.unboundedPreceding, -1)
    page_offsets = (
        paged.groupBy("run_id", "page")
        .agg(F.count("*").alias("length"), F.min("best").alias("best"))
        .withColumn(
            "skipped", F.coalesce(F.sum("length").over(preceding_pages), F.lit(0))
        )
        .select(
            "run_id",
            "page",
            "skipped",
            F.min(best_in_run).over(preceding_pages).alias("carried"),
        )
    )
    running_best = paged.join(page_offsets, ["run_id", "page"]).select(
        "run_id",
        "epoch",
        F.expr("skipped + place AS place"),
        F.least(best_in_run, "carried").alias("best"),
    )
    stop_condition = f"place - coalesce(best.place, 0) = {schedule.stop_patience}"
    runs = running_best.groupBy("run_id").agg(
        F.expr(f"min(if({stop_condition}, struct(epoch, place, best), NULL)) AS stop"),
        F.min("best").alias("best"),
        F.max("place").alias("length"),
    )
    restored = "if(stop IS NULL, best, stop.best)"
    return runs.selectExpr(
        "run_id",
        "stop.epoch AS stop_epoch",
        f"{restored}.epoch AS restored_epoch",
        f"{restored}.val_loss AS restored_val_loss",
        "int(coalesce(length - stop.place, 0)) AS epochs_saved",
        "coalesce(best.place > stop.place, false) AS missed_better",
    )


def audit_rates(
    epochs: DataFrame,
    runs: DataFrame,
    schedule: TrainingSchedule = TrainingSchedule(),
    tolerance: float = 1e-6,
    page_epochs: int = TURN_EPOCHS,
) -> DataFrame:
    """Check logged learning rates against the schedule.

    Returns `expected_lr` and `as_expected` for each epoch of a registered run.

    Plateau detection depends on all previous epochs, so the schedule is folded over arrays of
    bounded length in sequential rounds. Each round processes, in parallel, the next array of
    every run that still has one.
    """
    paged = epochs.select(
        "run_id", "epoch", "val_loss", "lr", _page_number(page_epochs)
    )
    min_page, max_page = paged.agg(F.min("page"), F.max("page")).first()
    rounds = (
        [_collect_epochs(paged, "page")]
        if min_page == max_page
        else _split_into_rounds(paged, page_epochs)
    )
    states = runs.selectExpr(
        "run_id",
        "struct(double('inf') AS mark, 0 AS wait, "
        "array(struct(int(NULL) AS after, double(learning_rate) AS rate)) AS rates) AS state",
    )
    next_state = F.aggregate("lines", "state", partial(_advance, schedule))
    results = []
    for round_df in rounds:
        if results:
            results[-1] = materialize(results[-1])
            states = results[-1].select("run_id", "state")
        results.append(round_df.join(states, "run_id").withColumn("state", next_state))

    exploded = reduce(DataFrame.union, results).select(
        "run_id", "state.rates", F.inline("lines")
    )
    expected_lr = (
        "filter(rates, r -> r.after IS NULL OR r.after < epoch)[0].rate AS expected_lr"
    )
    return exploded.selectExpr("run_id", "epoch", "lr", expected_lr).selectExpr(
        "run_id",
        "epoch",
        "expected_lr",
        f"abs(lr - expected_lr) <= {tolerance}D * abs(expected_lr) AS as_expected",
    )


def _collect_epochs(epochs: DataFrame, group_col: str) -> DataFrame:
    sorted_epochs = F.sort_array(F.collect_list(F.struct("epoch", "val_loss", "lr")))
    return epochs.groupBy("run_id", group_col).agg(sorted_epochs.alias("lines"))


def _split_into_rounds(paged: DataFrame, page_epochs: int) -> list[DataFrame]:
    """Return one DataFrame per round, where round n holds each run's nth array of epochs.

    The arrays are written partitioned by round so each round can be read independently. Sparse
    pages are merged, so an array is shorter than two full pages and epoch gaps add no rounds.
    """
    running_count = F.sum("count").over(Window.partitionBy("run_id").orderBy("page"))
    round_index = F.floor((running_count - F.col("count")) / page_epochs).alias("turn")
    pages = (
        paged.groupBy("run_id", "page").count().select("run_id", "page", round_index)
    )
    epoch_arrays = _collect_epochs(paged.join(pages, ["run_id", "page"]), "turn")
    folder = output_folder(paged.sparkSession, None, "epoch_lists")
    stored = write_table(epoch_arrays, folder, partition_by="turn")
    (last_round,) = stored.agg(F.max("turn")).first()
    return [stored.where(F.col("turn") == i) for i in range(last_round + 1)]


def _advance(schedule: TrainingSchedule, state: Column, line: Column) -> Column:
    """Advance the scheduler state by one epoch. `rates` is a short change history, newest first."""
    improved = (line.val_loss < state.mark - schedule.min_delta).eqNullSafe(True)
    should_reduce = ~improved & (state.wait + 1 == schedule.flat_patience)
    current_lr = state.rates[0].rate
    reduced_lr = F.greatest(current_lr * schedule.rate_factor, F.lit(schedule.min_rate))
    lr_change = F.array(F.struct(line.epoch.alias("after"), reduced_lr.alias("rate")))
    return F.struct(
        F.when(improved, line.val_loss).otherwise(state.mark).alias("mark"),
        F.when(improved | should_reduce, 0).otherwise(state.wait + 1).alias("wait"),
        F.when(
            should_reduce & (reduced_lr < current_lr), F.concat(lr_change, state.rates)
        )
        .otherwise(state.rates)
        .alias("rates"),
    )
