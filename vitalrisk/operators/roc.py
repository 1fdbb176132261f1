"""One-vs-rest ROC curves, AUC and alert thresholds.

All are computed from a steps table: one row per class and distinct `score`, with its `pos` and
`neg` counts and its score range partition. No window spans more than one range of steps.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from vitalrisk.operators.predictions import class_scores
from vitalrisk.operators.ranges import RANGE_COLUMN, RangePartitioner
from vitalrisk.runtime import materialize, create_local_df

ROC_TOLERANCE = 0.002
BINS_PER_LOG_ODDS = 256
_STEP_SCHEMA = f"class_id int, score double, pos bigint, neg bigint, {RANGE_COLUMN} int"
_WALK_SCHEMA = "_piece bigint, score double, tp bigint, fp bigint, pos bigint, neg bigint, turns boolean"
_CURVE = ("class_id", "threshold", "fp", "tp", "fpr", "tpr")


def _count_steps(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return scores.groupBy(*group_cols, "score").agg(
        F.sum("is_positive").alias("pos"), F.expr("sum(1 - is_positive) AS neg")
    )


def score_steps(
    scores: DataFrame, by: Sequence[str] = (), ranges: RangePartitioner | None = None
) -> DataFrame:
    """Compute exact steps from `class_scores` rows, aggregating tied scores before the shuffle."""
    group_cols = [*by, "class_id"]
    ranges = ranges or RangePartitioner.balanced(scores, group_cols, ["score"])
    return ranges.assign(_count_steps(scores, group_cols))


def exact_steps(
    scored: DataFrame, n_classes: int, n_records: int | None = None
) -> DataFrame:
    """Compute exact steps from a scored table. `n_records` is only used to size the ranges."""
    scores = class_scores(scored, n_classes)
    n_rows = n_classes * (scored.count() if n_records is None else n_records)
    return score_steps(
        scores,
        ranges=RangePartitioner.balanced(scores, ["class_id"], ["score"], n_rows),
    )


def _score_bin() -> Column:
    """Map the score monotonically to one of fewer than 200,000 histogram bins.

    Bins are evenly spaced in log-odds, so they are finest near 0 and 1, where scores concentrate.
    Each multiple of 0.001 gets its own bin, because rounded scores tie at those values.
    """
    log_odds = "ln(greatest(score, 1e-300D) / greatest(1 - score, 1e-300D))"
    thousandths = "floor(1000 * score) + ceil(1000 * score)"
    return F.expr(f"int(floor({log_odds} * {BINS_PER_LOG_ODDS}) + {thousandths})")


def approx_steps(
    scored: DataFrame, n_classes: int, tolerance: float = ROC_TOLERANCE
) -> DataFrame:
    """Approximate the steps with a single-pass, bounded-size histogram and a proven error bound.

    If every step that merges different scores holds at most `tolerance` of the positives or of the
    negatives, then the AUC and the curve are within `tolerance` of the exact ones. This condition
    is checked on the histogram. Fewer than 1 / `tolerance` steps per class can violate it, and each
    is replaced by the exact steps of its rows.
    """
    scores = class_scores(scored, n_classes).withColumn("level", _score_bin())
    over_class = "OVER (PARTITION BY class_id)"
    exceeds_tolerance = " AND ".join(
        f"{n} > {tolerance}D * sum({n}) {over_class}" for n in ("pos", "neg")
    )
    histogram = materialize(
        scores.groupBy("class_id", "level")
        .agg(
            F.min("score").alias("score"),
            F.max("score").alias("top"),
            F.sum("is_positive").alias("pos"),
            F.expr("sum(1 - is_positive) AS neg"),
        )
        .withColumn("crowded", F.expr(f"score < top AND {exceeds_tolerance}"))
    )
    steps = histogram.where("NOT crowded").select("class_id", "score", "pos", "neg")
    oversized_bins = histogram.where("crowded")
    n_rows = sum(step.pos + step.neg for step in oversized_bins.collect())
    if n_rows == 0:
        return steps.withColumn(RANGE_COLUMN, F.lit(0))
    scores_to_refine = scores.join(
        F.broadcast(oversized_bins), ["class_id", "level"], "left_semi"
    )
    steps = steps.union(_count_steps(scores_to_refine, ["class_id"]))
    return RangePartitioner.balanced(
        scores_to_refine, ["class_id"], ["score"], n_rows
    ).assign(steps)


def _descending_score_window(group_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*group_cols, RANGE_COLUMN).orderBy(F.desc("score"))


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def compute_auc(steps: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_pos`, `n_neg` and `auc` for each group and class that has steps.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting half. It is null unless there are both positives and negatives. Pairs are counted
    within each range, and across ranges from the range totals alone.
    """
    group_cols = [*by, "class_id"]
    cumulative_pos = F.sum("pos").over(
        _cumulative_window(_descending_score_window(group_cols))
    )
    range_totals = (
        steps.withColumn("above", cumulative_pos)
        .groupBy(*group_cols, RANGE_COLUMN)
        .agg(
            F.sum("pos").alias("pos"),
            F.sum("neg").alias("neg"),
            F.expr("sum(neg * (above - pos / 2)) AS wins"),
        )
    )
    range_window = Window.partitionBy(*group_cols).orderBy(F.desc(RANGE_COLUMN))
    concordant_pairs = "sum(wins + double(neg) * (above - pos))"
    return (
        range_totals.withColumn(
            "above", F.sum("pos").over(_cumulative_window(range_window))
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("pos").alias("n_pos"),
            F.sum("neg").alias("n_neg"),
            F.expr(
                f"try_divide({concordant_pairs}, double(sum(pos)) * sum(neg)) AS auc"
            ),
        )
    )


def compute_class_auc(steps: DataFrame, n_classes: int) -> DataFrame:
    """Like `compute_auc`, but return a row for every class, even if there are no scores."""
    empty_steps = [(c, 0.0, 0, 0, 0) for c in range(n_classes)]
    return compute_auc(
        steps.unionByName(
            create_local_df(steps.sparkSession, empty_steps, _STEP_SCHEMA)
        )
    )


def _range_totals(steps: DataFrame) -> DataFrame:
    """Compute positive and negative counts per class and range.

    Counts cover the higher ranges, the range itself, the whole class and the next range's top step.
    """
    totals = steps.groupBy("class_id", RANGE_COLUMN).agg(
        *[F.sum(n).alias(n) for n in ("pos", "neg")],
        *[F.max_by(n, "score").alias(f"top_{n}") for n in ("pos", "neg")],
    )
    range_window = Window.partitionBy("class_id").orderBy(F.desc(RANGE_COLUMN))
    class_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = []
    for n in ("pos", "neg"):
        columns += [
            (F.sum(n).over(_cumulative_window(range_window)) - F.col(n)).alias(
                f"{n}_above"
            ),
            F.col(n).alias(f"{n}_inside"),
            F.sum(n).over(class_window).alias(f"n_{n}"),
            F.lead(f"top_{n}").over(range_window).alias(f"{n}_below"),
        ]
    return totals.select("class_id", RANGE_COLUMN, *columns)


def _with_totals(steps: DataFrame) -> DataFrame:
    return steps.join(F.broadcast(_range_totals(steps)), ["class_id", RANGE_COLUMN])


def _with_rates(counts: DataFrame) -> DataFrame:
    rates = {"fpr": F.try_divide("fp", "n_neg"), "tpr": F.try_divide("tp", "n_pos")}
    return counts.withColumns({"threshold": F.col("score"), **rates})


def _steps_to_points(steps_with_totals: DataFrame) -> DataFrame:
    """Convert each step to a ROC point, with `tp` and `fp` counts at or above its threshold."""
    running_window = _cumulative_window(_descending_score_window(["class_id"]))
    cumulative_counts = {
        "tp": F.col("pos_above") + F.sum("pos").over(running_window),
        "fp": F.col("neg_above") + F.sum("neg").over(running_window),
    }
    return _with_rates(steps_with_totals.withColumns(cumulative_counts))


def curve_points(
    steps: DataFrame, n_classes: int, merge_equal: bool = False
) -> DataFrame:
    """Return one ROC point per step, plus an origin with a null threshold for each class.

    With `merge_equal`, consecutive steps with equal counts within a range are merged. This yields
    far fewer points without affecting `drop_intermediate_points` or `compute_auc_from_points`.
    """
    origin_range_id = 2**31 - 1
    origins = [(c, None, 0, 0, origin_range_id) for c in range(n_classes)]
    steps = steps.unionByName(
        create_local_df(steps.sparkSession, origins, _STEP_SCHEMA)
    )

    def accumulate_counts(group: pa.Table) -> pa.Table:
        order = np.argsort(-group["score"].to_numpy())
        step_counts = np.array([group[n].to_numpy()[order] for n in ("pos", "neg")])
        is_corner = np.append(np.diff(step_counts).any(axis=0), True)
        keep_mask = is_corner | (not merge_equal)
        # Leave the first and last steps unmerged so they can be compared with adjacent ranges.
        keep_mask[:1] = keep_mask[-2:] = True
        cumulative = step_counts.cumsum(axis=1).compress(keep_mask, axis=1)
        counts = dict(
            zip(
                ("tp", "fp", "pos", "neg"),
                [*cumulative, *np.diff(cumulative, prepend=0)],
            )
        )
        passthrough = {
            name: group[name].take(order[keep_mask]) for name in ("_piece", "score")
        }
        is_last = order[keep_mask] == order[-1]
        return pa.table(
            passthrough
            | counts
            | {"turns": pa.array(is_corner[keep_mask], mask=is_last)}
        )

    # Pack class and range into one integer key so Spark can use radix sort. The key is never null,
    # so no null filter makes the totals and steps plans diverge, and both reuse the same shuffle.
    packed_key = (
        f"coalesce(shiftleft(bigint(class_id), 31) + {RANGE_COLUMN}, 0L) AS _piece"
    )
    key_fields = (
        "int(shiftright(_piece, 31)) AS class_id",
        f"int(_piece % {2**31}) AS {RANGE_COLUMN}",
    )
    partitioned = steps.selectExpr(packed_key, "score", "pos", "neg").repartition(
        "_piece"
    )
    running_counts = (
        partitioned.groupBy("_piece")
        .applyInArrow(accumulate_counts, _WALK_SCHEMA)
        .selectExpr("*", *key_fields)
    )
    totals = F.broadcast(_range_totals(partitioned.selectExpr("*", *key_fields)))
    points = running_counts.join(totals, ["class_id", RANGE_COLUMN]).withColumns(
        {"tp": F.expr("pos_above + tp"), "fp": F.expr("neg_above + fp")}
    )
    is_first = "tp + fp = pos + neg"
    differs_from_next = "coalesce(turns, NOT (pos <=> pos_below AND neg <=> neg_below))"
    return _with_rates(points).selectExpr(
        *_CURVE, "pos", "neg", f"{is_first} OR {differs_from_next} AS corner"
    )


def drop_intermediate_points(points: DataFrame) -> DataFrame:
    """Drop the interior `curve_points` whose incoming and outgoing steps are equal."""
    return points.where("corner").select(*_CURVE)


def compute_auc_from_points(points: DataFrame) -> DataFrame:
    """Compute the same result as `compute_class_auc` from `curve_points`, without another sort."""
    return points.groupBy("class_id").agg(
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        F.expr(
            "try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg)) AS auc"
        ),
    )


def compute_curves(
    steps: DataFrame, n_classes: int, drop_intermediate: bool = True
) -> DataFrame:
    """Compute `threshold`, `fp`, `tp`, `fpr` and `tpr` per class, at corners or at all points."""
    points = curve_points(steps, n_classes, merge_equal=drop_intermediate)
    return (
        drop_intermediate_points(points)
        if drop_intermediate
        else points.select(*_CURVE)
    )


def downsample_curves(steps: DataFrame, intervals: int = 100) -> DataFrame:
    """Return the maximum `tpr` at or below each `fpr` grid value i / `intervals`.

    Only classes with both positives and negatives are included.
    """
    points = _steps_to_points(_with_totals(steps)).where("n_pos > 0 AND n_neg > 0")
    # A step's starting point has the maximum tpr over the interval [start fpr, end fpr).
    start_idx, end_idx = (
        f"({fp} * {intervals} + n_neg - 1) div n_neg" for fp in ("(fp - neg)", "fp")
    )
    spans = points.selectExpr(
        "class_id",
        "(tp - pos) / n_pos AS tpr",
        f"int({start_idx}) AS first",
        f"int({end_idx}) AS end",
    )
    last_idx = f"if(end = {intervals}, end, end - 1)"
    grid = spans.where("first < end").selectExpr(
        "*", f"explode(sequence(first, {last_idx})) AS i"
    )
    return grid.selectExpr(
        "class_id",
        "i",
        f"i / {intervals} AS fpr",
        f"if(i = {intervals}, 1D, tpr) AS tpr",
    )


def recall_thresholds(scores: DataFrame, targets_pct: Sequence[int]) -> DataFrame:
    """Find the highest threshold that meets each `target_pct` recall per class, with its metrics.

    `scores` are rows of `class_scores`. Only the ranges in which a target is reached are shuffled.
    """

    def crosses_target(tp_before: str, tp_after: str, target: int | str) -> str:
        required = f"greatest({target} * n_pos, 1)"
        return (
            f"(100 * ({tp_before}) < {required} AND {required} <= 100 * ({tp_after}))"
        )

    range_filters = [
        crosses_target("pos_above", "pos_above + pos_inside", t) for t in targets_pct
    ]
    scores_with_range = RangePartitioner.balanced(
        scores, ["class_id"], ["score"]
    ).assign(scores)
    row_steps = scores_with_range.selectExpr(
        "class_id",
        RANGE_COLUMN,
        "score",
        "is_positive AS pos",
        "1 - is_positive AS neg",
    )
    candidates = _with_totals(row_steps).where(" OR ".join(range_filters))
    group_cols = candidates.drop("pos", "neg").columns
    points = _steps_to_points(
        candidates.groupBy(group_cols).agg(*[F.sum(n).alias(n) for n in ("pos", "neg")])
    )
    return (
        points.withColumn("target_pct", F.explode(F.lit(list(targets_pct))))
        .where(crosses_target("tp - pos", "tp", "target_pct"))
        .selectExpr(
            "class_id",
            "target_pct",
            "threshold",
            "tp",
            "fp",
            "tpr AS recall",
            "tp / (tp + fp) AS precision",
            "fpr",
        )
    )
