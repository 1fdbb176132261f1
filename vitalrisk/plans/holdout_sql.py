"""DuckDB SQL equivalents of the holdout evaluation queries."""

from vitalrisk.plans.inputs_sql import (
    CLASSES,
    PREDICTION,
    HAS_VALID_PROBABILITIES,
    auc_query,
    box_stats,
    class_metrics_query,
    class_scores,
    format_per_vital,
    grade_expr,
    outcomes_query,
)

OUTCOMES = outcomes_query("holdout_scores")
SCORES = class_scores("holdout_scores")
SCREENING_METRICS = f"""count(*) AS n, avg(hit) AS accuracy, {grade_expr("avg(hit)")} AS grade,
    count(*) FILTER (label = 2) AS n_high, avg(hit) FILTER (label = 2) AS high_risk_recall"""
_CLASS_IDS = "(SELECT unnest([0, 1, 2]) AS class_id)"
_ROC_POINTS = f"""(
    SELECT class_id, score AS threshold, sum(is_positive) AS pos, sum(1 - is_positive) AS neg,
           (sum(pos) OVER down)::BIGINT AS tp, (sum(neg) OVER down)::BIGINT AS fp
    FROM {SCORES} GROUP BY class_id, score
    WINDOW down AS (PARTITION BY class_id ORDER BY score DESC))"""

PREDICTED_CLASS = f"""
    SELECT record_id, if({HAS_VALID_PROBABILITIES}, {PREDICTION}, NULL) AS prediction FROM holdout_scores"""

PREDICTION_CONFIDENCE = f"""
    SELECT record_id, if({HAS_VALID_PROBABILITIES}, list_max(probability), NULL) AS confidence,
           if({HAS_VALID_PROBABILITIES} AND label IN (0, 1, 2), {PREDICTION} = label, NULL) AS correct
    FROM holdout_scores"""

FILTER_PREDICTIONS = f"""
    WITH used AS (SELECT record_id, label, prediction, confidence FROM {OUTCOMES})
    SELECT 'correct' AS selection, * FROM used WHERE prediction = label
    UNION ALL SELECT 'wrong', * FROM used WHERE prediction != label
    UNION ALL SELECT 'true_high_risk', * FROM used WHERE label = 2"""

ONE_VS_REST = f"SELECT record_id, class_id, is_positive, score FROM {SCORES}"

STACK_PROBABILITIES = f"""
    SELECT record_id, class_id, label, name AS true_class, score AS probability
    FROM {SCORES} JOIN {CLASSES} USING (label)"""

PREDICTION_AGREEMENT = f"""
    WITH device AS (
        SELECT record_id, if({HAS_VALID_PROBABILITIES}, {PREDICTION}, NULL) AS phone FROM device_scores
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY scored_at DESC) = 1)
    SELECT count(*) AS n, count(*) FILTER (prediction != phone) AS n_different,
           count(prediction) FILTER (phone IS NULL) AS n_only_holdout,
           count(phone) FILTER (prediction IS NULL) AS n_only_device,
           n_different + n_only_holdout + n_only_device AS mismatches, mismatches = 0 AS verified
    FROM ({PREDICTED_CLASS}) FULL JOIN device USING (record_id)"""

EVALUATE = f"""
    SELECT count(*) AS n, (SELECT count(*) FROM holdout_scores) - count(*) AS n_skipped,
           avg(cross_entropy) AS log_loss, avg(hit) AS accuracy
    FROM {OUTCOMES}"""

GRADE_ACCURACY = f"""
    SELECT count(*) AS n, count(*) FILTER (hit = 1) AS n_correct, avg(hit) AS accuracy,
           {grade_expr("avg(hit)")} AS grade
    FROM {OUTCOMES}"""

CONFUSION_MATRIX = f"""
    SELECT label, prediction, count(record_id) AS n
    FROM (SELECT label, unnest([0, 1, 2]) AS prediction FROM {CLASSES})
    LEFT JOIN {OUTCOMES} USING (label, prediction) GROUP BY label, prediction"""

CONFUSION_NORMALIZED = f"""
    SELECT *, n / nullif(sum(n) OVER (PARTITION BY label), 0) AS share FROM ({CONFUSION_MATRIX})"""

CLASSIFICATION_REPORT = f"""
    WITH used AS {OUTCOMES}, classes AS {class_metrics_query("used")}
    SELECT name, "precision", recall, f1, support FROM classes
    UNION ALL SELECT 'accuracy', NULL, NULL, coalesce(avg(hit), 0), count(*) FROM used
    UNION ALL
    SELECT 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
    UNION ALL
    SELECT 'weighted avg', sum("precision" * support) / greatest(sum(support), 1),
           sum(recall * support) / greatest(sum(support), 1),
           sum(f1 * support) / greatest(sum(support), 1), sum(support)::BIGINT
    FROM classes"""

ROC_CURVE = f"""
    SELECT *, fp / nullif(max(fp) OVER (PARTITION BY class_id), 0) AS fpr,
           tp / nullif(max(tp) OVER (PARTITION BY class_id), 0) AS tpr
    FROM (
        SELECT class_id, threshold, fp, tp FROM {_ROC_POINTS}
        WINDOW down AS (PARTITION BY class_id ORDER BY threshold DESC)
        QUALIFY lag(pos) OVER down IS NULL OR lead(pos) OVER down IS NULL
             OR lead(pos) OVER down != pos OR lead(neg) OVER down != neg
        UNION ALL SELECT class_id, NULL, 0, 0 FROM {_CLASS_IDS})"""

ROC_AUC = f"""
    SELECT class_id, coalesce(n_pos, 0) AS n_pos, coalesce(n_neg, 0) AS n_neg, auc
    FROM {_CLASS_IDS} LEFT JOIN {auc_query("holdout_scores", "class_id")} USING (class_id)"""

HIGH_RISK_THRESHOLD = f"""
    SELECT target_pct, threshold, tp, fp, tp / n_pos AS recall, tp / (tp + fp) AS "precision",
           fp / nullif(n_neg, 0) AS fpr
    FROM (
        SELECT *, max(tp) OVER () AS n_pos, max(fp) OVER () AS n_neg,
               unnest([80, 90, 95, 99, 100]) AS target_pct
        FROM {_ROC_POINTS} WHERE class_id = 2)
    WHERE n_pos > 0 AND 100 * tp >= target_pct * n_pos
    QUALIFY threshold = max(threshold) OVER (PARTITION BY target_pct)"""

CONFIDENCE_HISTOGRAM = f"""
    WITH used AS (SELECT hit = 1 AS correct, confidence AS c FROM {OUTCOMES}),
    spans AS (
        SELECT correct, if(min(c) = max(c), 0.5, 0) AS pad, min(c) - pad AS a, max(c) + pad AS b
        FROM used GROUP BY correct),
    binned AS (
        SELECT correct, c, least(floor(30 * (c - a) / (b - a)), 29) AS bin
        FROM used JOIN spans USING (correct))
    SELECT correct, bin::INT AS bin, a + bin * (b - a) / 30 AS lo,
           a + (bin + 1) * (b - a) / 30 AS hi, count(c) AS n
    FROM (SELECT *, unnest(range(30)) AS bin FROM spans) LEFT JOIN binned USING (correct, bin)
    GROUP BY ALL"""

CALIBRATION_BINS = f"""
    SELECT class_id, bin::INT AS bin, count(score) AS n, avg(score) AS mean_probability,
           avg(is_positive) AS observed_share
    FROM (SELECT class_id, unnest(range(10)) AS bin FROM {_CLASS_IDS})
    LEFT JOIN (SELECT *, least(floor(10 * score), 9) AS bin FROM {SCORES}) USING (class_id, bin)
    GROUP BY ALL"""

PROBABILITY_PROFILE = box_stats(
    f"SELECT class_id, label, score AS v FROM {SCORES}", "class_id, label"
)

ACCURACY_BY_CLINIC = f"""
    SELECT clinic_id, {SCREENING_METRICS} FROM {OUTCOMES} LEFT JOIN checkups USING (record_id)
    GROUP BY clinic_id"""

MISSED_HIGH_RISK = f"""
    SELECT record_id, clinic_id, prediction, probability[3] AS p_high,
           row_number() OVER (PARTITION BY clinic_id ORDER BY p_high, record_id) AS review_rank,
           {format_per_vital("if(isfinite({v}), {v}, NULL) AS {v}")}
    FROM {OUTCOMES} LEFT JOIN checkups USING (record_id) WHERE label = 2 AND prediction < 2"""
