"""DuckDB SQL equivalents of the model release queries."""

from vitalrisk.plans.inputs_sql import (
    HAS_COMPLETE_VITALS,
    PREDICTION,
    USABLE_CHECKUPS,
    VITAL_LIST,
    auc_query,
    class_metrics_query,
    grade_expr,
    outcomes_query,
    scoring_query,
)

_COMPLETE_CHECKUPS = (
    f"(SELECT record_id, {VITAL_LIST} AS x FROM checkups WHERE {HAS_COMPLETE_VITALS})"
)

PREDICT_PROBA = f"""
    SELECT record_id, probability[1] AS p_low, probability[2] AS p_moderate,
           probability[3] AS p_high
    FROM checkups LEFT JOIN {scoring_query(_COMPLETE_CHECKUPS)} USING (record_id)"""

COMPARE_MODELS = f"""
    WITH scored AS MATERIALIZED (
        SELECT model_name, penalty, label, probability
        FROM {scoring_query(USABLE_CHECKUPS, "model_name IS NOT NULL")})
    SELECT model_name, count(*) AS n, avg(hit) AS accuracy, {grade_expr("avg(hit)")} AS grade,
           coalesce(avg(hit) FILTER (label = 2), 0) AS high_risk_recall,
           avg(cross_entropy) AS log_loss, log_loss + penalty AS loss,
           row_number() OVER (ORDER BY high_risk_recall DESC, accuracy DESC, model_name)::INT
               AS rank
    FROM {outcomes_query("scored")} GROUP BY model_name, penalty"""

EVALUATE_SAVED_MODEL = f"""
    WITH scored AS MATERIALIZED (
        SELECT penalty, label, probability FROM {scoring_query(USABLE_CHECKUPS)}),
    used AS {outcomes_query("scored")}
    SELECT label, name, support, "precision", recall, f1, auc,
           (SELECT avg(hit) FROM used) AS accuracy,
           (SELECT {grade_expr("avg(hit)")} FROM used) AS grade,
           (SELECT avg(cross_entropy + penalty) FROM used) AS loss
    FROM {class_metrics_query("used")} LEFT JOIN {auc_query("scored", "class_id")} ON class_id = label"""

VERIFY_MODEL_EXPORT = f"""
    WITH predicted AS MATERIALIZED (
        SELECT record_id, model_name, {PREDICTION} AS prediction
        FROM {scoring_query(_COMPLETE_CHECKUPS, "model_name IN ('current', 'compact')")}),
    compared AS (
        SELECT a.model_name, b.prediction AS original, a.prediction != b.prediction AS differs
        FROM predicted a JOIN predicted b USING (record_id) WHERE b.model_name = 'current')
    SELECT candidate, count(differs) AS n, count(*) FILTER (differs) AS mismatches,
           count(*) FILTER (differs AND original = 2) AS high_risk_lost, mismatches = 0 AS verified
    FROM (VALUES ('reloaded', 'current'), ('compact', 'compact')) t(candidate, model_name)
    LEFT JOIN compared USING (model_name) GROUP BY candidate"""


def _quantized_kernel_expr(kernel: str) -> str:
    max_abs = f"list_max(list_transform(flatten({kernel}), lambda v: abs(v)))"
    scale = f"({max_abs} / (2 ** (bits - 1) - 1))"
    return f"""list_transform({kernel}, lambda r:
        list_transform(r, lambda w: round_even(w / {scale}, 0) * {scale})) AS {kernel}"""


QUANTIZATION_IMPACT = f"""
    WITH copies AS (
        SELECT * REPLACE ({_quantized_kernel_expr("w1")}, {_quantized_kernel_expr("w2")}, {_quantized_kernel_expr("w3")})
        FROM (SELECT *, unnest([8, 6, 4]) AS bits FROM risk_models)),
    original AS (
        SELECT record_id, probability AS p, {PREDICTION} AS class FROM {scoring_query(_COMPLETE_CHECKUPS)})
    SELECT bits, count(*) AS n, count(*) FILTER ({PREDICTION} != class) AS mismatches,
           count(*) FILTER ({PREDICTION} != class AND class = 2) AS high_risk_lost,
           max(list_max(list_transform(p, lambda v, i: abs(v - probability[i])))) AS max_shift
    FROM {scoring_query(_COMPLETE_CHECKUPS, table="copies")} JOIN original USING (record_id) GROUP BY bits"""
