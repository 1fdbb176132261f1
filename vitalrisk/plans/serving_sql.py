"""DuckDB SQL equivalents of the scoring request queries."""

from vitalrisk.plans.inputs_sql import (
    PREDICTION,
    REQUESTS,
    RISK_NAMES,
    VITAL_NAMES,
    models,
    scoring_query,
)

_SCORABLE_REQUESTS = (
    f"(SELECT request_id, clinic_id, requested_at, x FROM {REQUESTS} WHERE scorable)"
)

SCORE_RECORDS = f"""
    SELECT request_id, name, scorable, probability[1] AS p_low, probability[2] AS p_moderate,
           probability[3] AS p_high, prediction, upper({RISK_NAMES}[prediction + 1]) AS class_name,
           100 * list_max(probability) AS confidence_pct
    FROM {REQUESTS} LEFT JOIN (
        SELECT request_id, probability, {PREDICTION} AS prediction FROM {scoring_query(_SCORABLE_REQUESTS)}
    ) USING (request_id)"""

RESCORE_REQUESTS = f"""
    WITH scored AS MATERIALIZED (
        SELECT request_id, clinic_id, model_name, probability, {PREDICTION} AS prediction
        FROM {scoring_query(_SCORABLE_REQUESTS, "model_name IN ('previous', 'current')")})
    SELECT request_id, b.clinic_id, a.prediction AS old_prediction, b.prediction AS new_prediction,
           list_max(b.probability) AS new_confidence, b.prediction > a.prediction AS escalated
    FROM scored a JOIN scored b USING (request_id)
    WHERE a.model_name = 'previous' AND b.model_name = 'current' AND a.prediction != b.prediction"""

REQUEST_DRIFT = f"""
    SELECT month, feature, count(*) AS n, avg(z) AS mean_z, stddev_pop(z) AS std_z,
           count(*) FILTER (z < -3 OR z > 3) AS n_extreme
    FROM (
        SELECT date_trunc('month', make_timestamp(epoch_us(requested_at)))::DATE AS month,
               unnest({VITAL_NAMES}) AS feature, (unnest(x) - unnest(means)) / unnest(scales) AS z
        FROM {_SCORABLE_REQUESTS} JOIN {models()} ON model_name = 'current' WHERE requested_at IS NOT NULL)
    GROUP BY month, feature"""
