"""DuckDB reference queries for each streaming job's output once all input has been processed."""

from vitalrisk.plans.holdout_sql import OUTCOMES, SCREENING_METRICS
from vitalrisk.plans.ingestion_sql import LATEST_UPLOADS
from vitalrisk.plans.inputs_sql import PREDICTION, REQUESTS, HAS_VALID_PROBABILITIES
from vitalrisk.plans.preparation_sql import FIT_SCALER
from vitalrisk.plans.serving_sql import SCORE_RECORDS

SCORED_REQUESTS = f"SELECT * EXCLUDE (name) FROM ({SCORE_RECORDS})"

DAILY_RISK_COUNTS = f"""
    SELECT clinic_id, make_timestamp(epoch_us(coalesce(requested_at, received_at)))::DATE AS day,
           count(*) FILTER (prediction = 0) AS n_low,
           count(*) FILTER (prediction = 1) AS n_moderate,
           count(*) FILTER (prediction = 2) AS n_high,
           count(*) FILTER (NOT scorable) AS n_unscorable
    FROM {REQUESTS} JOIN ({SCORE_RECORDS}) USING (request_id, scorable) GROUP BY clinic_id, day"""

DAILY_QUALITY = f"""
    SELECT make_timestamp(epoch_us(scored_at))::DATE AS day, {SCREENING_METRICS}
    FROM {OUTCOMES} GROUP BY day"""

SCALER_STATS = FIT_SCALER

LATEST_RECORDS = f"SELECT * FROM {LATEST_UPLOADS}"

PARITY_ALERTS = f"""
    SELECT DISTINCT record_id, device_scored_at, holdout_prediction, device_prediction
    FROM (
        SELECT record_id, scored_at AS device_scored_at, {PREDICTION} AS device_prediction
        FROM device_scores WHERE {HAS_VALID_PROBABILITIES}
    ) JOIN (
        SELECT record_id, {PREDICTION} AS holdout_prediction FROM holdout_scores WHERE {HAS_VALID_PROBABILITIES}
    ) USING (record_id)
    WHERE holdout_prediction != device_prediction"""
