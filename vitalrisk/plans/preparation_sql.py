"""DuckDB SQL equivalents of the data preparation queries."""

from vitalrisk.plans.inputs_sql import (
    CLASSES,
    HAS_COMPLETE_VITALS,
    FEATURES,
    READINGS,
    IS_USABLE,
    USABLE_CHECKUPS,
    VITAL_LIST,
    VITAL_NAMES,
    VITALS,
    format_per_vital,
)

BIND_RECORDS = f"""
    SELECT request_id, coalesce(len(vitals) = 6, false) AS well_formed,
           {format_per_vital("if(well_formed AND isfinite(vitals[{i}]), vitals[{i}], NULL) AS {v}")}
    FROM scoring_requests"""

DECODE_LABEL = f"""
    SELECT record_id, risk_level, name AS risk_label
    FROM checkups LEFT JOIN {CLASSES} ON label = risk_level"""

ASSEMBLE_FEATURES = f"""
    SELECT record_id, if({HAS_COMPLETE_VITALS}, {VITAL_LIST}, NULL) AS features,
           if(risk_level IN (0, 1, 2), risk_level, NULL) AS label
    FROM checkups"""

FIT_SCALER = f"""
    SELECT feature, count(v) AS n, avg(v) AS mean, if(min(v) = max(v), 1, stddev_pop(v)) AS scale
    FROM {FEATURES} LEFT JOIN (SELECT * FROM {READINGS} WHERE usable) USING (feature)
    GROUP BY feature"""

_STANDARDIZE_TEMPLATE = (
    "(if(isfinite({v}), {v}, NULL) - (SELECT mean FROM scaler WHERE feature = '{v}')) "
    "/ (SELECT scale FROM scaler WHERE feature = '{v}') AS z_{v}"
)

STANDARDIZE = f"""
    WITH scaler AS MATERIALIZED ({FIT_SCALER})
    SELECT source, id, {format_per_vital(_STANDARDIZE_TEMPLATE)}
    FROM (
        SELECT 'checkup' AS source, record_id AS id, {VITALS} FROM checkups
        UNION ALL
        SELECT DISTINCT 'request', request_id, {VITALS} FROM ({BIND_RECORDS}))"""

EXPORT_SCALER = f"""
    SELECT list_position({VITAL_NAMES}, feature) - 1 AS position,
           ['Age', 'SystolicBP', 'DiastolicBP', 'BloodGlucose', 'BodyTemp', 'HeartRate']
               [position + 1] AS feature_name,
           mean, scale, 'Apply: z = (x - mean[i]) / scale[i] for each feature i' AS note
    FROM ({FIT_SCALER})"""

CLASS_WEIGHTS = f"""
    SELECT label, count(*) AS n, sum(n) OVER () / (count(*) OVER () * n) AS weight
    FROM {USABLE_CHECKUPS} GROUP BY label"""

ATTACH_CLASS_WEIGHTS = f"""
    SELECT record_id, risk_level, if({IS_USABLE}, weight, NULL) AS weight
    FROM checkups LEFT JOIN ({CLASS_WEIGHTS}) ON label = risk_level"""
