"""DuckDB SQL equivalents of the upload ingestion jobs."""

from vitalrisk.plans.inputs_sql import (
    IS_USABLE,
    VITAL_LIST,
    VITALS,
    format_per_vital,
    outcomes_query,
    scoring_query,
)

PARSED_UPLOADS = r"""(
    SELECT upload_id, record_id, sent_at, status, v[1]::INT AS age, v[2]::INT AS systolic_bp,
           v[3]::INT AS diastolic_bp, v[4]::DOUBLE AS blood_glucose, v[5]::DOUBLE AS body_temp,
           v[6]::INT AS heart_rate, v[7]::INT AS risk_level
    FROM (
        SELECT *, CASE
                   WHEN record_id IS NULL THEN 'no_record_id'
                   WHEN len(f) IS DISTINCT FROM 7 THEN 'bad_field_count'
                   WHEN NOT list_bool_and(list_transform(f[1:6], lambda field, i:
                       field = '' OR regexp_full_match(field, '[0-9]{1,3}')
                       OR i IN (4, 5) AND regexp_full_match(field, '[0-9]{1,3}\.[0-9]+')))
                       THEN 'bad_number'
                   WHEN f[7] NOT IN ('', '0', '1', '2') THEN 'bad_label'
                   ELSE 'ok' END AS status,
               if(status = 'ok', list_transform(f, lambda field: nullif(field, '')), NULL) AS v
        FROM (
            SELECT DISTINCT *,
                   list_transform(string_split(payload, ','), lambda s: trim(s, ' ')) AS f
            FROM checkup_uploads)))"""

LATEST_UPLOADS = f"""(
    SELECT record_id, upload_id, {VITALS}, risk_level FROM {PARSED_UPLOADS} WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY sent_at DESC, upload_id DESC) = 1)"""

INGEST_UPLOADS = f"SELECT * EXCLUDE (sent_at) FROM {PARSED_UPLOADS}"

MERGE_UPLOADS = f"""
    WITH winners AS {LATEST_UPLOADS}
    SELECT record_id,
           if(record_id IN (SELECT record_id FROM checkups), 'updated', 'inserted') AS action,
           upload_id, {VITALS}, risk_level
    FROM winners
    UNION ALL
    SELECT record_id, 'kept', NULL, {format_per_vital("if(isfinite({v}), {v}, NULL)")}, risk_level
    FROM checkups ANTI JOIN winners USING (record_id)"""


def _clinic_quality(table: str) -> str:
    valid_sql = f"(SELECT *, risk_level AS label, {VITAL_LIST} AS x FROM {table} WHERE {IS_USABLE})"
    return f"""(
        SELECT clinic, count(*) AS n_usable, avg(hit) AS accuracy,
               avg(hit) FILTER (label = 2) AS recall
        FROM {outcomes_query(scoring_query(valid_sql))} GROUP BY clinic)"""


MERGE_AND_REEVALUATE = f"""
    WITH merged AS (
        SELECT m.*, coalesce(u.clinic_id, c.clinic_id) AS clinic, c.risk_level AS old_level
        FROM ({MERGE_UPLOADS}) m
        LEFT JOIN checkups c USING (record_id)
        LEFT JOIN (SELECT DISTINCT upload_id, clinic_id FROM checkup_uploads) u USING (upload_id)),
    earlier AS (SELECT c.*, clinic FROM checkups c JOIN merged USING (record_id)),
    counts AS (
        SELECT clinic AS clinic_id, count(*) AS n,
               count(*) FILTER (action = 'inserted') AS n_inserted,
               count(*) FILTER (action = 'updated') AS n_updated,
               count(*) FILTER (action = 'updated' AND risk_level IS DISTINCT FROM old_level)
                   AS n_relabelled
        FROM merged GROUP BY clinic)
    SELECT counts.*, coalesce(a.n_usable, 0) AS n_usable, b.accuracy AS accuracy_before, a.accuracy,
           b.recall AS high_risk_recall_before, a.recall AS high_risk_recall
    FROM counts
    LEFT JOIN {_clinic_quality("merged")} a ON a.clinic IS NOT DISTINCT FROM clinic_id
    LEFT JOIN {_clinic_quality("earlier")} b ON b.clinic IS NOT DISTINCT FROM clinic_id"""
