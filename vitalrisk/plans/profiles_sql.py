"""DuckDB SQL equivalents of the data profiling queries."""

from vitalrisk.plans.inputs_sql import (
    CLASSES,
    FEATURES,
    READINGS,
    VITAL_LIST,
    VITAL_NAMES,
    box_stats,
    densities,
)

_SUMMARY_STATS = """count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
    max(v) AS max"""
_LABELLED_READINGS = f"SELECT * FROM {READINGS} WHERE label IN (0, 1, 2)"
_CORRELATION_EXPR = "if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL)"
_MEASURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def _pairwise_correlations_query(vectors_query: str, n_dims: int) -> str:
    """Build a query correlating the dimensions of list column `x`, ignoring non-finite values."""
    return f"""
        WITH cells AS (
            SELECT i, unnest(range(i + 1)) AS j FROM (SELECT unnest(range({n_dims})) AS i)),
        elements AS (
            SELECT i, a, unnest(range(i + 1)) AS j, unnest(x[1:i + 1]) AS b
            FROM (SELECT x, unnest(range({n_dims})) AS i, unnest(x) AS a FROM ({vectors_query})))
        SELECT i::INT AS pos_a, j::INT AS pos_b, count(a) AS n, {_CORRELATION_EXPR} AS r
        FROM cells LEFT JOIN (SELECT * FROM elements WHERE isfinite(a) AND isfinite(b)) USING (i, j)
        GROUP BY i, j"""


CLASS_COUNTS = f"""
    SELECT label, name, coalesce(n, 0) AS n
    FROM {CLASSES} FULL JOIN (
        SELECT risk_level AS label, count(*) AS n FROM checkups
        WHERE risk_level IS NOT NULL GROUP BY risk_level) USING (label)"""

DESCRIBE_FEATURES = f"""
    SELECT feature, {_SUMMARY_STATS} FROM {FEATURES} LEFT JOIN {READINGS} USING (feature)
    GROUP BY feature"""

FEATURE_BOX_STATS = box_stats(_LABELLED_READINGS, "feature, label")

FEATURE_OUTLIERS = f"""
    SELECT record_id, feature, label, v AS value, whisker_lo, whisker_hi
    FROM {READINGS} JOIN ({FEATURE_BOX_STATS}) USING (feature, label)
    WHERE v < q1 - 1.5 * (q3 - q1) - 1e-9 OR v > q3 + 1.5 * (q3 - q1) + 1e-9"""

FEATURE_DENSITY = densities(_LABELLED_READINGS, "feature, label")

_WITH_LABEL = f"""
    SELECT list_append({VITAL_LIST}, if(risk_level IN (0, 1, 2), risk_level, NULL)) AS x
    FROM checkups"""

CORRELATION_MATRIX = f"""
    SELECT {[*VITAL_NAMES, "risk_level"]}[pos_a + 1] AS col_a,
           {[*VITAL_NAMES, "risk_level"]}[pos_b + 1] AS col_b, n, r
    FROM ({_pairwise_correlations_query(_WITH_LABEL, 7)})"""

CLASS_RANGE_AUDIT = f"""
    WITH ranges AS (
        SELECT feature, unnest([0, 1, 2]) AS label,
               unnest(lows)::DOUBLE AS low, unnest(highs)::DOUBLE AS high
        FROM (VALUES
            ('age', [18, 28, 35], [34, 44, 64]),
            ('systolic_bp', [90, 120, 140], [119, 139, 179]),
            ('diastolic_bp', [60, 80, 90], [79, 89, 109]),
            ('blood_glucose', [6.0, 7.5, 10.0], [7.5, 10.0, 15.0]),
            ('body_temp', [36.5, 37.5, 38.5], [37.5, 38.5, 40.0]),
            ('heart_rate', [60, 75, 90], [79, 94, 119])) t(feature, lows, highs))
    SELECT feature, label, count(*) FILTER (v < low) AS n_below,
           count(*) FILTER (v BETWEEN low AND high) AS n_inside,
           count(*) FILTER (v > high) AS n_above, n_inside / nullif(count(v), 0) AS share_inside
    FROM ranges LEFT JOIN {READINGS} USING (feature, label) GROUP BY feature, label"""

DESCRIBE_CONTINUOUS = f"""
    SELECT feature, {_SUMMARY_STATS}
    FROM (SELECT unnest({_MEASURES}) AS feature) LEFT JOIN (
        SELECT * FROM (
            SELECT unnest({_MEASURES}) AS feature, unnest([{", ".join(_MEASURES)}]) AS v
            FROM lineitem
        ) WHERE isfinite(v)) USING (feature)
    GROUP BY feature"""

BOX_STATS_SKEWED = box_stats(
    "SELECT event_type, value AS v FROM events WHERE event_type IS NOT NULL AND isfinite(value)",
    "event_type",
)

CORRELATION_WIDE = _pairwise_correlations_query(
    """SELECT embedding::DOUBLE[] AS x FROM embeddings
       WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda v: isfinite(v))) = 64""",
    64,
)

PROFILE_COHORT = f"""
    SELECT feature, n, (SELECT count(*) FROM checkups) - n AS n_missing,
           mean, std, min, median, max, mean_low, mean_moderate, mean_high, r_label
    FROM ({DESCRIBE_FEATURES}) LEFT JOIN (
        SELECT feature, avg(a) FILTER (b = 0) AS mean_low, avg(a) FILTER (b = 1) AS mean_moderate,
               avg(a) FILTER (b = 2) AS mean_high, {_CORRELATION_EXPR} AS r_label
        FROM (SELECT feature, v AS a, label AS b FROM ({_LABELLED_READINGS})) GROUP BY feature
    ) USING (feature)"""
