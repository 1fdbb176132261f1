"""Shared DuckDB SQL fragments and query builders for the other `_sql` modules."""

VITALS = "age, systolic_bp, diastolic_bp, blood_glucose, body_temp, heart_rate"
VITAL_NAMES = VITALS.split(", ")
VITAL_LIST = f"[{VITALS}]::DOUBLE[]"
RISK_NAMES = ["Low Risk", "Moderate Risk", "High Risk"]


def format_per_vital(template: str, separator: str = ", ") -> str:
    """Format and join `template` per vital, with `{v}` as its name and `{i}` its 1-based index."""
    return separator.join(
        template.format(v=v, i=i) for i, v in enumerate(VITAL_NAMES, 1)
    )


def grade_expr(accuracy: str) -> str:
    return (
        f"CASE WHEN {accuracy} >= 0.85 THEN 'GOOD' WHEN {accuracy} >= 0.75 THEN 'FAIR' "
        f"WHEN {accuracy} >= 0 THEN 'POOR' END"
    )


CLASSES = f"(SELECT unnest([0, 1, 2]) AS label, unnest({RISK_NAMES}) AS name)"
FEATURES = f"(SELECT unnest({VITAL_NAMES}) AS feature)"
HAS_COMPLETE_VITALS = format_per_vital("isfinite({v})", " AND ")
IS_USABLE = f"({HAS_COMPLETE_VITALS} AND risk_level IN (0, 1, 2))"
USABLE_CHECKUPS = f"(SELECT *, risk_level AS label, {VITAL_LIST} AS x FROM checkups WHERE {IS_USABLE})"
READINGS = f"""(
    SELECT * FROM (
        SELECT record_id, risk_level AS label, {IS_USABLE} AS usable,
               unnest({VITAL_NAMES}) AS feature, unnest({VITAL_LIST}) AS v
        FROM checkups
    ) WHERE isfinite(v))"""
REQUESTS = f"""(
    SELECT DISTINCT *, vitals AS x,
           coalesce(len(vitals) = 6 AND {format_per_vital("isfinite(vitals[{i}])", " AND ")}, false)
               AS scorable
    FROM scoring_requests)"""

# Check for NaN explicitly: DuckDB may evaluate BETWEEN from Parquet statistics, which exclude NaN.
HAS_VALID_PROBABILITIES = """(len(probability) = 3 AND NOT isnan(list_sum(probability))
    AND probability[1] BETWEEN 0 AND 1 AND probability[2] BETWEEN 0 AND 1
    AND probability[3] BETWEEN 0 AND 1)"""
PREDICTION = """CASE
    WHEN probability[1] >= probability[2] AND probability[1] >= probability[3] THEN 0
    WHEN probability[2] >= probability[3] THEN 1 ELSE 2 END"""
CROSS_ENTROPY = "-ln(least(greatest(probability[label + 1], 1e-7), 1 - 1e-7))"


def outcomes_query(table: str) -> str:
    """Build a query for the prediction outcomes of rows with a valid label and probabilities."""
    return f"""(
        SELECT *, {PREDICTION} AS prediction, list_max(probability) AS confidence,
               ({PREDICTION} = label)::INT AS hit, {CROSS_ENTROPY} AS cross_entropy
        FROM {table} WHERE label IN (0, 1, 2) AND {HAS_VALID_PROBABILITIES})"""


def class_scores(table: str) -> str:
    """Build a query that explodes each valid outcome into one row per class, with its score."""
    return f"""(
        SELECT *, (label = class_id)::INT AS is_positive FROM (
            SELECT *, unnest([0, 1, 2]) AS class_id, unnest(probability) AS score
            FROM {outcomes_query(table)}))"""


def auc_query(table: str, group_by: str) -> str:
    """Build a query for ROC AUC per group, computed from the sum of the positives' mid-ranks."""
    return f"""(
        SELECT {group_by}, sum(is_positive)::BIGINT AS n_pos, sum(1 - is_positive)::BIGINT AS n_neg,
               (sum(is_positive * mid_rank) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0)
                   AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                      + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
            FROM {class_scores(table)})
        GROUP BY {group_by})"""


def class_metrics_query(table: str) -> str:
    """Build a query for per-class support, precision, recall and F1 over an outcomes table."""
    return f"""(
        SELECT label, name, support, coalesce(hits / nullif(predicted, 0), 0) AS "precision",
               coalesce(hits / nullif(support, 0), 0) AS recall,
               coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
        FROM (
            SELECT *, (SELECT count(*) FROM {table} j WHERE j.label = c.label) AS support,
                   (SELECT count(*) FROM {table} j WHERE j.prediction = c.label) AS predicted,
                   (SELECT count(*) FROM {table} j WHERE j.label = c.label AND hit = 1) AS hits
            FROM {CLASSES} c))"""


def box_stats(values_query: str, group_by: str) -> str:
    """Build a query for per-group box plot statistics of column `v` in `values_query`."""
    return f"""
        WITH vals AS ({values_query}),
        box AS (
            SELECT {group_by}, count(*) AS n, quantile_cont(v, 0.25) AS q1,
                   quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
            FROM vals GROUP BY {group_by})
        SELECT {group_by}, n, q1, median, q3,
               least(min(v) FILTER (inside), q1) AS whisker_lo,
               greatest(max(v) FILTER (inside), q3) AS whisker_hi,
               count(*) FILTER (NOT inside) AS n_outliers
        FROM (
            SELECT *, v BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9
                AS inside
            FROM vals JOIN box USING ({group_by}))
        GROUP BY {group_by}, n, q1, median, q3"""


def densities(values_query: str, group_by: str) -> str:
    """Build a query for exact kernel density estimates of column `v` in `values_query`."""
    return f"""
        WITH vals AS ({values_query}),
        grid AS (
            SELECT {group_by}, n, h, i::INT AS i, low + (high - low) * i / 99 AS x
            FROM (
                SELECT *, unnest(range(100)) AS i FROM (
                    SELECT {group_by}, count(*) AS n, stddev_samp(v) * pow(n, -0.2) AS h,
                           min(v) - 2 * h AS low, max(v) + 2 * h AS high
                    FROM vals GROUP BY {group_by} HAVING min(v) < max(v))))
        SELECT {group_by}, i, x, if(raw < 1e-12, 0, raw) AS density
        FROM (
            SELECT {group_by}, i, x,
                   sum(times * exp(-pow((x - v) / h, 2) / 2) / (n * h * sqrt(2 * pi()))) AS raw
            FROM grid JOIN (SELECT {group_by}, v, count(*) AS times FROM vals GROUP BY ALL) USING ({group_by})
            GROUP BY {group_by}, i, x)"""


def _dense_layer_expr(inputs: str, layer: int) -> str:
    return f"list_transform(b{layer}, lambda b, j: b + list_dot_product({inputs}, units{layer}[j]))"


def _transposed_kernel_expr(layer: int) -> str:
    return (
        f"list_transform(b{layer}, lambda b, j: list_transform(w{layer}, lambda w: w[j])) "
        f"AS units{layer}"
    )


def models(table: str = "risk_models") -> str:
    """Build a query for stored models with parsed scalers, transposed kernels and L2 penalties."""
    return f"""(
        SELECT *, (scaler_json::JSON -> 'mean')::DOUBLE[] AS means,
               (scaler_json::JSON -> 'scale')::DOUBLE[] AS scales,
               {_transposed_kernel_expr(1)}, {_transposed_kernel_expr(2)}, {_transposed_kernel_expr(3)},
               0.001 * list_sum(list_transform(flatten(w1 || w2), lambda w: w * w)) AS penalty
        FROM {table})"""


def scoring_query(
    source: str,
    model_filter: str = "model_name = 'current'",
    table: str = "risk_models",
) -> str:
    """Build a query that adds `probability` to `source` for each model matching `model_filter`.

    The list column `x` in `source` must hold six finite vitals.
    """
    return f"""(
        SELECT * EXCLUDE (z, a, h, g, o, e), list_transform(e, lambda v: v / list_sum(e))
                   AS probability
        FROM (SELECT *, list_transform(o, lambda v: exp(v - list_max(o))) AS e
        FROM (SELECT *, {_dense_layer_expr("g", 3)} AS o
        FROM (SELECT *, list_transform({_dense_layer_expr("h", 2)}, lambda v: greatest(v, 0)) AS g
        FROM (SELECT *, list_transform(a, lambda v, j:
                  bn_gamma[j] * (v - bn_mean[j]) / sqrt(bn_var[j] + 0.001) + bn_beta[j]) AS h
        FROM (SELECT *, list_transform({_dense_layer_expr("z", 1)}, lambda v: greatest(v, 0)) AS a
        FROM (SELECT *, list_transform(x, lambda v, j: (v - means[j]) / scales[j]) AS z
        FROM {source} JOIN {models(table)} ON {model_filter})))))))"""
