"""DuckDB SQL equivalents of the training run reports."""

from vitalrisk.plans.inputs_sql import auc_query, outcomes_query

_SCORES = "(SELECT DISTINCT * FROM run_scores)"
_TEST_SCORES = f"(SELECT * FROM {_SCORES} WHERE split = 'test')"
_EPOCHS = """(
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS place FROM (
        SELECT run_id, epoch, if(isfinite(loss), loss, NULL) AS loss,
               if(isfinite(val_loss), val_loss, NULL) AS val_loss,
               if(isfinite(val_accuracy), val_accuracy, NULL) AS val_accuracy,
               if(isfinite(lr), lr, NULL) AS lr
        FROM epoch_logs
        QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1))"""

SPLIT_SUMMARY = f"""
    WITH named AS (
        SELECT run_id, unnest([if(split IN ('train', 'val', 'test'), split, 'other'), 'total'])
                   AS split, record_id
        FROM {_SCORES})
    SELECT run_id, split, count(record_id) AS n, 100 * n / max(n) OVER (PARTITION BY run_id) AS pct
    FROM (
        SELECT run_id, unnest(['train', 'val', 'test', 'other', 'total']) AS split
        FROM (SELECT DISTINCT run_id FROM run_scores)
    ) LEFT JOIN named USING (run_id, split) GROUP BY run_id, split"""

HISTORY_SUMMARY = f"""
    SELECT run_id, count(*)::INT AS epochs_run, max(val_accuracy) AS best_val_accuracy,
           min(val_loss) AS best_val_loss,
           first(epoch ORDER BY val_loss, epoch) FILTER (val_loss IS NOT NULL) AS best_epoch
    FROM {_EPOCHS} GROUP BY run_id"""

RUN_SUMMARY = f"""
    WITH sizes AS (
        SELECT run_id, count(record_id) AS n_total, count(*) FILTER (split = 'train') AS n_train,
               count(*) FILTER (split = 'val') AS n_val, count(*) FILTER (split = 'test') AS n_test
        FROM training_runs LEFT JOIN {_SCORES} USING (run_id) GROUP BY run_id),
    tested AS (
        SELECT run_id, avg(hit) AS test_accuracy, avg(cross_entropy) AS log_loss
        FROM {outcomes_query(_TEST_SCORES)} GROUP BY run_id)
    SELECT sizes.*, coalesce(epochs_run, 0) AS epochs_run, best_val_accuracy, test_accuracy,
           if(isfinite(l2_penalty), log_loss + l2_penalty, NULL) AS test_loss
    FROM training_runs JOIN sizes USING (run_id) LEFT JOIN tested USING (run_id)
    LEFT JOIN ({HISTORY_SUMMARY}) USING (run_id)"""

EARLY_STOPPING_REPLAY = f"""
    WITH marked AS (
        SELECT *, coalesce(val_loss < coalesce(min(val_loss) OVER (
            PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 'inf'), false) AS improves
        FROM {_EPOCHS}),
    stalled AS (
        SELECT *, place >= 12 AND NOT bool_or(improves) OVER (
            PARTITION BY run_id ORDER BY epoch ROWS 11 PRECEDING) AS stalls
        FROM marked),
    stopped AS (
        SELECT *, min(epoch) FILTER (stalls) OVER (PARTITION BY run_id) AS stop_epoch,
               coalesce(epoch > stop_epoch, false) AS saved
        FROM stalled)
    SELECT run_id, stop_epoch, max(epoch) FILTER (improves AND NOT saved) AS restored_epoch,
           min(val_loss) FILTER (improves AND NOT saved) AS restored_val_loss,
           (count(*) FILTER (saved))::INT AS epochs_saved,
           bool_or(improves AND saved) AS missed_better
    FROM stopped GROUP BY run_id, stop_epoch"""

LR_SCHEDULE_AUDIT = f"""
    WITH RECURSIVE epochs AS MATERIALIZED {_EPOCHS},
    entering(run_id, place, rate, mark, wait) AS (
        SELECT run_id, 1, learning_rate, 'inf'::DOUBLE, 0 FROM training_runs
        UNION ALL
        SELECT run_id, place + 1,
               if(flat AND wait = 5 AND rate > 1e-6, greatest(rate / 2, 1e-6), rate),
               if(flat, mark, val_loss), if(flat, (wait + 1) % 6, 0)
        FROM (
            SELECT *, NOT coalesce(val_loss < mark - 1e-4, false) AS flat
            FROM entering JOIN epochs USING (run_id, place)))
    SELECT run_id, epoch, rate AS expected_lr, abs(lr - rate) <= 1e-6 * abs(rate) AS as_expected
    FROM epochs JOIN entering USING (run_id, place)"""

OVERFIT_REPORT = f"""
    SELECT run_id, first(epoch ORDER BY val_loss, epoch) AS best_epoch, max(epoch) AS last_epoch,
           arg_max(val_loss - loss, epoch) AS final_gap,
           arg_max(val_loss, epoch) - min(val_loss) AS val_rise,
           first(loss ORDER BY val_loss, epoch) - arg_max(loss, epoch) AS loss_fall,
           val_rise > 0 AND loss_fall > 0 AS overfitting
    FROM {_EPOCHS} WHERE loss IS NOT NULL AND val_loss IS NOT NULL GROUP BY run_id"""

ROC_AUC_BY_RUN = f"SELECT * FROM {auc_query(_TEST_SCORES, 'run_id, class_id')}"
