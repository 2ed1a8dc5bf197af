"""DuckDB reference queries for the evaluation jobs."""

from __future__ import annotations

from tabwarden.plans.shared_sql import round_half_up_sql

VALID_PREDICTIONS = (
    "(SELECT * FROM predictions WHERE y_true IN (0, 1) AND y_pred IN (0, 1))"
)
CONFUSION_COUNTS = """
    count(*) FILTER (y_true = 1 AND y_pred = 1) AS tp,
    count(*) FILTER (y_true = 0 AND y_pred = 1) AS fp,
    count(*) FILTER (y_true = 1 AND y_pred = 0) AS fn,
    count(*) FILTER (y_true = 0 AND y_pred = 0) AS tn"""
METRICS = f"""
    coalesce({round_half_up_sql("tp + tn", "tp + fp + fn + tn")}, 0) AS accuracy,
    coalesce({round_half_up_sql("tp", "tp + fp")}, 0) AS "precision",
    coalesce({round_half_up_sql("tp", "tp + fn")}, 0) AS recall,
    coalesce({round_half_up_sql("2 * tp", "2 * tp + fp + fn")}, 0) AS f1"""
PASSED = "accuracy >= 0.84::DOUBLE AND f1 >= 0.35::DOUBLE AND recall >= 0.30::DOUBLE AS passed"

_VALID_SCORES = (
    "(SELECT * FROM predictions WHERE y_true IN (0, 1) AND isfinite(y_prob))"
)

EVALUATE_AND_GATE_RUNS = f"""
SELECT *, {METRICS}, {PASSED},
    concat_ws(', ',
        if(accuracy < 0.84::DOUBLE, printf('accuracy=%.4f < 0.8400', accuracy), NULL),
        if(f1 < 0.35::DOUBLE, printf('f1=%.4f < 0.3500', f1), NULL),
        if(recall < 0.30::DOUBLE, printf('recall=%.4f < 0.3000', recall), NULL)
    ) AS failure_text
FROM (SELECT run_id, count(*) AS test_size, {CONFUSION_COUNTS} FROM {VALID_PREDICTIONS} GROUP BY run_id)
"""

# Compute AUC from the Mann-Whitney rank sum, assigning tied values their average rank.
AUC_BY_RUN = f"""
WITH ranks AS (
    SELECT run_id, y_true,
        2 * rank() OVER (PARTITION BY run_id ORDER BY y_prob)
            + count(*) OVER (PARTITION BY run_id, y_prob) - 1 AS twice_rank
    FROM {_VALID_SCORES}
), sums AS (
    SELECT run_id, count(*) FILTER (y_true = 1) AS n_positive,
        count(*) FILTER (y_true = 0) AS n_negative,
        sum(twice_rank * y_true) - n_positive * (n_positive + 1) AS twice_won
    FROM ranks GROUP BY run_id
)
SELECT run_id, n_positive, n_negative,
    twice_won / nullif(2 * n_positive * n_negative, 0) AS auc_exact,
    {round_half_up_sql("twice_won", "2 * n_positive * n_negative")} AS auc_roc
FROM sums
"""

METRICS_BY_DEPARTMENT = f"""
SELECT *, {METRICS}
FROM (
    SELECT run_id, coalesce(department, 'Unknown') AS department, {CONFUSION_COUNTS}
    FROM {VALID_PREDICTIONS}
    LEFT JOIN (SELECT DISTINCT employee_number, department FROM staff) USING (employee_number)
    GROUP BY 1, 2
)
"""

METRICS_BY_MONTH = f"""
WITH months AS (
    SELECT run_id, month_start, n_rows, {METRICS}, {PASSED}
    FROM (
        SELECT run_id, date_trunc('month', scored_at)::DATE AS month_start, count(*) AS n_rows,
            {CONFUSION_COUNTS}
        FROM {VALID_PREDICTIONS} GROUP BY 1, 2
    )
), spells AS (
    SELECT *, sum(passed::INT) OVER (PARTITION BY run_id ORDER BY month_start) AS spell FROM months
)
SELECT * EXCLUDE (spell),
    (sum((NOT passed)::INT) OVER (PARTITION BY run_id, spell ORDER BY month_start))::INT
        AS failing_streak
FROM spells
"""

CUTOFF_SWEEP = f"""
WITH decided AS (
    SELECT run_id, cutoff_percent, y_true, (y_prob > cutoff_percent / 100)::INT AS y_pred
    FROM (SELECT *, unnest(range(5, 100, 5))::INT AS cutoff_percent FROM {_VALID_SCORES})
), measured AS (
    SELECT *, {METRICS} FROM (SELECT run_id, cutoff_percent, {CONFUSION_COUNTS} FROM decided GROUP BY 1, 2)
)
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, cutoff_percent) = 1 AS is_best
FROM measured
"""

CALIBRATION_BINS = f"""
SELECT run_id, len([edge FOR edge IN range(1, 10) IF y_prob >= edge / 10])::INT AS bin_no,
    count(*) AS n_rows, avg(y_prob) AS mean_probability, avg(y_true) AS positive_rate
FROM {_VALID_SCORES} WHERE y_prob BETWEEN 0 AND 1
GROUP BY 1, 2
"""
