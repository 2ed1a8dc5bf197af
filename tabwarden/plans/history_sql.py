"""DuckDB reference queries for the run history jobs."""

from __future__ import annotations

from tabwarden.plans.shared_sql import expand_template

# Defines ``latest`` (latest finite value per run and metric) and ``ranked`` (those values for
# finished runs, ranked per experiment and metric).
RANKED_CTES = """
latest AS (
    SELECT * FROM run_metrics WHERE isfinite(metric_value)
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric_name ORDER BY logged_at DESC, metric_value DESC
    ) = 1
), ranked AS (
    SELECT experiment_id, metric_name, run_id, run_name, metric_value,
        row_number() OVER (ranking ORDER BY metric_value DESC, run_id) AS place,
        count(*) OVER ranking AS run_count
    FROM runs JOIN latest USING (run_id) WHERE run_status = 'FINISHED'
    WINDOW ranking AS (PARTITION BY experiment_id, metric_name)
)"""


def _parameter_sql(key: str) -> str:
    """Build a correlated subquery that looks up a parameter for the row aliased as ``run``."""
    return f"""(
        SELECT any_value(param_value) FROM run_params
        WHERE run_params.run_id = run.run_id AND param_key = '{key}'
    )"""


_BY_F1_CTES = f"""{RANKED_CTES}, by_f1 AS (
    SELECT *, metric_value AS f1, coalesce({_parameter_sql("model_type")}, 'Unknown') AS model_type,
        coalesce({_parameter_sql("data_version")}, 'Unknown') AS data_version
    FROM ranked AS run WHERE metric_name = 'f1'
)"""
_F1_SUMMARY = "count(*) AS num_runs, avg(f1) AS avg_f1, max(f1) AS best_f1"

UPSERT_RUN_METRICS = f"WITH {RANKED_CTES} SELECT * FROM latest"

ANALYZE_EXPERIMENTS = f"""
WITH {_BY_F1_CTES}
SELECT experiment_name, 'top' AS report_section, place::INT AS place, run_id, run_name, model_type,
    f1 AS best_f1, NULL::DOUBLE AS avg_f1, run_count AS num_runs
FROM by_f1 JOIN experiments USING (experiment_id) WHERE place <= 5
UNION ALL
SELECT experiment_name, 'model_type',
    (row_number() OVER (PARTITION BY experiment_name ORDER BY max(f1) DESC, model_type))::INT,
    NULL, NULL, model_type, max(f1), avg(f1), count(*)
FROM by_f1 JOIN experiments USING (experiment_id) GROUP BY experiment_name, model_type
"""

EXPERIMENT_READINESS = """
WITH flags AS (
    SELECT experiment_id, run_id, run_status = 'FINISHED' AS finished,
        run_id IN (SELECT run_id FROM run_metrics WHERE metric_name = 'f1') AS logged,
        run_id IN (
            SELECT run_id FROM run_metrics WHERE metric_name = 'f1' AND isfinite(metric_value)
        ) AS valued
    FROM runs
)
SELECT experiment_id, experiment_name, count(run_id) AS n_runs,
    count(*) FILTER (finished) AS n_finished,
    count(*) FILTER (finished AND logged) AS n_logged,
    count(*) FILTER (finished AND valued) AS n_rankable,
    CASE
        WHEN experiment_name ISNULL THEN 'not_found'
        WHEN n_finished = 0 THEN 'no_finished_runs'
        WHEN n_logged = 0 THEN 'metric_not_logged'
        WHEN n_rankable = 0 THEN 'metric_all_missing'
        ELSE 'ready'
    END AS verdict
FROM flags FULL JOIN experiments USING (experiment_id)
GROUP BY 1, 2
"""

_WIDE_PARAMETERS = ", ".join(
    f"{_parameter_sql(key)} AS param_{key.lower()}"
    for key in "model_type n_estimators max_depth learning_rate C class_weight data_version".split()
)
_WIDE_METRICS = expand_template(
    "(SELECT metric_value FROM latest WHERE run_id = run.run_id AND metric_name = '@') AS metric_@",
    "accuracy f1 precision recall auc_roc train_size test_size n_features".split(),
)

RUNS_WIDE = f"""
WITH {RANKED_CTES}
SELECT run_id, experiment_id, run_name, run_status, {_WIDE_PARAMETERS}, {_WIDE_METRICS}
FROM runs AS run
"""

RANK_RUNS = f"""
WITH {RANKED_CTES}
SELECT * EXCLUDE (run_name) FROM ranked
WHERE metric_name IN ('accuracy', 'f1', 'precision', 'recall', 'auc_roc')
"""

TOP_RUNS_WITH_METRICS = f"""
WITH {RANKED_CTES}
SELECT experiment_id, place::INT AS place, run.run_id, run_name,
    {_parameter_sql("model_type")} AS model_type, latest.metric_name, latest.metric_value
FROM ranked AS run JOIN latest USING (run_id)
WHERE run.metric_name = 'accuracy' AND place <= 3
"""

BEST_RUN_PER_DATA_VERSION = f"""
WITH {_BY_F1_CTES}
SELECT data_version, model_type, {_F1_SUMMARY}, first(run_id ORDER BY f1 DESC, run_id) best_run_id
FROM by_f1 GROUP BY 1, 2
"""

HYPERPARAMETER_SUMMARY = f"""
WITH {_BY_F1_CTES}
SELECT model_type, param_key, param_value, {_F1_SUMMARY}
FROM by_f1 JOIN (SELECT DISTINCT * FROM run_params) USING (run_id)
WHERE param_key IN (
    'n_estimators', 'max_depth', 'learning_rate', 'subsample', 'C', 'l1_ratio', 'class_weight'
)
GROUP BY 1, 2, 3
"""

LOGGED_THRESHOLD_FAILURES = rf"""
WITH {RANKED_CTES}, thresholds AS (
    SELECT DISTINCT run_id, param_key, try_cast(param_value AS DOUBLE) AS threshold
    FROM run_params WHERE regexp_full_match(param_value, '-?[0-9]+(\.[0-9]+)?')
)
SELECT latest.run_id, metric_name, metric_value, threshold,
    (count(*) OVER (PARTITION BY latest.run_id))::INT AS n_failures
FROM latest JOIN thresholds
    ON latest.run_id = thresholds.run_id AND param_key = 'metrics.' || metric_name
WHERE metric_value < threshold
"""
