"""Expected results of the streaming jobs once all input has been processed, in DuckDB SQL."""

from __future__ import annotations

from tabwarden.attrition import STAFF
from tabwarden.plans.evaluation_sql import (
    VALID_PREDICTIONS,
    CONFUSION_COUNTS,
    METRICS,
    PASSED,
)
from tabwarden.plans.history_sql import RANKED_CTES
from tabwarden.plans.ingest_sql import HEADER_OK, PARSED_EXPORTS_CTES
from tabwarden.plans.monitoring_sql import chi_square_tests_sql
from tabwarden.plans.shared_sql import (
    FEATURES,
    categories_of,
    expand_template,
    round_half_up_sql,
    out_of_range,
    without_nan,
)

STREAM_LOAD_EXPORTS = f"""
WITH {PARSED_EXPORTS_CTES}
SELECT file_name, {HEADER_OK} AS header_ok, coalesce(n, 0) AS loaded_lines,
    data_lines - loaded_lines AS rejected_lines
FROM files LEFT JOIN (SELECT file_name, count(*) AS n FROM loaded GROUP BY 1) USING (file_name)
"""

STREAM_QUALITY_DAILY = f"""
SELECT coalesce(observed_at, received_at)::DATE AS event_date,
    count(*) AS total_rows,
    sum(deliveries - 1)::BIGINT AS duplicate_rows,
    {expand_template("count(*) - count(@)", FEATURES, " + ")} AS total_nulls,
    {round_half_up_sql("100 * total_nulls", f"{len(FEATURES)} * total_rows", 2)} AS null_percentage,
    count(*) FILTER (received_at > observed_at + INTERVAL 24 HOUR) AS late_rows,
    count(*) FILTER ({" OR ".join(map(out_of_range, STAFF.ranges))}) AS out_of_range_rows
FROM (SELECT *, count(*) AS deliveries FROM {without_nan("live_rows")} GROUP BY ALL)
GROUP BY 1
"""

STREAM_RUN_METRICS = f"""
SELECT *, {METRICS}, {PASSED}
FROM (SELECT run_id, {CONFUSION_COUNTS} FROM (SELECT DISTINCT * FROM {VALID_PREDICTIONS}) GROUP BY run_id)
"""

STREAM_DRIFT_WEEKLY = f"""
WITH requests AS MATERIALIZED (
    SELECT DISTINCT *, date_trunc('week', observed_at)::DATE AS part FROM live_rows
)
SELECT part AS week_start, feature, production_rows, statistic, p_value, drifted
FROM {chi_square_tests_sql(categories_of("staff"), categories_of("requests", "part"), "requests")}
"""

STREAM_LEADERBOARD = f"""
WITH {RANKED_CTES}
SELECT experiment_id, place::INT AS place, run_id, run_name, metric_value AS f1
FROM ranked WHERE metric_name = 'f1' AND place <= 5
"""

STREAM_LABEL_JOIN = """
SELECT request_id, employee_number, outcome_id, if(attrition = 'Yes', 1, 0) AS label
FROM live_rows JOIN outcomes USING (employee_number)
WHERE attrition NOTNULL AND known_at BETWEEN observed_at AND observed_at + INTERVAL 120 DAY
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY known_at DESC, outcome_id DESC) = 1
"""
