"""Expected results of the profiling jobs, in DuckDB SQL."""

from __future__ import annotations

from tabwarden.attrition import STAFF
from tabwarden.plans.shared_sql import (
    FEATURES,
    NUMERIC,
    categories_of,
    expand_template,
    round_half_up_sql,
    feature_names_sql,
    numbers_of,
    out_of_range,
    without_nan,
)

_CONTENT_COLUMNS = ["attrition", *FEATURES]
_MONTH = "date_trunc('month', observed_at)::DATE"

QUALITY_REPORT = f"""
WITH content AS (SELECT * EXCLUDE (employee_number) FROM {without_nan("staff")})
SELECT count(*) AS total_rows,
    {expand_template("count(*) - count(@)", _CONTENT_COLUMNS, " + ")} AS total_nulls,
    {round_half_up_sql("100 * total_nulls", f"{len(_CONTENT_COLUMNS)} * total_rows", 2)} AS null_percentage,
    total_rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM content)) AS duplicate_rows,
    {expand_template("min(@) AS @_min, max(@) AS @_max", NUMERIC)}
FROM content
"""

DUPLICATE_GROUPS = f"""
SELECT min(employee_number) AS first_employee_number, count(*) AS n_rows,
    count(DISTINCT employee_number) AS n_numbers
FROM {without_nan("staff")}
GROUP BY {expand_template("@", _CONTENT_COLUMNS)}
HAVING count(*) > 1
"""

NUMERIC_PROFILE = f"""
SELECT feature, count(x) AS n_values, count(part) - count(x) AS n_missing,
    count(DISTINCT x) AS n_distinct, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
    median(x) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value,
    avg(x) AS mean_value, stddev_samp(x) AS std_value
FROM {feature_names_sql(NUMERIC)} LEFT JOIN {numbers_of("staff")} USING (feature)
GROUP BY feature
"""

CATEGORY_PROFILE = f"""
WITH counts AS (
    SELECT feature, x, ordinal, count(*) AS n_rows
    FROM {categories_of("staff")} WHERE x NOTNULL GROUP BY ALL
)
SELECT feature, x AS category, n_rows, n_rows / sum(n_rows) OVER whole AS row_share,
    row_number() OVER (PARTITION BY feature ORDER BY n_rows DESC, ordinal) = 1 AS is_mode,
    count(*) OVER whole AS n_distinct,
    ((SELECT count(*) FROM staff) - sum(n_rows) OVER whole)::BIGINT AS n_missing
FROM counts
WINDOW whole AS (PARTITION BY feature)
"""

LABEL_RATE_BY_BIN = """
SELECT
    CASE
        WHEN age >= 18 AND age < 30 THEN '18-29'
        WHEN age >= 30 AND age < 40 THEN '30-39'
        WHEN age >= 40 AND age < 50 THEN '40-49'
        WHEN age >= 50 AND age < 61 THEN '50-60'
        ELSE 'Unknown'
    END AS age_bin,
    coalesce(department, 'Unknown') AS department,
    coalesce(over_time, 'Unknown') AS over_time,
    count(*) AS n_rows,
    count(*) FILTER (attrition = 'Yes') AS n_left,
    n_left / n_rows AS leave_rate
FROM staff GROUP BY 1, 2, 3
"""

_OUT_OF_RANGE = " UNION ".join(
    f"SELECT request_id, '{feature}', 'range', {feature}, NULL FROM live_rows WHERE {out_of_range(feature)}"
    for feature in STAFF.ranges
)

QUARANTINE_LIVE_ROWS = f"""
SELECT part AS request_id, feature, 'unknown_category' AS rule_name, NULL::DOUBLE AS bad_number,
    x AS bad_category
FROM {categories_of("live_rows", "request_id")}
ANTI JOIN {categories_of("staff")} USING (feature, x)
WHERE x NOTNULL
UNION {_OUT_OF_RANGE}
"""

FEED_HEALTH_BY_MONTH = f"""
WITH known AS (
    SELECT DISTINCT feature, x, true AS known FROM {categories_of("staff")}
), cells AS (
    SELECT part, feature, x ISNULL AS missing, false AS unseen
    FROM {numbers_of("live_rows", _MONTH)}
    UNION ALL
    SELECT part, feature, x ISNULL, x NOTNULL AND known.known ISNULL
    FROM {categories_of("live_rows", _MONTH)} LEFT JOIN known USING (feature, x)
), training AS {without_nan("staff")}, usual (feature, usual_share) AS (
    {expand_template("SELECT '@', avg((@ ISNULL)::INT) FROM training", FEATURES, " UNION ALL ")}
)
SELECT part AS month_start, feature, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
    n_missing / n_rows AS missing_share, any_value(usual_share) AS reference_missing_share,
    count(*) FILTER (unseen) AS n_unseen
FROM cells JOIN usual USING (feature)
WHERE part NOTNULL
GROUP BY part, feature
"""
