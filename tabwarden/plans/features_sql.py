"""DuckDB reference queries for the encoding jobs."""

from __future__ import annotations

from tabwarden.plans.shared_sql import (
    CATEGORICAL,
    FEATURES,
    NUMERIC,
    expand_template,
    mode_template,
    without_nan,
)

ENCODE_BINARY_COLUMNS = """
SELECT employee_number, if(attrition = 'Yes', 1, 0) AS attrition,
    if(over_time = 'Yes', 1, 0) AS over_time, if(over18 = 'Y', 1, 0) AS over18
FROM staff
"""

BIN_INCOME = f"""
SELECT employee_number, monthly_income,
    CASE
        WHEN monthly_income < 0 THEN NULL
        WHEN monthly_income < 3000 THEN 'low'
        WHEN monthly_income < 7000 THEN 'mid'
        WHEN monthly_income < 15000 THEN 'high'
    END AS monthly_income_bin
FROM {without_nan("staff")}
"""

_ACTIVE_INDICATOR = "CASE WHEN @ > min(@) OVER () THEN '@_' || @::VARCHAR END"
_INDICATOR_COUNT = "greatest(count(DISTINCT @) - 1, 0)"

ONE_HOT_ENCODE = f"""
SELECT employee_number,
    [one FOR one IN [{expand_template(_ACTIVE_INDICATOR, CATEGORICAL)}] IF one NOTNULL] AS set_indicators,
    (SELECT {expand_template(_INDICATOR_COUNT, CATEGORICAL, " + ")} FROM staff)::INT AS n_indicators
FROM staff
"""

BALANCED_CLASS_WEIGHTS = """
SELECT employee_number, label,
    count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label))
        AS class_weight
FROM (SELECT employee_number, if(attrition = 'Yes', 1, 0) AS label FROM staff)
"""

_ONE_HOT_ENTRIES = "[(known = coalesce(@, @_mode))::DOUBLE FOR known IN @_known[2:]]"

PREPARE_LIVE_ROWS = f"""
WITH learned AS (
    SELECT {expand_template("median(@) AS @_median", NUMERIC)},
        {expand_template(f"{mode_template('staff')} AS @_mode", CATEGORICAL)},
        {expand_template("coalesce(list(DISTINCT @ ORDER BY @) FILTER (@ NOTNULL), []) @_known", CATEGORICAL)}
    FROM {without_nan("staff")}
)
SELECT request_id,
    flatten([[{expand_template("coalesce(@, @_median)", NUMERIC)}], {expand_template(_ONE_HOT_ENTRIES, CATEGORICAL)}])
        AS features,
    {expand_template("if(@ ISNULL, 1, 0)", FEATURES, " + ")} AS n_missing,
    {expand_template("if(NOT list_contains(@_known, @), 1, 0)", CATEGORICAL, " + ")} AS n_unseen
FROM (SELECT DISTINCT * FROM {without_nan("live_rows")}), learned
"""
