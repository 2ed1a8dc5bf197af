"""DuckDB reference queries for the cleaning jobs."""

from __future__ import annotations

from tabwarden.attrition import CODED_FEATURES
from tabwarden.plans.shared_sql import (
    CATEGORICAL,
    FEATURES,
    NUMERIC,
    expand_template,
    mode_template,
    feature_names_sql,
    numbers_of,
    without_nan,
)

_STAFF = without_nan("staff")
_Q1 = "quantile_cont(@, 0.25) OVER ()"
_Q3 = "quantile_cont(@, 0.75) OVER ()"
_LOWER = f"{_Q1} - 1.5 * ({_Q3} - {_Q1})"
_UPPER = f"{_Q3} + 1.5 * ({_Q3} - {_Q1})"
_WITHIN_BOUNDS = f"@ BETWEEN {_LOWER} AND {_UPPER}"
_IMPUTE_MEDIAN = "coalesce(@::DOUBLE, median(@::DOUBLE) OVER ()) AS @"
_STANDARDISED = """CASE
    WHEN count(@) OVER () < 2 THEN NULL
    WHEN min(@) OVER () = max(@) OVER () THEN 0
    ELSE (@ - favg(@) OVER ()) / stddev_samp(@) OVER ()
END AS @"""


def fill_by_type_sql(table: str) -> str:
    """Return a subquery imputing numeric columns with the median and strings with the mode."""
    string_columns = [name for name in CATEGORICAL if name not in CODED_FEATURES]
    return f"""(
        SELECT * REPLACE (
            {expand_template(_IMPUTE_MEDIAN, [*NUMERIC, *CODED_FEATURES])},
            {expand_template(f"coalesce(@, {mode_template(table)}, 'Unknown') AS @", string_columns)}
        ) FROM {without_nan(table)}
    )"""


FILL_MEDIAN = (
    f"SELECT * REPLACE ({expand_template(_IMPUTE_MEDIAN, NUMERIC)}) FROM {_STAFF}"
)

FILL_MEAN = f"SELECT * REPLACE ({expand_template('coalesce(@, avg(@) OVER ()) AS @', NUMERIC)}) FROM {_STAFF}"

_IMPUTE_MEAN_OR_MEDIAN = f"""coalesce(@, if(
    min(@) OVER () < {_LOWER} OR max(@) OVER () > {_UPPER}, median(@) OVER (), avg(@) OVER ()
)) AS @"""

FILL_MEAN_OR_MEDIAN = f"SELECT * REPLACE ({expand_template(_IMPUTE_MEAN_OR_MEDIAN, NUMERIC)}) FROM {_STAFF}"

DROP_INCOMPLETE_ROWS = (
    f"SELECT * FROM staff WHERE {expand_template('isfinite(@)', NUMERIC, ' AND ')}"
)

FILL_MEDIAN_AND_MODE = f"""
SELECT * REPLACE (
    {expand_template(_IMPUTE_MEDIAN, NUMERIC)}, {expand_template(f"coalesce(@, {mode_template('staff')}) AS @", CATEGORICAL)}
) FROM {_STAFF}
"""

FILL_BY_COLUMN_TYPE = f"SELECT request_id, {expand_template('@', FEATURES)} FROM {fill_by_type_sql('live_rows')}"

_MIN_MAX_SCALED = """if(
    min(@) OVER () = max(@) OVER (), 0, (@ - min(@) OVER ()) / (max(@) OVER () - min(@) OVER ())
) AS @"""

SCALE_MIN_MAX = (
    f"SELECT employee_number, {expand_template(_MIN_MAX_SCALED, NUMERIC)} FROM {_STAFF}"
)

SCALE_Z_SCORE = (
    f"SELECT employee_number, {expand_template(_STANDARDISED, NUMERIC)} FROM {_STAFF}"
)

SCREEN_OUTLIERS = f"""
WITH cells AS (
    SELECT feature, x FROM {feature_names_sql(NUMERIC)} LEFT JOIN {numbers_of("staff")} USING (feature)
), centres AS (
    SELECT feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
        if(min(x) = max(x), min(x), avg(x)) AS mean, stddev_samp(x) AS spread
    FROM cells GROUP BY feature
), bounds (feature, outlier_method, lower_bound, upper_bound) AS (
    SELECT feature, 'iqr', q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1) FROM centres
    UNION ALL
    SELECT feature, 'zscore', mean - 1.5 * spread, mean + 1.5 * spread FROM centres
)
SELECT bounds.*, count(*) FILTER (x < lower_bound OR x > upper_bound) AS outlier_rows,
    outlier_rows > 0 AS has_outliers
FROM bounds JOIN cells USING (feature)
GROUP BY 1, 2, 3, 4
"""

REMOVE_OUTLIERS_IQR = f"SELECT * FROM {_STAFF} QUALIFY {expand_template(_WITHIN_BOUNDS, ['monthly_income'])}"

REMOVE_OUTLIERS_ZSCORE = f"""
SELECT * FROM {_STAFF}
QUALIFY abs(distance_from_home - avg(distance_from_home) OVER ())
    <= 1.5 * stddev_samp(distance_from_home) OVER ()
"""

TRIM_OUTLIERS_UNTIL_STABLE = f"""
WITH RECURSIVE steps (round_no, rows_before, lower_bound, upper_bound, kept) AS (
    SELECT 0, count(*) + 1, NULL::DOUBLE, NULL::DOUBLE, list(monthly_income)
    FROM {_STAFF} WHERE monthly_income NOTNULL
    UNION ALL
    SELECT round_no + 1, len(kept), low, high, [x FOR x IN kept IF x BETWEEN low AND high]
    FROM (
        SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS q1,
            list_aggregate(kept, 'quantile_cont', 0.75) AS q3,
            q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM steps WHERE len(kept) < rows_before
    )
)
SELECT * EXCLUDE (kept), rows_before - len(kept) AS rows_removed FROM steps WHERE round_no > 0
"""

_TRIM_COLUMNS = ["monthly_income", "distance_from_home", "years_at_company"]

FILL_TRIM_SCALE = f"""
WITH filled AS (SELECT employee_number, {expand_template(_IMPUTE_MEDIAN, _TRIM_COLUMNS)} FROM {_STAFF}),
    by_income AS (SELECT * FROM filled QUALIFY {expand_template(_WITHIN_BOUNDS, ["monthly_income"])}),
    by_commute AS (SELECT * FROM by_income QUALIFY {expand_template(_WITHIN_BOUNDS, ["distance_from_home"])}),
    by_tenure AS (SELECT * FROM by_commute QUALIFY {expand_template(_WITHIN_BOUNDS, ["years_at_company"])})
SELECT employee_number, {expand_template(_STANDARDISED, _TRIM_COLUMNS)} FROM by_tenure
"""
