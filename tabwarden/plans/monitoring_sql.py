"""Expected results of the drift jobs, in DuckDB SQL.

Each comparison takes two unpivoted tables and tests every production group (``part``) against the
full reference dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

from tabwarden.plans.cleaning_sql import fill_by_type_sql
from tabwarden.plans.shared_sql import (
    CATEGORICAL,
    NUMERIC,
    categories_of,
    feature_names_sql,
    numbers_of,
)

_SINGLE_GROUP = "(SELECT 0 AS part)"
_MONTH = "date_trunc('month', observed_at)::DATE"
_SAMPLE_SIZES = "n::BIGINT AS reference_rows, m::BIGINT AS production_rows"
_TEST_RESULT_COLUMNS = (
    "if(tail < 1e-9, 0, tail) AS p_value, coalesce(p_value <= 0.05, false) AS drifted"
)


def _value_counts_sql(
    reference: str, production: str, features: Sequence[str], groups: str
) -> str:
    """Build SQL that counts each value ``x`` per group and feature.

    ``r`` and ``p`` are the reference and production counts; ``n`` and ``m`` are their totals.
    """
    return f"""(
        WITH parts AS (SELECT DISTINCT part FROM {groups} WHERE part NOTNULL), cells AS (
            SELECT parts.part, feature, x, 1 AS r, 0 AS p FROM {reference}, parts WHERE x NOTNULL
            UNION ALL
            SELECT part, feature, x, 0, 1 FROM {production} WHERE x NOTNULL AND part NOTNULL
            UNION ALL
            SELECT part, feature, NULL, 0, 0 FROM {feature_names_sql(features)}, parts
        )
        SELECT *, (sum(r) OVER whole)::DOUBLE AS n, (sum(p) OVER whole)::DOUBLE AS m,
            n > 0 AND m > 0 AS comparable
        FROM (SELECT part, feature, x, sum(r) AS r, sum(p) AS p FROM cells GROUP BY ALL)
        WINDOW whole AS (PARTITION BY part, feature)
    )"""


def _cdf_differences_sql(reference: str, production: str, groups: str) -> str:
    return f"""(
        SELECT *, if(comparable, abs(sum(r) OVER so_far / n - sum(p) OVER so_far / m), NULL) AS gap,
            lead(x) OVER so_far - x AS width
        FROM {_value_counts_sql(reference, production, NUMERIC, groups)}
        WINDOW so_far AS (PARTITION BY part, feature ORDER BY x)
    )"""


def ks_tests_sql(reference: str, production: str, groups: str = _SINGLE_GROUP) -> str:
    """Build SQL for the Kolmogorov-Smirnov test per group and feature."""
    return f"""(
        SELECT part, feature, {_SAMPLE_SIZES}, statistic, {_TEST_RESULT_COLUMNS}
        FROM (
            SELECT *, if(scaled < 0.1, 1, 2 * list_sum([
                pow(-1, k - 1) * exp(-2 * pow(k * scaled, 2)) FOR k IN range(1, 101)
            ])) AS tail
            FROM (
                SELECT part, feature, n, m, max(gap) AS statistic,
                    statistic * sqrt(n * m / (n + m)) AS scaled
                FROM {_cdf_differences_sql(reference, production, groups)} GROUP BY 1, 2, 3, 4
            )
        )
    )"""


def chi_square_tests_sql(
    reference: str, production: str, groups: str = _SINGLE_GROUP
) -> str:
    """Build SQL for the chi-square test per group and feature.

    The tail probability is computed as one minus a power series.
    """
    return f"""(
        SELECT part, feature, {_SAMPLE_SIZES}, statistic, degrees_of_freedom, {_TEST_RESULT_COLUMNS}
        FROM (
            SELECT *, CASE WHEN half = 0 THEN 1 WHEN half > 0 THEN 1 - list_sum([
                exp((shape + k) * ln(half) - half - lgamma(shape + k + 1))
                FOR k IN range((half + 20 * sqrt(half) + 100)::BIGINT)
            ]) END AS tail
            FROM (
                SELECT part, feature, n, m,
                    sum(pow(r - due_r, 2) / due_r + pow(p - due_p, 2) / due_p)
                        FILTER (comparable AND x NOTNULL) AS statistic,
                    if(statistic ISNULL, NULL, count(x) - 1)::INT AS degrees_of_freedom,
                    statistic / 2 AS half, degrees_of_freedom / 2 AS shape
                FROM (
                    SELECT *, (r + p) * n / (n + m) AS due_r, (r + p) * m / (n + m) AS due_p
                    FROM {_value_counts_sql(reference, production, CATEGORICAL, groups)}
                )
                GROUP BY 1, 2, 3, 4
            )
        )
    )"""


_NUMERIC_SOURCES = numbers_of("staff"), numbers_of("live_rows")
_CATEGORICAL_SOURCES = categories_of("staff"), categories_of("live_rows")

DRIFT_KS = f"SELECT * EXCLUDE (part) FROM {ks_tests_sql(*_NUMERIC_SOURCES)}"

DRIFT_CHI_SQUARE = (
    f"SELECT * EXCLUDE (part) FROM {chi_square_tests_sql(*_CATEGORICAL_SOURCES)}"
)

MONITOR_LIVE_DRIFT = f"""
WITH training AS MATERIALIZED {fill_by_type_sql("staff")},
production AS MATERIALIZED {fill_by_type_sql("live_rows")},
tests AS (
    SELECT feature, 'ks' AS test_name, statistic, p_value, drifted
    FROM {ks_tests_sql(numbers_of("training"), numbers_of("production"))}
    UNION ALL
    SELECT feature, 'chi_square', statistic, p_value, drifted
    FROM {chi_square_tests_sql(categories_of("training"), categories_of("production"))}
)
SELECT *, avg(drifted::INT) OVER () AS drift_share, (drift_share > 0.15)::INT AS exit_code
FROM tests
"""

DRIFT_PSI = f"""
WITH deciles AS (
    SELECT feature, list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) cuts
    FROM (SELECT feature, list(x ORDER BY x) sorted FROM {_NUMERIC_SOURCES[0]} WHERE x NOTNULL GROUP BY 1)
), bins AS (
    SELECT feature, n, m, comparable, len(cuts) + 1 AS n_bins,
        len([cut FOR cut IN cuts IF cut <= x]) AS bin,
        greatest(sum(r) / n, 0.0001) AS r_share, greatest(sum(p) / m, 0.0001) AS p_share
    FROM {_value_counts_sql(*_NUMERIC_SOURCES, NUMERIC, _SINGLE_GROUP)} LEFT JOIN deciles USING (feature)
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT feature, {_SAMPLE_SIZES}, (max(n_bins) FILTER (comparable))::INT AS n_bins,
    sum((p_share - r_share) * ln(p_share / r_share)) FILTER (comparable) AS psi,
    coalesce(psi >= 0.05, false) AS drifted
FROM bins GROUP BY feature, n, m
"""

DRIFT_JENSEN_SHANNON = f"""
WITH terms AS (
    SELECT *, (r / n + p / m) / 2 AS mean_share,
        if(r = 0, 0, r / n * ln(r / n / mean_share)) + if(p = 0, 0, p / m * ln(p / m / mean_share))
            AS term
    FROM {_value_counts_sql(*_CATEGORICAL_SOURCES, CATEGORICAL, _SINGLE_GROUP)}
)
SELECT feature, {_SAMPLE_SIZES}, sqrt(abs(sum(term) FILTER (comparable)) / 2) AS distance,
    coalesce(distance >= 0.05, false) AS drifted
FROM terms GROUP BY feature, n, m
"""

DRIFT_WASSERSTEIN = f"""
SELECT feature, {_SAMPLE_SIZES}, sum(gap * coalesce(width, 0)) AS distance,
    distance / greatest(any_value(spread), 0.001) AS normed_distance,
    coalesce(normed_distance >= 0.05, false) AS drifted
FROM {_cdf_differences_sql(*_NUMERIC_SOURCES, _SINGLE_GROUP)}
LEFT JOIN (SELECT feature, stddev_samp(x) AS spread FROM {_NUMERIC_SOURCES[0]} GROUP BY 1) USING (feature)
GROUP BY feature, n, m
"""

_MONTHS = f"(SELECT {_MONTH} AS part, count(*) AS n_rows FROM live_rows GROUP BY 1)"

DRIFT_GATE_BY_MONTH = f"""
WITH tests AS (
    SELECT part, feature, drifted
    FROM {ks_tests_sql(_NUMERIC_SOURCES[0], numbers_of("live_rows", _MONTH), _MONTHS)}
    UNION ALL
    SELECT part, feature, drifted
    FROM {chi_square_tests_sql(_CATEGORICAL_SOURCES[0], categories_of("live_rows", _MONTH), _MONTHS)}
)
SELECT part AS month_start, n_rows,
    coalesce(list(feature ORDER BY feature) FILTER (drifted), []) AS drifted_features,
    (count(*) FILTER (drifted))::INT AS drift_count, drift_count / count(*) AS drift_share,
    drift_share > 0.15 AS breached
FROM tests JOIN {_MONTHS} USING (part)
GROUP BY part, n_rows
"""

_SITES = numbers_of("live_rows", "coalesce(site_code, 'Unknown')")

DRIFT_BY_SITE = f"""
SELECT part AS site_code, * EXCLUDE (part, reference_rows)
FROM {ks_tests_sql(_NUMERIC_SOURCES[0], _SITES, _SITES)}
"""

_DRIFTED_ENTRIES_CTES = """
snapshots AS (
    SELECT DISTINCT ON (snapshot_id) * FROM drift_snapshots
), drifting AS (
    SELECT snapshot_id, run_id, entry_no, entry.feature, entry.test_name, entry.score,
        coalesce(entry.threshold, 0.05) AS threshold
    FROM (
        SELECT *, unnest(checks) AS entry, generate_subscripts(checks, 1) AS entry_no FROM snapshots
    )
    WHERE entry.check_type = 'value_drift' AND isfinite(entry.score) AND isfinite(threshold)
        AND entry.score <= threshold
)"""

SUMMARIZE_DRIFT_SNAPSHOTS = f"""
WITH {_DRIFTED_ENTRIES_CTES}, listed AS (
    SELECT snapshot_id, list(feature ORDER BY score, entry_no) AS features FROM drifting GROUP BY 1
)
SELECT snapshot_id, run_id, coalesce(features, []) AS drifted_features,
    len(drifted_features)::INT AS drift_count,
    coalesce(len(feature_names), 0)::INT AS total_columns,
    if(total_columns = 0, 0, drift_count / total_columns) AS drift_share,
    (drift_share > 0.15)::INT AS exit_code
FROM snapshots LEFT JOIN listed USING (snapshot_id)
"""

LIST_DRIFTED_CHECKS = f"""
WITH {_DRIFTED_ENTRIES_CTES}
SELECT snapshot_id, run_id,
    (row_number() OVER (PARTITION BY snapshot_id ORDER BY score, entry_no))::INT AS place,
    feature, test_name, score, threshold
FROM drifting
"""

PERSISTENT_DRIFT = f"""
WITH {_DRIFTED_ENTRIES_CTES}, aged AS (
    SELECT snapshot_id,
        row_number() OVER (PARTITION BY run_id ORDER BY taken_at DESC, snapshot_id DESC) AS age
    FROM snapshots
), unbroken AS (
    SELECT *
    FROM (SELECT DISTINCT snapshot_id, run_id, feature FROM drifting WHERE feature NOTNULL)
    JOIN aged USING (snapshot_id)
    QUALIFY age = row_number() OVER (PARTITION BY run_id, feature ORDER BY age)
)
SELECT run_id, feature, count(*) AS streak, arg_max(snapshot_id, age) AS first_snapshot_id
FROM unbroken GROUP BY run_id, feature HAVING streak >= 3
"""
