"""DuckDB SQL fragments shared by the expected-result queries of several jobs.

The queries favour simplicity over speed, and share no logic with the jobs.
"""

from __future__ import annotations

from collections.abc import Iterable

from tabwarden.attrition import STAFF

NUMERIC = STAFF.numeric
CATEGORICAL = STAFF.categorical
FEATURES = STAFF.features

# DuckDB evaluates isnan from Parquet statistics, which exclude NaN; isfinite checks the value.
_FINITE_OR_NULL = "if(isfinite(@), @, NULL)"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def feature_names_sql(features: Iterable[str]) -> str:
    """Build a subquery with one row per ``feature``."""
    return f"(SELECT unnest({list(features)}) AS feature)"


def without_nan(table: str) -> str:
    replacements = expand_template(f"{_FINITE_OR_NULL} AS @", NUMERIC)
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def numbers_of(table: str, group_expr: str = "0") -> str:
    """Build SQL that unpivots numeric features into ``part``, ``feature`` and the value ``x``."""
    select_template = f"SELECT {group_expr} AS part, '@' AS feature, {_FINITE_OR_NULL} AS x FROM {table}"
    return f"({expand_template(select_template, NUMERIC, ' UNION ALL ')})"


def categories_of(table: str, group_expr: str = "0") -> str:
    """Build SQL that unpivots categorical features.

    Each row has ``part``, ``feature``, the string value ``x`` and its sort rank ``ordinal``.
    """
    select_template = (
        f"SELECT {group_expr} AS part, '@' AS feature, @::VARCHAR AS x, "
        f"dense_rank() OVER (ORDER BY @ NULLS LAST) AS ordinal FROM {table}"
    )
    return f"({expand_template(select_template, CATEGORICAL, ' UNION ALL ')})"


def mode_template(table: str) -> str:
    """Build a SQL template for a column's mode, breaking ties by the smallest value."""
    return f"(SELECT @ FROM {table} WHERE @ NOTNULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)"


def round_half_up_sql(numerator: str, denominator: str, decimals: int = 4) -> str:
    """Build SQL for a ratio of counts, rounded half up."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    return f"(({2 * 10**decimals} * {dividend} + {divisor}) // (2 * {divisor}))::DOUBLE / {10**decimals}"


def out_of_range(feature: str) -> str:
    low, high = STAFF.ranges[feature]
    return f"coalesce({expand_template(_FINITE_OR_NULL, [feature])} NOT BETWEEN {low} AND {high}, false)"
