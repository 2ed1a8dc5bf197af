"""Impute or drop missing values. Null and NaN count as missing; empty strings do not.

Statistics for all columns are computed together and inlined as literals in a projection, so the
input rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tabwarden.functions.sql import (
    as_number,
    is_missing,
    is_numeric,
    literal,
    without_nan,
)
from tabwarden.operators import outliers
from tabwarden.operators.categories import UNKNOWN, category_literal, modes
from tabwarden.operators.columns import (
    get_fields,
    get_numeric_fields,
    require_choice,
    set_columns,
)
from tabwarden.operators.summary import MEDIAN, Summary, summarize
from tabwarden.runtime import run_concurrently

STRATEGIES = ("median", "mean", "mean_median", "drop")


@dataclass(frozen=True)
class FillValues:
    """Per-column imputation values. None leaves a column's missing values as nulls."""

    numbers: Mapping[str, float | None] = field(default_factory=dict)
    categories: Mapping[str, str | None] = field(default_factory=dict)

    def apply(self, rows: DataFrame) -> DataFrame:
        """Impute any DataFrame that has these columns. Columns in ``numbers`` become doubles."""
        return set_columns(rows, self.expressions(rows))

    def expressions(self, rows: DataFrame) -> dict[str, str]:
        """Return the SQL imputation expression for each configured column."""
        fill_exprs = {
            column.name: f"coalesce({as_number(column)}, {literal(self.numbers[column.name])})"
            for column in get_numeric_fields(rows, self.numbers)
        }
        for column in get_fields(rows, self.categories):
            value = category_literal(self.categories[column.name], column)
            fill_exprs[column.name] = f"coalesce({without_nan(column)}, {value})"
        return fill_exprs


def medians(
    rows: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> dict[str, float | None]:
    """Return each column's median, or None for a column with no values."""
    summaries = summarize(rows, columns, MEDIAN, rank_error)
    return {name: summary.median for name, summary in summaries.items()}


def handle_missing(
    rows: DataFrame,
    columns: Sequence[str],
    strategy: str = "median",
    outlier_method: str = "iqr",
    outlier_threshold: float = outliers.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Handle missing values in ``columns`` using one of four strategies.

    ``median`` and ``mean`` impute that statistic. ``mean_median`` uses the median for columns with
    outliers, which would skew the mean, and the mean otherwise. ``drop`` removes rows with a
    missing value in any of the columns.
    """
    fields = get_fields(rows, columns)
    require_choice("strategy", strategy, STRATEGIES)
    if strategy == "drop":
        return rows.filter(
            " AND ".join(f"NOT {is_missing(column)}" for column in fields) or "true"
        )
    if strategy == "median":
        return FillValues(medians(rows, columns)).apply(rows)

    check_outliers = strategy == "mean_median"
    if check_outliers:
        require_choice("outlier method", outlier_method, outliers.METHODS)

    def choose_fill_value(summary: Summary) -> float | None:
        use_median = check_outliers and outliers.shows_outliers(
            summary, outlier_method, outlier_threshold
        )
        return summary.median if use_median else summary.mean

    quantiles = MEDIAN + outliers.METHODS[outlier_method] if check_outliers else ()
    summaries = summarize(rows, columns, quantiles)
    return FillValues(
        {name: choose_fill_value(summary) for name, summary in summaries.items()}
    ).apply(rows)


def fill_with_median_and_mode(
    rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Fill ``numeric`` with medians and ``categorical`` with modes, skipping absent columns."""
    numeric = [name for name in numeric if name in rows.columns]
    categorical = [name for name in categorical if name in rows.columns]
    return _compute_medians_and_modes(rows, numeric, categorical).apply(rows)


def fill_by_type(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill numeric columns (including codes) with the median, others with the mode or 'Unknown'."""
    fields = get_fields(rows, columns)
    fill_values = _compute_medians_and_modes(
        rows,
        [column.name for column in fields if is_numeric(column)],
        [column.name for column in fields if not is_numeric(column)],
    )
    category_fills = {
        name: UNKNOWN if mode is None else mode
        for name, mode in fill_values.categories.items()
    }
    return FillValues(fill_values.numbers, category_fills).apply(rows)


def _compute_medians_and_modes(
    rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> FillValues:
    tasks = [lambda: medians(rows, numeric), lambda: modes(rows, categorical)]
    return FillValues(*run_concurrently(rows.sparkSession, tasks))
