"""Detect and remove outliers in numeric columns.

``iqr`` allows ``threshold`` interquartile ranges beyond the quartiles; ``zscore`` allows
``threshold`` sample standard deviations around the mean. Bounds are inclusive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tabwarden.functions.sql import is_out_of_bounds, literal, quote
from tabwarden.operators.cells import value_counts
from tabwarden.operators.columns import get_numeric_fields, require_choice
from tabwarden.operators.summary import Summary, summarize, summarize_counts
from tabwarden.runtime import checkpointed

DEFAULT_THRESHOLD = 1.5
# Quantiles required by each method.
METHODS = {"iqr": (0.25, 0.75), "zscore": ()}


@dataclass(frozen=True)
class OutlierBounds:
    """The inclusive bounds outside which a value is an outlier."""

    lower: float
    upper: float

    def exclude_any(self, summary: Summary) -> bool:
        return summary.minimum < self.lower or summary.maximum > self.upper

    def intersect(self, other: OutlierBounds | None) -> OutlierBounds:
        if other is None:
            return self
        return OutlierBounds(max(self.lower, other.lower), min(self.upper, other.upper))


class TrimStep(NamedTuple):
    """Bounds and row counts for one iteration of ``trim_until_stable``."""

    rows_before: int
    lower_bound: float
    upper_bound: float
    rows_removed: int


def compute_outlier_bounds(
    summary: Summary, method: str, threshold: float
) -> OutlierBounds | None:
    """Return a column's outlier bounds, or None if it has too few values."""
    require_choice("outlier method", method, METHODS)
    if method == "iqr" and summary.count:
        margin = threshold * (summary.q3 - summary.q1)
        return OutlierBounds(summary.q1 - margin, summary.q3 + margin)
    if method == "zscore" and summary.std is not None:
        margin = threshold * summary.std
        return OutlierBounds(summary.mean - margin, summary.mean + margin)
    return None


def shows_outliers(summary: Summary, method: str, threshold: float) -> bool:
    """Return whether the summary's minimum or maximum is an outlier, without another scan."""
    bounds = compute_outlier_bounds(summary, method, threshold)
    return bounds is not None and bounds.exclude_any(summary)


def filter_within_bounds(
    rows: DataFrame, column: str, bounds: OutlierBounds | None
) -> DataFrame:
    """Keep rows with a non-missing value within ``bounds``. Supports predicate pushdown."""
    if bounds is None:
        return rows.filter("false")
    name = quote(column)
    return rows.filter(
        f"{name} >= {literal(bounds.lower)} AND {name} <= {literal(bounds.upper)}"
    )


def has_outliers(
    rows: DataFrame,
    column: str,
    method: str = "iqr",
    threshold: float = DEFAULT_THRESHOLD,
) -> bool:
    """Return whether the column contains any outliers."""
    return shows_outliers(_summarize_column(rows, column, method), method, threshold)


def remove_outliers(
    rows: DataFrame,
    column: str,
    method: str = "iqr",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Remove the rows whose value is an outlier or missing."""
    return filter_within_bounds(
        rows,
        column,
        compute_outlier_bounds(
            _summarize_column(rows, column, method), method, threshold
        ),
    )


def screen_outliers(
    rows: DataFrame,
    columns: Sequence[str],
    methods: Sequence[str] = tuple(METHODS),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the bounds and outlier count, with one row per column and method."""
    fields = get_numeric_fields(rows, columns)
    for method in methods:
        require_choice("outlier method", method, METHODS)
    summaries = summarize(
        rows, columns, [p for method in methods for p in METHODS[method]]
    )
    struct_exprs = []
    for field in fields:
        summary = summaries[field.name]
        for method in methods:
            bounds = compute_outlier_bounds(summary, method, threshold)
            lower, upper = (bounds.lower, bounds.upper) if bounds else (None, None)
            contains_outliers = bounds is not None and bounds.exclude_any(summary)
            is_outlier = (
                is_out_of_bounds(field, lower, upper) if contains_outliers else "false"
            )
            struct_exprs.append(
                f"struct({literal(field.name)} AS feature, {literal(method)} AS outlier_method, "
                f"double({literal(lower)}) AS lower_bound, "
                f"double({literal(upper)}) AS upper_bound, count_if({is_outlier}) AS outlier_rows)"
            )
    counts_df = rows.selectExpr(f"array({', '.join(struct_exprs)}) AS entries")
    return counts_df.selectExpr("inline(entries)").selectExpr(
        "*", "outlier_rows > 0 AS has_outliers"
    )


def trim_until_stable(
    rows: DataFrame, column: str, threshold: float = DEFAULT_THRESHOLD
) -> tuple[DataFrame, list[TrimStep]]:
    """Iteratively remove IQR outliers until none remain. Return the remaining rows and the steps.

    The table is scanned once to compute value counts. Each iteration applies a single range filter
    to those counts, so the query plan does not grow with the number of iterations.
    """
    steps: list[TrimStep] = []
    combined_bounds: OutlierBounds | None = None
    counts_df = checkpointed(value_counts(rows, [column]))
    summary = _summarize_value_counts(counts_df)
    while summary.count:
        rows_before = summary.count
        bounds = compute_outlier_bounds(summary, "iqr", threshold)
        combined_bounds = bounds.intersect(combined_bounds)
        if bounds.exclude_any(summary):
            summary = _summarize_value_counts(
                filter_within_bounds(counts_df, "value", combined_bounds)
            )
        steps.append(
            TrimStep(
                rows_before, bounds.lower, bounds.upper, rows_before - summary.count
            )
        )
        if summary.count == rows_before:
            break
    return filter_within_bounds(rows, column, combined_bounds), steps


def _summarize_column(rows: DataFrame, column: str, method: str) -> Summary:
    get_numeric_fields(rows, [column])
    require_choice("outlier method", method, METHODS)
    return summarize(rows, [column], METHODS[method])[column]


def _summarize_value_counts(counts_df: DataFrame) -> Summary:
    return summarize_counts(counts_df, METHODS["iqr"]).get(0, Summary())
