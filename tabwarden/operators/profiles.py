"""Data profiling: summary statistics with one row per column or per category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tabwarden.operators.categories import summarize_category_counts
from tabwarden.operators.cells import category_counts, unpivot_numeric, slot_name_expr
from tabwarden.operators.columns import get_fields
from tabwarden.operators.summary import QUARTILES, summarize
from tabwarden.runtime import run_concurrently, create_small_dataframe

# 2**14 HyperLogLog registers keep the standard error of a distinct count under 1%.
_SKETCH_BITS = 14

_NUMERIC_PROFILE_SCHEMA = (
    "feature string, n_values bigint, n_missing bigint, n_distinct bigint, min_value double, "
    "q1 double, median_value double, q3 double, max_value double, mean_value double, "
    "std_value double"
)


def numeric_profile(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> DataFrame:
    """Compute counts, range, quartiles, mean and sample standard deviation for each column.

    All statistics are exact by default. A nonzero ``rank_error`` allows that relative rank error
    in the quartiles, and estimates distinct counts with an HLL sketch to avoid shuffling values.
    """
    distinct_count_expr = (
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64(value), {_SKETCH_BITS}))"
        if rank_error
        else "count(DISTINCT value)"
    )
    distinct_counts_df = (
        unpivot_numeric(df, columns)
        .dropna()
        .groupBy("slot")
        .agg(expr(distinct_count_expr))
    )
    summaries, n_distinct = run_concurrently(
        df.sparkSession,
        [
            lambda: summarize(df, columns, QUARTILES, rank_error),
            lambda: dict(distinct_counts_df.collect()),
        ],
    )
    profile_rows = [
        (name, stats.count, stats.missing, n_distinct.get(slot, 0))
        + (
            stats.minimum,
            stats.q1,
            stats.median,
            stats.q3,
            stats.maximum,
            stats.mean,
            stats.std,
        )
        for slot, (name, stats) in enumerate(summaries.items())
    ]
    return create_small_dataframe(
        df.sparkSession, profile_rows, _NUMERIC_PROFILE_SCHEMA
    )


def category_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, relative frequency and mode flag for each category of each column."""
    counts_df = category_counts(df, columns).filter("category IS NOT NULL")
    column_stats_df = summarize_category_counts(counts_df, get_fields(df, columns))
    return counts_df.join(broadcast(column_stats_df), "slot").selectExpr(
        f"{slot_name_expr(columns)} AS feature",
        "category",
        "n AS n_rows",
        "n / n_values AS row_share",
        "category = mode AS is_mode",
        "n_distinct",
        f"{df.count()} - n_values AS n_missing",
    )
