"""Drift detection for categorical features: chi-square test and Jensen-Shannon distance.

Missing values are excluded. Each function returns one row per feature, with ``reference_rows`` and
``production_rows`` counting the values compared, and null results if either count is zero.
Reference-only categories contribute to both metrics only through their total count, so the
reference is never replicated per production group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from tabwarden.drift.rules import (
    FEATURE_THRESHOLD,
    exceeds_distance_threshold,
    is_significant,
)
from tabwarden.functions.distributions import chi_square_tail, zero_if_negligible
from tabwarden.operators.cells import build_slot_table, category_counts, slot_name_expr
from tabwarden.operators.joins import small_lookup_join
from tabwarden.runtime import checkpointed

_ROW_COUNT_COLUMNS = ("reference_rows", "production_rows")
_BOTH_NON_EMPTY = "reference_rows > 0 AND production_rows > 0"


def chi_square(
    reference: DataFrame,
    production: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    threshold: float = FEATURE_THRESHOLD,
) -> DataFrame:
    """Run Pearson's chi-square test of homogeneity, without continuity correction.

    If ``by`` is given, each group of ``production`` is compared with all of ``reference``.
    """
    counts = category_counts(reference, features), category_counts(
        production, features, by
    )
    return chi_square_of_counts(*counts, features, by, threshold)


def chi_square_of_counts(
    reference: DataFrame,
    production: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    threshold: float = FEATURE_THRESHOLD,
) -> DataFrame:
    """Compute ``chi_square`` from precomputed ``category_counts``, such as streaming aggregates."""
    n = "double(reference_rows)"
    m = "double(production_rows)"
    imbalance = f"n_reference * {m} - n_production * {n}"
    term = f"pow({imbalance}, 2) / ({n} * {m} * (n_reference + n_production))"
    return (
        _sum_over_categories(reference, production, features, by, term)
        .selectExpr(
            *by,
            "feature",
            *_ROW_COUNT_COLUMNS,
            f"if({_BOTH_NON_EMPTY}, total + reference_only * {m} / {n}, NULL) AS statistic",
            f"if({_BOTH_NON_EMPTY}, int(n_categories - 1), NULL) AS degrees_of_freedom",
        )
        .selectExpr(
            "*", f"{chi_square_tail('statistic', 'degrees_of_freedom')} AS p_value"
        )
        .withColumn("p_value", expr(zero_if_negligible("p_value")))
        .selectExpr("*", is_significant(threshold))
    )


def jensen_shannon(
    reference: DataFrame,
    production: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    threshold: float = FEATURE_THRESHOLD,
) -> DataFrame:
    """Compute the Jensen-Shannon ``distance`` (natural log), which ranges from 0 to sqrt(ln 2)."""
    counts = category_counts(reference, features), category_counts(
        production, features, by
    )
    return jensen_shannon_of_counts(*counts, features, by, threshold)


def jensen_shannon_of_counts(
    reference: DataFrame,
    production: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    threshold: float = FEATURE_THRESHOLD,
) -> DataFrame:
    """Compute ``jensen_shannon`` from precomputed ``category_counts``."""
    r = "(n_reference / reference_rows)"
    p = "(n_production / production_rows)"
    term = " + ".join(
        f"if({prob} = 0, 0, {prob} * ln(2 * {prob} / ({r} + {p})))" for prob in (r, p)
    )
    divergence = "(total + reference_only / reference_rows * ln(2)) / 2"
    distance = f"if({_BOTH_NON_EMPTY}, sqrt(greatest({divergence}, 0)), NULL)"
    return (
        _sum_over_categories(reference, production, features, by, term)
        .selectExpr(*by, "feature", *_ROW_COUNT_COLUMNS, f"{distance} AS distance")
        .selectExpr("*", exceeds_distance_threshold("distance", threshold))
    )


def _sum_over_categories(
    reference: DataFrame,
    production: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    term: str,
) -> DataFrame:
    """Sum ``term`` over the production categories into ``total``, per group and feature.

    ``reference_only`` counts the reference values in categories absent from production, and
    ``n_categories`` counts the distinct categories across both datasets.
    """
    if not by:
        placeholder_df = build_slot_table(production.sparkSession, features).selectExpr(
            "slot", "0L AS n"
        )
        production = production.unionByName(placeholder_df, allowMissingColumns=True)
    production_counts_df = production.select(
        struct(*by, "slot").alias("group"),
        "slot",
        "category",
        expr("if(category IS NULL, 0, n) AS n_production"),
    )
    reference_counts_df = reference.filter("category IS NOT NULL").withColumnRenamed(
        "n", "n_reference"
    )
    feature_totals_df = reference_counts_df.groupBy("slot").agg(
        expr("sum(n_reference) AS reference_rows"), expr("count(*) AS n_known")
    )
    production_counts_df = (
        checkpointed(production_counts_df) if by else production_counts_df
    )
    group_totals_df = production_counts_df.groupBy("group").agg(
        expr("sum(n_production) AS production_rows")
    )
    # Ungrouped totals have one row per feature. With groups, high-cardinality features skew the join.
    with_totals_df = (
        small_lookup_join(production_counts_df, group_totals_df, ["group"], "inner")
        if by
        else production_counts_df.join(broadcast(group_totals_df), "group")
    )
    return (
        with_totals_df.join(reference_counts_df, ["slot", "category"], "left")
        .join(broadcast(feature_totals_df), "slot", "left")
        .fillna(0, ["n_reference", "reference_rows", "n_known"])
        .groupBy("group", *_ROW_COUNT_COLUMNS, "n_known")
        .agg(
            expr(
                f"sum(if(n_production > 0 AND reference_rows > 0, {term}, 0)) AS total"
            ),
            expr("reference_rows - sum(n_reference) AS reference_only"),
            expr(
                "n_known + count_if(n_production > 0 AND n_reference = 0) AS n_categories"
            ),
        )
        .select(
            "group.*", *_ROW_COUNT_COLUMNS, "total", "reference_only", "n_categories"
        )
        .selectExpr("*", f"{slot_name_expr(features)} AS feature")
    )
