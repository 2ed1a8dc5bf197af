"""Validate production data against the training data's ranges, categories and missing rates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructField

from tabwarden.functions.sql import (
    array_of,
    as_category,
    as_number,
    is_missing,
    is_out_of_bounds,
    literal,
    quote,
)
from tabwarden.operators.categories import Vocabulary
from tabwarden.operators.cells import category_counts, slot_name_expr
from tabwarden.operators.columns import get_fields, get_numeric_fields
from tabwarden.spec import DatasetSpec

_VIOLATION_TYPE = "struct<feature: string, rule_name: string, bad_number: double, bad_category: string>"


def with_violations(
    df: DataFrame, reference_df: DataFrame, spec: DatasetSpec
) -> DataFrame:
    """Add ``violations``, an array of out-of-range values and categories not in ``reference_df``.

    Missing values are not violations.
    """
    vocabulary = Vocabulary.fit(reference_df, spec.categorical)
    is_unknown = vocabulary.unknown(df)
    checks = [
        (
            is_out_of_bounds(field, *spec.ranges[field.name]),
            _range_violation_expr(field),
        )
        for field in get_numeric_fields(df, spec.ranges)
    ] + [
        (is_unknown[field.name], _category_violation_expr(field))
        for field in get_fields(df, spec.categorical)
    ]
    violations_expr = f"{_violations_array_expr(checks)} AS violations"
    return vocabulary.with_codes(df).selectExpr(
        *map(quote, df.columns), violations_expr
    )


def compute_feed_health(
    df: DataFrame,
    group_columns: Sequence[str],
    reference_df: DataFrame,
    spec: DatasetSpec,
) -> DataFrame:
    """Compute the missing rate and the count of rows with unseen categories per group and feature.

    The reference data's missing rate is included for comparison.
    """
    reference_missing_df = _count_missing(reference_df, spec.features, []).selectExpr(
        "feature", "try_divide(n_missing, n_rows) AS reference_missing_share"
    )
    known_categories_df = category_counts(
        reference_df, spec.categorical
    ).withColumnRenamed("n", "n_known")
    # Avoid an anti-join: Spark would push it below the aggregation and shuffle every cell.
    unseen_df = (
        category_counts(df, spec.categorical, group_columns)
        .filter("category IS NOT NULL")
        .join(known_categories_df, ["slot", "category"], "left")
        .filter("n_known IS NULL")
        .selectExpr(
            *group_columns,
            f"{slot_name_expr(spec.categorical)} AS feature",
            "n AS n_unseen",
        )
    )
    count_columns = ("n_rows", "n_missing", "n_unseen")
    return (
        _count_missing(df, spec.features, group_columns)
        .unionByName(unseen_df, allowMissingColumns=True)
        .groupBy(*group_columns, "feature")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns))
        .join(broadcast(reference_missing_df), "feature")
        .selectExpr(
            *group_columns,
            "feature",
            "n_rows",
            "n_missing",
            "n_missing / n_rows AS missing_share",
            "reference_missing_share",
            "n_unseen",
        )
    )


def _count_missing(
    df: DataFrame, columns: Sequence[str], group_columns: Sequence[str]
) -> DataFrame:
    fields = get_fields(df, columns)
    missing_counts_expr = array_of(
        (f"count_if({is_missing(field)})" for field in fields), "bigint"
    )
    return (
        df.groupBy(*group_columns)
        .agg(expr("count(*) AS n_rows"), expr(f"{missing_counts_expr} AS missing"))
        .selectExpr(
            *group_columns, "n_rows", "posexplode(missing) AS (slot, n_missing)"
        )
        .selectExpr(
            *group_columns,
            f"{slot_name_expr(columns)} AS feature",
            "n_rows",
            "n_missing",
        )
    )


def _violations_array_expr(checks: Iterable[tuple[str, str]]) -> str:
    entries = (f"if({condition}, {violation}, NULL)" for condition, violation in checks)
    return f"array_compact({array_of(entries, _VIOLATION_TYPE)})"


def _range_violation_expr(field: StructField) -> str:
    return (
        f"struct({literal(field.name)} AS feature, 'range' AS rule_name, "
        f"{as_number(field)} AS bad_number, string(NULL) AS bad_category)"
    )


def _category_violation_expr(field: StructField) -> str:
    return (
        f"struct({literal(field.name)} AS feature, 'unknown_category' AS rule_name, "
        f"double(NULL) AS bad_number, {as_category(field)} AS bad_category)"
    )
