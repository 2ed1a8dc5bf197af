"""Jobs for missing value imputation, feature scaling, and outlier detection and removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabwarden.attrition import STAFF
from tabwarden.functions.sql import count_true, is_missing, literal, quote
from tabwarden.operators import missing, outliers
from tabwarden.operators.columns import get_fields, select_columns, nan_to_null
from tabwarden.operators.outliers import DEFAULT_THRESHOLD
from tabwarden.operators.scaling import scale
from tabwarden.operators.summary import summarize
from tabwarden.runtime import resolve_output_folder, create_small_dataframe
from tabwarden.sources.published import publish
from tabwarden.sources.tables import read_dataset, read_live_rows
from tabwarden.spec import DatasetSpec

# Allowed rank error for approximate quantiles, as a fraction of a column's value count.
RANK_ERROR = 0.001


def fill_median(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = STAFF
) -> DataFrame:
    """Impute missing values in each numeric feature with its exact median."""
    return missing.handle_missing(
        read_dataset(spark, data_dir, spec), spec.numeric, "median"
    )


def fill_mean(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = STAFF
) -> DataFrame:
    """Impute missing values in each numeric feature with its mean, leaving the mean unchanged."""
    return missing.handle_missing(
        read_dataset(spark, data_dir, spec), spec.numeric, "mean"
    )


def fill_mean_or_median(
    spark: SparkSession,
    data_dir: str,
    outlier_method: str = "iqr",
    threshold: float = DEFAULT_THRESHOLD,
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Impute each numeric feature with its mean, or its median if outliers would skew the mean."""
    df = read_dataset(spark, data_dir, spec)
    return missing.handle_missing(
        df, spec.numeric, "mean_median", outlier_method, threshold
    )


def drop_incomplete_rows(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = STAFF
) -> DataFrame:
    """Drop rows with a missing value in any numeric feature."""
    return missing.handle_missing(
        read_dataset(spark, data_dir, spec), spec.numeric, "drop"
    )


def fill_median_and_mode(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = STAFF
) -> DataFrame:
    """Impute numeric features with their median and categorical features with their mode."""
    return missing.fill_with_median_and_mode(
        read_dataset(spark, data_dir, spec), spec.numeric, spec.categorical
    )


def fill_by_column_type(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = STAFF
) -> DataFrame:
    """Impute the features of production rows by data type, as the drift monitor does."""
    df = select_columns(read_live_rows(spark, data_dir), ["request_id", *spec.features])
    return missing.fill_by_type(df, spec.features)


def approx_fill_median(
    spark: SparkSession,
    data_dir: str,
    rank_error: float = RANK_ERROR,
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Impute numeric features with approximate medians and count the imputed values per row.

    Computing the medians usually takes a single scan.
    """
    df = select_columns(read_dataset(spark, data_dir, spec), [*spec.key, *spec.numeric])
    n_filled = count_true(map(is_missing, get_fields(df, spec.numeric)))
    fill_values = missing.FillValues(missing.medians(df, spec.numeric, rank_error))
    return fill_values.apply(df.selectExpr("*", f"{n_filled} AS n_filled"))


def scale_min_max(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = STAFF
) -> DataFrame:
    """Scale each numeric feature to the range [0, 1]."""
    df = select_columns(read_dataset(spark, data_dir, spec), [*spec.key, *spec.numeric])
    return scale(df, spec.numeric, "min-max")


def scale_z_score(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = STAFF
) -> DataFrame:
    """Standardise each numeric feature to mean 0 and sample standard deviation 1."""
    df = select_columns(read_dataset(spark, data_dir, spec), [*spec.key, *spec.numeric])
    return scale(df, spec.numeric, "z-score")


def screen_outliers(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] | None = None,
    methods: Sequence[str] = tuple(outliers.METHODS),
    threshold: float = DEFAULT_THRESHOLD,
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Count the outliers in each numeric feature using the IQR and z-score methods."""
    df = read_dataset(spark, data_dir, spec)
    return outliers.screen_outliers(df, columns or spec.numeric, methods, threshold)


def remove_outliers_iqr(
    spark: SparkSession,
    data_dir: str,
    column: str = "monthly_income",
    threshold: float = DEFAULT_THRESHOLD,
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Keep rows where ``column`` is within the IQR bounds."""
    df = read_dataset(spark, data_dir, spec)
    return nan_to_null(outliers.remove_outliers(df, column, "iqr", threshold))


def remove_outliers_zscore(
    spark: SparkSession,
    data_dir: str,
    column: str = "distance_from_home",
    threshold: float = DEFAULT_THRESHOLD,
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Keep rows where ``column`` is within ``threshold`` standard deviations of the mean."""
    df = read_dataset(spark, data_dir, spec)
    return nan_to_null(outliers.remove_outliers(df, column, "zscore", threshold))


def approx_remove_outliers(
    spark: SparkSession,
    data_dir: str,
    column: str = "monthly_income",
    threshold: float = DEFAULT_THRESHOLD,
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Keep production rows within approximate IQR bounds, adding the quartiles to the output."""
    df = read_live_rows(spark, data_dir)
    summary = summarize(df, [column], outliers.METHODS["iqr"], rank_error)[column]
    filtered_df = outliers.filter_within_bounds(
        df, column, outliers.compute_outlier_bounds(summary, "iqr", threshold)
    )
    return filtered_df.selectExpr(
        "request_id",
        quote(column),
        f"double({literal(summary.q1)}) AS q1",
        f"double({literal(summary.q3)}) AS q3",
    )


def trim_outliers_until_stable(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    column: str = "monthly_income",
    threshold: float = DEFAULT_THRESHOLD,
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Remove outliers and recompute the bounds until no outliers remain.

    Returns one row per iteration and writes the remaining rows to the 'remaining' subdirectory.
    """
    df = read_dataset(spark, data_dir, spec)
    remaining_df, iterations = outliers.trim_until_stable(df, column, threshold)
    publish(
        remaining_df, f"{resolve_output_folder(spark, output_dir, 'trimmed')}/remaining"
    )
    return create_small_dataframe(
        spark,
        [(round_no, *stats) for round_no, stats in enumerate(iterations, start=1)],
        "round_no int, rows_before bigint, lower_bound double, upper_bound double, "
        "rows_removed bigint",
    )


def fill_trim_scale(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = (
        "monthly_income",
        "distance_from_home",
        "years_at_company",
    ),
    threshold: float = DEFAULT_THRESHOLD,
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Impute with medians, remove outliers one column at a time, and standardise the result."""
    df = select_columns(read_dataset(spark, data_dir, spec), [*spec.key, *columns])
    df = missing.handle_missing(df, columns, "median")
    for column in columns:
        df = outliers.remove_outliers(df, column, "iqr", threshold)
    return scale(df, columns, "z-score")
