"""Jobs that profile the training data and validate the production feed against it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabwarden.attrition import STAFF
from tabwarden.operators import feed, profiles, quality
from tabwarden.operators.categories import UNKNOWN
from tabwarden.operators.columns import drop_columns
from tabwarden.operators.encoding import with_bins
from tabwarden.operators.labels import with_label
from tabwarden.plans.cleaning import RANK_ERROR
from tabwarden.runtime import resolve_output_folder
from tabwarden.sources.published import publish
from tabwarden.sources.tables import (
    read_dataset,
    read_live_rows_with_month,
    read_live_rows,
)
from tabwarden.spec import DatasetSpec


def quality_report(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = STAFF
) -> DataFrame:
    """Report row, null and duplicate counts and numeric ranges for the training columns."""
    df = drop_columns(read_dataset(spark, data_dir, spec), spec.features_to_drop)
    return quality.quality_report(df, spec.numeric)


def duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    key: str = "employee_number",
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """List groups of duplicate rows, ignoring the key column when comparing them."""
    duplicates_df = quality.duplicate_groups(read_dataset(spark, data_dir, spec), key)
    return duplicates_df.withColumnsRenamed(
        {"first_key": f"first_{key}", "n_keys": "n_numbers"}
    )


def table_fingerprint(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = STAFF
) -> DataFrame:
    """Compute a fingerprint of the training table that depends only on its content."""
    return quality.fingerprint(read_dataset(spark, data_dir, spec))


def numeric_profile(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = STAFF
) -> DataFrame:
    """Compute exact counts, range, quartiles, mean and standard deviation per numeric feature."""
    return profiles.numeric_profile(read_dataset(spark, data_dir, spec), spec.numeric)


def approx_numeric_profile(
    spark: SparkSession,
    data_dir: str,
    rank_error: float = RANK_ERROR,
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Profile the production feed cheaply, with approximate quartiles and distinct counts."""
    profile_df = profiles.numeric_profile(
        read_live_rows(spark, data_dir), spec.numeric, rank_error
    )
    exact_columns = ("n_values", "n_missing", "min_value", "max_value")
    return profile_df.select(
        "feature", *exact_columns, "q1", "median_value", "q3", "n_distinct"
    )


def category_profile(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = STAFF
) -> DataFrame:
    """List the values of each categorical feature, with counts, shares and the mode."""
    return profiles.category_profile(
        read_dataset(spark, data_dir, spec), spec.categorical
    )


def label_rate_by_bin(
    spark: SparkSession,
    data_dir: str,
    column: str = "age",
    edges: Sequence[float] = (18, 30, 40, 50, 61),
    labels: Sequence[str] = ("18-29", "30-39", "40-49", "50-60"),
    by: Sequence[str] = ("department", "over_time"),
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Compute the attrition rate, grouped by bins of one feature and the values of others."""
    labelled_df = with_label(
        with_bins(read_dataset(spark, data_dir, spec), column, edges, labels), spec
    )
    group_columns = [f"{column}_bin", *by]
    return (
        labelled_df.fillna(UNKNOWN, group_columns)
        .groupBy(*group_columns)
        .agg(expr("count(*) AS n_rows"), expr("sum(label) AS n_left"))
        .selectExpr("*", "n_left / n_rows AS leave_rate")
    )


def quarantine_live_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Quarantine production rows with out-of-range values or categories unseen in training.

    Writes 'rows', partitioned into status=accepted and status=quarantined. Quarantined rows include
    their violations. Returns one row per distinct request and invalid feature.
    """
    reference_df = read_dataset(spark, data_dir, spec)
    validated_df = feed.with_violations(
        read_live_rows(spark, data_dir), reference_df, spec
    )
    published_df = publish(
        validated_df.selectExpr(
            "*", "if(size(violations) = 0, 'accepted', 'quarantined') AS status"
        ),
        f"{resolve_output_folder(spark, output_dir, 'quarantine')}/rows",
        partition_by=["status"],
    )
    quarantined_df = published_df.filter("status = 'quarantined'")
    return quarantined_df.selectExpr("request_id", "inline(violations)").distinct()


def feed_health_by_month(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = STAFF
) -> DataFrame:
    """Report monthly missing values and unseen categories relative to the training data.

    This helps distinguish data quality issues from drift.
    """
    reference_df = read_dataset(spark, data_dir, spec)
    return feed.compute_feed_health(
        read_live_rows_with_month(spark, data_dir), ["month_start"], reference_df, spec
    )
