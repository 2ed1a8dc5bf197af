"""Analyze raw reports from an external drift monitor: one row per snapshot, with a checks array."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabwarden.drift.rules import FEATURE_THRESHOLD, MAX_DRIFT_SHARE, breached
from tabwarden.functions.sql import literal
from tabwarden.operators.ordered import is_large, with_row_number

# Only checks of this type report a feature's p-value as their score.
_FEATURE_CHECK_TYPE = "value_drift"

_DRIFTING_CHECKS = f"""
    filter(coalesce(checks, array()), entry ->
        entry.check_type = '{_FEATURE_CHECK_TYPE}'
        AND NOT isnan(entry.threshold)
        AND entry.score <= coalesce(entry.threshold, {literal(FEATURE_THRESHOLD)}))"""
# Stable sort: ties keep their order in the report. Adding 0 normalizes -0.0 to 0.0.
_CHECKS_SORTED_BY_SCORE = f"""
    sort_array(transform({_DRIFTING_CHECKS}, (entry, at) ->
        struct(entry.score + 0D AS score, at AS at, entry AS entry))).entry"""


def summarize_snapshots(
    snapshots_df: DataFrame, max_share: float = MAX_DRIFT_SHARE
) -> DataFrame:
    """Return the drifted features, drift share and exit code of each distinct snapshot.

    Features are sorted by ascending score.
    """
    return (
        snapshots_df.selectExpr(
            "snapshot_id",
            "run_id",
            f"{_CHECKS_SORTED_BY_SCORE}.feature AS drifted_features",
            "coalesce(array_size(feature_names), 0) AS total_columns",
        )
        .distinct()
        .selectExpr(
            "snapshot_id",
            "run_id",
            "drifted_features",
            "size(drifted_features) AS drift_count",
            "total_columns",
            "coalesce(try_divide(size(drifted_features), total_columns), 0) AS drift_share",
        )
        .selectExpr("*", f"int({breached(max_share)}) AS exit_code")
    )


def get_drifted_checks(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per drifted check of each distinct snapshot.

    ``place`` is the check's 1-based position by ascending score.
    """
    return (
        snapshots_df.selectExpr(
            "snapshot_id", "run_id", f"{_CHECKS_SORTED_BY_SCORE} AS entries"
        )
        .distinct()
        .selectExpr("snapshot_id", "run_id", "posexplode(entries) AS (at, entry)")
        .selectExpr(
            "snapshot_id",
            "run_id",
            "at + 1 AS place",
            "entry.feature",
            "entry.test_name",
            "entry.score",
            f"coalesce(entry.threshold, {literal(FEATURE_THRESHOLD)}) AS threshold",
        )
    )


def compute_drift_streaks(snapshots_df: DataFrame) -> DataFrame:
    """Count the consecutive snapshots in which each feature drifted, ending at a run's latest.

    Each snapshot is assigned an age, with 0 for the latest. Each drift event emits a row for
    ``age`` and one for ``age + 1``; the streak ends at the lowest age with no event of its own.
    Finding that gap needs only aggregations, so a run with a long history is never processed by a
    single task.
    """
    reports_df = snapshots_df.selectExpr(
        "run_id",
        "taken_at",
        "snapshot_id",
        f"array_distinct(array_compact({_DRIFTING_CHECKS}.feature)) AS features",
    ).distinct()
    ranked_df = with_row_number(
        reports_df, ["run_id"], ["taken_at", "snapshot_id"], is_large(snapshots_df)
    )
    drift_events_df = ranked_df.selectExpr(
        "run_id",
        "snapshot_id",
        "group_size - place AS age",
        "explode(features) AS feature",
    )
    ages_df = (
        drift_events_df.selectExpr("*", "explode(array(0, 1)) AS step")
        .groupBy("run_id", "feature", expr("age + step AS age"))
        .agg(expr("min(step) = 0 AS sighted"), expr("min(snapshot_id) AS marked_by"))
    )
    return (
        ages_df.groupBy("run_id", "feature")
        .agg(
            expr("min(age) = 0 AS current"),
            expr("min(age) FILTER (WHERE NOT sighted) AS streak"),
            expr(
                "min_by(marked_by, age) FILTER (WHERE NOT sighted) AS first_snapshot_id"
            ),
        )
        .filter("current")
        .drop("current")
    )
