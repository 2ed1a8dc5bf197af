"""Streaming aggregations over production rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwarden.functions.periods import week_start
from tabwarden.functions.rounding import rounded_ratio
from tabwarden.functions.sql import count_true, is_missing, is_out_of_bounds
from tabwarden.operators.cells import category_counts
from tabwarden.operators.columns import get_fields, select_columns
from tabwarden.spec import DatasetSpec
from tabwarden.streaming.runner import deduplicate_stream


def daily_quality(df: DataFrame, spec: DatasetSpec, late_after_hours: int) -> DataFrame:
    """Count requests, duplicates, missing values, late rows and out-of-range rows per day.

    The date comes from the event time, falling back to the arrival time. Each row is first reduced
    to a few counters, which keeps feature columns out of the shuffle and the state store.
    """
    range_checks = (
        is_out_of_bounds(f, *spec.ranges[f.name]) for f in get_fields(df, spec.ranges)
    )
    is_late = f"received_at > observed_at + INTERVAL {int(late_after_hours)} HOURS"
    counter_exprs = {
        "total_rows": "1",
        "total_nulls": count_true(map(is_missing, get_fields(df, spec.features))),
        "late_rows": count_true([is_late]),
        "out_of_range_rows": f"least({count_true(range_checks)}, 1)",
    }
    counters = df.selectExpr(
        "request_id",
        "to_date(coalesce(observed_at, received_at)) AS event_date",
        *(f"{expr} AS {name}" for name, expr in counter_exprs.items()),
    )
    requests = deduplicate_stream(counters, "request_id")
    deliveries = counters.selectExpr("event_date", "1 AS deliveries")
    null_percentage = rounded_ratio(
        "100 * total_nulls", f"{len(spec.features)} * total_rows", 2
    )
    return (
        requests.unionByName(deliveries, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(*(F.sum(name).alias(name) for name in (*counter_exprs, "deliveries")))
        .selectExpr(
            "event_date",
            "total_rows",
            "deliveries - total_rows AS duplicate_rows",
            "total_nulls",
            f"{null_percentage} AS null_percentage",
            "late_rows",
            "out_of_range_rows",
        )
    )


def weekly_category_counts(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Compute ``category_counts`` by ``week_start`` for distinct requests with an event time."""
    timestamped_df = df.filter("observed_at IS NOT NULL")
    weekly_df = timestamped_df.withColumn("week_start", week_start("observed_at"))
    projected_df = select_columns(
        weekly_df, ["request_id", "week_start", *spec.categorical]
    )
    return category_counts(
        deduplicate_stream(projected_df, "request_id"), spec.categorical, ["week_start"]
    )
