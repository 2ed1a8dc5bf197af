"""Derive binary labels, compute class weights, and join requests to their outcomes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabwarden.functions.sql import literal, quote
from tabwarden.operators.columns import get_fields, set_columns
from tabwarden.operators.encoding import binary_indicator_expr
from tabwarden.operators.joins import as_of_join, lookup_join
from tabwarden.spec import DatasetSpec

# Later outcomes supersede earlier ones; ties on known_at go to the higher outcome_id.
OUTCOME_ORDER = ("known_at", "outcome_id")


def with_label(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Add ``label``: 1 if the target equals the positive value, otherwise 0 (including nulls)."""
    return set_columns(
        df,
        {
            "label": binary_indicator_expr(
                *get_fields(df, [spec.target]), spec.positive_value
            )
        },
    )


def label_counts(df: DataFrame) -> dict[int, int]:
    """Return the row count for each label present."""
    counts = df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    return {label: count for label, count in enumerate(counts) if count}


def balanced_weights(counts: Mapping[int, int]) -> dict[int, float]:
    """Return the balanced class weight for each label present."""
    total = sum(counts.values())
    return {label: total / (len(counts) * count) for label, count in counts.items()}


def with_balanced_weights(
    df: DataFrame, counts: Mapping[int, int] | None = None
) -> DataFrame:
    """Add ``class_weight`` so that each class has the same total weight and the mean is 1."""
    weights = balanced_weights(label_counts(df) if counts is None else counts)
    weight_expr = (
        f"double(if(label = 1, {literal(weights.get(1))}, {literal(weights.get(0))}))"
    )
    return set_columns(df, {"class_weight": weight_expr})


def with_latest_outcome(
    requests: DataFrame, outcomes: DataFrame, spec: DatasetSpec
) -> DataFrame:
    """Add each entity's latest known outcome as the target, dropping requests without one."""
    target = quote(spec.target)
    latest_df = (
        outcomes.filter(f"{target} IS NOT NULL")
        .groupBy(*spec.key)
        .agg(expr(f"max_by({target}, struct({', '.join(OUTCOME_ORDER)})) AS {target}"))
    )
    return lookup_join(requests, latest_df, spec.key, "inner")


def with_outcome_within(
    requests: DataFrame,
    outcomes: DataFrame,
    spec: DatasetSpec,
    days: int,
    large: bool = True,
) -> DataFrame:
    """Return the requests with an outcome that became known within ``days`` after observation.

    Adds ``outcome_id``, ``known_at``, the target and ``label`` from the latest such outcome.
    The inputs may contain duplicates only with ``large=False``; see ``as_of_join``.
    """
    (entity_key,) = spec.key
    known_outcomes_df = outcomes.select(entity_key, *OUTCOME_ORDER, spec.target).dropna(
        subset=[spec.target]
    )
    matched_df = as_of_join(
        requests.dropna(subset=[entity_key, "observed_at"]),
        known_outcomes_df,
        key=entity_key,
        row_id="request_id",
        as_of=f"observed_at + INTERVAL {int(days)} DAYS",
        event_order=OUTCOME_ORDER,
        large=large,
    )
    in_window_df = matched_df.filter("event.known_at >= observed_at").select(
        *requests.columns, "event.*"
    )
    return with_label(in_window_df, spec)
