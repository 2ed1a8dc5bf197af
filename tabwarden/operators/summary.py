"""Counts, range, mean, standard deviation and exact quantiles for many numeric columns at once.

Spark's ``percentile`` collects every distinct value of a column in one task. This module instead
builds a bounded histogram per column in one scan, which yields everything except the quantiles of
high-cardinality columns. ``selection`` then computes those, reading only the unresolved columns.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import DataFrame

from tabwarden.functions.rounding import round_to_significant_bits
from tabwarden.functions.sql import literals
from tabwarden.operators.cells import unpivot_numeric, aggregate_by_value
from tabwarden.operators.selection import (
    Bucket,
    CellSource,
    histogram,
    refine_histograms,
    values_at_ranks,
)

MEDIAN = (0.5,)
QUARTILES = (0.25, 0.5, 0.75)

_BUCKET_EXPR = round_to_significant_bits("value", 10)

BucketStats = Mapping[str, float]
PositionRule = Callable[[Fraction, int], Fraction]


def interpolated(probability: Fraction, count: int) -> Fraction:
    """Return the rank of the continuous quantile, which may fall between two values."""
    return probability * (count - 1)


def observed(probability: Fraction, count: int) -> Fraction:
    """Return the rank of the discrete quantile: the smallest value with CDF >= ``probability``."""
    return Fraction(max(math.ceil(probability * count) - 1, 0))


@dataclass(frozen=True)
class Summary:
    """Statistics of a column's non-missing values; each is None if there are too few values."""

    count: int = 0
    missing: int = 0
    minimum: float | None = None
    maximum: float | None = None
    mean: float | None = None
    std: float | None = None
    quantiles: Mapping[float, float] = field(default_factory=dict)

    @property
    def q1(self) -> float | None:
        return self.quantiles.get(0.25)

    @property
    def median(self) -> float | None:
        return self.quantiles.get(0.5)

    @property
    def q3(self) -> float | None:
        return self.quantiles.get(0.75)


def summarize(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = (),
    rank_error: float = 0.0,
    position: PositionRule = interpolated,
) -> dict[str, Summary]:
    """Return a ``Summary`` per column. Quantiles are exact unless ``rank_error`` is positive."""
    if not columns:
        return {}
    bucket_expr = _BUCKET_EXPR if probabilities else "if(value IS NULL, NULL, 0D)"
    agg_exprs = (
        "count(*) AS count",
        "avg(value) AS mean",
        "var_pop(value) AS variance",
    )
    bucket_stats, missing_counts = _collect_histograms(
        unpivot_numeric(df, columns), bucket_expr, agg_exprs
    )
    quantiles = _compute_quantiles(
        _make_cell_source(df, columns),
        bucket_stats,
        probabilities,
        rank_error,
        position,
    )
    summaries = {
        name: Summary(missing=missing_counts[slot]) for slot, name in enumerate(columns)
    }
    for slot, buckets in bucket_stats.items():
        count, low, high = _compute_count_and_range(buckets)
        summary = Summary(
            count,
            missing_counts[slot],
            low,
            high,
            *_compute_mean_and_stddev(buckets),
            quantiles[slot],
        )
        summaries[columns[slot]] = summary
    return summaries


def summarize_counts(
    counts_df: DataFrame, probabilities: Sequence[float]
) -> dict[int, Summary]:
    """Return the count, range and exact quantiles for each non-empty slot of ``value_counts``."""
    bucket_stats, missing_counts = _collect_histograms(
        counts_df, _BUCKET_EXPR, ["sum(n) AS count"]
    )
    quantiles = _compute_quantiles(
        lambda slots: counts_df, bucket_stats, probabilities, 0.0, interpolated
    )
    summaries = {}
    for slot, buckets in bucket_stats.items():
        count, low, high = _compute_count_and_range(buckets)
        summaries[slot] = Summary(
            count, missing_counts[slot], low, high, quantiles=quantiles[slot]
        )
    return summaries


def build_fine_histograms(
    df: DataFrame, columns: Sequence[str], max_fraction: float
) -> dict[int, list[Bucket]]:
    """Build a histogram for each slot with non-missing values.

    Each bucket holds one distinct value or at most ``max_fraction`` of the slot's values.
    """
    bucket_stats, _ = _collect_histograms(
        unpivot_numeric(df, columns), _BUCKET_EXPR, ["count(*) AS count"]
    )
    histograms = {slot: histogram(buckets) for slot, buckets in bucket_stats.items()}
    return refine_histograms(_make_cell_source(df, columns), histograms, max_fraction)


def _make_cell_source(df: DataFrame, columns: Sequence[str]) -> CellSource:
    def unpivot_slots(slots: Sequence[int]) -> DataFrame:
        cells_df = unpivot_numeric(df, [columns[slot] for slot in slots])
        return cells_df.selectExpr(
            f"array({literals(slots)})[slot] AS slot", "value", "1L AS n"
        )

    return unpivot_slots


def _collect_histograms(
    cells_df: DataFrame, bucket_expr: str, agg_exprs: Sequence[str]
) -> tuple[dict[int, list[BucketStats]], Counter[int]]:
    """Collect the bucket statistics and the missing value count for each slot."""
    bucketed_df = cells_df.selectExpr("*", f"{bucket_expr} AS bucket")
    range_exprs = ("min(value) AS low", "max(value) AS high")
    stats_df = aggregate_by_value(
        bucketed_df, ["slot"], "bucket", [*range_exprs, *agg_exprs]
    )
    bucket_stats, missing_counts = {}, Counter()
    for row in stats_df.toArrow().to_pylist():
        if row["bucket"] is None:
            missing_counts[row["slot"]] = row["count"]
        else:
            bucket_stats.setdefault(row["slot"], []).append(row)
    return bucket_stats, missing_counts


def _compute_count_and_range(
    buckets: Sequence[BucketStats],
) -> tuple[int, float, float]:
    counts, lows, highs = (
        [bucket[name] for bucket in buckets] for name in ("count", "low", "high")
    )
    return sum(counts), min(lows), max(highs)


def _compute_mean_and_stddev(
    buckets: Sequence[BucketStats],
) -> tuple[float, float | None]:
    """Return the mean and sample standard deviation, using within- and between-bucket variance."""
    count, low, high = _compute_count_and_range(buckets)
    if low == high:
        # Return a constant column's value directly to avoid floating-point error in the sums.
        return low, 0.0 if count > 1 else None
    mean = math.fsum(bucket["count"] * bucket["mean"] for bucket in buckets) / count
    sum_of_squares = math.fsum(
        bucket["count"]
        * (bucket["variance"] + (bucket["mean"] - mean) * (bucket["mean"] - mean))
        for bucket in buckets
    )
    return mean, math.sqrt(sum_of_squares / (count - 1))


def _compute_quantiles(
    cell_source: CellSource,
    bucket_stats: Mapping[int, Sequence[BucketStats]],
    probabilities: Sequence[float],
    rank_error: float,
    position: PositionRule,
) -> dict[int, dict[float, float]]:
    counts = {
        slot: sum(bucket["count"] for bucket in buckets)
        for slot, buckets in bucket_stats.items()
    }
    positions_by_slot = {
        slot: {p: position(Fraction(str(p)), count) for p in probabilities}
        for slot, count in counts.items()
    }
    ranks = {
        slot: {
            to_rank(pos)
            for pos in positions.values()
            for to_rank in (math.floor, math.ceil)
        }
        for slot, positions in positions_by_slot.items()
    }
    histograms = {slot: histogram(buckets) for slot, buckets in bucket_stats.items()}
    values = values_at_ranks(cell_source, histograms, ranks, rank_error)

    def interpolate_quantile(slot: int, pos: Fraction) -> float:
        low = values[slot, math.floor(pos)]
        high = values[slot, math.ceil(pos)]
        weight = float(pos % 1)
        return low if low == high else low * (1 - weight) + high * weight

    return {
        slot: {p: interpolate_quantile(slot, pos) for p, pos in positions.items()}
        for slot, positions in positions_by_slot.items()
    }
