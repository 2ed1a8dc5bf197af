"""Find the k-th smallest value without sorting the data or collecting it to the driver.

A histogram with a count, min and max per bucket identifies the bucket containing rank k. If that
bucket has one distinct value, or k is its first or last rank, the value is known. Otherwise the
next pass splits only that bucket. Each pass narrows the range by a factor of up to a few thousand
and shuffles only bucket counts, regardless of data size or ties.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tabwarden.runtime import create_small_dataframe

PIECES_PER_BUCKET = 4096
PIECES_PER_PASS = 262_144

CellSource = Callable[[Sequence[int]], DataFrame]


@dataclass(frozen=True)
class Bucket:
    """A histogram bucket of ``count`` values in ``[low, high]``, beginning at rank ``start``."""

    low: float
    high: float
    count: int
    start: int

    def value_at(self, rank: int, tolerance: float = 0.0) -> float | None:
        """Return the nearest bucket bound within ``tolerance`` ranks of ``rank``, or None."""
        from_low = rank - self.start
        from_high = self.start + self.count - 1 - rank
        if self.low == self.high or min(from_low, from_high) <= tolerance:
            return self.low if from_low <= from_high else self.high
        return None


def histogram(pieces: Iterable[Mapping], start: int = 0) -> list[Bucket]:
    """Sort disjoint ranges (``low``, ``high``, ``count``) into buckets with starting ranks."""
    buckets = []
    for stats in sorted(pieces, key=lambda stats: stats["low"]):
        buckets.append(Bucket(stats["low"], stats["high"], stats["count"], start))
        start += stats["count"]
    return buckets


def values_at_ranks(
    cell_source: CellSource,
    histograms: Mapping[int, Sequence[Bucket]],
    ranks: Mapping[int, Iterable[int]],
    rank_error: float = 0.0,
) -> dict[tuple[int, int], float]:
    """Return the value at each ``(slot, rank)``, using zero-based ranks.

    ``cell_source(slots)`` returns the ``(slot, value, n)`` rows that ``histograms`` was built from;
    it only needs to cover the unresolved slots. ``rank_error`` is the allowed rank error as a
    fraction of a slot's value count, trading accuracy for fewer passes.
    """
    tolerances = {
        slot: rank_error * sum(bucket.count for bucket in buckets)
        for slot, buckets in histograms.items()
    }
    target_buckets = {
        (slot, rank): _find_bucket(histograms[slot], rank)
        for slot in ranks
        for rank in ranks[slot]
    }
    while True:
        values = {
            (slot, rank): bucket.value_at(rank, tolerances[slot])
            for (slot, rank), bucket in target_buckets.items()
        }
        pending = [key for key, value in values.items() if value is None]
        if not pending:
            return values
        refined = _split_buckets(
            cell_source, [(slot, target_buckets[slot, rank]) for slot, rank in pending]
        )
        for slot, rank in pending:
            target_buckets[slot, rank] = _find_bucket(
                refined[slot, target_buckets[slot, rank]], rank
            )


def refine_histograms(
    cell_source: CellSource,
    histograms: Mapping[int, Sequence[Bucket]],
    max_fraction: float,
) -> dict[int, list[Bucket]]:
    """Split buckets until each has one distinct value or at most ``max_fraction`` of its slot."""
    max_counts = {
        slot: max_fraction * sum(bucket.count for bucket in buckets)
        for slot, buckets in histograms.items()
    }
    while oversized := [
        (slot, bucket)
        for slot, buckets in histograms.items()
        for bucket in buckets
        if bucket.low < bucket.high and bucket.count > max_counts[slot]
    ]:
        refined = _split_buckets(cell_source, oversized)
        histograms = {
            slot: [
                sub_bucket
                for bucket in buckets
                for sub_bucket in refined.get((slot, bucket), [bucket])
            ]
            for slot, buckets in histograms.items()
        }
    return histograms


def _find_bucket(buckets: Sequence[Bucket], rank: int) -> Bucket:
    return buckets[bisect_right(buckets, rank, key=lambda bucket: bucket.start) - 1]


def _split_buckets(
    cell_source: CellSource, targets: Sequence[tuple[int, Bucket]]
) -> dict[tuple[int, Bucket], list[Bucket]]:
    """Split each target bucket into equal-width sub-buckets in a single pass."""
    targets = list(dict.fromkeys(targets))
    cells_df = cell_source(sorted({slot for slot, _ in targets}))
    ranges_df = create_small_dataframe(
        cells_df.sparkSession,
        [
            (i, slot, bucket.low, bucket.high)
            for i, (slot, bucket) in enumerate(targets)
        ],
        "range_no int, slot int, bottom double, top double",
    )
    n_sub_buckets = max(16, min(PIECES_PER_BUCKET, PIECES_PER_PASS // len(targets)))
    sub_bucket_expr = (
        f"CASE value WHEN bottom THEN -1 WHEN top THEN {n_sub_buckets + 1} "
        f"ELSE floor((value - bottom) / (top - bottom) * {n_sub_buckets}) END AS piece"
    )
    stats_df = (
        cells_df.join(broadcast(ranges_df), "slot")
        .filter("value >= bottom AND value <= top")
        .groupBy("range_no", expr(sub_bucket_expr))
        .agg(*map(expr, ("min(value) AS low", "max(value) AS high", "sum(n) AS count")))
    )
    stats_by_range = defaultdict(list)
    for row in stats_df.toArrow().to_pylist():
        stats_by_range[row["range_no"]].append(row)
    return {
        (slot, bucket): histogram(stats_by_range[i], bucket.start)
        for i, (slot, bucket) in enumerate(targets)
    }
