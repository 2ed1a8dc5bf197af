"""Mix sources to target weights by entropy balancing.

The sampling rates ``min(max_repeats, exp(tilt * size))`` minimise relative entropy to a uniform
rate of 1, subject to each source reaching its target word count. A source's ``tilt`` is the
Lagrange multiplier of its constraint. Tilts are solved with Newton's method on the convex dual,
whose gradient and diagonal Hessian take a single aggregation over document counts by source and
size.

Rates are then rounded to integer copy counts. Each document gets a pseudorandom draw hashed from
its ID, and each source sets a cutoff on the draws per size class, longest first, so that short
documents offset the rounding error of long ones. The sampling plan has one row per source. It stays
a DataFrame, and applying it does not shuffle any text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    create_map,
    expr,
    least,
    lit,
    posexplode,
    regexp_count,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tabwarden.functions.hashing import seeded_uniform
from tabwarden.llm.documents import WHITE_SPACE, select_with_row_struct, text_or_empty
from tabwarden.operators.joins import small_lookup_join
from tabwarden.operators.ordered import (
    group_sum,
    is_large,
    sum_before,
    with_row_number,
    with_window_aggregates,
)
from tabwarden.runtime import checkpointed

# Adds ``weight`` to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

_TOLERANCE = 1e-4
_MAX_NEWTON_STEPS = 60
_SAMPLING_LEVELS = 1024


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating ``volume`` times the corpus word count across sources by weight.

    A document is sampled at most ``max_repeats`` times. If this cap leaves a source short, the
    shortfall is redistributed to the other sources by weight.
    """

    weigh: WeightFunction
    volume: float = 1.5
    max_repeats: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_repeats < 1:
            raise ValueError(
                "The volume must not be negative, and max_repeats at least 1"
            )


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Assign weights by source name, using ``default`` for unlisted and null sources."""
    entries = (
        lit(item) for name, weight in weights.items() for item in (name, float(weight))
    )
    weight = coalesce(
        try_element_at(create_map(*entries), "source"), lit(float(default))
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(
            sources, [], ["source IS NULL", "source"], is_large(sources)
        )
        index = ((col("place") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in weights])[index]
        )

    return assign_weights


def mix_report(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Report how many times each ``doc_id``, ``text``, ``source`` row is sampled.

    The result has ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and
    ``target``, the sampling ``rate``, and ``copies`` (the rate rounded up or down). It is
    deterministic and independent of partitioning.

    Null is treated as a regular source, and null or negative weights count as 0. Null or blank
    texts have size 0 and are never sampled; long texts are counted and sampled in full. Rows with
    the same ID, source and size are counted separately and get the same number of copies. Other
    columns are ignored. Empty input produces empty output.
    """
    doc_sizes = checkpointed(_with_word_counts(docs).drop("row"))
    report = _with_copy_counts(
        doc_sizes, _build_sampling_plan(doc_sizes, config), config
    )
    return report.select(
        "doc_id", "key.source", "size", "source_size", "target", "rate", "copies"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row by its ``copies`` in ``mix_report``, preserving all columns.

    Row order is randomized within each partition to spread out the copies of a document.
    """
    doc_sizes = _with_word_counts(docs)
    plan = _build_sampling_plan(checkpointed(doc_sizes.drop("row")), config)
    return (
        _with_copy_counts(doc_sizes, plan, config)
        .select("row", "doc_id", posexplode(array_repeat(lit(0), col("copies"))))
        .sortWithinPartitions(xxhash64("doc_id", "pos", lit(config.seed)))
        .select("row.*")
    )


def _with_word_counts(docs: DataFrame) -> DataFrame:
    """Add word counts and a join ``key`` that wraps the source in a struct for null-safe joins."""
    size = regexp_count(text_or_empty(), lit(f"[^{WHITE_SPACE}]+")).cast("bigint")
    return select_with_row_struct(
        docs, doc_id=col("doc_id"), key=struct("source"), size=size
    )


def _build_sampling_plan(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute ``source_size``, ``target``, ``tilt`` and ``cutoffs`` for each source ``key``."""
    counts = checkpointed(doc_sizes.groupBy("key", "size").count())
    tilts = _solve_tilts(counts, _compute_targets(counts, config), config.max_repeats)
    size_classes = (
        _with_sampling_rate(
            small_lookup_join(doc_sizes.filter("size > 0"), tilts, ["key"]), config
        )
        .groupBy("key", "target", "size_class", "level")
        .agg(
            expr("sum(size * floor(rate)) AS certain"),
            expr("sum(size * fraction) AS expected"),
            expr("sum(if(fraction > 0, size, 0)) AS optional"),
        )
        .groupBy("key", "target", "size_class")
        .agg(
            *(F.sum(name).alias(name) for name in ("certain", "expected", "optional")),
            expr("collect_list(array(level, optional)) AS levels"),
        )
    )
    schema = (
        f"key {doc_sizes.schema['key'].dataType.simpleString()}, cutoffs array<bigint>"
    )
    cutoffs = size_classes.groupBy("key").applyInArrow(
        _compute_rounding_cutoffs, schema
    )
    return checkpointed(tilts.join(cutoffs, "key", "left"))


def _compute_targets(counts: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` by water-filling: ``min(weight * level, supply)``.

    Sources are sorted by the level at which they saturate. Each gives a candidate level, assuming
    all earlier sources are saturated. Candidates increase while that assumption holds and decrease
    afterwards, so the maximum is the correct level.
    """
    totals = counts.groupBy("key").agg(expr("sum(size * count) AS source_size"))
    sources = checkpointed(
        config.weigh(
            checkpointed(totals).withColumn("source", col("key.source"))
        ).select(
            "key",
            "source_size",
            expr("greatest(double(weight), 0D) AS weight"),
            (col("source_size") * config.max_repeats).alias("supply"),
        )
    )
    aggregates = {
        "supplied": sum_before("supply"),
        "weight_before": sum_before("weight"),
        "all_weight": group_sum("weight"),
        "all_words": group_sum("source_size"),
    }
    order_by = ["weight = 0", "try_divide(supply, weight)", "key.source"]
    remaining = col("all_words") * config.volume - col("supplied")
    levels = with_window_aggregates(
        sources, [], order_by, aggregates, is_large(sources)
    ).filter("weight > 0")
    (level,) = levels.agg(
        F.max(try_divide(remaining, expr("all_weight - weight_before")))
    ).first()
    target = least(col("weight") * (level or 0.0), col("supply").cast("double"))
    return sources.select("key", "source_size", target.alias("target"))


def _solve_tilts(counts: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """Solve for each source's ``tilt`` using Newton's method with a bisection fallback."""
    # At these bounds, even a one-word text gets the maximum rate or a rate of 0, respectively.
    max_tilt = math.log(max_repeats) + 1
    min_tilt = -1000.0
    initial_tilt = (
        when(col("target") <= 0, min_tilt)
        .when(col("target") >= col("source_size") * max_repeats, max_tilt)
        .otherwise(0.0)
    )
    source = ["key", "source_size", "target"]
    state = targets.withColumns(
        {"tilt": initial_tilt, "low": lit(min_tilt), "high": lit(max_tilt)}
    )
    n_sources = targets.count()
    for _ in range(_MAX_NEWTON_STEPS):
        evaluated = checkpointed(
            small_lookup_join(counts, state, ["key"], lookup_rows=n_sources)
            .withColumn("rate", _sampling_rate(max_repeats))
            .groupBy(state.columns)
            .agg(
                expr("sum(rate * size * count) AS words"),
                expr(
                    f"sum(if(rate < {max_repeats}, rate, 0) * size * size * count) AS hessian"
                ),
            )
            .withColumn("gradient", expr("words - target"))
            .withColumn("solved", F.abs("gradient") <= _TOLERANCE * col("target"))
        )
        if evaluated.filter("NOT solved").isEmpty():
            break
        updated = evaluated.withColumns(
            {
                "low": expr("if(gradient < 0, tilt, low)"),
                "high": expr("if(gradient > 0, tilt, high)"),
                "newton": expr("tilt - try_divide(gradient, hessian)"),
            }
        )
        next_tilt = "if(newton > low AND newton < high, newton, (low + high) / 2)"
        state = updated.selectExpr(
            *source, f"if(solved, tilt, {next_tilt}) AS tilt", "low", "high"
        )
    return evaluated.select(*source, "tilt")


def _sampling_rate(max_repeats: int) -> Column:
    return expr(f"if(size = 0, 0D, least(exp(tilt * size), {max_repeats}))")


def _with_sampling_rate(df: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``rate`` and a random ``level`` that is in the lower half with probability ``rate % 1``."""
    odds = "draw * (1 - fraction)"
    level = f"floor({_SAMPLING_LEVELS} * try_divide({odds}, {odds} + (1 - draw) * fraction))"
    return (
        df.withColumn("rate", _sampling_rate(config.max_repeats))
        .withColumn("fraction", expr("rate % 1"))
        .withColumn(
            "draw", expr(seeded_uniform(f"mix/{config.seed}", ["doc_id", "size"]))
        )
        .withColumn("level", expr(f"least({level}, {_SAMPLING_LEVELS - 1})"))
        .withColumn("size_class", expr("length(bin(size))"))
    )


def _with_copy_counts(
    doc_sizes: DataFrame, plan: DataFrame, config: MixConfig
) -> DataFrame:
    copies = "int(rate) + if(fraction > 0 AND level < get(cutoffs, size_class), 1, 0)"
    doc_rates = _with_sampling_rate(small_lookup_join(doc_sizes, plan, ["key"]), config)
    return doc_rates.withColumn("copies", expr(copies))


def _compute_rounding_cutoffs(source: pa.Table) -> pa.Table:
    """Compute the level below which rates round up, per size class (at most 64) of one source."""
    size_classes = source.sort_by("size_class").to_pylist()
    shortfall = size_classes[0]["target"] - sum(row["certain"] for row in size_classes)
    cutoffs = np.zeros(size_classes[-1]["size_class"] + 1, np.int64)
    while size_classes:
        longest = size_classes.pop()
        levels, word_counts = np.array(longest["levels"]).T
        residuals = (
            shortfall
            - np.bincount(levels + 1, word_counts, _SAMPLING_LEVELS + 1).cumsum()
        )
        # Pick a residual that the shorter classes can cover, preferably their expected word count.
        violation = np.abs(
            residuals - residuals.clip(0, sum(row["optional"] for row in size_classes))
        )
        deviation = np.abs(
            residuals - round(sum(row["expected"] for row in size_classes))
        )
        cutoff = np.lexsort((deviation, violation))[0]
        cutoffs[longest["size_class"]], shortfall = cutoff, residuals[cutoff]
    return pa.table({"key": source["key"][:1], "cutoffs": [cutoffs]})
