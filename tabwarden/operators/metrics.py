"""Classification metrics for any number of models or segments at once.

Scored rows have ``label``, ``prediction`` and ``probability``, with 1 as the positive class. Each
metric excludes rows whose values are invalid for it. Metrics are rounded to 4 decimals before
threshold checks, so reported values always agree with the quality gate result.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, struct, when

from tabwarden.functions.rounding import round_to_significant_bits, rounded_ratio
from tabwarden.functions.sql import array_of, literal
from tabwarden.operators.columns import require_choice
from tabwarden.operators.joins import small_lookup_join
from tabwarden.operators.ordered import (
    repartition_by_shard,
    is_large,
    sum_before,
    with_window_aggregates,
)
from tabwarden.runtime import checkpointed

Thresholds = Mapping[str, float | None]

# (label, prediction) for each cell of the confusion matrix.
CONFUSION = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
ALL_ROWS = "tp + fp + fn + tn"
# (numerator, denominator) for each metric derived from the confusion matrix.
COUNT_METRICS = {
    "accuracy": ("tp + tn", ALL_ROWS),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}
METRICS = (*COUNT_METRICS, "auc_roc")

HAS_PREDICTION = "label IN (0, 1) AND prediction IN (0, 1)"
HAS_PROBABILITY = (
    "label IN (0, 1) AND probability IS NOT NULL AND NOT isnan(probability)"
)

_SCORE_BITS = 9
_NEGATIVES_BELOW = {"negatives_below": sum_before("negatives")}


def require_metrics(names: Iterable[str]) -> None:
    for name in names:
        require_choice("metric", name, METRICS)


def confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group. Supports streaming DataFrames."""
    count_exprs = (
        expr(f"count_if(label = {label} AND prediction = {prediction}) AS {name}")
        for name, (label, prediction) in CONFUSION.items()
    )
    return scored.filter(HAS_PREDICTION).groupBy(*by).agg(*count_exprs)


def with_metrics(
    counts_df: DataFrame, names: Iterable[str] = tuple(COUNT_METRICS)
) -> DataFrame:
    """Add the named metrics to confusion counts. Undefined metrics default to 0."""
    requested_metrics = set(names)
    return counts_df.selectExpr(
        "*",
        *(
            f"coalesce({rounded_ratio(*ratio)}, 0D) AS {name}"
            for name, ratio in COUNT_METRICS.items()
            if name in requested_metrics
        ),
    )


def with_quality_gate(metrics: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add ``passed`` and ``failure_text``. Metrics without a value or a threshold are skipped."""
    failure_exprs = [
        f"if({name} < {literal(float(threshold))}, "
        f"format_string('%s=%.4f < %.4f', '{name}', {name}, {literal(float(threshold))}), NULL)"
        for name, threshold in thresholds.items()
        if threshold is not None and name in metrics.columns
    ]
    message_expr = f"array_join({array_of(failure_exprs, 'string')}, ', ')"
    return metrics.selectExpr(
        "*", f"{message_expr} = '' AS passed", f"{message_expr} AS failure_text"
    )


def evaluate(
    scored: DataFrame, thresholds: Thresholds, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``test_size``, confusion counts, metrics in ``thresholds`` and gate result per group."""
    require_metrics(thresholds)
    counts_df = confusion_counts(scored, by)
    auc_columns = []
    if "auc_roc" in thresholds:
        if "probability" not in scored.columns:
            raise ValueError("auc_roc needs scored rows with a probability")
        auc_columns = ["auc_roc"]
        counts_df = (
            counts_df.unionByName(area_under_roc(scored, by), allowMissingColumns=True)
            .groupBy(*by)
            .agg(*(F.max(name).alias(name) for name in (*CONFUSION, *auc_columns)))
            .filter("tp IS NOT NULL")
        )
    summary_df = counts_df.selectExpr(
        *by, f"{ALL_ROWS} AS test_size", *CONFUSION, *auc_columns
    )
    return with_quality_gate(with_metrics(summary_df, thresholds), thresholds)


def with_failing_streak(
    gate_results_df: DataFrame, by: Sequence[str], period_column: str
) -> DataFrame:
    """Add ``failing_streak``: the number of consecutive periods a group has failed its gate."""
    window = Window.partitionBy(*by).orderBy(period_column)
    numbered_df = gate_results_df.withColumn("_no", row_number().over(window))
    last_pass = expr("max(if(passed, _no, 0))").over(window)
    return numbered_df.withColumn("failing_streak", col("_no") - last_pass).drop("_no")


def area_under_roc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC: the fraction of concordant positive-negative pairs, ties counting half.

    A cumulative count of negatives below each distinct probability avoids materializing the pairs.
    Returns ``n_positive``, ``n_negative``, ``auc_exact`` and the rounded ``auc_roc``. The AUC
    columns are null if either class is absent.

    Large tables with mostly distinct probabilities are aggregated by probability range. Grouping
    by value would barely reduce the row count and would shuffle the result twice.
    """
    valid_df = scored.filter(HAS_PROBABILITY)
    large = is_large(scored)
    range_counts_df = _count_classes_by_range(valid_df, by) if large else None
    counts_df = (
        _count_classes_by_probability(valid_df, by)
        if range_counts_df is None
        else range_counts_df
    )
    return (
        with_window_aggregates(
            counts_df,
            by,
            ["probability"],
            _NEGATIVES_BELOW,
            large and range_counts_df is None,
        )
        .groupBy(*by)
        .agg(
            *_pair_count_aggregates(
                halves_within="1",
                lead="0" if range_counts_df is None else "coalesce(_lead, 0)",
            )
        )
        .selectExpr(
            *by,
            "n_positive",
            "n_negative",
            "try_divide(double(half_pairs_won), double(half_pairs)) AS auc_exact",
            f"{rounded_ratio('half_pairs_won', 'half_pairs')} AS auc_roc",
        )
    )


def approximate_area_under_roc(
    scored: DataFrame, by: Sequence[str], tolerance: float
) -> DataFrame:
    """Estimate ``auc_roc`` to within ``tolerance`` from each group's probability histogram.

    Pairs can only be misranked in buckets where the two classes overlap, so the histogram also
    provides an error bound. Groups whose probabilities are too tightly clustered to meet the
    tolerance fall back to the exact computation.
    """
    valid_df = scored.filter(HAS_PROBABILITY)
    min_max_exprs = (
        expr(f"{agg_name}(if(label = {label}, probability, NULL)) AS {agg_name}_{name}")
        for agg_name in ("min", "max")
        for label, name in enumerate(("negative", "positive"))
    )
    pair_score_expr = """CASE
        WHEN max_negative < min_positive THEN 2
        WHEN max_positive < min_negative THEN 0
        WHEN min_negative = max_positive AND min_positive = max_negative THEN 1 END"""
    bucket = expr(f"{round_to_significant_bits('probability', _SCORE_BITS)} AS bucket")
    histogram_df = valid_df.groupBy(*by, bucket).agg(
        *_class_count_aggregates(), *min_max_exprs
    )
    histogram_df = histogram_df.selectExpr("*", f"{pair_score_expr} AS halves")
    ambiguous_pairs = expr(
        "sum(if(halves IS NULL, double(positives) * negatives, 0)) AS doubtful"
    )
    estimates_df = checkpointed(
        with_window_aggregates(
            histogram_df, by, ["bucket"], _NEGATIVES_BELOW, large=False
        )
        .groupBy(*by)
        .agg(
            *_pair_count_aggregates(halves_within="coalesce(halves, 1)"),
            ambiguous_pairs,
        )
        .selectExpr(
            *by,
            "n_positive",
            "n_negative",
            "try_divide(double(half_pairs_won), double(half_pairs)) AS auc_roc",
            f"doubtful <= {literal(tolerance)} * half_pairs AS settled",
        )
    )
    accepted_df = estimates_df.filter("settled").drop("settled")
    imprecise_df = estimates_df.filter("NOT settled")
    if imprecise_df.isEmpty():
        return accepted_df
    group_key = struct(*by).alias("_group")
    keyed_df = valid_df.select("*", group_key)
    fallback_groups_df = imprecise_df.select(group_key)
    fallback_df = small_lookup_join(
        keyed_df, fallback_groups_df, ["_group"], "left_semi"
    )
    exact_df = area_under_roc(fallback_df, by).withColumn("auc_roc", col("auc_exact"))
    return accepted_df.unionByName(exact_df.drop("auc_exact"))


def cutoff_sweep(
    scored: DataFrame, by: Sequence[str], cutoff_percents: Sequence[int]
) -> DataFrame:
    """Compute metrics per cutoff, predicting 1 above it. ``is_best`` marks the highest F1.

    All cutoffs are evaluated in one aggregation, without replicating rows. Ties go to the lowest
    cutoff.
    """
    cutoff_structs = ", ".join(
        f"struct({int(percent)} AS cutoff_percent, "
        f"count_if(label = 1 AND probability > {literal(percent / 100)}) AS tp, "
        f"count_if(label = 0 AND probability > {literal(percent / 100)}) AS fp)"
        for percent in cutoff_percents
    )
    counts_df = (
        scored.filter(HAS_PROBABILITY)
        .groupBy(*by)
        .agg(*_class_count_aggregates(), expr(f"array({cutoff_structs}) AS cutoffs"))
        .selectExpr("*", "inline(cutoffs)")
        .selectExpr("*", "positives - tp AS fn", "negatives - fp AS tn")
        .select(*by, "cutoff_percent", *CONFUSION)
    )
    f1_window = Window.partitionBy(*by).orderBy(desc("f1"), "cutoff_percent")
    return with_metrics(counts_df).withColumn(
        "is_best", row_number().over(f1_window) == 1
    )


def calibration(scored: DataFrame, by: Sequence[str], n_bins: int = 10) -> DataFrame:
    """Compute mean probability and positive rate per equal-width bin. The last bin includes 1."""
    if n_bins < 2:
        raise ValueError(f"Calibration needs at least 2 bins, not {n_bins}")
    when_clauses = " ".join(
        f"WHEN probability < {literal((i + 1) / n_bins)} THEN {i}"
        for i in range(n_bins - 1)
    )
    return (
        scored.filter("label IN (0, 1) AND probability >= 0 AND probability <= 1")
        .groupBy(*by, expr(f"CASE {when_clauses} ELSE {n_bins - 1} END AS bin_no"))
        .agg(
            expr("count(*) AS n_rows"),
            expr("avg(probability) AS mean_probability"),
            expr("avg(label) AS positive_rate"),
        )
    )


def _class_count_aggregates() -> list[Column]:
    return [
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    ]


def _count_classes_by_probability(valid_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return valid_df.groupBy(*by, "probability").agg(*_class_count_aggregates())


def _count_classes_by_range(valid_df: DataFrame, by: Sequence[str]) -> DataFrame | None:
    """Count classes per range starting at ``probability``, or return None if most rows are tied.

    ``_lead`` is the number of concordant minus discordant pairs within a range. A probability too
    frequent for one task forms its own range, with a null ``_lead``.
    """
    shard_result = repartition_by_shard(valid_df, by, ["probability"])
    if shard_result is None:
        return None
    sharded_df, hot_rows_df = shard_result
    window = Window.partitionBy(*by, "_shard").orderBy("probability")
    cumulative_window = window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    negatives, positives = (
        expr(f"count_if(label = {label})").over(cumulative_window) for label in (0, 1)
    )
    # A tied pair is counted once for each of its rows, with opposite signs, so it cancels out.
    lead = when(col("label") == 1, negatives).otherwise(-positives)
    range_start = expr("min(probability) AS probability")
    return (
        sharded_df.withColumn("_lead", lead)
        .groupBy(*by, "_shard")
        .agg(range_start, *_class_count_aggregates(), expr("sum(_lead) AS _lead"))
        .unionByName(
            _count_classes_by_probability(hot_rows_df, by), allowMissingColumns=True
        )
    )


def _pair_count_aggregates(halves_within: str, lead: str = "0") -> list[Column]:
    """Build AUC pair counts, in half-pair units for ties and as decimals to avoid bigint overflow.

    ``halves_within`` is the score of a positive-negative pair within one bucket (2 concordant,
    1 tied, 0 discordant). ``lead`` is a correction added to each bucket's total.
    """
    score_per_positive = f"2 * negatives_below + {halves_within} * negatives"
    bucket_score = (
        f"CAST(positives AS decimal(16, 0)) * ({score_per_positive}) + {lead}"
    )
    return [
        expr("coalesce(sum(positives), 0) AS n_positive"),
        expr("coalesce(sum(negatives), 0) AS n_negative"),
        expr(f"sum({bucket_score}) AS half_pairs_won"),
        expr(
            "CAST(2 * sum(positives) AS decimal(16, 0)) * sum(negatives) AS half_pairs"
        ),
    ]
