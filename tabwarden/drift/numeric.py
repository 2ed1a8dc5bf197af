"""Drift detection for numeric features: Kolmogorov-Smirnov, Wasserstein and population stability.

Missing values are excluded. Each function returns one row per feature, with ``reference_rows`` and
``production_rows`` counting the values compared, and null results if either count is zero. All
features are pre-aggregated together into counts per distinct value before any shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, lit

from tabwarden.drift.rules import (
    FEATURE_THRESHOLD,
    exceeds_distance_threshold,
    is_significant,
)
from tabwarden.functions.distributions import kolmogorov_tail, zero_if_negligible
from tabwarden.functions.sql import array_of, count_true, literal
from tabwarden.operators.cells import (
    build_slot_table,
    unpivot_numeric,
    aggregate_by_value,
    slot_name_expr,
)
from tabwarden.operators.columns import set_columns
from tabwarden.operators.ordered import (
    group_sum,
    is_large,
    max_before,
    sum_before,
    with_window_aggregates,
)
from tabwarden.operators.selection import Bucket
from tabwarden.operators.summary import build_fine_histograms, observed, summarize
from tabwarden.runtime import create_small_dataframe

DECILES = tuple(k / 10 for k in range(1, 10))
# Lower bounds that keep the metrics finite for empty bins and constant features.
MIN_BIN_FRACTION = 0.0001
MIN_STDDEV = 0.001

_IS_PRODUCTION_COLUMN = "_is_production"
_ROW_COUNT_COLUMNS = ("reference_rows", "production_rows")
_BOTH_NON_EMPTY = "reference_rows > 0 AND production_rows > 0"
_COUNT_AGGREGATES = (
    "sum(n_reference) AS n_reference",
    "sum(n_production) AS n_production",
)
_REFERENCE_CDF_COLUMNS = {
    "reference_below": sum_before("n_reference"),
    "reference_rows": group_sum("n_reference"),
}
_PRODUCTION_CDF_COLUMNS = {
    "production_below": sum_before("n_production"),
    "production_rows": group_sum("n_production"),
}


def kolmogorov_smirnov(
    reference: DataFrame,
    production: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    threshold: float = FEATURE_THRESHOLD,
) -> DataFrame:
    """Compute the two-sample KS statistic (maximum CDF difference) and its asymptotic ``p_value``.

    If ``by`` is given, each group of ``production`` is compared with all of ``reference``.
    """
    unpivoted_dfs = _unpivot_with_unit_counts(
        reference, features
    ), _unpivot_with_unit_counts(production, features, by)
    large = is_large(reference, production)
    return kolmogorov_smirnov_of_counts(*unpivoted_dfs, features, by, threshold, large)


def kolmogorov_smirnov_of_counts(
    reference: DataFrame,
    production: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    threshold: float = FEATURE_THRESHOLD,
    large: bool = True,
) -> DataFrame:
    """Compute ``kolmogorov_smirnov`` from precomputed ``value_counts``."""
    cdf_df = _compute_cdfs(
        _aggregate_by_value(_union_counts(reference, production, features), by),
        by,
        large,
    )
    p_value = f"{zero_if_negligible('tail')} AS p_value"
    scale = "sqrt(double(reference_rows) * production_rows / (reference_rows + production_rows))"
    return (
        _max_cdf_differences(cdf_df, features, by)
        .selectExpr("*", f"if({_BOTH_NON_EMPTY}, statistic * {scale}, NULL) AS scaled")
        .selectExpr("*", f"{kolmogorov_tail('scaled')} AS tail")
        .selectExpr(*by, "feature", *_ROW_COUNT_COLUMNS, "statistic", p_value)
        .selectExpr("*", is_significant(threshold))
    )


def approximate_kolmogorov_smirnov(
    reference: DataFrame,
    production: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    tolerance: float,
) -> DataFrame:
    """Estimate the KS ``statistic`` within ``tolerance`` by binning production in one aggregation.

    Bin edges are reference quantiles. Each bin holds at most a ``tolerance`` fraction of the
    reference or a single distinct value, so the CDF difference inside a bin cannot exceed the
    differences at its edges by more than ``tolerance``.
    """
    if not 0 < tolerance < 1:
        raise ValueError(f"The tolerance must lie between 0 and 1, not {tolerance}")
    histograms = build_fine_histograms(reference, features, tolerance)
    bins = [
        (slot, *_compute_bins(histograms.get(slot, []), tolerance))
        for slot in range(len(features))
    ]
    schema = "slot int, edges array<double>, below array<bigint>"
    bins_df = create_small_dataframe(reference.sparkSession, bins, schema)
    unpivoted_df = unpivot_numeric(production, features, by)
    if not by:
        unpivoted_df = unpivoted_df.unionByName(
            build_slot_table(unpivoted_df.sparkSession, features),
            allowMissingColumns=True,
        )
    binned_df = unpivoted_df.join(broadcast(bins_df.drop("below")), "slot").withColumn(
        "bin", lit(0)
    )
    for power in reversed(
        range(max((len(edges) for _, edges, _ in bins), default=0).bit_length())
    ):
        binary_search_step = (
            f"if(get(edges, bin + {2**power - 1}) <= value, bin + {2**power}, bin)"
        )
        binned_df = binned_df.withColumn("bin", expr(binary_search_step))
    counts_df = binned_df.groupBy(*by, "slot", "bin").agg(
        count("value").alias("n_production")
    )
    cdf_df = (
        with_window_aggregates(
            counts_df, [*by, "slot"], ["bin"], _PRODUCTION_CDF_COLUMNS, large=False
        )
        .join(broadcast(bins_df.drop("edges")), "slot")
        .selectExpr(
            "*",
            "below[bin] AS reference_below",
            "below[bin + 1] - below[bin] AS n_reference",
            "element_at(below, -1) AS reference_rows",
        )
    )
    return _max_cdf_differences(cdf_df, features, by)


def wasserstein(
    reference: DataFrame,
    production: DataFrame,
    features: Sequence[str],
    threshold: float = FEATURE_THRESHOLD,
) -> DataFrame:
    """Compute the Wasserstein distance, raw and normalized by the reference standard deviation."""
    unpivoted_dfs = _unpivot_with_unit_counts(
        reference, features
    ), _unpivot_with_unit_counts(production, features)
    return wasserstein_of_counts(
        *unpivoted_dfs, features, threshold, is_large(reference, production)
    )


def wasserstein_of_counts(
    reference: DataFrame,
    production: DataFrame,
    features: Sequence[str],
    threshold: float = FEATURE_THRESHOLD,
    large: bool = True,
) -> DataFrame:
    """Compute ``wasserstein`` from precomputed ``value_counts``."""
    window_aggregates = {
        **_REFERENCE_CDF_COLUMNS,
        **_PRODUCTION_CDF_COLUMNS,
        "previous": max_before("value"),
        "reference_sum": group_sum("n_reference * value"),
    }
    counts_df = _aggregate_by_value(_union_counts(reference, production, features), ())
    cdf_df = with_window_aggregates(
        counts_df, ["slot"], ["value"], window_aggregates, large
    )
    cdf_diff = _cdf_difference("reference_below", "production_below")
    deviation = "value - try_divide(reference_sum, reference_rows)"
    stddev = f"greatest(sqrt(try_divide(squares, reference_rows - 1)), {literal(MIN_STDDEV)})"
    return (
        cdf_df.groupBy("slot", *_ROW_COUNT_COLUMNS)
        .agg(
            expr(f"coalesce(sum({cdf_diff} * (value - previous)), 0) AS area"),
            expr(f"sum(n_reference * pow({deviation}, 2)) AS squares"),
        )
        .selectExpr(
            f"{slot_name_expr(features)} AS feature",
            *_ROW_COUNT_COLUMNS,
            f"if({_BOTH_NON_EMPTY}, area, NULL) AS distance",
            f"if({_BOTH_NON_EMPTY}, area / {stddev}, NULL) AS normed_distance",
        )
        .selectExpr("*", exceeds_distance_threshold("normed_distance", threshold))
    )


def population_stability(
    reference: DataFrame,
    production: DataFrame,
    features: Sequence[str],
    threshold: float = FEATURE_THRESHOLD,
) -> DataFrame:
    """Compute the population stability index ``psi`` over ``n_bins`` reference-decile bins."""
    summaries = summarize(reference, features, DECILES, position=observed)
    bin_edges = (sorted(set(summaries[name].quantiles.values())) for name in features)
    edges_expr = array_of(
        (array_of(map(literal, edges), "double") for edges in bin_edges),
        "array<double>",
    )
    bin_index = count_true(f"value >= get(cuts, {i})" for i in range(len(DECILES)))
    bins_df = (
        _unpivot_and_union(reference, production, features)
        .selectExpr("*", f"{edges_expr}[slot] AS cuts")
        .groupBy("slot", expr(bin_index))
        .agg(*map(expr, _COUNT_AGGREGATES))
        .groupBy("slot")
        .agg(
            expr("sum(n_reference) AS reference_rows"),
            expr("sum(n_production) AS production_rows"),
            expr("sort_array(collect_list(struct(n_reference, n_production))) AS bins"),
        )
    )
    r, p = (
        f"greatest(bin.n_{side} / {side}_rows, {literal(MIN_BIN_FRACTION)})"
        for side in ("reference", "production")
    )
    psi_expr = (
        f"aggregate(bins, 0D, (total, bin) -> total + ({p} - {r}) * ln({p} / {r}))"
    )
    return bins_df.selectExpr(
        f"{slot_name_expr(features)} AS feature",
        *_ROW_COUNT_COLUMNS,
        f"if({_BOTH_NON_EMPTY}, size({edges_expr}[slot]) + 1, NULL) AS n_bins",
        f"if({_BOTH_NON_EMPTY}, {psi_expr}, NULL) AS psi",
    ).selectExpr("*", exceeds_distance_threshold("psi", threshold))


def _compute_bins(
    buckets: Sequence[Bucket], max_fraction: float
) -> tuple[list[float], list[int]]:
    """Return the bin edges and the cumulative counts below each bin, ending with the total."""
    total = sum(bucket.count for bucket in buckets)
    edges, cumulative_counts = [], [0]
    for bucket in buckets:
        end = bucket.start + bucket.count
        if end - cumulative_counts[-1] > max_fraction * total:
            edges.append(bucket.low)
            cumulative_counts.append(bucket.start)
        if bucket.count > max_fraction * total:
            edges.append(math.nextafter(bucket.high, math.inf))
            cumulative_counts.append(end)
    return edges, [*cumulative_counts, total]


def _unpivot_with_unit_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    return unpivot_numeric(df, features, by).selectExpr("*", "1L AS n")


def _unpivot_and_union(
    reference: DataFrame,
    production: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    unpivoted_dfs = _unpivot_with_unit_counts(
        reference, features
    ), _unpivot_with_unit_counts(production, features, by)
    return _union_counts(*unpivoted_dfs, features)


def _union_counts(
    reference: DataFrame, production: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Union the counts of both datasets into ``n_reference`` and ``n_production`` columns.

    Null values and one placeholder row per feature are included with a count of 0, so every
    feature and group appears in the result even if it has no values.
    """
    placeholder_df = build_slot_table(reference.sparkSession, features)
    padded_df = reference.unionByName(placeholder_df, allowMissingColumns=True)
    combined_df = padded_df.withColumn(_IS_PRODUCTION_COLUMN, lit(False)).unionByName(
        production.withColumn(_IS_PRODUCTION_COLUMN, lit(True)),
        allowMissingColumns=True,
    )
    return combined_df.selectExpr(
        "* EXCEPT (n)",
        f"if(value IS NULL OR {_IS_PRODUCTION_COLUMN}, 0, n) AS n_reference",
        f"if(value IS NULL OR NOT {_IS_PRODUCTION_COLUMN}, 0, n) AS n_production",
    )


def _aggregate_by_value(combined_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum counts per value. With ``by``, reference rows stay separate, even from a null group."""
    keys = ["slot", _IS_PRODUCTION_COLUMN, *by] if by else ["slot"]
    return aggregate_by_value(combined_df, keys, "value", _COUNT_AGGREGATES)


def _cdf_difference(reference_count: str, production_count: str) -> str:
    return (
        f"abs(try_divide({reference_count}, reference_rows) "
        f"- try_divide({production_count}, production_rows))"
    )


def _max_cdf_differences(
    cdf_df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    diff_before = _cdf_difference("reference_below", "production_below")
    diff_after = _cdf_difference(
        "reference_below + n_reference", "production_below + n_production"
    )
    max_diff_df = (
        cdf_df.selectExpr("*", f"greatest({diff_before}, {diff_after}) AS gap")
        .groupBy(*by, "slot", *_ROW_COUNT_COLUMNS)
        .agg(expr("max(gap) AS statistic"))
    )
    return set_columns(
        max_diff_df, {"slot": slot_name_expr(features)}
    ).withColumnRenamed("slot", "feature")


def _compute_cdfs(counts_df: DataFrame, by: Sequence[str], large: bool) -> DataFrame:
    """Compute both empirical CDFs at every observed value or, with ``by``, at each group's values.

    A group's CDF is constant between its consecutive values, so the maximum difference occurs at
    or just before one of them. This avoids replicating the reference per group: all groups look
    up their reference rank in a single shared sort order.
    """
    if not by:
        cdf_columns = {**_REFERENCE_CDF_COLUMNS, **_PRODUCTION_CDF_COLUMNS}
        return with_window_aggregates(
            counts_df, ["slot"], ["value"], cdf_columns, large
        )
    previous_reference = max_before(
        f"if({_IS_PRODUCTION_COLUMN}, NULL, struct(value, n_reference))"
    )
    ranked_df = with_window_aggregates(
        counts_df,
        ["slot"],
        ["value", _IS_PRODUCTION_COLUMN, *by],
        {**_REFERENCE_CDF_COLUMNS, "latest": previous_reference},
        large,
    )
    tie_count = "if(latest.value = value, latest.n_reference, 0)"
    production_df = set_columns(
        ranked_df.filter(_IS_PRODUCTION_COLUMN),
        {"n_reference": tie_count, "reference_below": f"reference_below - {tie_count}"},
    )
    return with_window_aggregates(
        production_df.drop("latest"),
        [*by, "slot"],
        ["value"],
        _PRODUCTION_CDF_COLUMNS,
        large,
    )
