"""Build drift reports with a suitable test per feature, and gate on the share of drifted features."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit

from tabwarden.drift import categorical, numeric
from tabwarden.drift.rules import FEATURE_THRESHOLD, MAX_DRIFT_SHARE, breached
from tabwarden.drift.tally import FeatureCounts
from tabwarden.functions.sql import literal
from tabwarden.operators.columns import get_fields, require_choice
from tabwarden.spec import DatasetSpec


class DriftTest(NamedTuple):
    """A drift test function and the SQL expressions that extract its statistic and p-value."""

    compare: Callable[..., DataFrame]
    statistic: str
    p_value: str = "double(NULL)"


TESTS = {
    "ks": DriftTest(numeric.kolmogorov_smirnov, "statistic", "p_value"),
    "chi_square": DriftTest(categorical.chi_square, "statistic", "p_value"),
    "z_test": DriftTest(categorical.chi_square, "sqrt(statistic)", "p_value"),
    "jensen_shannon": DriftTest(categorical.jensen_shannon, "distance"),
    "wasserstein": DriftTest(numeric.wasserstein, "normed_distance"),
    "psi": DriftTest(numeric.population_stability, "psi"),
}
GROUPED_TESTS = ("ks", "chi_square", "z_test", "jensen_shannon")

# Variants of the tests that take precomputed counts instead of raw rows.
_NUMERIC_COUNT_TESTS = {
    "ks": numeric.kolmogorov_smirnov_of_counts,
    "wasserstein": numeric.wasserstein_of_counts,
}
_CATEGORICAL_COUNT_TESTS = {
    "chi_square": categorical.chi_square_of_counts,
    "z_test": categorical.chi_square_of_counts,
    "jensen_shannon": categorical.jensen_shannon_of_counts,
}

# Above this reference sample size, even negligible differences are statistically significant.
LARGE_SAMPLE_THRESHOLD = 1000
# Numeric features with at most this many distinct values are treated as categorical.
LOW_CARDINALITY_THRESHOLD = 5


def get_default_tests(spec: DatasetSpec) -> dict[str, str]:
    """Map numeric features to Kolmogorov-Smirnov and categorical features to chi-square."""
    return {
        **dict.fromkeys(spec.numeric, "ks"),
        **dict.fromkeys(spec.categorical, "chi_square"),
    }


def choose_test(declared_numeric: bool, n_distinct: int, n_reference: int) -> str:
    """Choose a significance test for small samples, or a distance (effect size) for large ones."""
    is_continuous = declared_numeric and n_distinct > LOW_CARDINALITY_THRESHOLD
    if n_reference > LARGE_SAMPLE_THRESHOLD:
        return "wasserstein" if is_continuous else "jensen_shannon"
    if is_continuous:
        return "ks"
    return "z_test" if n_distinct <= 2 else "chi_square"


def auto_select_tests(
    reference: FeatureCounts, production: FeatureCounts, spec: DatasetSpec
) -> dict[str, str]:
    """Apply ``choose_test`` to each feature, using its cardinality across both datasets."""
    zero_count_df = production.categories_of(spec.features).withColumn("n", lit(0))
    stats_df = (
        reference.categories_of(spec.features)
        .unionByName(zero_count_df)
        .filter("category IS NOT NULL")
        .groupBy("slot")
        .agg(count_distinct("category"), F.sum("n"))
    )
    stats_by_slot = {slot: counts for slot, *counts in stats_df.collect()}
    return {
        name: choose_test(name in spec.numeric, *stats_by_slot.get(slot, (0, 0)))
        for slot, name in enumerate(spec.features)
    }


def drift_report(
    reference: DataFrame,
    production: DataFrame,
    tests: Mapping[str, str],
    by: Sequence[str] = (),
    threshold: float = FEATURE_THRESHOLD,
) -> DataFrame:
    """Run ``tests`` and return one row per feature, and per production group if ``by`` is given."""
    for df in (reference, production):
        get_fields(df, tests)
    options = {"threshold": threshold, **({"by": by} if by else {})}
    results = {
        test: TESTS[test].compare(reference, production, features, **options)
        for test, features in _group_features_by_test(
            tests, GROUPED_TESTS if by else TESTS
        ).items()
    }
    return _build_report(results, by)


def drift_report_from_counts(
    reference: FeatureCounts,
    production: FeatureCounts,
    tests: Mapping[str, str],
    threshold: float = FEATURE_THRESHOLD,
) -> DataFrame:
    """Compute ``drift_report`` from precomputed feature counts."""
    results = {}
    for test, features in _group_features_by_test(
        tests, _NUMERIC_COUNT_TESTS | _CATEGORICAL_COUNT_TESTS
    ).items():
        if test in _NUMERIC_COUNT_TESTS:
            counts = reference.numbers_of(features), production.numbers_of(features)
            compare = partial(
                _NUMERIC_COUNT_TESTS[test],
                large=reference.is_large or production.is_large,
            )
        else:
            counts = reference.categories_of(features), production.categories_of(
                features
            )
            compare = _CATEGORICAL_COUNT_TESTS[test]
        results[test] = compare(*counts, features, threshold=threshold)
    return _build_report(results)


def with_drift_gate(
    report_df: DataFrame, max_share: float = MAX_DRIFT_SHARE
) -> DataFrame:
    """Add ``drift_share`` and ``exit_code`` to a report that has one row per feature."""
    return report_df.selectExpr(
        "collect_list(struct(*)) AS features",
        "try_divide(count_if(drifted), count(*)) AS drift_share",
    ).selectExpr(
        "inline(features)", "drift_share", f"int({breached(max_share)}) AS exit_code"
    )


def gate_by_group(
    reference: DataFrame,
    production: DataFrame,
    tests: Mapping[str, str],
    by: Sequence[str],
    max_share: float = MAX_DRIFT_SHARE,
    threshold: float = FEATURE_THRESHOLD,
    min_effect: float = 0.0,
) -> DataFrame:
    """Return the row count, drifted features and gate status for each group of ``production``.

    In large samples even a negligible shift is significant, so ``min_effect`` also requires a
    minimum effect size: Cohen's w for chi-square and z-tests, otherwise the statistic or distance.
    """
    scale = "(try_divide(1, reference_rows) + try_divide(1, production_rows))"
    effect_size = expr(
        f"CASE test_name WHEN 'chi_square' THEN sqrt(statistic * {scale}) "
        f"WHEN 'z_test' THEN statistic * sqrt({scale}) ELSE statistic END"
    )
    group_sizes_df = production.groupBy(*by).agg(expr("count(*) AS n_rows"))
    return (
        drift_report(reference, production, tests, by, threshold)
        .withColumn("drifted", col("drifted") & (effect_size >= min_effect))
        .unionByName(group_sizes_df, allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            expr("max(n_rows) AS n_rows"),
            expr(
                "sort_array(collect_list(if(drifted, feature, NULL))) AS drifted_features"
            ),
            expr("int(count_if(drifted)) AS drift_count"),
            expr(f"count_if(drifted) / {len(tests)} AS drift_share"),
        )
        .selectExpr("*", f"{breached(max_share)} AS breached")
    )


def _group_features_by_test(
    tests: Mapping[str, str], allowed_tests: Collection[str]
) -> dict[str, list[str]]:
    if not tests:
        raise ValueError("There are no features to compare")
    features_by_test = {}
    for feature, test in tests.items():
        require_choice("drift test", test, allowed_tests)
        features_by_test.setdefault(test, []).append(feature)
    return features_by_test


def _build_report(
    results: Mapping[str, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    report_dfs = (
        result_df.selectExpr(
            *by,
            "feature",
            f"{literal(test)} AS test_name",
            "reference_rows",
            "production_rows",
            f"{TESTS[test].statistic} AS statistic",
            f"{TESTS[test].p_value} AS p_value",
            "drifted",
        )
        for test, result_df in results.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), report_dfs)
