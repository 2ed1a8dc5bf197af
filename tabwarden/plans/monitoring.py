"""Jobs that detect drift between training and production data."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabwarden.attrition import SIMULATED_SHIFTS, STAFF
from tabwarden.drift import categorical, numeric, page, report, snapshots
from tabwarden.drift.rehearsal import rehearse
from tabwarden.drift.rules import FEATURE_THRESHOLD, MAX_DRIFT_SHARE
from tabwarden.drift.tally import FeatureCounts
from tabwarden.operators.categories import UNKNOWN
from tabwarden.operators.columns import set_columns
from tabwarden.runtime import (
    run_concurrently,
    resolve_output_folder,
    create_small_dataframe,
)
from tabwarden.sources.files import HadoopFileSystem
from tabwarden.sources.published import publish
from tabwarden.sources.tables import (
    read_with_inferred_schema,
    read_dataset,
    read_live_rows_with_month,
    read_live_rows,
    read_table,
    get_table_path,
)
from tabwarden.spec import DatasetSpec

logger = logging.getLogger(__name__)


def monitor_live_drift(
    spark: SparkSession,
    data_dir: str,
    reference_path: str | None = None,
    production_path: str | None = None,
    report_path: str | None = None,
    max_drift_share: float = MAX_DRIFT_SHARE,
    threshold: float = FEATURE_THRESHOLD,
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Test every feature for drift from training to production, imputing each dataset separately.

    Writes report.json and report.html to the report_path folder. The command fails if more than
    max_drift_share of the features drifted.
    """
    reference_df = read_with_inferred_schema(
        spark, reference_path or get_table_path(data_dir, spec.table)
    )
    production_df = read_with_inferred_schema(
        spark, production_path or get_table_path(data_dir, "live_rows")
    )
    tasks = [
        lambda: FeatureCounts.of(reference_df, spec).filled(),
        lambda: FeatureCounts.of(production_df, spec).filled(),
    ]
    feature_counts = run_concurrently(spark, tasks)
    drift_df = report.drift_report_from_counts(
        *feature_counts, report.get_default_tests(spec), threshold
    )
    gated_df = _gate_and_write(drift_df, max_drift_share, report_path)
    return gated_df.drop("reference_rows", "production_rows")


def monitor_holdout_drift(
    spark: SparkSession,
    data_dir: str,
    report_path: str | None = None,
    max_drift_share: float = MAX_DRIFT_SHARE,
    threshold: float = FEATURE_THRESHOLD,
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Run the drift monitor on a training holdout with simulated drift in five features.

    Writes the same reports and applies the same gate as monitor-live-drift. A working monitor
    detects all five shifted features.
    """
    with rehearse(
        read_dataset(spark, data_dir, spec), spec, SIMULATED_SHIFTS
    ) as simulation:
        # The simulated production batch was already imputed before it was shifted.
        tasks = [
            lambda: FeatureCounts.of(simulation.reference(), spec).filled(),
            lambda: FeatureCounts.of(simulation.production(), spec),
        ]
        feature_counts = run_concurrently(spark, tasks)
        drift_df = report.drift_report_from_counts(
            *feature_counts, report.get_default_tests(spec), threshold
        )
        report_df = set_columns(
            drift_df, {name: f"{size}L" for name, size in simulation.sizes.items()}
        )
        return _gate_and_write(report_df, max_drift_share, report_path).drop(
            "statistic"
        )


def simulate_production_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Write a training holdout with five shifted features to 'batch', for testing drift monitors.

    The output is deterministic and matches the rows that monitor-holdout-drift tests.
    """
    with rehearse(
        read_dataset(spark, data_dir, spec), spec, SIMULATED_SHIFTS
    ) as simulation:
        folder = resolve_output_folder(spark, output_dir, "rehearsal")
        return publish(simulation.production(), f"{folder}/batch")


def drift_report_auto_method(
    spark: SparkSession,
    data_dir: str,
    report_path: str | None = None,
    max_drift_share: float = MAX_DRIFT_SHARE,
    threshold: float = FEATURE_THRESHOLD,
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Report drift, selecting each feature's test by its type, cardinality and sample size.

    Small samples use a significance test and flag drift when p-value <= threshold. Large samples,
    where even tiny differences are significant, use a distance metric and flag drift when
    distance >= threshold.
    """
    tasks = [
        partial(FeatureCounts.of, df, spec)
        for df in _read_reference_and_production(spark, data_dir, spec)
    ]
    feature_counts = run_concurrently(spark, tasks)
    drift_df = report.drift_report_from_counts(
        *feature_counts, report.auto_select_tests(*feature_counts, spec), threshold
    )
    return _gate_and_write(drift_df, max_drift_share, report_path)


def drift_ks(
    spark: SparkSession,
    data_dir: str,
    threshold: float = FEATURE_THRESHOLD,
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Test each numeric feature with the exact two-sample Kolmogorov-Smirnov statistic."""
    datasets = _read_reference_and_production(spark, data_dir, spec)
    return numeric.kolmogorov_smirnov(*datasets, spec.numeric, threshold=threshold)


def drift_chi_square(
    spark: SparkSession,
    data_dir: str,
    threshold: float = FEATURE_THRESHOLD,
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Run Pearson's chi-square test on each categorical feature."""
    datasets = _read_reference_and_production(spark, data_dir, spec)
    return categorical.chi_square(*datasets, spec.categorical, threshold=threshold)


def drift_psi(
    spark: SparkSession,
    data_dir: str,
    threshold: float = FEATURE_THRESHOLD,
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Compute each numeric feature's population stability index over the training deciles."""
    return numeric.population_stability(
        *_read_reference_and_production(spark, data_dir, spec), spec.numeric, threshold
    )


def drift_jensen_shannon(
    spark: SparkSession,
    data_dir: str,
    threshold: float = FEATURE_THRESHOLD,
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Compute each categorical feature's Jensen-Shannon distance.

    The distance does not grow with sample size.
    """
    datasets = _read_reference_and_production(spark, data_dir, spec)
    return categorical.jensen_shannon(*datasets, spec.categorical, threshold=threshold)


def drift_wasserstein(
    spark: SparkSession,
    data_dir: str,
    threshold: float = FEATURE_THRESHOLD,
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Compute each numeric feature's Wasserstein distance, raw and scaled by training spread."""
    return numeric.wasserstein(
        *_read_reference_and_production(spark, data_dir, spec), spec.numeric, threshold
    )


def drift_gate_by_month(
    spark: SparkSession,
    data_dir: str,
    max_drift_share: float = MAX_DRIFT_SHARE,
    threshold: float = FEATURE_THRESHOLD,
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Run the drift gate per production month to show when drift began and whether it persists."""
    datasets = read_dataset(spark, data_dir, spec), read_live_rows_with_month(
        spark, data_dir
    )
    tests = report.get_default_tests(spec)
    return report.gate_by_group(
        *datasets, tests, ["month_start"], max_drift_share, threshold
    )


def drift_by_site(
    spark: SparkSession,
    data_dir: str,
    threshold: float = FEATURE_THRESHOLD,
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Test each site's numeric features against the training data to locate the source of drift."""
    reference_df, production_df = _read_reference_and_production(spark, data_dir, spec)
    filled_df = production_df.fillna(UNKNOWN, ["site_code"])
    drift_df = numeric.kolmogorov_smirnov(
        reference_df, filled_df, spec.numeric, ["site_code"], threshold
    )
    return drift_df.drop("reference_rows")


def approx_drift_ks(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 0.005,
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Estimate the monthly Kolmogorov-Smirnov statistics from histograms, with bounded error."""
    datasets = read_dataset(spark, data_dir, spec), read_live_rows_with_month(
        spark, data_dir
    )
    return numeric.approximate_kolmogorov_smirnov(
        *datasets, spec.numeric, ["month_start"], tolerance
    )


def summarize_drift_snapshots(
    spark: SparkSession, data_dir: str, max_drift_share: float = MAX_DRIFT_SHARE
) -> DataFrame:
    """Summarize each external monitor report as drifted features, drift share and gate result."""
    snapshots_df = read_table(spark, data_dir, "drift_snapshots")
    return snapshots.summarize_snapshots(snapshots_df, max_drift_share)


def list_drifted_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the test, score and threshold of every drifted feature in each external report."""
    return snapshots.get_drifted_checks(read_table(spark, data_dir, "drift_snapshots"))


def persistent_drift(
    spark: SparkSession, data_dir: str, min_streak: int = 3
) -> DataFrame:
    """Find features that drifted in each of a model's latest reports, as a retraining signal."""
    streaks_df = snapshots.compute_drift_streaks(
        read_table(spark, data_dir, "drift_snapshots")
    )
    return streaks_df.filter(col("streak") >= min_streak)


def _read_reference_and_production(
    spark: SparkSession, data_dir: str, spec: DatasetSpec
) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, spec), read_live_rows(spark, data_dir)


def _gate_and_write(
    drift_df: DataFrame, max_drift_share: float, report_path: str | None
) -> DataFrame:
    """Apply the drift gate and write the report, one row per feature, even if the gate fails."""
    spark = drift_df.sparkSession
    gated_df = report.with_drift_gate(drift_df, max_drift_share)
    feature_rows = page.sort_by_significance(gated_df.collect())
    folder = resolve_output_folder(spark, report_path, "drift-report")
    fs = HadoopFileSystem(spark)
    fs.write_json(f"{folder}/report.json", [row.asDict() for row in feature_rows])
    fs.write(f"{folder}/report.html", page.render_html_report(feature_rows).encode())
    logger.info("%s Report: %s", page.format_summary(feature_rows), folder)
    return create_small_dataframe(spark, feature_rows, gated_df.schema.toDDL())
