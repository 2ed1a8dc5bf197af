"""Jobs that evaluate the predictions of all past model runs together."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabwarden.attrition import STAFF, THRESHOLDS
from tabwarden.functions.periods import month_start
from tabwarden.operators import metrics
from tabwarden.operators.categories import UNKNOWN
from tabwarden.operators.columns import select_columns
from tabwarden.operators.joins import lookup_join
from tabwarden.runtime import resolve_output_folder
from tabwarden.sources.published import publish_json
from tabwarden.sources.tables import read_dataset, read_predictions
from tabwarden.spec import DatasetSpec


def evaluate_and_gate_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Mapping[str, float | None] = THRESHOLDS,
) -> DataFrame:
    """Compute each run's metrics, check them against the thresholds, and write JSON to 'metrics'.

    thresholds maps each metric to compute to its minimum value, or to null for no minimum.
    """
    gated_df = metrics.evaluate(
        read_predictions(spark, data_dir), thresholds, ["run_id"]
    )
    return publish_json(
        gated_df, f"{resolve_output_folder(spark, output_dir, 'evaluation')}/metrics"
    )


def auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact area under the ROC curve."""
    return metrics.area_under_roc(read_predictions(spark, data_dir), ["run_id"])


def approx_auc_by_run(
    spark: SparkSession, data_dir: str, tolerance: float = 0.005
) -> DataFrame:
    """Estimate each run's area under the ROC curve from histograms, with bounded error."""
    predictions_df = read_predictions(spark, data_dir)
    return metrics.approximate_area_under_roc(predictions_df, ["run_id"], tolerance)


def metrics_by_department(
    spark: SparkSession,
    data_dir: str,
    segment: str = "department",
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Evaluate each run by department to find segments where the model underperforms."""
    segments_df = select_columns(
        read_dataset(spark, data_dir, spec), [*spec.key, segment]
    ).distinct()
    predictions_df = lookup_join(
        read_predictions(spark, data_dir), segments_df, spec.key
    )
    counts_df = metrics.confusion_counts(
        predictions_df.fillna(UNKNOWN, [segment]), ["run_id", segment]
    )
    return metrics.with_metrics(counts_df)


def metrics_by_month(
    spark: SparkSession,
    data_dir: str,
    thresholds: Mapping[str, float | None] = THRESHOLDS,
) -> DataFrame:
    """Compute each run's monthly metrics and count consecutive months below its thresholds."""
    predictions_df = read_predictions(spark, data_dir).withColumn(
        "month_start", month_start("scored_at")
    )
    gated_df = metrics.evaluate(predictions_df, thresholds, ["run_id", "month_start"])
    monthly_df = gated_df.drop(*metrics.CONFUSION, "failure_text").withColumnRenamed(
        "test_size", "n_rows"
    )
    return metrics.with_failing_streak(monthly_df, ["run_id"], "month_start")


def cutoff_sweep(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = tuple(range(5, 100, 5)),
) -> DataFrame:
    """Evaluate each run over a grid of probability cutoffs and flag the cutoff with the best F1."""
    return metrics.cutoff_sweep(read_predictions(spark, data_dir), ["run_id"], percents)


def calibration_bins(spark: SparkSession, data_dir: str, n_bins: int = 10) -> DataFrame:
    """Compare each run's predicted probabilities with the observed attrition rate per bin."""
    return metrics.calibration(read_predictions(spark, data_dir), ["run_id"], n_bins)
