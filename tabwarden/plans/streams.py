"""Streaming jobs. Each processes the available data, then updates and returns its output table.

When rerun with the same output folder, a job resumes from its checkpoint. With a trigger interval
such as '1 minute' it keeps running. files_per_batch limits the size of each micro-batch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tabwarden.attrition import STAFF, SUITE, THRESHOLDS
from tabwarden.drift.categorical import chi_square_of_counts
from tabwarden.drift.rules import FEATURE_THRESHOLD
from tabwarden.models.classifier import Classifier
from tabwarden.models.suite import Suite
from tabwarden.operators import metrics
from tabwarden.operators.cells import category_counts
from tabwarden.operators.columns import select_columns, require_choice
from tabwarden.plans.ingest import get_staff_export_table
from tabwarden.plans.serving import fit_release_model, get_score_columns
from tabwarden.runtime import cached, resolve_output_folder, create_small_dataframe
from tabwarden.sources.csv_files import number_lines, read_unnumbered_lines
from tabwarden.sources.published import VersionedFolder, publish, read_published
from tabwarden.sources.tables import (
    PREDICTION_COLUMN_MAPPING,
    create_file_stream_reader,
    read_dataset,
    read_table,
    stream_table,
)
from tabwarden.streaming import feed, runner
from tabwarden.streaming.labelling import LabelJoin
from tabwarden.streaming.scoreboards import Leaderboard, running_metrics_table


def stream_load_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Ingest export files as they arrive, and return loaded and rejected line counts per file.

    Streams from the folder csv_path if given, otherwise from the table export_lines, where a file's
    lines may span batches in any order. The output matches that of load-staff-exports.
    """
    folder = resolve_output_folder(spark, output_dir, "staff-exports")
    table = get_staff_export_table(spark, folder)
    if csv_path:
        raw_df = read_unnumbered_lines(
            create_file_stream_reader(spark, files_per_batch), csv_path
        )
        runner.for_each_batch(
            raw_df,
            lambda batch_df: table.load(number_lines(batch_df)),
            folder,
            interval,
        )
    else:
        lines_df = stream_table(spark, data_dir, "export_lines", files_per_batch)
        runner.for_each_batch(lines_df, table.load, folder, interval)
    return table.file_report()


def stream_quality_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
    late_after_hours: int = 24,
) -> DataFrame:
    """Update 'daily_quality': counts of requests, duplicates, nulls, late and out-of-range rows."""
    folder = resolve_output_folder(spark, output_dir, "daily-quality")
    path = f"{folder}/daily_quality"
    requests_df = stream_table(spark, data_dir, "live_rows", files_per_batch)
    quality_df = feed.daily_quality(requests_df, STAFF, late_after_hours)
    runner.for_each_batch(
        quality_df,
        lambda batch_df: publish(batch_df, path),
        folder,
        interval,
        "complete",
    )
    return read_published(spark, path, quality_df.schema)


def stream_score_live_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
    model_path: str | None = None,
    suite: Suite = SUITE,
) -> DataFrame:
    """Score each production request exactly once as it arrives, appending to 'scores'.

    Without model_path, the first run trains the release configuration and later runs reuse it.
    """
    folder = resolve_output_folder(spark, output_dir, "stream-scores")
    if model_path is None:
        model_path = f"{folder}/model"
        if VersionedFolder(spark, model_path).is_empty():
            fit_release_model(spark, data_dir, suite).save(spark, model_path)
    requests_df = stream_table(spark, data_dir, "live_rows", files_per_batch)
    scored_df = Classifier.load(spark, model_path).score(requests_df)
    deduplicated_df = runner.deduplicate_stream(
        select_columns(scored_df, get_score_columns(suite)), "request_id"
    )
    path = f"{folder}/scores"
    runner.run(
        spark,
        deduplicated_df.writeStream.format("parquet").option("path", path),
        folder,
        interval,
    )
    return spark.read.schema(deduplicated_df.schema).parquet(path)


def stream_run_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
    thresholds: Mapping[str, float | None] = THRESHOLDS,
) -> DataFrame:
    """Upsert each run's metrics and quality gate result into 'run_metrics'.

    Predictions are deduplicated before they are counted.
    """
    for metric in thresholds:
        require_choice("streaming metric", metric, metrics.COUNT_METRICS)
    folder = resolve_output_folder(spark, output_dir, "stream-metrics")
    valid_df = (
        stream_table(spark, data_dir, "predictions", files_per_batch)
        .withColumnsRenamed(PREDICTION_COLUMN_MAPPING)
        .filter(metrics.HAS_PREDICTION)
        .select("prediction_id", "run_id", "label", "prediction")
    )
    deduplicated_df = runner.deduplicate_stream(
        valid_df, "prediction_id", ["run_id", "label", "prediction"]
    )
    counts_df = metrics.confusion_counts(deduplicated_df, ["run_id"])
    metrics_df = metrics.with_quality_gate(
        metrics.with_metrics(counts_df), thresholds
    ).drop("failure_text")
    table = running_metrics_table(spark, f"{folder}/run_metrics", metrics_df.schema)
    runner.for_each_batch(metrics_df, table.merge, folder, interval, "update")
    return table.read()


def stream_drift_weekly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
    threshold: float = FEATURE_THRESHOLD,
) -> DataFrame:
    """Update 'weekly_drift' by testing each week's categorical features against the training data.

    Late-arriving rows update their week's results. Training counts are computed once per job run,
    not once per batch.
    """
    folder = resolve_output_folder(spark, output_dir, "weekly-drift")
    path = f"{folder}/weekly_drift"
    features = STAFF.categorical
    requests_df = stream_table(spark, data_dir, "live_rows", files_per_batch)
    weekly_counts_df = feed.weekly_category_counts(requests_df, STAFF)
    reference_df = category_counts(read_dataset(spark, data_dir, STAFF), features)

    def compute_drift(counts_df: DataFrame) -> DataFrame:
        drift_df = chi_square_of_counts(
            reference_df, counts_df, features, ["week_start"], threshold
        )
        return drift_df.drop("reference_rows", "degrees_of_freedom")

    def publish_drift(counts_df: DataFrame) -> None:
        with cached(counts_df):
            publish(compute_drift(counts_df), path)

    with cached(reference_df):
        runner.for_each_batch(
            weekly_counts_df, publish_drift, folder, interval, "complete"
        )
    return read_published(
        spark,
        path,
        compute_drift(
            create_small_dataframe(spark, [], weekly_counts_df.schema.toDDL())
        ).schema,
    )


def stream_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
    metric: str = "f1",
    top_n: int = 5,
) -> DataFrame:
    """Update 'leaderboard' with each experiment's top runs as metrics are logged or revised."""
    folder = resolve_output_folder(spark, output_dir, "leaderboard")
    leaderboard = Leaderboard(
        read_table(spark, data_dir, "runs"), folder, metric, top_n
    )
    metric_log_df = stream_table(spark, data_dir, "run_metrics", files_per_batch)
    runner.for_each_batch(metric_log_df, leaderboard.update, folder, interval)
    return leaderboard.read()


def stream_label_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
    within_days: int = 120,
) -> DataFrame:
    """Label each request with the latest outcome known at most within_days days after it.

    Requests and outcomes may arrive in either order. The table 'labelled' stores the requests with
    their features; a corrected outcome overwrites the label.
    """
    folder = resolve_output_folder(spark, output_dir, "labelled")
    requests_df = stream_table(spark, data_dir, "live_rows", files_per_batch)
    outcomes_df = stream_table(spark, data_dir, "outcomes", files_per_batch)
    label_join = LabelJoin(requests_df, outcomes_df, folder, STAFF, within_days)
    runner.for_each_batch(label_join.arrivals, label_join.update, folder, interval)
    return label_join.labelled.read().select(
        "request_id", *STAFF.key, "outcome_id", "label"
    )
