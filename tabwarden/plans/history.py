"""Run history jobs. The reports also accept a sweep's 'run_log' as their data directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabwarden.attrition import SUITE
from tabwarden.models.suite import Suite
from tabwarden.operators.metrics import METRICS
from tabwarden.runtime import resolve_output_folder
from tabwarden.sources.tables import read_table
from tabwarden.streaming.scoreboards import current_metrics_table
from tabwarden.tracking.history import (
    RunHistory,
    rename_summary_columns,
    summarize_metric_values,
)
from tabwarden.tracking.requests import RequestLog

logger = logging.getLogger(__name__)

MAIN_PARAMETERS = (
    "model_type",
    "n_estimators",
    "max_depth",
    "learning_rate",
    "C",
    "class_weight",
    "data_version",
)
HYPERPARAMETERS = (
    "n_estimators",
    "max_depth",
    "learning_rate",
    "subsample",
    "C",
    "l1_ratio",
    "class_weight",
)
LOGGED_METRICS = (
    "accuracy",
    "f1",
    "precision",
    "recall",
    "auc_roc",
    "train_size",
    "test_size",
    "n_features",
)


def log_run_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append submitted settings to 'request_log' as flattened parameters with their data version.

    Requests already in the log are skipped, and malformed ones are retained there for inspection.
    Returns all parameters logged so far.
    """
    request_log = RequestLog(
        spark, f"{resolve_output_folder(spark, output_dir, 'requests')}/request_log"
    )
    request_log.append(read_table(spark, data_dir, "run_requests"))
    if n_malformed := request_log.unreadable().count():
        logger.warning(
            "%d logged requests have settings that are not a JSON object", n_malformed
        )
    return request_log.parameters()


def upsert_run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the metric log into 'current_metrics' in chronological batches.

    Each batch is committed separately, so an interrupted job loses at most one batch. The merge is
    idempotent, so any part of the log can be replayed.
    """
    if batches < 1:
        raise ValueError(f"At least one batch is needed, not {batches}")
    folder = resolve_output_folder(spark, output_dir, "metrics")
    table = current_metrics_table(spark, f"{folder}/current_metrics")
    metric_log_df = read_table(spark, data_dir, "run_metrics")
    min_ts, max_ts = metric_log_df.select(
        F.min("logged_at"), F.max("logged_at")
    ).first()
    if min_ts is not None:
        batch_starts = (
            min_ts + (max_ts - min_ts) * i / batches for i in range(batches)
        )
        start_predicates = [
            f"logged_at >= TIMESTAMP_NTZ '{start}'" for start in batch_starts
        ]
        for current_predicate, next_predicate in pairwise([*start_predicates, "false"]):
            table.merge(
                metric_log_df.filter(f"{current_predicate} AND NOT {next_predicate}")
            )
    return table.read()


def analyze_experiments(
    spark: SparkSession,
    data_dir: str,
    experiment_name: str | None = None,
    metric: str = "f1",
    top_n: int = 5,
    scenario: str | None = None,
    suite: Suite = SUITE,
) -> DataFrame:
    """Compare each experiment's finished runs, reporting the top runs and a summary by model type.

    Pass experiment_name or scenario to filter to a single experiment.
    """
    if experiment_name is None and scenario is not None:
        experiment_name = suite.title(scenario)
    comparison_df = RunHistory(spark, data_dir).comparison(
        metric, top_n, experiment_name
    )
    return rename_summary_columns(comparison_df, metric)


def experiment_readiness(
    spark: SparkSession, data_dir: str, metric: str = "f1"
) -> DataFrame:
    """Report whether each experiment's runs can be ranked by a metric, with the reason if not."""
    return RunHistory(spark, data_dir).readiness(metric)


def runs_wide(
    spark: SparkSession,
    data_dir: str,
    parameters: Sequence[str] = MAIN_PARAMETERS,
    metrics: Sequence[str] = LOGGED_METRICS,
) -> DataFrame:
    """Return one row per run, with parameters and latest metric values pivoted into columns."""
    history = RunHistory(spark, data_dir)
    runs_df = history.runs.select("run_id", "experiment_id", "run_name", "run_status")
    runs_df = history.with_params(
        runs_df, {f"param_{key.lower()}": key for key in parameters}
    )
    return history.with_metrics(runs_df, {f"metric_{name}": name for name in metrics})


def rank_runs(
    spark: SparkSession, data_dir: str, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Rank all finished runs of each experiment on each metric."""
    columns = (
        "experiment_id",
        "metric_name",
        "run_id",
        "metric_value",
        "place",
        "run_count",
    )
    return RunHistory(spark, data_dir).ranking(metrics).select(*columns)


def top_runs_with_metrics(
    spark: SparkSession, data_dir: str, metric: str = "accuracy", top_n: int = 3
) -> DataFrame:
    """Return the top runs of each experiment with their model type and all logged metrics."""
    top_runs_df = RunHistory(spark, data_dir).top_runs(metric, top_n)
    return top_runs_df.select(
        "experiment_id",
        "place",
        "run_id",
        "run_name",
        "model_type",
        "metric_name",
        "metric_value",
    )


def best_run_per_data_version(
    spark: SparkSession, data_dir: str, metric: str = "f1"
) -> DataFrame:
    """Return the best run and mean metric value per data version and model type."""
    group_columns = ["data_version", "model_type"]
    values_df = RunHistory(spark, data_dir).labelled_values(metric, group_columns)
    return rename_summary_columns(
        summarize_metric_values(values_df, group_columns), metric
    )


def hyperparameter_summary(
    spark: SparkSession,
    data_dir: str,
    metric: str = "f1",
    keys: Sequence[str] = HYPERPARAMETERS,
) -> DataFrame:
    """Summarize a metric by model type and hyperparameter value, to guide the next sweep."""
    history = RunHistory(spark, data_dir)
    params_df = history.params.filter(col("param_key").isin(*keys)).distinct()
    values_df = history.labelled_values(metric, ["model_type"]).join(
        params_df, "run_id"
    )
    summary_df = summarize_metric_values(
        values_df, ["model_type", "param_key", "param_value"]
    )
    return rename_summary_columns(summary_df.drop("best_run_id"), metric)


def logged_threshold_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every metric in the history that fell below the threshold logged with its run."""
    return RunHistory(spark, data_dir).threshold_failures()
