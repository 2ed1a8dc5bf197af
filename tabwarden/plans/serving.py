"""Scoring, monitoring and retraining jobs for the released model."""

from __future__ import annotations

from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabwarden.attrition import SIMULATED_SHIFTS, SUITE
from tabwarden.drift.numeric import kolmogorov_smirnov
from tabwarden.drift.rules import FEATURE_THRESHOLD, MAX_DRIFT_SHARE
from tabwarden.drift.shifts import build_shift_expressions
from tabwarden.models import diagnostics, upkeep
from tabwarden.models.classifier import Classifier
from tabwarden.models.retraining import (
    TimeSplit,
    build_labelled_requests,
    train_and_test,
)
from tabwarden.models.suite import Suite, Trial
from tabwarden.models.sweep import result_table
from tabwarden.models.training import all_for_training
from tabwarden.operators.columns import select_columns
from tabwarden.operators.labels import with_label, with_latest_outcome
from tabwarden.operators.metrics import METRICS, evaluate
from tabwarden.runtime import (
    cached,
    checkpointed,
    run_concurrently,
    resolve_output_folder,
    create_small_dataframe,
)
from tabwarden.sources.published import VersionedFolder, publish
from tabwarden.sources.tables import (
    resolve_dataset_path,
    read_dataset,
    read_live_rows_with_month,
    read_live_rows,
    read_table,
)
from tabwarden.tracking.run_log import RunLog


def score_live_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    suite: Suite = SUITE,
) -> DataFrame:
    """Score each production request once with a saved model, and write the table 'scores'.

    Without model_path, the release configuration is first trained and saved as 'model'.
    """
    folder = resolve_output_folder(spark, output_dir, "scores")
    if model_path is None:
        model_path = f"{folder}/model"
        fit_release_model(spark, data_dir, suite).save(spark, model_path)
    scored_df = Classifier.load(spark, model_path).score(
        read_live_rows(spark, data_dir)
    )
    deduplicated_df = select_columns(
        scored_df, get_score_columns(suite)
    ).dropDuplicates(["request_id"])
    return publish(deduplicated_df, f"{folder}/scores")


def live_model_quality(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    suite: Suite = SUITE,
) -> DataFrame:
    """Evaluate a model by month on the production requests that have a known outcome."""
    spec = _get_release_trial(suite).spec
    classifier = _load_or_fit_model(spark, data_dir, model_path, suite)
    scored_df = classifier.score(read_live_rows_with_month(spark, data_dir))
    outcomes_df = read_table(spark, data_dir, "outcomes")
    predictions_df = select_columns(
        scored_df, ["month_start", *get_score_columns(suite)]
    )
    joined_df = with_latest_outcome(predictions_df, outcomes_df, spec)
    labelled_df = (
        with_label(joined_df, spec).drop(spec.target).dropDuplicates(["request_id"])
    )
    return evaluate(
        checkpointed(labelled_df), dict.fromkeys(METRICS), ["month_start"]
    ).selectExpr(
        "month_start", "test_size AS n_labelled", "tp + fn AS n_positive", *METRICS
    )


def score_drift_by_month(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    threshold: float = FEATURE_THRESHOLD,
    suite: Suite = SUITE,
) -> DataFrame:
    """Test each month's scores for drift against the training scores. No labels are required.

    Drift may occur in features the model ignores; score drift shows that its output is affected.
    """
    classifier = _load_or_fit_model(spark, data_dir, model_path, suite)
    reference_df = classifier.score(
        read_dataset(spark, data_dir, _get_release_trial(suite).spec)
    )
    production_df = classifier.score(read_live_rows_with_month(spark, data_dir))
    drift_df = kolmogorov_smirnov(
        reference_df, production_df, ["probability"], ["month_start"], threshold
    )
    return drift_df.drop("feature")


def drift_impact_on_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    suite: Suite = SUITE,
) -> DataFrame:
    """Measure how the simulated shifts affect production scores, individually and combined.

    Writes 'impact': the mean probability, positive prediction rate and flipped requests per shift.
    """
    classifier = _load_or_fit_model(spark, data_dir, model_path, suite)
    seed = _get_release_trial(suite).spec.random_state
    with cached(read_live_rows(spark, data_dir).distinct()) as requests_df:
        shift_expressions = build_shift_expressions(
            requests_df, SIMULATED_SHIFTS, ["request_id"], seed
        )
        impact_df = diagnostics.sensitivity(classifier, requests_df, shift_expressions)
        return publish(
            impact_df,
            f"{resolve_output_folder(spark, output_dir, 'drift-impact')}/impact",
        )


def retrain_and_compare(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_months: int = 3,
    suite: Suite = SUITE,
) -> DataFrame:
    """Train with and without the labelled production rows, and test both on the latest months."""
    trial = _get_release_trial(suite).reporting("accuracy", "f1", "recall", "auc_roc")
    original_df = read_dataset(spark, data_dir, trial.spec)
    run_log = RunLog(
        spark, f"{resolve_output_folder(spark, output_dir, 'retraining')}/run_log"
    )
    split = TimeSplit.of(
        _load_labelled_requests(spark, data_dir, trial), trial.spec, test_months
    )
    training_sets = {"current": original_df, "retrained": split.extend(original_df)}
    tasks = [
        partial(
            train_and_test,
            trial.renamed("Retraining", name),
            train_df,
            split.test,
            run_log,
        )
        for name, train_df in training_sets.items()
    ]
    results = run_concurrently(spark, tasks)
    schema_ddl = (
        "configuration string, train_size bigint, test_size bigint, accuracy double, f1 double, "
        "recall double, auc_roc double, passed boolean"
    )
    return result_table(spark, results, schema_ddl).withColumnRenamed(
        "configuration", "model_name"
    )


def retrain_on_persistent_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    patience: int = 3,
    max_drift_share: float = MAX_DRIFT_SHARE,
    test_months: int = 3,
    allowed_loss: float = upkeep.RetrainingPolicy.allowed_loss,
    min_rows: int = upkeep.RetrainingPolicy.min_rows,
    min_effect: float = upkeep.RetrainingPolicy.min_effect,
    suite: Suite = SUITE,
) -> DataFrame:
    """Monitor the served model, and replace it when drift persists or its quality degrades.

    Intended to run on a schedule; nothing is refitted if the data is unchanged. The served model is
    stored as 'model' in the output folder. The first run trains it, and serves it only if it passes
    the quality gate. Returns one row per monitored month, each with this run's result: the
    retraining trigger, the served and challenger scores, and whether the challenger was promoted.
    """
    trial = _get_release_trial(suite)
    policy = upkeep.RetrainingPolicy(
        patience=patience,
        min_rows=min_rows,
        min_effect=min_effect,
        max_drift_share=max_drift_share,
        test_months=test_months,
        allowed_loss=allowed_loss,
    )
    folder = resolve_output_folder(spark, output_dir, "upkeep")
    dataset_path = resolve_dataset_path(spark, data_dir, trial.spec)
    is_served = True
    if VersionedFolder(spark, f"{folder}/model").is_empty():
        original_df = read_dataset(spark, data_dir, trial.spec)
        initial_model, is_served = upkeep.train_initial_model(
            trial, original_df, folder
        )
        served_model = upkeep.ServedModel(initial_model, dataset_path)
    else:
        served_model = upkeep.ServedModel.load(spark, f"{folder}/model", dataset_path)

    labelled_df = _load_labelled_requests(spark, data_dir, trial)
    monitoring_df = upkeep.monitor_model(
        served_model,
        read_live_rows_with_month(spark, data_dir),
        labelled_df,
        trial,
        policy,
    )
    monthly_stats = sorted(monitoring_df.collect())
    result = upkeep.ChallengerResult()
    if trigger := policy.trigger(monthly_stats) if is_served else "first_model_refused":
        original_df = read_dataset(spark, data_dir, trial.spec)
        result = upkeep.train_and_promote_challenger(
            served_model, trigger, original_df, labelled_df, trial, policy, folder
        )
    schema_ddl = (
        f"{monitoring_df.schema.toDDL()}, trigger string, served_score double, challenger_score double, "
        "replaced boolean"
    )
    report_df = create_small_dataframe(
        spark, [(*row, *astuple(result)) for row in monthly_stats], schema_ddl
    )
    return publish(report_df.coalesce(1), f"{folder}/report")


def get_score_columns(suite: Suite) -> list[str]:
    """Return the output columns for a scored request."""
    key_columns = _get_release_trial(suite).spec.key
    return list(
        dict.fromkeys(["request_id", *key_columns, "probability", "prediction"])
    )


def fit_release_model(spark: SparkSession, data_dir: str, suite: Suite) -> Classifier:
    """Fit the release configuration on the full training table."""
    trial = _get_release_trial(suite)
    train_df = read_dataset(spark, data_dir, trial.spec)
    return all_for_training(train_df, trial.spec).fit(trial.settings)


def _load_or_fit_model(
    spark: SparkSession, data_dir: str, model_path: str | None, suite: Suite
) -> Classifier:
    if model_path:
        return Classifier.load(spark, model_path)
    return fit_release_model(spark, data_dir, suite)


def _get_release_trial(suite: Suite) -> Trial:
    return suite.trials("release")[-1]


def _load_labelled_requests(
    spark: SparkSession, data_dir: str, trial: Trial
) -> DataFrame:
    outcomes_df = read_table(spark, data_dir, "outcomes")
    return checkpointed(
        build_labelled_requests(
            read_live_rows(spark, data_dir), outcomes_df, trial.spec
        )
    )
