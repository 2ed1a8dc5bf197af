"""Monthly monitoring and champion/challenger retraining of a served model.

Persistent drift or degraded performance triggers training of a challenger. It is promoted if it
passes the quality gate and is no worse than the served model, within a tolerance, on recent rows
that neither model has seen. It need not score higher, because it covers newer categories and its
training data becomes the new drift baseline.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from tabwarden.drift.report import gate_by_group, get_default_tests
from tabwarden.drift.rules import MAX_DRIFT_SHARE
from tabwarden.models.classifier import Classifier
from tabwarden.models.retraining import TimeSplit, load_or_train_model
from tabwarden.models.suite import Trial
from tabwarden.models.sweep import assess
from tabwarden.operators.metrics import evaluate
from tabwarden.sources.published import publish
from tabwarden.sources.tables import read_with_inferred_schema
from tabwarden.tracking.run_log import RunLog

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetrainingPolicy:
    """Criteria for training and promoting a challenger.

    A retraining signal must be present in each of the last ``patience`` months. Months with fewer
    than ``min_rows`` rows (labelled rows, for quality) are too small to be reliable and are
    skipped. Feature drift requires an effect size of at least ``min_effect``. To be promoted, a
    challenger's ``metric`` must be no more than ``allowed_loss`` below the served model's.
    """

    patience: int = 3
    min_rows: int = 20
    min_effect: float = 0.1
    max_drift_share: float = MAX_DRIFT_SHARE
    test_months: int = 3
    metric: str = "auc_roc"
    allowed_loss: float = 0.005

    def trigger(self, months: Sequence[Row]) -> str | None:
        """Return the reason to retrain, if any, given ``monitor_model`` rows, oldest first."""
        failing = [
            not month.passed for month in months if month.n_labelled >= self.min_rows
        ]
        drifting = [month.breached for month in months if month.n_rows >= self.min_rows]
        for reason, flags in (
            ("falling_quality", failing),
            ("persistent_drift", drifting),
        ):
            if len(flags) >= self.patience and all(flags[-self.patience :]):
                return reason
        return None


@dataclass(frozen=True)
class ServedModel:
    """A model, the path to its training data, and the first month after its training period."""

    classifier: Classifier
    training_rows_path: str
    unseen_from: date = date.min

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, default_rows_path: str
    ) -> ServedModel:
        """Load a served model.

        An initial model has no recorded training data path and uses ``default_rows_path``.
        """
        classifier = Classifier.load(spark, path)
        return cls(
            classifier,
            classifier.settings.get("training_rows_path", default_rows_path),
            date.fromisoformat(
                classifier.settings.get("unseen_from", date.min.isoformat())
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        lineage = {
            "training_rows_path": self.training_rows_path,
            "unseen_from": self.unseen_from.isoformat(),
        }
        replace(self.classifier, settings={**self.classifier.settings, **lineage}).save(
            spark, path
        )


@dataclass(frozen=True)
class ChallengerResult:
    """The retraining trigger, if any, both scores, and whether the challenger was promoted."""

    trigger: str | None = None
    served_score: float | None = None
    challenger_score: float | None = None
    replaced: bool = False


def train_initial_model(
    trial: Trial, df: DataFrame, output_dir: str
) -> tuple[Classifier, bool]:
    """Train and log the initial model, and serve it if it passes the gate on held-out rows.

    Return the model and whether it passed.
    """
    spark = df.sparkSession
    trial = trial.renamed("Retraining", "first")
    classifier, passed = load_or_train_model(
        trial, df, None, _get_run_log(spark, output_dir)
    )
    if passed:
        classifier.save(spark, f"{output_dir}/model")
    return classifier, passed


def monitor_model(
    served: ServedModel,
    live_df: DataFrame,
    labelled_df: DataFrame,
    trial: Trial,
    policy: RetrainingPolicy,
) -> DataFrame:
    """Report drift and model quality for each month after the model's training period.

    Drift is measured against the training data, and the quality gate is evaluated on labelled rows.
    ``drift_counts`` and ``quality_counts`` flag whether the month has enough rows for each check.
    """
    group_columns = ["month_start"]
    unseen_filter = f"month_start >= DATE '{served.unseen_from.isoformat()}'"
    reference_df = read_with_inferred_schema(
        labelled_df.sparkSession, served.training_rows_path
    )
    drift_inputs = (reference_df, live_df.filter(unseen_filter))
    tests = get_default_tests(trial.spec)
    drift_df = gate_by_group(
        *drift_inputs,
        tests,
        group_columns,
        policy.max_drift_share,
        min_effect=policy.min_effect,
    )
    scored_df = served.classifier.score(labelled_df.filter(unseen_filter))
    quality_df = evaluate(scored_df, trial.reporting("f1").thresholds, group_columns)
    return drift_df.join(quality_df, group_columns, "left").selectExpr(
        *group_columns,
        "n_rows",
        "drift_share",
        "breached",
        "coalesce(test_size, 0) AS n_labelled",
        "f1",
        "passed",
        f"n_rows >= {policy.min_rows} AS drift_counts",
        f"coalesce(test_size, 0) >= {policy.min_rows} AS quality_counts",
    )


def train_and_promote_challenger(
    served: ServedModel,
    trigger: str,
    original_df: DataFrame,
    labelled_df: DataFrame,
    trial: Trial,
    policy: RetrainingPolicy,
    output_dir: str,
) -> ChallengerResult:
    """Train a challenger and, if it qualifies, promote it to the served model in ``output_dir``.

    It must pass the quality gate and score at most ``policy.allowed_loss`` below the served model.
    """
    spark = labelled_df.sparkSession
    split = TimeSplit.of(labelled_df, trial.spec, policy.test_months)
    if split.test_from is None or split.test_from <= served.unseen_from:
        logger.warning(
            "Retraining is due (%s), but there are no new labelled months yet", trigger
        )
        return ChallengerResult(trigger)

    trial = trial.renamed("Retraining", "challenger").reporting(policy.metric)
    train_df = split.extend(original_df)
    challenger, passed = load_or_train_model(
        trial, train_df, split.test, _get_run_log(spark, output_dir)
    )
    served_score, challenger_score = (
        assess(model.score(split.test), {policy.metric: None})[policy.metric]
        for model in (served.classifier, challenger)
    )
    should_promote = (
        passed
        and None not in (served_score, challenger_score)
        and challenger_score >= served_score - policy.allowed_loss
    )
    if should_promote:
        # Each served model keeps a snapshot of its training data as the drift baseline.
        rows_path = f"{output_dir}/training_rows/before-{split.test_from.isoformat()}"
        publish(train_df, rows_path)
        ServedModel(challenger, rows_path, split.test_from).save(
            spark, f"{output_dir}/model"
        )
    logger.info(
        "%s: %s served, %s challenger; replaced: %s",
        policy.metric,
        served_score,
        challenger_score,
        should_promote,
    )
    return ChallengerResult(trigger, served_score, challenger_score, should_promote)


def _get_run_log(spark: SparkSession, output_dir: str) -> RunLog:
    return RunLog(spark, f"{output_dir}/run_log")
