"""Evaluate and retrain models on labelled production data."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit

from tabwarden.functions.periods import month_start
from tabwarden.models.classifier import Classifier
from tabwarden.models.suite import Trial
from tabwarden.models.sweep import TrialResult, data_stamp, run_trial
from tabwarden.models.training import all_for_training, split_for_training
from tabwarden.operators.columns import select_columns
from tabwarden.operators.joins import lookup_join
from tabwarden.operators.labels import with_label, with_latest_outcome
from tabwarden.runtime import checkpointed, run_concurrently
from tabwarden.spec import DatasetSpec
from tabwarden.tracking.run_log import RunLog


def build_labelled_requests(
    production_df: DataFrame, outcomes_df: DataFrame, spec: DatasetSpec
) -> DataFrame:
    """Return distinct timestamped requests with outcomes, adding ``label`` and ``month_start``."""
    columns = ["request_id", "observed_at", *spec.key, *spec.features]
    requests_df = select_columns(production_df, columns).filter(
        "observed_at IS NOT NULL"
    )
    labelled_df = with_label(
        with_latest_outcome(requests_df, outcomes_df, spec).distinct(), spec
    )
    return labelled_df.withColumn("month_start", month_start("observed_at"))


@dataclass(frozen=True)
class TimeSplit:
    """Time-based train/test split of labelled requests, holding out the latest months.

    Keys in the test set are excluded from the earlier requests to prevent label leakage.
    """

    test_from: date | None
    test: DataFrame
    earlier: DataFrame

    @classmethod
    def of(
        cls, labelled_df: DataFrame, spec: DatasetSpec, test_months: int
    ) -> TimeSplit:
        """Hold out the last ``test_months`` calendar months up to the latest labelled request."""
        if test_months < 1:
            raise ValueError(
                f"At least one month is needed for testing, not {test_months}"
            )
        (test_from,) = labelled_df.select(
            add_months(F.max("month_start"), 1 - test_months)
        ).first()
        is_test = col("month_start") >= lit(test_from)
        test_df = labelled_df.filter(is_test)
        test_keys_df = test_df.select(*spec.key).distinct()
        train_df = lookup_join(
            labelled_df.filter(~is_test), test_keys_df, spec.key, "left_anti"
        )
        return cls(test_from, test_df, train_df)

    def extend(self, train_df: DataFrame) -> DataFrame:
        """Union the original training data with the earlier requests.

        Training makes many passes, so the requests are checkpointed to avoid recomputing the join.
        """
        common_columns = [
            name for name in train_df.columns if name in self.earlier.columns
        ]
        requests_df = checkpointed(select_columns(self.earlier, common_columns))
        return train_df.unionByName(requests_df, allowMissingColumns=True)


def load_or_train_model(
    trial: Trial, rows: DataFrame, test: DataFrame | None, log: RunLog
) -> tuple[Classifier, bool]:
    """Return a model and whether it met its thresholds, reusing a matching logged run if any.

    Trains on all of ``rows`` if ``test`` is provided, and otherwise on their training split.
    """
    data_metadata = data_stamp(rows)
    data_metadata["test_data_version"] = (
        "held out" if test is None else data_stamp(test)["data_version"]
    )
    run_id = log.finished_run(
        {**data_metadata, "settings_digest": trial.settings_digest}
    )
    if run_id is None:
        data = (split_for_training if test is None else all_for_training)(
            rows, trial.spec
        )
        result = run_trial(trial, data, log, data_metadata, test=test)
        return result.classifier, result.assessment.passed
    failures_df = log.history().threshold_failures().filter(col("run_id") == run_id)
    return (
        Classifier.load(rows.sparkSession, log.model_path(run_id)),
        failures_df.isEmpty(),
    )


def train_and_test(
    trial: Trial, rows: DataFrame, test: DataFrame, log: RunLog
) -> TrialResult:
    """Train on all of ``rows``, evaluate on ``test`` and log the run."""
    data, data_metadata = run_concurrently(
        rows.sparkSession,
        [lambda: all_for_training(rows, trial.spec), lambda: data_stamp(rows)],
    )
    return run_trial(trial, data, log, data_metadata, test=test)
