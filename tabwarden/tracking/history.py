"""Read and compare the history of training runs.

The history consists of four tables: ``experiments``, ``runs``, and the long-format ``run_params``
and ``run_metrics``. A metric may be logged many times. A run's current value is the latest one that
is neither null nor NaN, with timestamp ties broken by the larger value. Runs are ranked by
descending value, then by ``run_id``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number
from pyspark.sql.types import DoubleType

from tabwarden.functions.csv_fields import try_cast_value
from tabwarden.functions.sql import literal, literals, quote
from tabwarden.operators.categories import UNKNOWN
from tabwarden.operators.ordered import (
    top_n_per_group,
    group_sum,
    is_large,
    with_row_number,
    with_window_aggregates,
)
from tabwarden.sources.tables import read_table

FINISHED = "FINISHED"
FAILED = "FAILED"
KILLED = "KILLED"
RUNNING = "RUNNING"
HAS_VALUE = "metric_value IS NOT NULL AND NOT isnan(metric_value)"
RANKING_ORDER = ("0 - metric_value", "run_id")

_THRESHOLD_PREFIX = "metrics."
_LATEST_VALUE_EXPR = "max(struct(logged_at, metric_value))"
_MAX_NAMES_IN_MESSAGE = 200
_UNRANKED_REASONS = {
    "no_finished_runs": "it has no finished run",
    "metric_not_logged": "none of its finished runs logged that metric",
    "metric_all_missing": "its finished runs logged that metric only as null or NaN",
}


def current_values(metric_log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the latest non-null, non-NaN value for each run and metric.

    ``keep`` lists additional columns to retain, which must be constant within a run.
    """
    group_cols = ["run_id", "metric_name", *keep]
    latest_df = (
        metric_log.filter(HAS_VALUE)
        .groupBy(*group_cols)
        .agg(expr(f"{_LATEST_VALUE_EXPR} AS latest"))
    )
    return latest_df.select(*group_cols, "latest.metric_value", "latest.logged_at")


class RunHistory:
    """Queries over the run history tables in a directory. Each table is loaded on first access."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._folder = data_dir

    @cached_property
    def experiments(self) -> DataFrame:
        return read_table(self._spark, self._folder, "experiments")

    @cached_property
    def runs(self) -> DataFrame:
        return read_table(self._spark, self._folder, "runs")

    @cached_property
    def params(self) -> DataFrame:
        return read_table(self._spark, self._folder, "run_params")

    @cached_property
    def metric_log(self) -> DataFrame:
        return read_table(self._spark, self._folder, "run_metrics")

    def with_params(
        self, runs_df: DataFrame, param_keys: Mapping[str, str]
    ) -> DataFrame:
        """Add run parameters as columns, with null for missing values.

        ``param_keys`` maps output column names to parameter keys.
        """
        agg_exprs = (
            expr(
                f"max(param_value) FILTER (WHERE param_key = {literal(key)}) AS {quote(name)}"
            )
            for name, key in param_keys.items()
        )
        params_df = self.params.filter(
            f"param_key IN ({literals(param_keys.values())})"
        )
        return runs_df.join(
            params_df.groupBy("run_id").agg(*agg_exprs), "run_id", "left"
        )

    def with_metrics(self, runs_df: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
        """Add current metric values as columns, with null for missing values.

        ``metrics`` maps output column names to metric names.
        """
        agg_exprs = (
            expr(
                f"({_LATEST_VALUE_EXPR} FILTER (WHERE metric_name = {literal(metric)})).metric_value "
                f"AS {quote(name)}"
            )
            for name, metric in metrics.items()
        )
        metrics_df = self._logged(list(metrics.values())).filter(HAS_VALUE)
        return runs_df.join(
            metrics_df.groupBy("run_id").agg(*agg_exprs), "run_id", "left"
        )

    def finished_values(self, metrics: Sequence[str]) -> DataFrame:
        """Return the current values of ``metrics`` for finished runs, in long format."""
        finished_df = self.runs.filter(col("run_status") == FINISHED)
        return finished_df.join(current_values(self._logged(metrics)), "run_id").select(
            "experiment_id", "run_id", "run_name", "metric_name", "metric_value"
        )

    def labelled_values(self, metric: str, param_keys: Sequence[str]) -> DataFrame:
        """Return ``finished_values`` with a column per parameter key, defaulting to 'Unknown'."""
        values_df = self.with_params(
            self.finished_values([metric]), {key: key for key in param_keys}
        )
        return values_df.fillna(UNKNOWN, list(param_keys))

    def ranking(self, metrics: Sequence[str]) -> DataFrame:
        """Rank finished runs within each experiment and metric, storing the rank in ``place``."""
        values_df = self.finished_values(metrics).drop("run_name")
        partition_cols = ["experiment_id", "metric_name"]
        ranked_df = with_row_number(
            values_df, partition_cols, RANKING_ORDER, is_large(self.runs)
        )
        return ranked_df.withColumnRenamed("group_size", "run_count")

    def top_runs(self, metric: str, n: int) -> DataFrame:
        """Return each experiment's top ``n`` runs, with one row for each metric a run has."""
        top_runs_df = top_n_per_group(
            self.finished_values([metric]), ["experiment_id"], RANKING_ORDER, n
        )
        top_runs_df = top_runs_df.drop("metric_name", "metric_value")
        enriched_df = self.with_params(top_runs_df, {"model_type": "model_type"})
        return enriched_df.join(current_values(self.metric_log), "run_id").drop(
            "logged_at"
        )

    def comparison(
        self, metric: str, top_n: int, experiment_name: str | None = None
    ) -> DataFrame:
        """Build a per-experiment report with a 'top' runs section and a 'model_type' summary."""
        values_df = self.labelled_values(metric, ["model_type"])
        if experiment_name is not None:
            values_df = values_df.filter(
                col("experiment_id") == self._rankable(experiment_name, metric)
            )
        type_summary_df = summarize_metric_values(
            values_df, ["experiment_id", "model_type"]
        ).drop("best_run_id")
        rank_window = Window.partitionBy("experiment_id").orderBy(
            desc("best"), "model_type"
        )
        ranked_types_df = type_summary_df.withColumns(
            {
                "report_section": lit("model_type"),
                "place": row_number().over(rank_window),
            }
        )
        top_runs_df = top_n_per_group(
            values_df, ["experiment_id"], RANKING_ORDER, top_n
        ).selectExpr("*", "'top' AS report_section", "metric_value AS best")
        return (
            top_runs_df.unionByName(ranked_types_df, allowMissingColumns=True)
            .join(self.experiments, "experiment_id")
            .selectExpr(
                "experiment_name",
                "report_section",
                "place",
                "run_id",
                "run_name",
                "model_type",
                "best",
                "average",
                "coalesce(num_runs, sum(num_runs) OVER (PARTITION BY experiment_id)) AS num_runs",
            )
        )

    def readiness(self, metric: str) -> DataFrame:
        """Count the runs passing each ranking prerequisite and assign each experiment a verdict."""
        has_value = expr(f"bool_or({HAS_VALUE}) AS valued")
        logged_df = self._logged([metric]).groupBy("run_id").agg(has_value)
        is_finished = f"run_status = '{FINISHED}'"
        conditions = {
            "n_runs": "true",
            "n_finished": is_finished,
            "n_logged": f"{is_finished} AND valued IS NOT NULL",
            "n_rankable": f"{is_finished} AND valued",
        }
        verdict_expr = """CASE
            WHEN experiment_name IS NULL THEN 'not_found'
            WHEN n_finished = 0 THEN 'no_finished_runs'
            WHEN n_logged = 0 THEN 'metric_not_logged'
            WHEN n_rankable = 0 THEN 'metric_all_missing'
            ELSE 'ready' END"""
        return (
            self.runs.join(logged_df, "run_id", "left")
            .groupBy("experiment_id")
            .agg(
                *(
                    expr(f"count_if({condition}) AS {name}")
                    for name, condition in conditions.items()
                )
            )
            .join(self.experiments, "experiment_id", "full")
            .fillna(0, list(conditions))
            .selectExpr(
                "experiment_id",
                "experiment_name",
                *conditions,
                f"{verdict_expr} AS verdict",
            )
        )

    def threshold_failures(self) -> DataFrame:
        """Return current metric values below the threshold in the run's 'metrics.NAME' parameter."""
        thresholds_df = (
            self.params.filter(col("param_key").startswith(_THRESHOLD_PREFIX))
            .selectExpr(
                "run_id",
                f"substring(param_key, {len(_THRESHOLD_PREFIX) + 1}) AS metric_name",
                f"{try_cast_value('param_value', DoubleType())} AS threshold",
            )
            .distinct()
        )
        failures_df = (
            current_values(self.metric_log)
            .join(thresholds_df, ["run_id", "metric_name"])
            .filter("metric_value < threshold")
            .drop("logged_at")
        )
        aggregates = {"n_failures": group_sum("1")}
        counted_df = with_window_aggregates(
            failures_df, ["run_id"], ["metric_name"], aggregates, is_large(self.params)
        )
        return counted_df.withColumn("n_failures", col("n_failures").cast("int"))

    def _logged(self, metrics: Sequence[str]) -> DataFrame:
        return self.metric_log.filter(f"metric_name IN ({literals(metrics)})")

    def _rankable(self, experiment_name: str, metric: str) -> int:
        """Return the experiment's ID, or raise ``ValueError`` explaining why it cannot be ranked."""
        experiment = self.experiments.filter(
            col("experiment_name") == experiment_name
        ).first()
        if experiment is None:
            listed_rows = self.experiments.orderBy("experiment_name").take(
                _MAX_NAMES_IN_MESSAGE
            )
            names = (
                ", ".join(repr(row.experiment_name) for row in listed_rows) or "none"
            )
            if n_omitted := self.experiments.count() - len(listed_rows):
                names += f" and {n_omitted} more, which experiment-readiness lists"
            raise ValueError(
                f"There is no experiment {experiment_name!r}. Available: {names}"
            )
        status = (
            self.readiness(metric)
            .filter(col("experiment_id") == experiment.experiment_id)
            .first()
        )
        if status.verdict != "ready":
            reason = _UNRANKED_REASONS[status.verdict]
            raise ValueError(
                f"Experiment {experiment_name!r} cannot be ranked by {metric}: {reason}"
            )
        return experiment.experiment_id


def summarize_metric_values(
    values_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``num_runs``, the ``average`` and ``best`` values, and ``best_run_id`` per group."""
    return values_df.groupBy(*group_cols).agg(
        expr("count(*) AS num_runs"),
        expr("avg(metric_value) AS average"),
        expr("max(metric_value) AS best"),
        expr(f"min_by(run_id, struct({', '.join(RANKING_ORDER)})) AS best_run_id"),
    )


def rename_summary_columns(summary_df: DataFrame, metric: str) -> DataFrame:
    """Rename ``average`` and ``best`` to ``avg_<metric>`` and ``best_<metric>``."""
    return summary_df.withColumnsRenamed(
        {"average": f"avg_{metric}", "best": f"best_{metric}"}
    )
