"""Persisted tables that track model performance. Batch updates are idempotent."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from tabwarden.operators.joins import build_pushdown_filter
from tabwarden.operators.metrics import ALL_ROWS
from tabwarden.operators.ordered import top_n_per_group
from tabwarden.runtime import cached
from tabwarden.sources.published import UpsertTable, publish, read_published
from tabwarden.sources.tables import SCHEMAS
from tabwarden.tracking.history import RANKING_ORDER, FINISHED, current_values


def current_metrics_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return an upsert table that keeps the latest logged value for each run and metric."""
    return UpsertTable(spark, path, SCHEMAS["run_metrics"], current_values)


def running_metrics_table(
    spark: SparkSession, path: str, schema: StructType
) -> UpsertTable:
    """Return an upsert table of each run's confusion matrix counts and metrics.

    Counts are cumulative, so the record with the largest total is the latest.
    """

    def get_latest_counts(df: DataFrame) -> DataFrame:
        latest = expr(f"max_by(struct(*), {ALL_ROWS}) AS latest")
        return df.groupBy("run_id").agg(latest).select("latest.*")

    return UpsertTable(spark, path, schema, get_latest_counts)


class Leaderboard:
    """The top finished runs in each experiment, ranked by a single metric.

    Values are stored for all runs, not just the top ones, because a downward revision can move a
    previously displaced run back onto the leaderboard.
    """

    def __init__(
        self, runs: DataFrame, output_dir: str, metric: str, size: int
    ) -> None:
        self._spark = runs.sparkSession
        self._finished = runs.filter(col("run_status") == FINISHED)
        self._path = f"{output_dir}/leaderboard"
        self._metric = metric
        self._size = size
        self._values = UpsertTable(
            self._spark,
            f"{output_dir}/values",
            f"{SCHEMAS['run_metrics']}, experiment_id bigint, run_name string",
            partial(current_values, keep=["experiment_id", "run_name"]),
            partition_by=["experiment_id"],
        )

    def update(self, metric_log: DataFrame) -> None:
        """Upsert a batch of metric log records and re-rank the affected experiments."""
        latest_df = current_values(
            metric_log.filter(col("metric_name") == self._metric)
        )
        with cached(latest_df.join(self._finished, "run_id")) as updates_df:
            self._values.merge(updates_df)
            affected_filter = build_pushdown_filter(updates_df, "experiment_id")
        unchanged_df = self.read().filter(~coalesce(affected_filter, lit(False)))
        publish(self._leaders(affected_filter).unionByName(unchanged_df), self._path)

    def read(self) -> DataFrame:
        return read_published(self._spark, self._path, self._leaders(lit(False)).schema)

    def _leaders(self, experiment_filter: Column) -> DataFrame:
        values_df = self._values.read(experiment_filter)
        top_runs_df = top_n_per_group(
            values_df, ["experiment_id"], RANKING_ORDER, self._size
        )
        metric_col = col("metric_value").alias(self._metric)
        return top_runs_df.select(
            "experiment_id", "place", "run_id", "run_name", metric_col
        )
