"""Label production rows with their outcomes, allowing out-of-order and arbitrarily late data.

A stream-stream join without a watermark would accumulate unbounded state and emit every
request-outcome pair for a key. Instead, both histories are stored as Parquet tables. Each
micro-batch looks up only the relevant keys and months, and matches them with an as-of join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    desc,
    explode,
    expr,
    row_number,
    sequence,
    to_date,
    trunc,
)
from pyspark.sql.types import StructType

from tabwarden.functions.periods import month_start
from tabwarden.operators.joins import build_pushdown_filter, small_lookup_join
from tabwarden.operators.labels import OUTCOME_ORDER, with_outcome_within
from tabwarden.operators.ordered import find_large_groups
from tabwarden.runtime import cached, checkpointed, run_concurrently
from tabwarden.sources.files import HadoopFileSystem
from tabwarden.sources.published import UpsertTable
from tabwarden.spec import DatasetSpec


@dataclass(frozen=True)
class _MonthlyEventStore:
    """An append-only event history, partitioned by month of ``time``. Readers ignore duplicates.

    Files are sorted by the ``person`` key, so a lookup of a few keys skips most Parquet pages.
    """

    path: str
    time: str
    person: tuple[str, ...]

    def append(self, df: DataFrame) -> None:
        monthly_df = df.withColumn("month", month_start(self.time))
        monthly_df = monthly_df.sortWithinPartitions("month", *self.person)
        monthly_df.write.mode("append").partitionBy("month").parquet(self.path)

    def with_stored(
        self, new_df: DataFrame, lookup_df: DataFrame, start_date: Column, days: int
    ) -> tuple[DataFrame, DataFrame]:
        """Union ``new_df`` with the stored rows whose keys appear in ``lookup_df``.

        Only the month partitions covering ``days`` days from ``start_date`` are read. Returns both
        the union and the stored rows alone, from a single scan of the history.
        """
        spark = new_df.sparkSession
        if not HadoopFileSystem(spark).exists(self.path):
            return new_df, new_df.limit(0)
        months = sequence(
            trunc(start_date, "month"),
            date_add(start_date, days),
            expr("INTERVAL 1 MONTH"),
        )
        keys_df = lookup_df.select(*self.person).dropna().distinct()
        pruned_df = (
            spark.read.schema(f"{new_df.schema.toDDL()}, month date")
            .parquet(self.path)
            .filter(
                build_pushdown_filter(
                    lookup_df.select(explode(months).alias("month")), "month"
                )
            )
            .filter(build_pushdown_filter(keys_df, self.person[0]))
            .drop("month")
        )
        stored_df = checkpointed(
            small_lookup_join(pruned_df, keys_df, self.person, "left_semi")
        )
        return new_df.unionByName(stored_df), stored_df


class LabelJoin:
    """An incremental join of requests to outcomes.

    Pass each micro-batch of ``arrivals`` to ``update``; the results are upserted into ``labelled``.
    """

    def __init__(
        self,
        requests: DataFrame,
        outcomes: DataFrame,
        folder: str,
        spec: DatasetSpec,
        days: int,
    ) -> None:
        spark = requests.sparkSession
        self._spec = spec
        self._days = days
        self._requests = _MonthlyEventStore(
            f"{folder}/requests", "observed_at", spec.key
        )
        self._outcomes = _MonthlyEventStore(f"{folder}/outcomes", "known_at", spec.key)
        outcome_fields = [
            outcomes.schema[name] for name in (*OUTCOME_ORDER, spec.target)
        ]
        schema = StructType([*requests.schema, *outcome_fields]).add("label", "integer")
        self.labelled = UpsertTable(
            spark, f"{folder}/labelled", schema, _keep_latest_label
        )

        valid_requests = requests.dropna(subset=[*spec.key, "observed_at"])
        valid_outcomes = outcomes.dropna(subset=[spec.target])
        self.arrivals = valid_requests.selectExpr("struct(*) AS request").unionByName(
            valid_outcomes.selectExpr("struct(*) AS outcome"), allowMissingColumns=True
        )

    def update(self, batch_df: DataFrame) -> None:
        """Match new requests with all outcomes, and new outcomes with all requests.

        Only a later outcome replaces a label, and the histories tolerate duplicates, so the three
        writes need no shared transaction: replaying a batch completes any that were missed.
        """
        days = self._days
        with cached(batch_df):
            requests = batch_df.filter("request IS NOT NULL").select("request.*")
            outcomes = batch_df.filter("outcome IS NOT NULL").select("outcome.*")
            all_requests, stored_requests = self._requests.with_stored(
                requests, outcomes, date_sub("known_at", days), days
            )
            all_outcomes, stored_outcomes = self._outcomes.with_stored(
                outcomes, requests, to_date("observed_at"), days
            )
            # This write materializes the cache. Concurrent jobs would each re-read the source.
            self._outcomes.append(outcomes)
            is_skewed = self._is_busy(batch_df, stored_requests, stored_outcomes)
            labels = self._labels(all_requests, all_outcomes, is_skewed)
            run_concurrently(
                batch_df.sparkSession,
                [
                    lambda: self.labelled.merge(labels),
                    lambda: self._requests.append(requests),
                ],
            )

    def _is_busy(self, batch_df: DataFrame, *stored_dfs: DataFrame) -> Column:
        """Build a filter for skewed keys, which may have too many rows to match in one task."""
        (join_key,) = self._spec.key
        key_expr = coalesce(col("request")[join_key], col("outcome")[join_key])
        keys_df = batch_df.select(key_expr.alias(join_key))
        for stored_df in stored_dfs:
            keys_df = keys_df.union(stored_df.select(join_key))
        return build_pushdown_filter(
            find_large_groups(keys_df, [join_key]).dropna(), join_key
        )

    def _labels(
        self, requests: DataFrame, outcomes: DataFrame, is_skewed: Column
    ) -> DataFrame:
        """Return the labelled requests, including duplicates that the merge will drop.

        Only skewed keys take the extra passes that distribute a key across tasks. Exact duplicates
        cannot be distributed, so rows with skewed keys are deduplicated first.
        """
        match = partial(with_outcome_within, spec=self._spec, days=self._days)
        non_skewed = match(
            requests.filter(~is_skewed), outcomes.filter(~is_skewed), large=False
        )
        skewed = match(
            requests.filter(is_skewed).distinct(), outcomes.filter(is_skewed).distinct()
        )
        return non_skewed.unionByName(skewed)


def _keep_latest_label(rows: DataFrame) -> DataFrame:
    window = Window.partitionBy("request_id").orderBy(*map(desc, OUTCOME_ORDER))
    return (
        rows.withColumn("_no", row_number().over(window)).filter("_no = 1").drop("_no")
    )
