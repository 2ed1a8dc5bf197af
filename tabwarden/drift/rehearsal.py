"""Simulate a production batch from training data to test a monitor before there is live traffic."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabwarden.drift.shifts import Shift, build_shift_expressions
from tabwarden.operators.columns import set_columns
from tabwarden.operators.missing import fill_by_type
from tabwarden.operators.sampling import (
    COPY_NO,
    IS_TEST,
    IS_TRAIN,
    SampleSelection,
    select_test_rows,
)
from tabwarden.runtime import cached, run_concurrently
from tabwarden.spec import DatasetSpec


@dataclass(frozen=True)
class DriftSimulation:
    """A train/test split (``sided``) defined by ``choice``, with ``shifts`` for the holdout set."""

    sided: DataFrame
    choice: SampleSelection
    spec: DatasetSpec
    shifts: Mapping[str, Shift]

    @property
    def sizes(self) -> dict[str, int]:
        n_holdout = self.choice.n_chosen
        return {
            "reference_rows": self.choice.n_rows - n_holdout,
            "production_rows": n_holdout,
        }

    def reference(self) -> DataFrame:
        return self.sided.filter(IS_TRAIN).drop("side", COPY_NO)

    def production(self) -> DataFrame:
        """Impute the holdout set's missing values from its own statistics, then apply the shifts."""
        holdout_df = self.sided.filter(IS_TEST)
        key_columns = [*self.choice.key, COPY_NO]
        tasks = [
            lambda: fill_by_type(holdout_df, self.spec.features),
            lambda: build_shift_expressions(
                holdout_df, self.shifts, key_columns, self.spec.random_state
            ),
        ]
        return set_columns(*run_concurrently(holdout_df.sparkSession, tasks)).drop(
            "side", COPY_NO
        )


@contextmanager
def rehearse(
    rows: DataFrame, spec: DatasetSpec, shifts: Mapping[str, Shift]
) -> Iterator[DriftSimulation]:
    """Yield a simulation over a split stratified by the raw target, cached until the block exits."""
    key_columns = spec.key or rows.columns
    selection = select_test_rows(
        rows, key_columns, spec.target, spec.test_size, spec.random_state
    )
    with cached(selection.with_side(rows)) as split_df:
        yield DriftSimulation(split_df, selection, spec, shifts)
