"""Aggregate a table into per-feature value counts, the only input a drift report needs.

Test selection, imputation and the tests themselves all run on the counts, so each column of the
table is scanned only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField

from tabwarden.functions.sql import array_of, format_numeric_code, is_numeric, literal
from tabwarden.operators.categories import UNKNOWN, summarize_category_counts
from tabwarden.operators.cells import category_counts, value_counts
from tabwarden.operators.columns import get_fields
from tabwarden.operators.ordered import is_large
from tabwarden.operators.summary import MEDIAN, Summary, summarize_counts
from tabwarden.runtime import checkpointed, run_concurrently
from tabwarden.spec import DatasetSpec


@dataclass(frozen=True)
class FeatureCounts:
    """Checkpointed ``value_counts`` of numeric and ``category_counts`` of categorical features.

    ``is_large`` is true if there are too many distinct numeric values to sort in a single task.
    """

    numeric: Sequence[StructField]
    categorical: Sequence[StructField]
    numbers: DataFrame
    categories: DataFrame
    is_large: bool

    @classmethod
    def of(cls, df: DataFrame, spec: DatasetSpec) -> FeatureCounts:
        fields = get_fields(df, spec.numeric), get_fields(df, spec.categorical)
        tasks = [
            lambda: checkpointed(value_counts(df, spec.numeric)),
            lambda: checkpointed(category_counts(df, spec.categorical)),
        ]
        numeric_df, categorical_df = run_concurrently(df.sparkSession, tasks)
        return cls(*fields, numeric_df, categorical_df, is_large(numeric_df))

    def filled(self) -> FeatureCounts:
        """Return the counts after median and mode imputation, matching ``fill_by_type``."""
        tasks = [self._filled_numbers, self._filled_categories]
        numeric_df, categorical_df = run_concurrently(self.numbers.sparkSession, tasks)
        return replace(self, numbers=numeric_df, categories=categorical_df)

    def numbers_of(self, features: Sequence[str]) -> DataFrame:
        """Return value counts for the numeric ``features``, with slots reindexed to their order."""
        return _reindex_slots(self.numbers, self.numeric, features)

    def categories_of(self, features: Sequence[str]) -> DataFrame:
        """Return category counts for ``features``, treating numeric values as category codes."""
        category_expr = f"{format_numeric_code('value')} AS category"
        codes_df = self.numbers_of(features).selectExpr("slot", category_expr, "n")
        return _reindex_slots(self.categories, self.categorical, features).unionByName(
            codes_df
        )

    def _filled_numbers(self) -> DataFrame:
        fill_values = array_of(
            _get_median_literals(self.numbers, len(self.numeric)), "double"
        )
        return _impute_missing(self.numbers, "value", fill_values)

    def _filled_categories(self) -> DataFrame:
        fields = self.categorical
        is_numeric_code = array_of(
            (literal(is_numeric(field)) for field in fields), "boolean"
        )
        codes_df = self.categories.filter(f"{is_numeric_code}[slot]")
        code_values_df = codes_df.selectExpr(
            "slot", "try_cast(category AS double) AS value", "n"
        )
        modes_df = summarize_category_counts(self.categories, fields).select(
            "slot", "mode"
        )
        tasks = [
            lambda: _get_median_literals(code_values_df, len(fields)),
            lambda: dict(modes_df.collect()),
        ]
        medians, modes = run_concurrently(code_values_df.sparkSession, tasks)
        fill_values = (
            (
                format_numeric_code(medians[slot])
                if is_numeric(field)
                else literal(modes.get(slot, UNKNOWN))
            )
            for slot, field in enumerate(fields)
        )
        return _impute_missing(
            self.categories, "category", array_of(fill_values, "string")
        )


def _reindex_slots(
    counts_df: DataFrame, fields: Sequence[StructField], features: Sequence[str]
) -> DataFrame:
    slots = [
        features.index(field.name) if field.name in features else None
        for field in fields
    ]
    if all(slot is None for slot in slots):
        return counts_df.filter("false")
    new_slot = expr(f"{array_of(map(literal, slots), 'int')}[slot]")
    return counts_df.withColumn("slot", new_slot).filter("slot IS NOT NULL")


def _get_median_literals(counts_df: DataFrame, n_slots: int) -> list[str]:
    summaries = summarize_counts(counts_df, MEDIAN)
    return [
        f"double({literal(summaries.get(slot, Summary()).median)})"
        for slot in range(n_slots)
    ]


def _impute_missing(counts_df: DataFrame, column: str, fill_values: str) -> DataFrame:
    imputed_col = expr(f"coalesce({column}, {fill_values}[slot]) AS {column}")
    return counts_df.groupBy("slot", imputed_col).agg(expr("sum(n) AS n"))
