"""Feature imputation and encoding, fitted on training data and applied consistently to any row."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, from_json, to_json
from pyspark.sql.types import ArrayType, StructType

from tabwarden.functions.sql import (
    array_of,
    as_number,
    count_true,
    is_missing,
    literal,
    wide_array_of,
)
from tabwarden.operators.categories import Vocabulary
from tabwarden.operators.columns import get_fields, get_numeric_fields
from tabwarden.operators.missing import medians
from tabwarden.runtime import run_concurrently, create_small_dataframe
from tabwarden.sources.files import HadoopFileSystem
from tabwarden.spec import DatasetSpec


def is_compact(examples: DataFrame) -> bool:
    """Return whether ``features`` is a ``Preprocessor.compact`` struct rather than a vector."""
    return isinstance(examples.schema["features"].dataType, StructType)


@dataclass(frozen=True)
class Preprocessor:
    """Imputation values and a category vocabulary for batch or streaming DataFrames.

    The encoded vector holds the numeric features followed by the one-hot encoded categorical
    features, each with its first category dropped. Unseen categories encode as all zeros. The
    encoding expressions require ``with_codes`` to be applied first.
    """

    medians: Mapping[str, float | None]
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, df: DataFrame, spec: DatasetSpec) -> Preprocessor:
        """Compute the medians, modes and categories of the features in ``df``."""
        tasks = [
            lambda: medians(df, spec.numeric),
            lambda: Vocabulary.fit(df, spec.categorical),
        ]
        return cls(*run_concurrently(df.sparkSession, tasks))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        return cls(
            HadoopFileSystem(spark).read_json(f"{path}/medians.json"),
            Vocabulary.load(spark, path),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write medians.json, modes.json and the 'categories' table to a new directory."""
        HadoopFileSystem(spark).write_json(f"{path}/medians.json", self.medians)
        self.vocabulary.save(path)

    @property
    def columns(self) -> list[str]:
        """The input column names."""
        return [*self.medians, *self.vocabulary.sizes]

    @property
    def spans(self) -> dict[str, range]:
        """The index range of each input column in the encoded feature vector."""
        sizes = self.vocabulary.sizes.values()
        offsets = [
            0,
            *accumulate([1] * len(self.medians) + [max(size - 1, 0) for size in sizes]),
        ]
        return dict(zip(self.columns, map(range, offsets, offsets[1:])))

    @property
    def n_entries(self) -> int:
        return sum(map(len, self.spans.values()))

    @property
    def widths(self) -> list[int]:
        """The number of one-hot indicators for each categorical column."""
        return [len(span) for _, span in self._indicator_spans()]

    def entries(self) -> DataFrame:
        """Return the ``position`` and ``name`` of each encoded feature."""
        categories_df = self.vocabulary.table
        starts = [(name, span.start) for name, span in self.spans.items()]
        starts = create_small_dataframe(
            categories_df.sparkSession, starts, "feature string, start int"
        )
        indicators_df = categories_df.filter("code > 0").join(
            broadcast(starts), "feature"
        )
        numeric_df = starts.filter(col("start") < len(self.medians))
        return numeric_df.selectExpr("start AS position", "feature AS name").union(
            indicators_df.selectExpr(
                "start + code - 1", "concat(feature, '_', category)"
            )
        )

    def without(self, columns: Collection[str]) -> Preprocessor:
        """Return a preprocessor without ``columns``, equivalent to refitting on the rest."""
        remaining_medians = {
            name: median for name, median in self.medians.items() if name not in columns
        }
        return Preprocessor(remaining_medians, self.vocabulary.without(columns))

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add category codes from the vocabulary to the raw rows."""
        return self.vocabulary.with_codes(df)

    def vector(self, df: DataFrame) -> Column:
        """Build ``features`` as a sparse Spark ML vector, imputing 0 where there is no median.

        Each row stores at most one value per input column, regardless of cardinality.
        """
        return self._vector(self._numbers(df, 0.0), "_codes")

    def compact(self, df: DataFrame) -> Column:
        """Build the ``features`` struct for block training: imputed ``numbers`` plus ``codes``."""
        return _build_compact_features(
            self._numbers(df, 0.0), "CAST(_codes AS array<smallint>)"
        )

    def compact_without(self, columns: Collection[str]) -> Column:
        """Return the compact ``features`` column with the given input columns removed."""

        def select_remaining(
            field: str, names: Collection[str], element_type: str
        ) -> str:
            indices = (i for i, name in enumerate(names) if name not in columns)
            return array_of((f"features.{field}[{i}]" for i in indices), element_type)

        numeric_expr = select_remaining("numbers", self.medians, "double")
        return _build_compact_features(
            numeric_expr, select_remaining("codes", self.vocabulary.sizes, "smallint")
        )

    def with_vectors(self, examples: DataFrame) -> DataFrame:
        """Convert ``features`` to a vector if it is in compact form."""
        if not is_compact(examples):
            return examples
        return examples.withColumn(
            "features", self._vector("features.numbers", "features.codes")
        )

    def features(self, df: DataFrame, fallback: float | None = None) -> str:
        """Return SQL for a dense ``array<double>``, imputing ``fallback`` if there is no median."""
        array_exprs = [self._numbers(df, fallback)]
        for index, span in self._indicator_spans():
            # One-hot encode by slicing a constant array of zeros with a single 1 in the middle.
            if size := len(span):
                template = f"concat(array_repeat(0D, {size - 1}), array(1D), array_repeat(0D, {size}))"
                array_exprs.append(
                    f"slice({template}, {size + 1} - greatest(_codes[{index}], 0), {size})"
                )
        return f"concat({', '.join(array_exprs)})"

    def missing_count(self, df: DataFrame) -> str:
        """Return SQL that counts the missing feature values in each row."""
        return count_true(map(is_missing, get_fields(df, self.columns)))

    def unseen_count(self, df: DataFrame) -> str:
        """Return SQL that counts the categories in each row that were not seen in training."""
        return count_true(self.vocabulary.unknown(df).values())

    def _vector(self, numeric_expr: str, codes_expr: str) -> Column:
        starts = array_of(
            (str(span.start) for _, span in self._indicator_spans()), "int"
        )
        positions = f"zip_with({codes_expr}, {starts}, (code, at) -> if(code > 0, at + code - 1, -1))"
        numeric_indices = array_of(map(str, range(len(self.medians))), "int")
        indices = f"concat({numeric_indices}, filter({positions}, at -> at >= 0))"
        ones = f"transform(filter({codes_expr}, code -> code > 0), code -> 1D)"
        vector_struct = F.expr(
            f"named_struct('type', 0, 'size', {self.n_entries}, 'indices', {indices}, "
            f"'values', concat({numeric_expr}, {ones}))"
        )
        # A JSON round trip is the only way to convert the struct to VectorUDT within the JVM.
        vector = from_json(to_json(array(vector_struct)), ArrayType(VectorUDT()))[0]
        return vector.alias(
            "features", metadata={"ml_attr": {"num_attrs": self.n_entries}}
        )

    def _indicator_spans(self) -> Sequence[tuple[int, range]]:
        return list(enumerate(list(self.spans.values())[len(self.medians) :]))

    def _numbers(self, df: DataFrame, fallback: float | None) -> str:
        """Return SQL for the array of imputed numeric features."""
        numeric_exprs = map(as_number, get_numeric_fields(df, self.medians))
        fill_values = (
            literal(fallback if median is None else median)
            for median in self.medians.values()
        )
        imputed_exprs = (
            f"coalesce({expr}, {fill_value})"
            for expr, fill_value in zip(numeric_exprs, fill_values)
        )
        return wide_array_of(imputed_exprs, "double")


def _build_compact_features(numeric_expr: str, codes_expr: str) -> Column:
    return F.expr(
        f"named_struct('numbers', {numeric_expr}, 'codes', {codes_expr})"
    ).alias("features")
