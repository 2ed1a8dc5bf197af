"""Vocabularies, modes and integer encoding for categorical columns.

Categories are handled as strings regardless of the column type. Those from numeric columns sort
numerically, and all others by code point.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructField

from tabwarden.functions.sql import (
    array_of,
    as_category,
    is_missing,
    is_numeric,
    literal,
    quote,
    wide_array_of,
)
from tabwarden.operators.cells import category_counts, slot_name_expr
from tabwarden.operators.columns import get_fields
from tabwarden.operators.joins import lookup_join
from tabwarden.operators.ordered import with_row_number
from tabwarden.runtime import (
    get_max_broadcast_rows,
    checkpointed,
    get_max_listed_categories,
    get_shard_rows,
    create_small_dataframe,
)
from tabwarden.sources.files import HadoopFileSystem

UNKNOWN = "Unknown"

_VOCABULARY_SCHEMA = "feature string, code int, category string"


@dataclass(frozen=True)
class Vocabulary:
    """Category-to-code mappings, stored as a ``table`` of ``feature``, ``code`` and ``category``.

    Codes start at 0 in ascending category order, with no limit on cardinality. The categories of
    low-cardinality columns are also collected in ``listed``, so they can be encoded without a join.
    """

    sizes: Mapping[str, int]
    modes: Mapping[str, str | None]
    table: DataFrame
    listed: Mapping[str, Sequence[str]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Vocabulary:
        spark = df.sparkSession
        fields = get_fields(df, columns)
        counts_df = checkpointed(
            category_counts(df, columns).filter("category IS NOT NULL")
        )
        summaries = summarize_category_counts(counts_df, fields).collect()
        sizes = dict.fromkeys(columns, 0) | {
            columns[row.slot]: row.n_distinct for row in summaries
        }
        modes = dict.fromkeys(columns) | {
            columns[row.slot]: row.mode for row in summaries
        }
        needs_sharding = max(sizes.values(), default=0) > get_shard_rows(spark)
        table = with_row_number(
            counts_df,
            ["slot"],
            [_numeric_category_expr(fields), "category"],
            needs_sharding,
        ).selectExpr(
            f"{slot_name_expr(columns)} AS feature",
            "int(place - 1) AS code",
            "category",
        )
        small_vocabs = _collect_small_vocabularies(table, sizes)
        if len(small_vocabs) < len(sizes):
            return cls(sizes, modes, checkpointed(table), small_vocabs)
        entries = [
            (name, *entry)
            for name in small_vocabs
            for entry in enumerate(small_vocabs[name])
        ]
        table = create_small_dataframe(spark, entries, _VOCABULARY_SCHEMA).coalesce(1)
        return cls(sizes, modes, table, small_vocabs)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        metadata = HadoopFileSystem(spark).read_json(f"{path}/modes.json")
        table = spark.read.schema(_VOCABULARY_SCHEMA).parquet(f"{path}/categories")
        return cls(
            metadata["sizes"],
            metadata["modes"],
            table,
            _collect_small_vocabularies(table, metadata["sizes"]),
        )

    def save(self, path: str) -> None:
        self.table.write.parquet(f"{path}/categories")
        metadata = {"modes": self.modes, "sizes": self.sizes}
        HadoopFileSystem(self.table.sparkSession).write_json(
            f"{path}/modes.json", metadata
        )

    @property
    def is_broadcast(self) -> bool:
        """Whether every join in ``with_codes`` is a broadcast join, so no rows are shuffled."""
        lookup_sizes = (
            size for name, size in self.sizes.items() if name not in self.listed
        )
        return all(
            size <= get_max_broadcast_rows(self.table.sparkSession)
            for size in lookup_sizes
        )

    def without(self, columns: Collection[str]) -> Vocabulary:
        sizes, modes, small_vocabs = (
            {name: value for name, value in mapping.items() if name not in columns}
            for mapping in (self.sizes, self.modes, self.listed)
        )
        return Vocabulary(
            sizes, modes, self.table.filter(col("feature").isin([*sizes])), small_vocabs
        )

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add ``_codes``, an array with each column's category code, or -1 if unknown.

        Missing values are imputed with the mode. High-cardinality columns use a broadcast join if
        the vocabulary is small enough, and otherwise a join with hot keys salted.
        """
        position_exprs, joined_df = [], df
        for slot, field in enumerate(get_fields(df, self.sizes)):
            value_expr = (
                f"coalesce({as_category(field)}, {literal(self.modes[field.name])})"
            )
            if field.name in self.listed:
                categories_expr = array_of(
                    map(literal, self.listed[field.name]), "string"
                )
                position_exprs.append(
                    f"array_position({categories_expr}, {value_expr})"
                )
            else:
                keyed_df = joined_df.selectExpr("*", f"{value_expr} AS _category")
                joined_df = self._join(keyed_df, field.name, slot)
                position_exprs.append(f"_code_{slot} + 1")
        codes_expr = wide_array_of(
            (f"coalesce({expr}, 0) - 1" for expr in position_exprs), "int"
        )
        return joined_df.selectExpr(*map(quote, df.columns), f"{codes_expr} AS _codes")

    def unknown(self, df: DataFrame) -> dict[str, str]:
        """Return per-column predicates that flag unknown categories in ``with_codes`` output."""
        return {
            field.name: f"(_codes[{slot}] < 0 AND NOT {is_missing(field)})"
            for slot, field in enumerate(get_fields(df, self.sizes))
        }

    def _join(self, df: DataFrame, feature: str, slot: int) -> DataFrame:
        feature_vocab_df = self.table.filter(col("feature") == feature)
        lookup_df = feature_vocab_df.selectExpr(
            "category AS _category", f"code AS _code_{slot}"
        )
        if self.sizes[feature] <= get_max_broadcast_rows(df.sparkSession):
            lookup_df = broadcast(lookup_df)
        elif not df.isStreaming:
            return lookup_join(df, lookup_df, ["_category"]).drop("_category")
        return df.join(lookup_df, "_category", "left").drop("_category")


def category_literal(category: str | None, field: StructField) -> str:
    """Return the category as a SQL literal cast to the column's type."""
    return f"try_cast({literal(category)} AS {field.dataType.simpleString()})"


def summarize_category_counts(
    counts_df: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    """Aggregate ``category_counts`` to one row per slot, omitting slots with only nulls.

    Columns: ``n_values``, ``n_distinct``, ``smallest`` and ``mode`` (the most frequent category,
    with ties going to the smallest).
    """
    sort_keys = f"{_numeric_category_expr(fields)}, category"
    return (
        counts_df.filter("category IS NOT NULL")
        .groupBy("slot")
        .agg(
            F.expr("sum(n) AS n_values"),
            F.expr("count(*) AS n_distinct"),
            F.expr(f"min_by(category, struct({sort_keys})) AS smallest"),
            F.expr(f"min_by(category, struct(-n, {sort_keys})) AS mode"),
        )
    )


def modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return each column's most frequent category, or None if all its values are missing."""
    if not columns:
        return {}
    summary_df = summarize_category_counts(
        category_counts(df, columns), get_fields(df, columns)
    )
    mode_by_slot = dict(summary_df.select("slot", "mode").collect())
    return {name: mode_by_slot.get(slot) for slot, name in enumerate(columns)}


def _collect_small_vocabularies(
    table: DataFrame, sizes: Mapping[str, int]
) -> dict[str, list[str]]:
    limit = get_max_listed_categories(table.sparkSession)
    small_vocabs = {name: [] for name, size in sizes.items() if size <= limit}
    for feature, _, category in sorted(
        table.filter(col("feature").isin([*small_vocabs])).collect()
    ):
        small_vocabs[feature].append(category)
    return small_vocabs


def _numeric_category_expr(fields: Sequence[StructField]) -> str:
    numeric_flags = array_of(
        (literal(is_numeric(field)) for field in fields), "boolean"
    )
    return f"if({numeric_flags}[slot], try_cast(category AS double), 0D)"
