"""Binary encoding, binning and one-hot encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tabwarden.functions.sql import Scalar, array_of, as_category, literal, quote
from tabwarden.operators.categories import Vocabulary, category_literal
from tabwarden.operators.cells import category_counts
from tabwarden.operators.columns import (
    drop_columns,
    get_fields,
    get_numeric_fields,
    set_columns,
)


def binary_indicator_expr(field: StructField, positive_value: Scalar) -> str:
    """Return a SQL expression that is 1 for ``positive_value`` and 0 otherwise, including nulls."""
    return f"if({quote(field.name)} = {category_literal(positive_value, field)}, 1, 0)"


def require_binary(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise a ``ValueError`` if any of the columns has more than two distinct values."""
    distinct_counts = (
        category_counts(df, columns).groupBy("slot").agg(F.count("category")).collect()
    )
    errors = [
        f"{columns[slot]} has {count}"
        for slot, count in sorted(distinct_counts)
        if count > 2
    ]
    if errors:
        raise ValueError(
            f"A binary column has at most 2 distinct values, but {', '.join(errors)}"
        )


def encode_binary(df: DataFrame, positive_values: Mapping[str, Scalar]) -> DataFrame:
    """Encode binary columns as 1 for their positive value and 0 otherwise."""
    fields = get_fields(df, positive_values)
    require_binary(df, list(positive_values))
    return set_columns(
        df,
        {
            field.name: binary_indicator_expr(field, positive_values[field.name])
            for field in fields
        },
    )


def with_bins(
    df: DataFrame, column: str, edges: Sequence[float], labels: Sequence[str]
) -> DataFrame:
    """Add ``<column>_bin``, the label of the value's [left, right) bin, or null if none matches."""
    get_numeric_fields(df, [column])
    if not labels or len(labels) != len(edges) - 1:
        raise ValueError(f"{len(edges)} edges need one label fewer, not {len(labels)}")
    if any(left >= right for left, right in pairwise(edges)):
        raise ValueError(f"The edges must increase: {list(edges)}")
    name = quote(column)
    when_clauses = " ".join(
        f"WHEN {name} >= {literal(left)} AND {name} < {literal(right)} THEN {literal(label)}"
        for (left, right), label in zip(pairwise(edges), labels)
    )
    return set_columns(df, {f"{column}_bin": f"CASE {when_clauses} END"})


@dataclass(frozen=True)
class OneHotEncoding:
    """One-hot encoding that drops each column's first category, since the others imply it.

    Indicators are named after their column and category, such as ``job_level_3``. Missing values
    are encoded as all zeros.
    """

    vocabulary: Vocabulary

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> OneHotEncoding:
        return cls(Vocabulary.fit(df, columns))

    @property
    def n_indicators(self) -> int:
        return sum(max(size - 1, 0) for size in self.vocabulary.sizes.values())

    def indicators(self) -> DataFrame:
        """Return the ``feature``, ``code``, ``category`` and ``name`` of each indicator."""
        name_expr = "concat(feature, '_', category) AS name"
        return self.vocabulary.table.filter("code > 0").selectExpr("*", name_expr)

    def sparse(self, df: DataFrame) -> DataFrame:
        """Replace the encoded columns with ``set_indicators``, the names of the active indicators.

        Expects the data that the encoding was fitted on.
        """
        columns = self.vocabulary.sizes
        first_categories = dict(
            self.vocabulary.table.filter("code = 0").drop("code").collect()
        )
        name_exprs = (
            f"concat({literal(field.name + '_')}, "
            f"nullif({as_category(field)}, {literal(first_categories.get(field.name))}))"
            for field in get_fields(df, columns)
        )
        expressions = {
            "set_indicators": f"array_compact({array_of(name_exprs, 'string')})"
        }
        return drop_columns(set_columns(df, expressions), columns)

    def wide(self, df: DataFrame) -> DataFrame:
        """Drop the encoded columns and append one 0/1 column per indicator.

        Unknown values are encoded as all zeros. The schema grows with each category, so this suits
        hundreds of categories rather than millions. Names that collide case-insensitively, as with
        'Sales' and 'sales', get a numeric suffix so that Spark can distinguish them.
        """
        fields = {field.name: field for field in get_fields(df, self.vocabulary.sizes)}
        used_names = {name.lower() for name in df.columns}
        indicator_exprs = {}
        feature_order = list(fields)
        indicators = self.indicators().collect()
        for indicator in sorted(
            indicators, key=lambda row: (feature_order.index(row.feature), row.code)
        ):
            column, suffix = indicator.name, 1
            while column.lower() in used_names:
                suffix += 1
                column = f"{indicator.name}_{suffix}"
            used_names.add(column.lower())
            indicator_exprs[column] = binary_indicator_expr(
                fields[indicator.feature], indicator.category
            )
        passthrough = [name for name in df.columns if name not in fields]
        return df.selectExpr(*map(quote, passthrough), *indicator_exprs.values()).toDF(
            *passthrough, *indicator_exprs
        )


def one_hot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One-hot encode ``columns`` using the categories present in ``df``."""
    return OneHotEncoding.fit(df, columns).wide(df)
