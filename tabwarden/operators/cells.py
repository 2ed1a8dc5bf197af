"""Unpivot tables to long format, one row per cell, so one aggregation covers many columns.

A cell's ``slot`` is the index of its column in the requested column list. Cells are always
aggregated in the stage that produces them, so they are never shuffled individually. A table with
one row per slot has only as many rows as there are columns, so it can always be broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tabwarden.functions.sql import array_of, as_category, as_number, literal, quote
from tabwarden.operators.columns import get_fields, get_numeric_fields


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to the ``keep`` columns, ``slot`` and a double ``value`` (null if missing)."""
    values_expr = array_of(map(as_number, get_numeric_fields(df, columns)), "double")
    return df.selectExpr(
        *map(quote, keep), f"posexplode({values_expr}) AS (slot, value)"
    )


def unpivot_categorical(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to the ``keep`` columns, ``slot`` and a string ``category`` (null if missing)."""
    values_expr = array_of(map(as_category, get_fields(df, columns)), "string")
    return df.selectExpr(
        *map(quote, keep), f"posexplode({values_expr}) AS (slot, category)"
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` per ``slot`` and numeric ``value``, including nulls."""
    return aggregate_by_value(
        unpivot_numeric(df, columns), ["slot"], "value", ["count(*) AS n"]
    )


def aggregate_by_value(
    cells_df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    agg_exprs: Sequence[str],
) -> DataFrame:
    """Aggregate by ``group_columns`` and the double column ``value_column``.

    Spark's fast aggregation hash map uses the low bits of its keys, which collide for all round
    doubles. Adding the value's hash as an extra grouping key cuts the runtime by about a quarter.
    """
    grouped = cells_df.groupBy(
        *group_columns, value_column, F.hash(value_column).alias("_hash")
    )
    return grouped.agg(*map(expr, agg_exprs)).drop("_hash")


def category_counts(
    df: DataFrame, columns: Sequence[str], group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the row count ``n`` per group, ``slot`` and ``category``, including nulls."""
    cells_df = unpivot_categorical(df, columns, group_columns)
    return cells_df.groupBy(*group_columns, "slot", "category").agg(
        expr("count(*) AS n")
    )


def build_slot_table(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``slot``, so a report can list every column even for an empty table."""
    return spark.range(0, len(columns), numPartitions=1).selectExpr("int(id) AS slot")


def slot_name_expr(columns: Sequence[str]) -> str:
    """Return a SQL expression that maps ``slot`` to its column name."""
    return f"{array_of(map(literal, columns), 'string')}[slot]"
