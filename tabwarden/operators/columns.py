"""Argument and schema validation, and projections that preserve column order."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from tabwarden.functions.sql import is_numeric, quote, without_nan


def require_choice(option_name: str, value: object, choices: Collection[str]) -> None:
    """Raise a ``ValueError`` listing the valid ``choices`` if ``value`` is not one of them."""
    if value not in choices:
        raise ValueError(
            f"Unknown {option_name} {value!r}; choose from: {', '.join(choices)}"
        )


def get_fields(rows: DataFrame, columns: Iterable[str]) -> list[StructField]:
    """Return schema fields by exact name, or raise a ``ValueError`` listing all missing columns."""
    fields_by_name = {field.name: field for field in rows.schema}
    columns = list(columns)
    missing_columns = [name for name in columns if name not in fields_by_name]
    if missing_columns:
        raise ValueError(f"The table lacks the columns: {', '.join(missing_columns)}")
    return [fields_by_name[name] for name in columns]


def get_numeric_fields(rows: DataFrame, columns: Iterable[str]) -> list[StructField]:
    """Like ``get_fields``, but also raise a ``ValueError`` for non-numeric columns."""
    fields = get_fields(rows, columns)
    non_numeric_columns = [field.name for field in fields if not is_numeric(field)]
    if non_numeric_columns:
        raise ValueError(
            f"These columns are not numeric: {', '.join(non_numeric_columns)}"
        )
    return fields


def set_columns(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace existing columns and append new ones in one projection, preserving column order."""
    names = dict.fromkeys([*rows.columns, *expressions])
    return rows.selectExpr(
        *(
            (
                f"{expressions[name]} AS {quote(name)}"
                if name in expressions
                else quote(name)
            )
            for name in names
        )
    )


def select_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns by exact name, including names with dots or spaces."""
    return rows.selectExpr(*(quote(field.name) for field in get_fields(rows, columns)))


def drop_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, an unknown column name raises an error."""
    dropped = {field.name for field in get_fields(rows, columns)}
    return select_columns(rows, [name for name in rows.columns if name not in dropped])


def nan_to_null(rows: DataFrame) -> DataFrame:
    return set_columns(rows, {field.name: without_nan(field) for field in rows.schema})
