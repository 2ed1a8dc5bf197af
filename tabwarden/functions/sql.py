"""Helpers for building SQL expressions.

Wide projections are written as SQL strings, which reach the JVM in one call, whereas the Column API
needs several calls per operation. Identifiers and values are interpolated only through ``quote``
and ``literal``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

Scalar = str | int | float | bool | None

_PLAIN_TEXT_PATTERN = re.compile(r"[A-Za-z0-9 _.,&()<=%/-]*")


def quote(name: str) -> str:
    """Quote a column name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format a value as a SQL literal.

    Strings with special characters are hex-encoded to bypass escaping and variable substitution.
    """
    if value is None:
        return "NULL"
    if isinstance(value, (bool, int)):
        return str(value).upper()
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if _PLAIN_TEXT_PATTERN.fullmatch(value):
        return f"'{value}'"
    return f"string(X'{value.encode().hex()}')"


def literals(values: Iterable[Scalar]) -> str:
    """Format values as comma-separated SQL literals, for ``IN (...)`` and ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def array_of(expressions: Iterable[str], element_type: str) -> str:
    """Build an array expression that has the given element type even when it is empty."""
    return f"CAST(array({', '.join(expressions)}) AS array<{element_type}>)"


def wide_array_of(expressions: Iterable[str], element_type: str) -> str:
    """Build an array like ``array_of``, for a large number of columns.

    Whole-stage code generation would emit a single method too large for the JVM to compile. A
    higher-order function disables it, but its arguments are interpreted, so it goes in a dummy
    condition rather than wrapping the array.
    """
    return f"if(exists(array(TRUE), yes -> yes), {array_of(expressions, element_type)}, array())"


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true for each row."""
    terms = [f"if({condition}, 1, 0)" for condition in conditions] or ["0"]
    while len(terms) > 1:
        terms = [f"({' + '.join(terms[i:i + 2])})" for i in range(0, len(terms), 2)]
    return terms[0]


def is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (FloatType, DoubleType))


def without_nan(field: StructField) -> str:
    """Replace NaN with null. Spark treats NaN as a value; this library treats both as missing."""
    return (
        f"nanvl({quote(field.name)}, NULL)" if is_floating(field) else quote(field.name)
    )


def is_missing(field: StructField) -> str:
    name = quote(field.name)
    return (
        f"({name} IS NULL OR isnan({name}))"
        if is_floating(field)
        else f"({name} IS NULL)"
    )


def is_out_of_bounds(field: StructField, low: float, high: float) -> str:
    """Check whether a value is outside the inclusive bounds. Missing values yield null."""
    return f"({without_nan(field)} NOT BETWEEN {literal(low)} AND {literal(high)})"


def as_number(field: StructField) -> str:
    """Cast the column to double, with missing values as null."""
    return f"double({without_nan(field)})"


def as_category(field: StructField) -> str:
    """Cast the column to string, with missing values as null.

    A code such as 3 becomes '3' regardless of its numeric type.
    """
    value = without_nan(field)
    return format_numeric_code(value) if is_floating(field) else f"string({value})"


def format_numeric_code(number: str) -> str:
    """Format a floating-point number as a string, omitting the decimals of integral values."""
    integer_part = f"try_cast({number} AS bigint)"
    return f"if({integer_part} = {number}, string({integer_part}), string({number}))"
