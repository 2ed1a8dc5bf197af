"""Feature scaling for numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabwarden.functions.sql import as_number, literal
from tabwarden.operators.columns import get_numeric_fields, require_choice, set_columns
from tabwarden.operators.summary import Summary, summarize

METHODS = ("min-max", "z-score")


def scale(
    rows: DataFrame, columns: Sequence[str], method: str = "min-max"
) -> DataFrame:
    """Scale columns to [0, 1] (``min-max``) or to zero mean and unit variance (``z-score``).

    Missing values stay null, except in a constant column, which carries no information and is set
    to 0.0 in every row.
    """
    fields = get_numeric_fields(rows, columns)
    require_choice("scaling method", method, METHODS)
    summaries = summarize(rows, columns)
    scaled_exprs = {
        field.name: _scale_expr(as_number(field), summaries[field.name], method)
        for field in fields
    }
    return set_columns(rows, scaled_exprs)


def _scale_expr(value_expr: str, summary: Summary, method: str) -> str:
    if method == "min-max" and summary.count:
        offset = summary.minimum
        divisor = summary.maximum - summary.minimum
    elif method == "z-score" and summary.std is not None:
        offset, divisor = summary.mean, summary.std
    else:
        return "double(NULL)"
    return (
        f"({value_expr} - {literal(offset)}) / {literal(divisor)}" if divisor else "0D"
    )
