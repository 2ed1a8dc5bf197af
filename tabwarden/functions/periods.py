"""Truncate timestamps to calendar periods. Converting to a date first avoids time zone issues."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import to_date, trunc


def month_start(timestamp_col: str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(timestamp_col), "month")


def week_start(timestamp_col: str) -> Column:
    """Return the Monday of the week."""
    return trunc(to_date(timestamp_col), "week")
