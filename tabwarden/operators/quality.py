"""Data quality checks for training data: schema, acceptance, nulls, duplicates and versioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField

from tabwarden.functions.hashing import hashable_row_struct
from tabwarden.functions.rounding import rounded_ratio
from tabwarden.functions.sql import (
    as_category,
    as_number,
    count_true,
    is_missing,
    is_numeric,
    is_out_of_bounds,
    literal,
    literals,
    quote,
)
from tabwarden.operators.columns import get_fields
from tabwarden.spec import DatasetSpec

_DIGEST_COLUMNS = ("digest_high", "digest_low")


def validate(df: DataFrame, required_columns: Sequence[str], target: str) -> None:
    """Raise if a required column is missing, the target is missing or ``df`` is empty, in order."""
    get_fields(df, required_columns)
    if target not in df.columns:
        raise ValueError(f"The table lacks the target column {target}")
    if df.isEmpty():
        raise ValueError("The table has no rows")


def run_acceptance_checks(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Check expected columns, target values and ranges in one scan, returning one row per check.

    A check on a missing or wrongly typed column fails instead of raising, so the report is always
    complete.
    """
    fields = {field.name: field for field in df.schema}
    checks = [
        ("present", name, "0L", literal(name in fields))
        for name in spec.expected_columns
    ]

    if spec.target_values and spec.target in fields:
        target = as_category(fields[spec.target])
        allowed = list(map(str, spec.target_values))
        n_invalid = f"count_if({target} NOT IN ({literals(allowed)}))"
        all_present = " AND ".join(
            f"count_if({target} = {literal(value)}) > 0" for value in allowed
        )
        checks.append(
            (
                "allowed_values",
                spec.target,
                n_invalid,
                f"{n_invalid} = 0 AND {all_present}",
            )
        )
    elif spec.target_values:
        checks.append(("allowed_values", spec.target, "0L", "false"))

    for name, (low, high) in spec.ranges.items():
        if name in fields and is_numeric(fields[name]):
            n_out_of_range = f"count_if({is_out_of_bounds(fields[name], low, high)})"
            checks.append(("range", name, n_out_of_range, f"{n_out_of_range} = 0"))
        else:
            checks.append(("range", name, "0L", "false"))
    if not checks:
        raise ValueError(
            "The data set declares no expected columns, target values or ranges"
        )

    check_structs = ", ".join(
        f"struct({literal(check)} AS check_name, {literal(column)} AS column_name, "
        f"{bad_rows} AS bad_rows, {passed} AS passed)"
        for check, column, bad_rows, passed in checks
    )
    return df.agg(expr(f"array({check_structs}) AS checks")).selectExpr(
        "inline(checks)", "forall(checks, check -> check.passed) AS accepted"
    )


def count_missing_and_duplicates(df: DataFrame) -> DataFrame:
    """Return a single row with the row, missing value and duplicate counts, using one scan.

    Duplicates are counted on row digests, so the shuffled rows stay small even for wide tables.
    """
    return compute_quality_and_version(df).drop("data_version")


def compute_quality_and_version(
    df: DataFrame, ignored_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute ``count_missing_and_duplicates`` and the ``fingerprint`` data version in one scan.

    ``ignored_columns`` are excluded from the counts but included in the data version.
    """
    fields = [field for field in df.schema if field.name not in ignored_columns]
    n_missing = f"{count_true(map(is_missing, fields))} AS n_missing"
    full_digests = [
        f"xxhash64('{half}', {hashable_row_struct(df.schema)}) AS all_{half}"
        for half in _DIGEST_COLUMNS
    ]
    version_columns = (
        [f"all_{half}" for half in _DIGEST_COLUMNS]
        if ignored_columns
        else _DIGEST_COLUMNS
    )
    null_percentage = rounded_ratio(
        "100 * sum(n_missing)", f"{len(fields)} * sum(n)", 2
    )
    return (
        _compute_row_digests(
            df, fields, n_missing, *(full_digests if ignored_columns else ())
        )
        .groupBy(*_DIGEST_COLUMNS)
        .agg(
            expr("count(*) AS n"),
            expr("sum(n_missing) AS n_missing"),
            *(
                expr(f"{_exact_sum_expr(half)} AS sum_{i}")
                for i, half in enumerate(version_columns)
            ),
        )
        .selectExpr(
            "coalesce(sum(n), 0) AS total_rows",
            "coalesce(sum(n_missing), 0) AS total_nulls",
            f"{null_percentage} AS null_percentage",
            "coalesce(sum(n - 1), 0) AS duplicate_rows",
            _data_version_expr(df, "coalesce(sum(n), 0)", "sum(sum_0)", "sum(sum_1)"),
        )
    )


def quality_report(df: DataFrame, numeric_columns: Sequence[str]) -> DataFrame:
    """Return ``count_missing_and_duplicates`` plus the min and max of each numeric column found."""
    counts_df = count_missing_and_duplicates(df)
    range_exprs = [
        f"{agg}({as_number(field)}) AS {quote(f'{field.name}_{agg}')}"
        for field in get_fields(
            df, [name for name in numeric_columns if name in df.columns]
        )
        for agg in ("min", "max")
    ]
    if not range_exprs:
        return counts_df
    combined_df = counts_df.unionByName(
        df.selectExpr(*range_exprs), allowMissingColumns=True
    )
    return combined_df.selectExpr(
        *(f"max({name}) AS {name}" for name in map(quote, combined_df.columns))
    )


def duplicate_groups(df: DataFrame, key: str) -> DataFrame:
    """Return ``first_key``, ``n_rows`` and ``n_keys`` per group of duplicates, ignoring ``key``."""
    get_fields(df, [key])
    non_key_fields = [field for field in df.schema if field.name != key]
    return (
        _compute_row_digests(df, non_key_fields, f"{quote(key)} AS key")
        .groupBy(*_DIGEST_COLUMNS)
        .agg(
            expr("min(key) AS first_key"),
            expr("count(*) AS n_rows"),
            expr("count(DISTINCT key) AS n_keys"),
        )
        .filter("n_rows > 1")
        .select("first_key", "n_rows", "n_keys")
    )


def fingerprint(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows``, ``n_columns`` and a content-based ``data_version``.

    Row digests are summed exactly. A sum is independent of row order and, unlike XOR, does not
    let duplicate rows cancel out.
    """
    return _compute_row_digests(df, df.schema).selectExpr(
        "count(*) AS n_rows",
        f"{len(df.columns)} AS n_columns",
        _data_version_expr(df, "count(*)", *map(_exact_sum_expr, _DIGEST_COLUMNS)),
    )


def _exact_sum_expr(digest_half: str) -> str:
    return f"sum(CAST({digest_half} AS decimal(28, 0)))"


def _data_version_expr(df: DataFrame, *agg_exprs: str) -> str:
    hash_input = (
        f"concat_ws('/', {literal(df.schema.simpleString())}, {', '.join(agg_exprs)})"
    )
    return f"sha2({hash_input}, 256) AS data_version"


def _compute_row_digests(
    df: DataFrame, fields: Sequence[StructField], *extra_exprs: str
) -> DataFrame:
    """Select ``extra_exprs`` and a 128-bit digest of ``fields`` for each row.

    The probability of any hash collision among a trillion distinct rows is about 1e-15.
    """
    digest_exprs = (
        f"xxhash64('{half}', _content) AS {half}" for half in _DIGEST_COLUMNS
    )
    projected_df = df.selectExpr(
        *extra_exprs, f"{hashable_row_struct(fields)} AS _content"
    )
    return projected_df.selectExpr("*", *digest_exprs).drop("_content")
