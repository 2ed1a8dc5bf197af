"""Row hashing for deterministic random numbers and for fingerprinting wide rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import StructField

from tabwarden.functions.sql import is_floating, literal, quote


def seeded_uniform(seed: str, key_cols: Sequence[str]) -> str:
    """Generate a uniform value in [0, 1) that depends only on the seed and the key columns.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    hash_args = ", ".join([literal(seed), *map(quote, key_cols)])
    return f"(shiftrightunsigned(xxhash64({hash_args}), 11) / {literal(2.0**53)})"


def seeded_normal(seed: str, key_cols: Sequence[str]) -> str:
    """Generate a deterministic standard normal value using the Box-Muller transform."""
    radius = seeded_uniform(f"{seed}/radius", key_cols)
    angle = seeded_uniform(f"{seed}/angle", key_cols)
    return f"(sqrt(-2 * ln(1 - {radius})) * cos(2 * pi() * {angle}))"


def hashable_row_struct(fields: Sequence[StructField]) -> str:
    """Build a struct of the fields for null-safe row hashing, treating null and NaN as equal.

    Spark's hash skips nulls, so floating-point nulls become NaN and other types get a null flag.
    """
    field_exprs = (
        (
            f"coalesce({quote(field.name)}, double('NaN'))"
            if is_floating(field)
            else f"{quote(field.name)} IS NULL, {quote(field.name)}"
        )
        for field in fields
    )
    return f"struct({', '.join(field_exprs)})"
