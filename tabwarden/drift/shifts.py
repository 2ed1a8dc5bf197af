"""Inject synthetic feature drift to verify that a drift monitor detects it.

Every change is derived from a hash of the seed and the row's key columns, so it is deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from tabwarden.functions.hashing import seeded_normal, seeded_uniform
from tabwarden.functions.sql import Scalar, literal, literals, quote
from tabwarden.operators.columns import set_columns
from tabwarden.operators.sampling import build_sample_conditions


class Shift(Protocol):
    """A transformation that shifts the distribution of one column."""

    def shifted(self, value: str, key_cols: Sequence[str], seed: str) -> str:
        """Return the SQL expression that replaces the expression ``value`` in affected rows."""


@dataclass(frozen=True)
class Multiply:
    """Multiply each value by a per-row factor drawn uniformly between ``low`` and ``high``."""

    low: float
    high: float

    def shifted(self, value: str, key_cols: Sequence[str], seed: str) -> str:
        width = literal(float(self.high - self.low))
        return f"{value} * ({literal(self.low)} + {width} * {seeded_uniform(seed, key_cols)})"


@dataclass(frozen=True)
class AddNoise:
    """Add Gaussian noise and clip the result to a minimum of ``at_least``. Nulls are preserved."""

    mean: float
    deviation: float
    at_least: float

    def shifted(self, value: str, key_cols: Sequence[str], seed: str) -> str:
        noise = f"{literal(self.mean)} + {literal(self.deviation)} * {seeded_normal(seed, key_cols)}"
        return f"if({value} IS NULL, NULL, greatest({value} + {noise}, {literal(self.at_least)}))"


@dataclass(frozen=True)
class Overwrite:
    """Overwrite an exact ``fraction`` of rows (at least one) with values drawn from ``choices``."""

    fraction: float
    choices: Sequence[Scalar]

    def shifted(self, value: str, key_cols: Sequence[str], seed: str) -> str:
        index = (
            f"int({len(self.choices)} * {seeded_uniform(f'{seed}/value', key_cols)})"
        )
        return f"array({literals(self.choices)})[{index}]"


def build_shift_expressions(
    df: DataFrame, shifts: Mapping[str, Shift], key_cols: Sequence[str], seed: int
) -> dict[str, str]:
    """Build a SQL expression per shifted column, skipping columns that are not in ``df``.

    ``key_cols`` are the columns that uniquely identify a row.
    """
    applicable = {name: shift for name, shift in shifts.items() if name in df.columns}
    expressions = {
        name: shift.shifted(quote(name), key_cols, f"{seed}/{name}")
        for name, shift in applicable.items()
    }
    cols_by_seed = {
        f"{seed}/{name}/rows": name
        for name in applicable
        if isinstance(shifts[name], Overwrite)
    }
    fractions = {
        sample_seed: shifts[name].fraction for sample_seed, name in cols_by_seed.items()
    }
    for sample_seed, condition in build_sample_conditions(
        df, key_cols, fractions
    ).items():
        name = cols_by_seed[sample_seed]
        expressions[name] = f"if({condition}, {expressions[name]}, {quote(name)})"
    return expressions


def apply_shifts(
    df: DataFrame, shifts: Mapping[str, Shift], key_cols: Sequence[str], seed: int
) -> DataFrame:
    """Shift each column independently of the others."""
    return set_columns(df, build_shift_expressions(df, shifts, key_cols, seed))
