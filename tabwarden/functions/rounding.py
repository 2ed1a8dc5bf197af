"""Rounding expressions that are robust to floating-point error."""

from __future__ import annotations

from tabwarden.functions.sql import literal

_FLOAT_LIMIT = 3e38


def rounded_ratio(numerator: str, denominator: str, decimals: int = 4) -> str:
    """Divide two counts with half-up rounding, or return null if the denominator is 0.

    Uses integer division, so a value just below the midpoint never rounds up.
    """
    scale = 10**decimals
    dividend = f"CAST({numerator} AS decimal(30, 0))"
    divisor = f"CAST({denominator} AS decimal(30, 0))"
    scaled_ratio = f"({2 * scale} * {dividend} + {divisor}) div (2 * {divisor})"
    return f"if({divisor} = 0, NULL, ({scaled_ratio}) / {scale}D)"


def round_to_significant_bits(value: str, bits: int) -> str:
    """Round a double to ``bits`` significant bits using Veltkamp splitting.

    The result is monotonically non-decreasing and takes fewer than ``300 * 2**bits`` distinct
    values, so it can serve as a data-independent histogram bucket. Integers up to ``2**bits`` each
    get their own bucket.
    """
    limit = literal(_FLOAT_LIMIT)
    clamp_cases = f"CASE WHEN {value} > {limit} THEN {limit} WHEN {value} < -{limit} THEN -{limit}"
    single_precision = f"double(float({clamp_cases} ELSE {value} END))"
    scaled = f"({single_precision} * {literal(2.0 ** (53 - bits) + 1)})"
    return f"({scaled} - ({scaled} - {single_precision}))"
