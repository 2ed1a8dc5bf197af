"""Survival functions (upper tails) for the drift tests, as SQL expressions over column names."""

from __future__ import annotations

NEGLIGIBLE_P_VALUE = 1e-9

_STIRLING_SHIFT = 10
# Denominators of the terms z^-1, z^-3, ... of Stirling's series for ln(Gamma(z)).
_STIRLING_DENOMINATORS = (12, -360, 1260, -1680, 1188)


def kolmogorov_tail(x: str) -> str:
    """Compute P(K > x) for the limiting Kolmogorov distribution by the faster-converging series."""
    small_x_series = " + ".join(
        f"exp(-pow({k} * pi() / {x}, 2) / 8)" for k in (1, 3, 5, 7)
    )
    large_x_series = " + ".join(
        f"{(-1) ** (k - 1)} * exp(-2 * pow({k} * {x}, 2))" for k in range(1, 6)
    )
    return (
        f"CASE WHEN {x} <= 0 THEN 1D WHEN {x} < 1 THEN 1 - sqrt(2 * pi()) / {x} * ({small_x_series}) "
        f"ELSE 2 * ({large_x_series}) END"
    )


def chi_square_tail(statistic: str, degrees_of_freedom: str) -> str:
    """Compute P(X > statistic) for a chi-square distribution.

    This is the regularized incomplete gamma function. It uses a power series below the mean and
    Legendre's continued fraction above it, each evaluated backward from its last term.
    """
    a = f"({degrees_of_freedom} / 2D)"
    x = f"({statistic} / 2D)"
    term_indices = f"sequence(100 + int(10 * sqrt({a})), 1, -1)"
    prefactor = f"exp({a} * ln({x}) - {x} - {_log_gamma(a)})"
    series = f"aggregate({term_indices}, 1D, (rest, k) -> 1 + rest * {x} / ({a} + k))"
    step = f"k * (k - {a}) / ({x} + 2 * k + 1 - {a} - rest)"
    continued_fraction = f"aggregate({term_indices}, 0D, (rest, k) -> {step})"
    return (
        f"CASE WHEN {x} <= 0 THEN 1D WHEN {x} < {a} + 1 THEN 1 - {prefactor} / {a} * {series} "
        f"ELSE {prefactor} / ({x} + 1 - {a} - {continued_fraction}) END"
    )


def zero_if_negligible(p_value: str) -> str:
    """Report negligible p-values as 0, since their digits are not meaningful."""
    return f"if({p_value} < {NEGLIGIBLE_P_VALUE}D, 0D, {p_value})"


def _log_gamma(a: str) -> str:
    z = f"({a} + {_STIRLING_SHIFT})"
    series = " + ".join(
        f"pow({z}, {-2 * k - 1}) / {denominator}"
        for k, denominator in enumerate(_STIRLING_DENOMINATORS)
    )
    rising_factorial = " * ".join(f"({a} + {k})" for k in range(_STIRLING_SHIFT))
    return f"(({z} - 0.5D) * ln({z}) - {z} + ln(2 * pi()) / 2 + {series} - ln({rising_factorial}))"
