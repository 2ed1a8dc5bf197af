"""Thresholds and SQL predicates for per-feature drift and the overall drift gate."""

from __future__ import annotations

from tabwarden.functions.sql import literal

# Default thresholds for a feature's p-value or distance, and for the share of drifted features.
FEATURE_THRESHOLD = 0.05
MAX_DRIFT_SHARE = 0.15


def is_significant(threshold: float) -> str:
    """Return SQL that flags drift when ``p_value <= threshold``. Null means no drift."""
    return f"coalesce(p_value <= {literal(float(threshold))}, false) AS drifted"


def exceeds_distance_threshold(distance: str, threshold: float) -> str:
    """Return SQL that flags drift when ``distance >= threshold``. Null means no drift."""
    return f"coalesce({distance} >= {literal(float(threshold))}, false) AS drifted"


def breached(max_share: float) -> str:
    """Return a SQL predicate for ``drift_share > max_share``. A share equal to the limit passes."""
    return f"(drift_share > {literal(float(max_share))})"
