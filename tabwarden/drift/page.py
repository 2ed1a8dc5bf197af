"""Render a drift report as a log summary or a self-contained HTML page."""

from __future__ import annotations

from collections.abc import Sequence
from html import escape

from pyspark.sql import Row

_COLUMNS = (
    "feature",
    "test_name",
    "reference_rows",
    "production_rows",
    "statistic",
    "p_value",
)
_STYLE = (
    "body{font-family:sans-serif;margin:2em}table{border-collapse:collapse}"
    "td,th{padding:.3em .8em;border-bottom:1px solid #ddd;text-align:left}"
    "tr.drifted{font-weight:bold}"
)


def sort_by_significance(report: Sequence[Row]) -> list[Row]:
    """Sort drifted features first, then by ascending p-value and descending statistic."""
    return sorted(
        report,
        key=lambda row: (
            not row.drifted,
            row.p_value or 0,
            -(row.statistic or 0),
            row.feature,
        ),
    )


def format_summary(report: Sequence[Row]) -> str:
    """Return a one-line summary of the gate status and the drifted features."""
    drifted_features = [
        row.feature for row in sort_by_significance(report) if row.drifted
    ]
    status = "failed" if report[0].exit_code else "passed"
    return (
        f"Drift gate {status}: {len(drifted_features)} of {len(report)} features drifted "
        f"({report[0].drift_share:.1%}). Strongest first: {', '.join(drifted_features) or 'none'}."
    )


def render_html_report(report: Sequence[Row]) -> str:
    """Render an HTML page with the summary followed by a table of all features."""
    header = "".join(f"<th>{name}</th>" for name in (*_COLUMNS, "verdict"))
    table_rows = []
    for row in sort_by_significance(report):
        status = "drifted" if row.drifted else "stable"
        cells = "".join(f"<td>{_format_cell(row[name])}</td>" for name in _COLUMNS)
        table_rows.append(f'<tr class="{status}">{cells}<td>{status}</td></tr>\n')
    return (
        '<!doctype html>\n<meta charset="utf-8"><title>Drift report</title>\n'
        f"<style>{_STYLE}</style>\n<h1>Drift report</h1><p>{escape(format_summary(report))}</p>\n"
        f"<table><tr>{header}</tr>\n{''.join(table_rows)}</table>\n"
    )


def _format_cell(value: object) -> str:
    if value is None:
        return ""
    return f"{value:.4g}" if isinstance(value, float) else escape(str(value))
