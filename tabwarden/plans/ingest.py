"""Jobs that ingest raw exports and validate incoming datasets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwarden.attrition import STAFF
from tabwarden.operators.quality import run_acceptance_checks
from tabwarden.runtime import resolve_output_folder
from tabwarden.sources.csv_files import read_lines
from tabwarden.sources.exports import (
    ExportTable,
    parse_lines,
    summarize_rejections,
    validate_files,
)
from tabwarden.sources.tables import SCHEMAS, read_dataset, read_table
from tabwarden.spec import DatasetSpec

logger = logging.getLogger(__name__)


def load_staff_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Load CSV exports into a typed staff table, quarantining bad files and lines with a reason.

    Reads the export_lines table, or the files at csv_path. Files that an earlier run loaded into
    the same output are skipped. Returns all rows loaded so far.
    """
    table = get_staff_export_table(
        spark, resolve_output_folder(spark, output_dir, "staff-exports")
    )
    table.load(_read_export_lines(spark, data_dir, csv_path))
    staff_df, counts = table.rows(), table.sizes()
    logger.info(
        "The staff table has %d rows and %d columns; %d lines and %d files were rejected",
        counts.rows,
        len(staff_df.columns),
        counts.rejected_lines,
        counts.rejected_files,
    )
    return staff_df


def validate_export_files(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Report whether each export file has all features, the target and at least one data line."""
    return validate_files(
        _read_export_lines(spark, data_dir, csv_path), spec.features, spec.target
    )


def export_rejection_summary(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Dry-run a load and report the count and first line number of rejects per file and reason.

    The summary is intended as feedback for the upstream producer of the exports.
    """
    lines_df = _read_export_lines(spark, data_dir, csv_path)
    return summarize_rejections(
        parse_lines(lines_df, StructType.fromDDL(SCHEMAS["staff"]), STAFF.key)
    )


def accept_dataset(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = STAFF
) -> DataFrame:
    """Validate a dataset's columns, target values and ranges. Any violation fails the command."""
    return run_acceptance_checks(read_dataset(spark, data_dir, spec), spec)


def get_staff_export_table(spark: SparkSession, folder: str) -> ExportTable:
    """Return the export loaders' output table, which holds rows, rejects and a report per file."""
    return ExportTable(
        spark, f"{folder}/exports", StructType.fromDDL(SCHEMAS["staff"]), STAFF.key
    )


def _read_export_lines(
    spark: SparkSession, data_dir: str, csv_path: str | None
) -> DataFrame:
    return (
        read_lines(spark, csv_path)
        if csv_path
        else read_table(spark, data_dir, "export_lines")
    )
