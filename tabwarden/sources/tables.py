"""Declared schemas for the input tables, with batch and streaming readers.

A table ``name`` is stored in the data folder as ``name.parquet``, either a file or a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tabwarden.attrition import CODED_FEATURES, STAFF
from tabwarden.functions.periods import month_start
from tabwarden.sources.csv_files import read_csv
from tabwarden.sources.exports import ExportTable
from tabwarden.sources.files import HadoopFileSystem, escape_glob
from tabwarden.spec import DatasetSpec

_FEATURES_SCHEMA = ", ".join(
    [f"{name} double" for name in STAFF.numeric]
    + [
        f"{name} {'int' if name in CODED_FEATURES else 'string'}"
        for name in STAFF.categorical
    ]
)

SCHEMAS = {
    "staff": f"employee_number bigint, attrition string, {_FEATURES_SCHEMA}",
    "export_lines": "file_name string, line_no bigint, line_text string",
    "live_rows": (
        "request_id bigint, employee_number bigint, site_code string, observed_at timestamp_ntz, "
        f"received_at timestamp_ntz, {_FEATURES_SCHEMA}"
    ),
    "outcomes": (
        "outcome_id bigint, employee_number bigint, attrition string, known_at timestamp_ntz"
    ),
    "predictions": (
        "prediction_id bigint, run_id string, employee_number bigint, scored_at timestamp_ntz, "
        "y_true int, y_pred int, y_prob double"
    ),
    "experiments": "experiment_id bigint, experiment_name string, created_at timestamp_ntz",
    "runs": (
        "run_id string, experiment_id bigint, run_name string, run_status string, "
        "started_at timestamp_ntz, ended_at timestamp_ntz"
    ),
    "run_params": "run_id string, param_key string, param_value string",
    "run_metrics": (
        "run_id string, metric_name string, metric_value double, logged_at timestamp_ntz"
    ),
    "run_requests": (
        "submission_id bigint, experiment_id bigint, submitted_at timestamp_ntz, data_path string, "
        "config_json string, sidecar "
        "array<struct<md5: string, byte_size: bigint, hash_kind: string, file_name: string>>"
    ),
    "drift_snapshots": (
        "snapshot_id bigint, run_id string, taken_at timestamp_ntz, feature_names array<string>, "
        "checks array<struct<check_type: string, feature: string, test_name: string, "
        "threshold: double, score: double>>"
    ),
}

# Maps the ``predictions`` columns to the names that the metric operators expect.
PREDICTION_COLUMN_MAPPING = {
    "y_true": "label",
    "y_pred": "prediction",
    "y_prob": "probability",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path. A name with an extension is treated as a file name."""
    return f"{data_dir.rstrip('/')}/{name}{'' if '.' in name else '.parquet'}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet or CSV file or folder, or the accepted rows of an ``ExportTable``.

    The schema comes from the data. Feature tables are read this way because, with a declared
    schema, a missing column would be indistinguishable from an all-null one.
    """
    fs = HadoopFileSystem(spark)
    if path.lower().endswith(".csv"):
        return read_csv(spark, path)
    if not path.endswith(".parquet") and fs.is_folder(path):
        if export_table := ExportTable.at(spark, path):
            return export_table.rows().drop("file_name", "line_no")
        if any(fs.find(path, "*.{csv,CSV}")):
            return read_csv(spark, path)
    return spark.read.parquet(path)


def resolve_dataset_path(spark: SparkSession, data_dir: str, spec: DatasetSpec) -> str:
    """Like ``get_table_path``, but fall back to a folder without the ``.parquet`` suffix."""
    fs = HadoopFileSystem(spark)
    folder = f"{data_dir.rstrip('/')}/{spec.table}"
    path = get_table_path(data_dir, spec.table)
    return folder if not fs.exists(path) and fs.is_folder(folder) else path


def read_dataset(spark: SparkSession, data_dir: str, spec: DatasetSpec) -> DataFrame:
    """Read the labelled table described by ``spec``."""
    return read_with_inferred_schema(spark, resolve_dataset_path(spark, data_dir, spec))


def read_live_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the production scoring requests, including duplicate deliveries."""
    return read_with_inferred_schema(spark, get_table_path(data_dir, "live_rows"))


def read_live_rows_with_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the production rows with a non-null event time and add its ``month_start``."""
    df = read_live_rows(spark, data_dir).filter("observed_at IS NOT NULL")
    return df.withColumn("month_start", month_start("observed_at"))


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical model predictions, with columns renamed for the metric operators."""
    return read_table(spark, data_dir, "predictions").withColumnsRenamed(
        PREDICTION_COLUMN_MAPPING
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    path = get_table_path(data_dir, name)
    if not HadoopFileSystem(spark).is_folder(path):
        folder, _, file_name = path.rpartition("/")
        path = f"{escape_glob(folder)}/{{{file_name}}}"
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(path)
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that does not skip files with old modification times."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
