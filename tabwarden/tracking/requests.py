"""Log submitted run configs as flattened parameters, tagged with their data version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwarden.functions.settings import flattened
from tabwarden.operators.joins import lookup_join
from tabwarden.sources.published import VersionedFolder

_FILE_NAME_EXPR = "substring_index(data_path, '/', -1)"
_CHECKSUM_EXPR = f"get(filter(sidecar, note -> note.file_name = {_FILE_NAME_EXPR} AND note.md5 != ''), 0).md5"
_DATA_VERSION_PARAMS_EXPR = """map(
    'data_version', coalesce(checksum, file_name),
    'data_version_source', if(checksum IS NULL, 'file_name', 'dvc_md5'))"""

_REQUEST_LOG_SCHEMA = (
    "submission_id bigint, param_key string, param_value string, config_json string, "
    "experiment_id bigint"
)


def extract_request_parameters(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests and flatten each config into one row per parameter.

    The data version is the data file's checksum from the sidecar, falling back to the file name.
    It overrides any data version set in the config. A request whose config is not a JSON object
    produces a single row with a null ``param_key`` and the invalid ``config_json``.
    """
    deduplicated_df = requests_df.selectExpr(
        "submission_id",
        "experiment_id",
        "config_json",
        f"{_FILE_NAME_EXPR} AS file_name",
        f"{_CHECKSUM_EXPR} AS checksum",
    ).distinct()
    user_params_expr = "map_filter(settings, (key, value) -> key NOT IN ('data_version', 'data_version_source'))"
    return deduplicated_df.withColumn("settings", flattened("config_json")).selectExpr(
        "submission_id",
        "experiment_id",
        f"explode_outer(map_concat({user_params_expr}, {_DATA_VERSION_PARAMS_EXPR})) AS (param_key, param_value)",
        "if(settings IS NULL, config_json, NULL) AS config_json",
    )


class RequestLog:
    """An append-only log of request parameters, partitioned by experiment."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = VersionedFolder(spark, path)

    def append(self, requests_df: DataFrame) -> None:
        """Append requests whose ``submission_id`` is not already in the log."""
        entries_df = extract_request_parameters(self._unlogged(requests_df))
        with self._folder.new_version("append") as version_dir:
            entries_df.write.partitionBy("experiment_id").parquet(version_dir)

    def parameters(self) -> DataFrame:
        valid_df = self._entries().filter("param_key IS NOT NULL")
        return valid_df.select(
            "submission_id", "experiment_id", "param_key", "param_value"
        )

    def unreadable(self) -> DataFrame:
        """Return requests whose config could not be parsed."""
        invalid_df = self._entries().filter("param_key IS NULL")
        return invalid_df.select("submission_id", "experiment_id", "config_json")

    def _unlogged(self, requests_df: DataFrame) -> DataFrame:
        if self._folder.is_empty():
            return requests_df
        logged_requests_df = self._entries().filter(
            "param_key IS NULL OR param_key = 'data_version'"
        )
        logged_ids_df = logged_requests_df.select("submission_id")
        return lookup_join(requests_df, logged_ids_df, ["submission_id"], "left_anti")

    def _entries(self) -> DataFrame:
        return self._folder.read(
            self._folder.versions(), StructType.fromDDL(_REQUEST_LOG_SCHEMA)
        )
