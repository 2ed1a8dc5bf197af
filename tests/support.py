"""Shared test helpers: Spark session setup, table I/O, and result comparison against DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwarden.attrition import SUITE
from tabwarden.models.suite import Suite, merge_settings
from tabwarden.sources.files import HadoopFileSystem
from tabwarden.sources.tables import SCHEMAS

Record = dict[str, Any]

# Low thresholds that force small test datasets through the large-scale code paths.
LARGE_SCALE_CONF = {
    "spark.tabwarden.shardRows": "40",
    "spark.tabwarden.broadcastRows": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# A model suite scaled down for the roughly 1,000 rows of ``made_up.make_learnable_tables``.
_SMALL_ENSEMBLES = {
    "RF": {"defaults": {"n_estimators": 30}},
    "GB": {"defaults": {"n_estimators": 6}},
}
_FEW_TRIALS = {
    "RF": ["baseline"],
    "LR": ["baseline", "balanced_classes"],
    "GB": ["baseline"],
}
SMALL_SUITE = replace(
    SUITE,
    models=merge_settings(SUITE.models, _SMALL_ENSEMBLES),
    scenarios=merge_settings(SUITE.scenarios, {"comparison": {"models": _FEW_TRIALS}}),
)


def make_suite_with_min_accuracy(accuracy: float) -> Suite:
    """Return the built-in suite with a custom accuracy threshold for logistic regression."""
    overrides = {"LR": {"defaults": {"metrics": {"accuracy": accuracy}}}}
    return replace(SUITE, models=merge_settings(SUITE.models, overrides))


def create_local_session(tmp_dir: Path) -> SparkSession:
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_at(output: str, occurrence: int = 1) -> Iterator[None]:
    """Inject and expect a failure between writing and committing a path containing ``output``."""
    original_write = HadoopFileSystem.write
    commits = []

    def write_or_fail(fs: HadoopFileSystem, path: str, content: bytes) -> None:
        if output in path and path.endswith("_COMMITTED"):
            commits.append(path)
            if len(commits) == occurrence:
                raise OSError("stopped by the test")
        original_write(fs, path, content)

    with patch.object(HadoopFileSystem, "write", write_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the given files to verify that the block does not read them."""
    contents = {path: path.read_bytes() for path in paths}
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        path.write_bytes(content)


def append_parquet_file(
    data_dir: Path | str, table: str, rows: Sequence[Record]
) -> None:
    """Append one Parquet file to an input table. Missing columns are written as null."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / file_name)


def read_input_records(data_dir: Path | str, table: str) -> list[Record]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def collect_records(df: DataFrame) -> list[Record]:
    return [row.asDict(recursive=True) for row in df.collect()]


def column(df: DataFrame, name: str) -> list[Any]:
    return [row[name] for row in df.collect()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def run_duckdb_query(data_dir: Path | str, query: str) -> list[Record]:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        result = conn.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | Sequence[Record], expected: Sequence[Record]
) -> None:
    """Assert that rows and columns match, ignoring row order and comparing floats to 9 digits."""
    actual = collect_records(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(got) == list(
            wanted
        ), f"columns {list(got)} instead of {list(wanted)}"
        mismatches = {
            name: wanted[name] for name in got if not _is_close(got[name], wanted[name])
        }
        assert not mismatches, f"expected {mismatches} in {got}"


def pairwise_roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute the exact ROC AUC by comparing every positive-negative pair."""
    positives = [score for label, score in zip(labels, scores) if label == 1]
    negatives = [score for label, score in zip(labels, scores) if label == 0]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))


def _sort_key(row: Record) -> tuple:
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, (float, list))
    ]
    return (
        exact_values,
        [value for value in row.values() if isinstance(value, float)],
        repr(row),
    )


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return type(got) is type(wanted) and got == wanted
