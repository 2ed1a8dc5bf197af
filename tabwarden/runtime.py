"""Spark session setup and runtime helpers for shared scratch space, caching and concurrency."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARD_ROWS_SETTING = "spark.tabwarden.shardRows"
LISTED_CATEGORIES_SETTING = "spark.tabwarden.listedCategories"
BROADCAST_ROWS_SETTING = "spark.tabwarden.broadcastRows"
VECTOR_FIT_ROWS_SETTING = "spark.tabwarden.vectorFitRows"


def build_session(app_name: str = "tabwarden") -> SparkSession:
    """Build the CLI's Spark session. Master, memory and partitions come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def get_shard_rows(spark: SparkSession) -> int:
    """Return the row budget for one task. Tables up to this size need no skew handling."""
    return int(spark.conf.get(SHARD_ROWS_SETTING, "300000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def target_rows_per_task(spark: SparkSession, n_rows: int) -> float:
    """Return the rows per task in a balanced shuffle, with a lower bound to avoid tiny tasks."""
    return max(n_rows / get_shuffle_partitions(spark), get_shard_rows(spark) / 10)


def get_max_listed_categories(spark: SparkSession) -> int:
    """Return the maximum column cardinality for using a list lookup instead of a join."""
    return int(spark.conf.get(LISTED_CATEGORIES_SETTING, "100"))


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow table."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, "200000"))


def get_max_vector_fit_rows(spark: SparkSession) -> int:
    """Return the maximum row count for fitting on Spark ML vectors instead of blocks."""
    return int(spark.conf.get(VECTOR_FIT_ROWS_SETTING, "300000"))


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting, because only there do all tasks see the same
    temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="tabwarden-")
    if current_dir is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint root."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the data survives executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. An already cached DataFrame is not unpersisted."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession,
    tasks: Sequence[Callable[[], Any]],
    max_workers: int | None = None,
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The threads inherit the caller's job group, so cancelling the group cancels their jobs. After a
    failure, pending tasks are cancelled.
    """
    if max_workers == 1 or len(tasks) < 2:
        return [task() for task in tasks]
    pool = ThreadPoolExecutor(max_workers or len(tasks))
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def create_arrow_table(rows: Iterable[Sequence[Any]], schema_ddl: str) -> pa.Table:
    """Create an Arrow table from rows and a DDL schema such as ``"name string, size bigint"``."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a small number of Python rows.

    Using Arrow embeds the data in the query plan, so the optimizer knows its size.
    """
    return spark.createDataFrame(create_arrow_table(rows, schema_ddl), schema_ddl)
