"""Publish outputs atomically.

Data is first written to a staging folder, whose name hides it from Spark's readers, and renamed
into place once complete. Reading an output path directly therefore never returns a failed job's
partial files. Nothing is deleted: replaced outputs are archived in a sibling ``_versions`` folder.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwarden.runtime import create_small_dataframe
from tabwarden.sources.files import HadoopFileSystem

_COMMIT_MARKER = "_COMMITTED"


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging folder that replaces ``path`` if the block succeeds.

    Only a previous output or an empty folder can be replaced. Concurrent writers are not supported.
    """
    fs = HadoopFileSystem(spark)
    path = path.rstrip("/")
    if fs.exists(path) and not _is_replaceable(fs, path):
        raise ValueError(f"{path} holds something other than an earlier output")
    archive_path = _get_archive_path(fs, path)
    staging_path = f"{archive_path}/draft-{uuid.uuid4().hex[:12]}"
    yield staging_path
    fs.write(f"{staging_path}/{_COMMIT_MARKER}", b"")
    if fs.exists(path):
        latest_archived = next(fs.find(archive_path, "retired-*"), "0")
        fs.rename(
            path,
            f"{archive_path}/retired-{_parse_folder_number(latest_archived) + 1:08d}",
        )
    fs.rename(staging_path, path)


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return the stored table."""
    with replacing(df.sparkSession, path) as staging_path:
        df.write.partitionBy(*partition_by).parquet(staging_path)
    return read_published(df.sparkSession, path, df.schema)


def publish_json(df: DataFrame, path: str) -> DataFrame:
    """Like ``publish``, but write JSON Lines."""
    with replacing(df.sparkSession, path) as staging_path:
        df.write.json(staging_path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path)


def read_published(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a published table. If none exists and ``schema`` is given, return an empty DataFrame.

    Unlike a direct read, this falls back to the last archived table if a job died between renames.
    """
    fs = HadoopFileSystem(spark)
    path = path.rstrip("/")
    if not fs.exists(f"{path}/{_COMMIT_MARKER}"):
        archive_path = _get_archive_path(fs, path)
        latest_archived = next(fs.find(archive_path, "retired-*"), None)
        if latest_archived is None and schema is None:
            raise FileNotFoundError(f"Nothing has been published at {path}")
        if latest_archived is None:
            return create_small_dataframe(spark, [], schema.toDDL())
        path = f"{archive_path}/{latest_archived}"
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).to(schema.toNullable())


class VersionedFolder:
    """A folder of numbered versions that all stay readable. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = HadoopFileSystem(spark)

    def newest_first(self) -> Iterator[str]:
        """Yield the paths of committed versions, newest first, checking commit markers lazily."""
        folders = (
            f"{self.path}/{name}" for name in self.files.find(self.path, "version=*")
        )
        return (
            folder
            for folder in folders
            if self.files.exists(f"{folder}/{_COMMIT_MARKER}")
        )

    def versions(self) -> list[str]:
        """Return the paths of all committed versions, oldest first."""
        return sorted(self.newest_first())

    def numbered(self, version: int) -> str:
        """Return the path of the given committed version."""
        names = self.files.find(self.path, f"version={version:08d}-*")
        folders = (f"{self.path}/{name}" for name in names)
        return next(
            folder
            for folder in folders
            if self.files.exists(f"{folder}/{_COMMIT_MARKER}")
        )

    def last_number(self) -> int:
        """Return the latest committed version number, or 0. Version numbers are consecutive."""
        return _parse_folder_number(next(self.newest_first(), "0"))

    def is_empty(self) -> bool:
        return not self.last_number()

    def current(self) -> str:
        """Return the path of the latest committed version."""
        latest = next(self.newest_first(), None)
        if latest is None:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return latest

    @contextmanager
    def new_version(self, suffix: str = "whole") -> Iterator[str]:
        """Yield a staging folder that is committed as the next version if the block succeeds."""
        write_id = uuid.uuid4().hex[:8]
        staging_path = f"{self.path}/_drafts/{write_id}"
        yield staging_path
        self.files.write(f"{staging_path}/{_COMMIT_MARKER}", b"")
        version = self.last_number() + 1
        self.files.rename(
            staging_path, f"{self.path}/version={version:08d}-{write_id}-{suffix}"
        )

    def read(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given subfolders as Parquet, or return an empty DataFrame if there are none."""
        if not folders:
            return create_small_dataframe(self.spark, [], schema.toDDL())
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*folders).drop("version").to(schema.toNullable())


class UpsertTable:
    """A keyed merge-on-read table for batch upserts. Read it with ``read``, not by its path.

    ``deduplicate`` reduces rows to one per key. It must be insensitive to row order and duplicates,
    which makes replaying a batch idempotent. A merge writes only its own rows, as a delta that is
    deduplicated against the others on read. Once there are ``compaction_threshold`` deltas, a merge
    also compacts the latest ones of similar size, so a large history is rewritten only when the
    changes have grown to a comparable size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        deduplicate: Callable[[DataFrame], DataFrame],
        compaction_threshold: int = 16,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._folder = VersionedFolder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._resolve = deduplicate
        self._fold_every = compaction_threshold
        self._partition_by = partition_by

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df``, resolving existing keys with the table's deduplication function."""
        deltas = self._parts()
        to_compact = self._foldable(deltas) if len(deltas) >= self._fold_every else []
        df = df.select(self._schema.names)
        if to_compact:
            df = df.union(self._folder.read(to_compact, self._schema))
        parent_version = _parse_folder_number(
            next(iter(deltas[len(to_compact) :]), "0")
        )
        with self._folder.new_version(f"after{parent_version}") as staging_path:
            self._resolve(df).write.partitionBy(*self._partition_by).parquet(
                staging_path
            )

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Return one row per key as of the last committed merge, optionally filtered by key."""
        deltas = self._parts()
        df = self._folder.read(deltas, self._schema)
        df = df if key_filter is None else df.filter(key_filter)
        return self._resolve(df).select(self._schema.names) if len(deltas) > 1 else df

    def _parts(self) -> list[str]:
        """Return the active delta paths, newest first. Each ends with its parent version number."""
        deltas, version = [], self._folder.last_number()
        while version:
            deltas.append(self._folder.numbered(version))
            version = int(deltas[-1].rpartition("-after")[2])
        return deltas

    def _foldable(self, deltas: Sequence[str]) -> list[str]:
        """Select deltas to compact, stopping before one over 1.5x the total size of newer ones."""
        sizes = [self._folder.files.size(delta) for delta in deltas]
        cutoffs = (i for i in range(1, len(deltas)) if sizes[i] > 1.5 * sum(sizes[:i]))
        return deltas[: next(cutoffs, len(deltas))]


def _parse_folder_number(folder: str) -> int:
    return int(re.search(r"\d+", folder.rpartition("/")[2]).group())


def _get_archive_path(fs: HadoopFileSystem, path: str) -> str:
    parent, _, name = fs.qualified(path).rpartition("/")
    return f"{parent}/_versions/{name}"


def _is_replaceable(fs: HadoopFileSystem, path: str) -> bool:
    if not fs.is_folder(path):
        return False
    return fs.exists(f"{path}/{_COMMIT_MARKER}") or not any(fs.find(path, "*"))
