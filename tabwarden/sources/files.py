"""Read and write small files, such as markers and JSON documents, on Spark's file systems."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper for a session's Hadoop file systems that resolves paths the same way as Spark."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._java_class("org.apache.hadoop.fs.Path")

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.isDirectory(hadoop_path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._open(path)
        fs.mkdirs(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._open(path)[1].toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._open(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def rename(self, path: str, new_path: str) -> None:
        """Move a file or folder within one file system. The destination must not exist."""
        (fs, source), (_, target) = self._open(path), self._open(new_path)
        if fs.exists(target) or not fs.rename(source, target):
            raise OSError(f"Cannot rename {path} to {new_path}")

    def find(self, folder: str, pattern: str) -> Iterator[str]:
        """Lazily yield the names in ``folder`` that match a glob pattern, in descending order."""
        fs, glob_path = self._open(f"{escape_glob(folder)}/{pattern}")
        statuses = fs.globStatus(glob_path) or ()
        return (status.getPath().getName() for status in reversed(statuses))

    def read(self, path: str) -> bytes:
        fs, hadoop_path = self._open(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, path: str, content: bytes) -> None:
        """Write to a hidden temporary file, then rename it so readers never see a partial write."""
        fs, target = self._open(path)
        if fs.isDirectory(target):
            raise IsADirectoryError(path)
        temp_path = self._path(target.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not fs.rename(temp_path, target):
            self._rename_over(fs, temp_path, target)

    def read_json(self, path: str) -> Any:
        return json.loads(self.read(path))

    def write_json(self, path: str, document: Any) -> None:
        self.write(path, json.dumps(document, indent=2).encode() + b"\n")

    def _java_class(self, name: str):
        return getattr(self._gateway.jvm, name)

    def _open(self, path: str):
        hadoop_path = self._path(path)
        fs = hadoop_path.getFileSystem(self._configuration)
        return fs, fs.makeQualified(hadoop_path)

    def _rename_over(self, fs, source, target) -> None:
        """Rename with overwrite, for file systems such as HDFS whose plain rename cannot."""
        rename_enum = self._java_class("org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context_class = self._java_class("org.apache.hadoop.fs.FileContext")
        context = context_class.getFileContext(fs.getUri(), self._configuration)
        context.rename(source, target, options)


def escape_glob(path: str) -> str:
    return re.sub(r"([*?\[\]{}])", r"\\\1", path)
