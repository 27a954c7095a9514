"""Small-file operations on any file system that Spark can access (HDFS, object stores, local)."""

from __future__ import annotations

import functools
import uuid
from typing import Any

from pyspark import SparkContext
from pyspark.sql import SparkSession


@functools.cache
def _get_hadoop_handles(context: SparkContext) -> tuple[Any, Any]:
    """Return the Hadoop ``Path`` class and configuration. PySpark has no public API for them."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


class SharedPath:
    """A path on the cluster's file system."""

    def __init__(self, spark: SparkSession, path: str):
        path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
        self._spark = spark
        self._path = path_class(path)
        self._fs = self._path.getFileSystem(hadoop_conf)
        self.path = path

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create this file with the given text. It must not already exist."""
        parent = self.path.rpartition("/")[0]
        temp_file = SharedPath(self._spark, f"{parent}/.{uuid.uuid4().hex}.tmp")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            self._fs.delete(temp_file._path, False)
            raise FileExistsError(f"{self.path} was written by another job")


class OwnedFolder(SharedPath):
    """A uniquely named directory created by this run. Only this path type supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
