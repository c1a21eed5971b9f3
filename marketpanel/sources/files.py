"""File listing and small text file I/O on the session's configured file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `root`: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size of a file or folder in bytes."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target = self._path(path)
        temp_path = self._path(target.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            self._system.delete(temp_path, False)
            raise FileExistsError(path)
