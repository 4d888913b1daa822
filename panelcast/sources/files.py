"""Utilities for small files and folders on any file system Spark supports (HDFS, object stores, local disk)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path accessed through the session's Hadoop FileSystem."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the entry names that match a glob pattern, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path, glob_filter)
        ]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        temp_file.write_text(text)
        if not self._system.rename(temp_file._path, self._path):
            raise OSError(f"Could not create {self.path}.")

    def write_text(self, text: str) -> None:
        """Write or overwrite a small file. This is not atomic, so readers may see partial content."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_temporary_child(self, name: str) -> Location:
        """Create a subfolder that is deleted when the application exits."""
        child = self / name
        if child.exists():
            raise FileExistsError(child.path)
        child._system.mkdirs(child._path)
        child._system.deleteOnExit(child._path)
        return child
