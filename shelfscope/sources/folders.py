"""Directory and small text file operations on any file system that Spark supports.

PySpark has no file system API, so this module wraps Hadoop's FileSystem API through the session's
JVM. No other module calls it directly.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._location.getName()

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """List the names of the directory's entries."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._files.getContentSummary(self._location).getLength()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._location)

    def move_to(self, target: Folder) -> None:
        """Move the directory to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[Folder]:
        """Create a temporary subdirectory that is deleted when the context exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.create()
        try:
            yield temp_dir
        finally:
            self._files.delete(temp_dir._location, True)

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small text file, or ``None`` if it does not exist."""
        file_path = self._hadoop_path(self._location, name)
        if not self._files.exists(file_path):
            return None
        stream = self._files.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new small text file atomically, by writing a temporary file and renaming it."""
        temp_path = self._hadoop_path(self._location, f"{name}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._hadoop_path(self._location, name)):
            raise OSError(f"could not write {self.path}/{name}")
