"""Path utilities for any file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


class SharedPath:
    """Hadoop path wrapper for file operations that Spark's readers and writers do not cover."""

    def __init__(self, spark: SparkSession, location: str | os.PathLike) -> None:
        self._spark = spark
        self._location = os.fspath(location).rstrip("/")
        self._path = self._java_class("org.apache.hadoop.fs.Path")(self._location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    def absolute(self) -> SharedPath:
        """Return the fully qualified path, including its scheme, as required by catalogs."""
        return SharedPath(
            self._spark, self._system.makeQualified(self._path).toString()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def file_count(self) -> int:
        """Count the files under this path recursively; return 1 if the path is a file."""
        return self._system.getContentSummary(self._path).getFileCount()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the folder's entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def paths(self, pattern: str) -> list[str]:
        """Return the full paths matching a glob pattern, which may span several folder levels."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of :meth:`names`, or None, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_bytes(self, content: bytes) -> None:
        """Write bytes to a new file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        self.write_bytes(text.encode())

    def move_to(self, target: SharedPath) -> None:
        """Publish a completed file or folder by renaming it to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on files or folders the caller created."""
        self._system.delete(self._path, True)

    def _matches(self, pattern: str):
        return self._system.globStatus((self / pattern)._path) or []

    def _java_class(self, name: str):
        return getattr(self._spark._jvm, name)
