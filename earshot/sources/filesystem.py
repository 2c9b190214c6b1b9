"""Small-file I/O and directory listings for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        statuses = self._hadoop.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def children(self, folder: str) -> list[str]:
        """Return the sorted paths of a folder's direct children."""
        return sorted(
            status.getPath().toString()
            for status in self._hadoop.listStatus(self._path(folder))
        )

    def size(self, path: str) -> int:
        """Return the size of a file or folder in bytes."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def signature(self, path: str) -> str:
        """Return a fingerprint (path, size, modification time) that changes when `path` is redelivered."""
        modified_time = self._hadoop.getFileStatus(
            self._path(path)
        ).getModificationTime()
        return f"{self.qualified(path)} {self.size(path)} {modified_time}"

    def remove(self, folder: str) -> None:
        """Recursively delete a folder created by the caller."""
        self._hadoop.delete(self._path(folder), True)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file created by the caller. Raise `FileExistsError` if `new_path` exists."""
        if self.exists(new_path) or not self._hadoop.rename(
            self._path(path), self._path(new_path)
        ):
            raise FileExistsError(new_path)

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if `path` exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)
