"""Directory and small-file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A file system path or URI, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """List the directory's entry names, or return an empty list if it does not exist."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def matching(self, pattern: str) -> list[str]:
        """List the paths under this directory that match a glob pattern."""
        entries = self._files.globStatus((self / pattern)._location)
        return [entry.getPath().toString() for entry in entries or []]

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._location).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> CreatedPath:
        """Create a small file atomically. Raise `FileExistsError` if it already exists."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        target = self / name
        self.overwrite_text(temp_file.name, text)
        if target.exists() or not self._files.rename(
            temp_file._location, target._location
        ):
            raise FileExistsError(f"{target.path} was made by another writer")
        return CreatedPath(self.spark, target.path)

    def overwrite_text(self, name: str, text: str) -> None:
        """Create or overwrite a small file. Not atomic: readers may see a partial write."""
        stream = self._files.create((self / name)._location, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def fresh(self, prefix: str) -> CreatedPath:
        """Return a new unique path under this directory."""
        return CreatedPath(self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")


class CreatedPath(Folder):
    """A file or directory created by this run. Only these paths are ever deleted."""

    def remove(self) -> None:
        """Delete this path recursively."""
        self._files.delete(self._location, True)
