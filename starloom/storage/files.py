"""Directory operations on any file system accessible through the session's Hadoop configuration."""

from __future__ import annotations

from pathlib import PurePosixPath
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem directory, used for the small-file I/O and listings that support Spark reads and writes."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(path)
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._reserved: set[str] = set()
        self.path: str = self._fs.makeQualified(root).toString()

    def _child(self, relative_path: str):
        return self._path_class(f"{self.path}/{relative_path}")

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match the glob ``pattern``."""
        matches = self._fs.globStatus(self._child(pattern)) or ()
        return sorted(
            match.getPath().toString().removeprefix(f"{self.path}/")
            for match in matches
        )

    def exists(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` exists in this directory."""
        return self._fs.exists(self._child(relative_path))

    def read_text(self, relative_path: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._child(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Atomically create a small text file, which must not already exist."""
        temp_path = self.reserve("_pending/")
        stream = self._fs.create(self._child(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            self.move(temp_path, relative_path)
        finally:
            self.remove(temp_path)

    def move(self, source_path: str, target_path: str) -> None:
        """Rename a path within this directory, failing if the target already exists."""
        target = self._child(target_path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._child(source_path), target
        ):
            raise FileExistsError(f"{self.path}/{target_path}")

    def reserve(self, prefix: str, until_exit: bool = False) -> str:
        """Reserve a unique relative path to write to; with ``until_exit``, it is deleted on application exit."""
        relative_path = f"{prefix}{uuid4().hex[:16]}"
        self._reserved.add(relative_path)
        if until_exit:
            self._fs.mkdirs(self._child(relative_path))
            self._fs.deleteOnExit(self._child(relative_path))
        return relative_path

    def is_own(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` or one of its parents was reserved by this instance."""
        path = PurePosixPath(relative_path)
        return ".." not in path.parts and not self._reserved.isdisjoint(
            map(str, (path, *path.parents))
        )

    def remove(self, relative_path: str) -> None:
        """Recursively delete a reserved path or a path under one; raise ``KeyError`` for any other path."""
        if not self.is_own(relative_path):
            raise KeyError(relative_path)
        self._reserved.discard(relative_path)
        self._fs.delete(self._child(relative_path), True)
