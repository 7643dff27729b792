"""Small file operations on any storage Spark can read: local disk, HDFS or an object store."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same in every process."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def holds_less_than(self, path: str, size: int) -> bool:
        """Return whether the files at or under `path` total less than `size` bytes. Listing stops at that limit."""
        entries = self._fs.listFiles(self._path(path), True)
        while size > 0 and entries.hasNext():
            size -= entries.next().getLen()
        return size > 0

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, or None. Only that entry is fetched from the JVM."""
        escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
        entries = self._fs.globStatus(self._path(f"{escaped_dir}/{pattern}"))
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def rename(self, source: str, target: str) -> None:
        """Rename `source` to `target`. Raises FileExistsError rather than overwriting an existing target."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, path: str) -> None:
        """Recursively delete a file or directory. Callers must only pass paths they created in this run."""
        self._fs.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        """Like `remove`, but deferred until the Spark application exits."""
        self._fs.deleteOnExit(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{posixpath.dirname(path)}/_draft-{uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, path)

    def remember(self, path: str, default_factory: Callable[[], str]) -> str:
        """Return the text at `path`, initializing the file from `default_factory` if it does not exist."""
        if not self.exists(path):
            self.create_text(path, default_factory())
        return self.read_text(path)
