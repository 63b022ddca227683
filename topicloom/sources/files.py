"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from uuid import uuid4

from pyspark.sql import SparkSession

from topicloom.sources.locations import DAY_PLACEHOLDER


class Folder:
    """A path on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted names of direct children matching a glob, or an empty list if the path is missing or a file."""
        if not self._fs.isDirectory(self._path):
            return []
        statuses = self._fs.listStatus(
            self._path, self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        )
        return sorted(status.getPath().getName() for status in statuses)

    def day_folders(self, column: str) -> dict[date, str]:
        """Return the paths of the ``<column>=YYYY-MM-DD`` partition directories, keyed by date."""
        return dated_paths(self.spark, f"{self.path}/{column}={DAY_PLACEHOLDER}")

    def write_text(self, name: str, text: str) -> None:
        stream = self._fs.create(self._path.suffix(f"/{name}"), True)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def read_text(self, name: str) -> str | None:
        """Read a small text file in this directory, or return None if it does not exist."""
        path = self._path.suffix(f"/{name}")
        if not self._fs.exists(path):
            return None
        stream = self._fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def move_files(self, target: Folder, pattern: str) -> None:
        """Move files matching a glob to another directory on the same file system, one at a time."""
        self._fs.mkdirs(target._path)
        for name in self.names(pattern):
            if not self._fs.rename(
                self._path.suffix(f"/{name}"), target._path.suffix(f"/{name}")
            ):
                raise OSError(f"could not move {self.path}/{name} to {target.path}")

    def new_child(self, prefix: str) -> Folder:
        """Create a uniquely named subdirectory."""
        child = self / f"{prefix}-{uuid4().hex}"
        child._fs.mkdirs(child._path)
        return child

    def session_child(self, prefix: str) -> Folder:
        """Create a subdirectory that is deleted when the application exits."""
        child = self.new_child(prefix)
        child._fs.deleteOnExit(child._path)
        return child

    @contextmanager
    def working_child(self, prefix: str) -> Iterator[Folder]:
        """Yield a temporary subdirectory that is deleted on success and retained on failure."""
        child = self.new_child(prefix)
        yield child
        child._fs.delete(child._path, True)


def dated_paths(spark: SparkSession, template: str) -> dict[date, str]:
    """Resolve the path template for each date whose directory or file exists, using a single listing."""
    path_prefix, _, path_suffix = template.partition(DAY_PLACEHOLDER)
    parent, _, name_prefix = path_prefix.rpartition("/")
    name_pattern = re.compile(
        re.escape(name_prefix)
        + r"(\d{4}-\d\d-\d\d)"
        + re.escape(path_suffix.partition("/")[0])
    )
    candidates = Folder(spark, parent or ".").names("*????-??-??*")
    days = [match[1] for match in map(name_pattern.fullmatch, candidates) if match]
    return {
        date.fromisoformat(day): template.replace(DAY_PLACEHOLDER, day) for day in days
    }
