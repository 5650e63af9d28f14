"""Folder operations on any file system that Spark can access."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A local, HDFS or object-store path, accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries that do not use Hadoop's defaults."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def modified_at(self) -> datetime | None:
        """Return the modification time in UTC, or None if the path does not exist."""
        fs, path = self._resolve()
        try:
            modified_ms = fs.getFileStatus(path).getModificationTime()
        except Py4JJavaError:
            if self.exists():
                raise
            return None
        return datetime.fromtimestamp(modified_ms / 1000, timezone.utc)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        fs, path = (self / pattern)._resolve()
        depth = pattern.count("/") + 1
        matches = (status.getPath().toString() for status in fs.globStatus(path) or [])
        return sorted("/".join(match.split("/")[-depth:]) for match in matches)

    def create(self) -> None:
        """Create the folder and any missing parents."""
        fs, path = self._resolve()
        if not fs.mkdirs(path):
            raise OSError(f"cannot create {self.path}")

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a hidden staging path that is renamed to this folder if the block succeeds.

        Readers never see partial output, and a failed attempt does not block a retry.
        """
        if self.exists():
            raise FileExistsError(self.path)
        fs, target = self._resolve()
        parent = Folder(self.spark, fs.makeQualified(target).getParent().toString())
        staging = parent / f"_pending-{uuid.uuid4().hex}"
        yield staging.path
        if self.exists() or not fs.rename(staging._resolve()[1], target):
            raise OSError(f"cannot rename {staging.path} to {self.path}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
