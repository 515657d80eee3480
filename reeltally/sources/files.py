"""File system operations that DataFrame readers and writers don't provide."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on whichever file system Spark would use for it: local, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def as_stream_source(self) -> str:
        """Return the path, converting a single file to a glob because file streams require a directory or glob."""
        return f"{self.path[:-1]}[{self.path[-1]}]" if self.is_file() else self.path

    def qualified(self) -> str:
        """Return the fully qualified URI, in the format Spark uses for input file paths."""
        fs, path = self._resolve()
        _, qualified_path = Location(
            self.spark, fs.makeQualified(path).toString()
        )._resolve()
        return qualified_path.toUri().toString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def new_folder(self, prefix: str) -> ManagedFolder:
        """Create a uniquely named subdirectory."""
        folder = ManagedFolder(self.spark, (self / f"{prefix}-{uuid4().hex[:12]}").path)
        folder.make_folder()
        return folder

    def touch(self) -> None:
        """Create an empty file. With no content to write, it appears atomically on every file system."""
        fs, path = self._resolve()
        fs.create(path, False).close()

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder(Location):
    """A directory created by the current run. The library never deletes any other kind of path."""

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)

    def remove_at_exit(self) -> None:
        fs, path = self._resolve()
        fs.deleteOnExit(path)
