"""Small-file I/O and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@dataclass(frozen=True)
class Location:
    """A path or URI accessed through the Hadoop FileSystem API with the session's configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def touch(self) -> None:
        """Create an empty file; fail if it already exists."""
        fs, path = self._resolve()
        fs.create(path, False).close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file; fail if it already exists."""
        fs, path = self._resolve()
        with closing(fs.create(path, False)) as stream:
            stream.write(content)

    def read_bytes(self) -> bytes:
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def rename(self, name: str) -> None:
        """Rename a file within its directory; fail if the target already exists."""
        fs, path = self._resolve()
        _, target = (
            Location(self.spark, self.uri.rpartition("/")[0]) / name
        )._resolve()
        if fs.exists(target) or not fs.rename(path, target):
            raise OSError(f"cannot rename {self.uri} to {name}")

    def make_temporary(self) -> None:
        """Create a new directory that is deleted when the Spark application exits."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self.uri)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def remove_temporary(self) -> None:
        """Delete the directory only if this application created it with ``make_temporary``."""
        fs, path = self._resolve()
        if fs.cancelDeleteOnExit(path):
            fs.delete(path, True)


class NewFolder:
    """Creates and owns a directory. The path must not already exist, so it is safe to delete."""

    def __init__(self, location: Location):
        self._system, self._path = location._resolve()
        if self._system.exists(self._path):
            raise FileExistsError(location.uri)
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
