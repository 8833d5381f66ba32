"""Basic file operations for any file system that Spark can access."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on a Hadoop-compatible file system. Names are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def find(self, pattern: str) -> list[str]:
        """Return sorted relative paths matching a glob, or an empty list if the directory is missing."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(
            self._to_path(f"{escape_glob(self.path)}/{pattern}")
        )
        paths = (status.getPath().toString() for status in statuses or [])
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def is_mounted(self) -> bool:
        """Return whether the path uses the `file` scheme (a local disk or mounted network share)."""
        return self._system.getUri().getScheme() == "file"

    def is_smaller_than(self, size_bytes: int) -> bool:
        """Return whether the files under the path total less than `size_bytes`.

        Listing stops as soon as the limit is reached.
        """
        files = self._system.listFiles(self._to_path(self.path), True)
        while size_bytes > 0 and files.hasNext():
            size_bytes -= files.next().getLen()
        return size_bytes > 0

    def make_folder(self, name: str = "") -> None:
        self._system.mkdirs(self._to_path(self / name))

    def touch(self, name: str) -> None:
        self._system.create(self._to_path(self / name), False).close()

    def move(self, name: str, new_name: str) -> None:
        if not self._system.rename(
            self._to_path(self / name), self._to_path(self / new_name)
        ):
            raise OSError(f"Could not move {self / name} to {self / new_name}.")

    def remove(self, name: str) -> None:
        self._system.delete(self._to_path(self / name), True)
