"""Small-file utilities for any Hadoop-compatible file system. None of them delete files."""

from __future__ import annotations

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._system: JavaObject = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path exists and is a directory."""
        return self._system.isDirectory(self._path(path))

    def matching(self, directory: str, pattern: str) -> Iterator[str]:
        """Yield the paths that match a glob pattern, relative to ``directory`` and in descending order."""
        depth = pattern.count("/") + 1
        for status in reversed(
            self._system.globStatus(self._path(f"{literal_path(directory)}/{pattern}"))
            or []
        ):
            yield "/".join(status.getPath().toString().split("/")[-depth:])

    def read_text(self, path: str) -> str:
        """Return the content of a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file by writing to a temporary path and renaming it."""
        temp_path = self._path(path + ".draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")


def literal_path(path: str) -> str:
    """Escape Hadoop glob metacharacters in a path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
