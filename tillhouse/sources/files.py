"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop FileSystem API, so any path may be a URI on shared storage.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark writes `file:///x` in some places and `file:/x` in others.
EMPTY_AUTHORITY_PATTERN = r"^(\w+:)///"


def plain_path(uri: str) -> str:
    """Normalize a URI reported by Spark to the format returned by `FileSystemClient.qualify`."""
    return unquote(re.sub(EMPTY_AUTHORITY_PATTERN, r"\1/", uri))


def group_files_by_path(
    paths: Iterable[str], uris: Iterable[str]
) -> dict[str, list[str]]:
    """Map each qualified path to the URIs at or under it, preserving their order."""
    uris_by_path: dict[str, list[str]] = {path: [] for path in paths}
    for uri in uris:
        prefix = plain_path(uri)
        while prefix:
            if prefix in uris_by_path:
                uris_by_path[prefix].append(uri)
            prefix = prefix.rpartition("/")[0]
    return uris_by_path


def literal_path(path: str) -> str:
    """Escape glob characters in a path, since Spark treats every input path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystemClient:
    """Client for any Hadoop-compatible file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getLen()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def make_temporary_folder(self, parent: str) -> tuple[str, Callable[[], None]]:
        """Create a uniquely named directory and return its path and a cleanup callback.

        If the callback is never called, the directory is deleted when the application exits.
        """
        path = f"{parent.rstrip('/')}/tillhouse-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

        def delete_dir() -> None:
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)

        return path, delete_dir

    def _matches(self, folder: str, pattern: str) -> Sequence[JavaObject]:
        fs, hadoop_path = self._locate(f"{literal_path(folder)}/{pattern}")
        return fs.globStatus(hadoop_path) or []

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the paths under `folder` that match the glob pattern, sorted by name."""
        return [
            status.getPath().toString() for status in self._matches(folder, pattern)
        ]

    def find_last(self, folder: str, pattern: str) -> str | None:
        """Return the last match of `find`, if any, without fetching the others from the JVM."""
        matches = self._matches(folder, pattern)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a UTF-8 text file. See `create`."""
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Atomically create a small file. Raise `FileExistsError` if the path already exists."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f".{uuid.uuid4().hex}.partial")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)
