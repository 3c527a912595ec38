"""Hadoop FileSystem helpers for small metadata files stored alongside the data."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return the path, or raise `FileNotFoundError` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")
    return path


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a path's immediate subfolders."""
    file_system, hadoop_path = locate(spark, path)
    statuses = file_system.listStatus(hadoop_path)
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def list_file_uris(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted URIs of the files directly in a folder, or of a single file."""
    file_system, hadoop_path = locate(spark, require_path(spark, path))
    statuses = (
        status for status in file_system.listStatus(hadoop_path) if status.isFile()
    )
    # Re-parse each path from its string form so the URI matches a reader's `_metadata.file_path`.
    parse_path = spark._jvm.org.apache.hadoop.fs.Path
    return sorted(
        parse_path(status.getPath().toString()).toUri().toString()
        for status in statuses
    )


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file or folder and return whether it succeeded."""
    file_system, hadoop_path = locate(spark, source)
    return file_system.rename(hadoop_path, locate(spark, target)[1])


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into memory."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


class Journal:
    """An append-only, single-writer log stored as a folder of numbered JSON files.

    Each entry is written to a hidden temporary file and then renamed, so it appears atomically.
    The folder is never listed: exponential search finds the last entry in O(log n) probes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._known = 0

    def count(self) -> int:
        """Return the number of entries."""

        def is_missing(number: int) -> bool:
            return not exists(self.spark, self._path(number))

        low, step = self._known, 1
        while not is_missing(low + step - 1):
            low, step = low + step, 2 * step
        self._known = bisect_left(range(low + step - 1), True, low, key=is_missing)
        return self._known

    def entry(self, number: int) -> dict[str, Any]:
        """Read the entry with the given zero-based number."""
        return json.loads(read_text(self.spark, self._path(number)))

    def latest(self) -> dict[str, Any] | None:
        """Return the latest entry, or None if the journal is empty."""
        count = self.count()
        return self.entry(count - 1) if count else None

    def add(self, entry: dict[str, Any]) -> None:
        """Append an entry to the journal."""
        temp_path = f"{self.folder}/.{uuid.uuid4().hex}.draft"
        write_text(self.spark, temp_path, json.dumps(entry, sort_keys=True))
        if not rename(self.spark, temp_path, self._path(self.count())):
            raise OSError(
                f"could not add an entry to {self.folder}; is another job writing there?"
            )

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:010d}.json"
