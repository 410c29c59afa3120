"""Path utilities for any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A Hadoop FileSystem wrapper for the operations that tables need beyond Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._hadoop()
        return fs.exists(path)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        fs, path = self._hadoop()
        fs.mkdirs(path)

    def children(self, prefix: str = "") -> list[str]:
        """List the child names that start with `prefix`, with the prefix removed, in lexicographic order."""
        fs, glob_path = (self / f"{prefix}*")._hadoop()
        matched_paths = self.spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            fs.globStatus(glob_path)
        )
        return sorted(
            entry.getName().removeprefix(prefix) for entry in matched_paths or []
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        fs, path = self._hadoop()
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def is_complete(self) -> bool:
        """Return whether the directory has the `_SUCCESS` marker from a completed `write_rows` call."""
        return (self / SUCCESS_MARKER).exists()

    def write_rows(
        self, df: DataFrame, mode: str = "errorifexists", **options: Any
    ) -> None:
        """Write a DataFrame as Parquet, followed by the `_SUCCESS` marker that `is_complete` checks."""
        marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
        df.write.mode(mode).options(**marker_options, **options).parquet(self.path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme that non-Spark libraries require."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toUri().toASCIIString()

    def write_json(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file."""
        self.write_bytes(name, json.dumps(content, indent=2).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        fs, temp_path = (self / f".{name}.draft")._hadoop()
        stream = fs.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not fs.rename(temp_path, (self / name)._hadoop()[1]):
            raise OSError(f"could not create {self.path}/{name}")

    def read_json(self, name: str) -> Any:
        """Read a JSON file written by `write_json`."""
        fs, path = (self / name)._hadoop()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _hadoop(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class TempFolder(Folder):
    """A temporary directory with a generated unique name. The library never deletes any other kind."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.path}/{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the directory."""
        fs, path = self._hadoop()
        fs.delete(path, True)
