"""Executor-side streaming I/O for formats with no Spark data source, on any filesystem that Arrow supports."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from chainsift.errors import JobError
from chainsift.sources.folders import Folder


def ensure_empty_folder(spark: SparkSession, path: str) -> Folder:
    """Return a job's output folder, creating it if needed. A non-empty folder raises `JobError` and is not cleared."""
    folder = Folder(spark, path)
    if folder.children():
        raise JobError(f"{path} is not empty")
    folder.create()
    return folder


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading by URI or absolute local path."""
    filesystem, path = FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to `uri` on success, so failed or duplicate task attempts are safe."""
    filesystem, path = FileSystem.from_uri(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
