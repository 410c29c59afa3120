"""Spark session setup and utilities for storing intermediate results in a shared directory."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chainsift.errors import InvalidSettingsError
from chainsift.sources.folders import Folder, TempFolder

SHARED_DIR_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike legacy INT96, TIMESTAMP_MICROS has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Delete checkpoint files once no DataFrame references them. Long-running streams rely on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams rerun the same plans in every micro-batch, and these exceed the default cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_shipped_app_ids: set[str] = set()


def build_session(
    app_name: str = "chainsift", options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the defaults these jobs are tuned for. The library also runs on any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS | (options or {}))
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise InvalidSettingsError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="chainsift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/chainsift-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet so that the planner gets an accurate size estimate.

    A regular `checkpoint` inherits the size estimate of its source plan. In iterative self-joins that
    estimate is squared on every iteration, until computing it takes longer than processing the data.
    """
    path = path or new_scratch_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WorkTable:
    """An intermediate table for iterative algorithms. Only the latest version is retained."""

    def __init__(self, df: DataFrame):
        self._shared = Folder(df.sparkSession, get_shared_dir(df.sparkSession))
        self._folder = TempFolder(self._shared)
        self.rows = checkpoint_to_parquet(df, self._folder.path)

    def replace(self, df: DataFrame) -> None:
        """Replace the contents with `df`. DataFrames that read the previous version can no longer be evaluated."""
        previous_folder, self._folder = self._folder, TempFolder(self._shared)
        self.rows = checkpoint_to_parquet(df, self._folder.path)
        previous_folder.remove()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so that Python workers need no installed copy."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, module in _iter_modules(resources.files(__package__), __package__):
            archive.writestr(name, module.read_bytes())
    folder = Folder(spark, new_scratch_dir(spark))
    name = f"chainsift-{uuid.uuid4().hex}.zip"
    folder.write_bytes(name, zip_buffer.getvalue())
    sc.addPyFile((folder / name).uri())
    _shipped_app_ids.add(sc.applicationId)


def run_concurrently[T](
    spark: SparkSession, actions: Sequence[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def get_advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the AQE advisory shuffle partition size in bytes."""
    advisory_size = spark.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m"
    )
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Return a lower bound on the total storage memory of the active executors, in bytes."""
    executor_infos = spark._jsc.sc().statusTracker().getExecutorInfos()
    storage_sizes = sorted(info.totalOnHeapStorageMemory() for info in executor_infos)
    # The list includes the driver without identifying it, and the driver only caches data in local mode.
    return sum(storage_sizes[:-1] or storage_sizes)


class MemoryBudget:
    """A limit on the total memory reserved by concurrent actions."""

    def __init__(self, size: int):
        self._size = size
        self._taken = 0
        self._changed = threading.Condition()

    @contextmanager
    def reserved(self, size: int) -> Iterator[None]:
        """Block until `size` bytes are free and reserve them until exit. A request larger than the budget runs alone."""
        with self._changed:
            self._changed.wait_for(
                lambda: not self._taken or self._taken + size <= self._size
            )
            self._taken += size
        try:
            yield
        finally:
            with self._changed:
                self._taken -= size
                self._changed.notify_all()


def _iter_modules(package: Traversable, path: str) -> Iterator[tuple[str, Traversable]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
