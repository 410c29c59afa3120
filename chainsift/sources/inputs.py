"""Input file readers that always use an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Corrupt or missing input must fail the job, even if the cluster is configured to ignore such files.
STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}


def read_files(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or directory, failing if it is missing or unreadable."""
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(**STRICT_READ_OPTIONS)
        .load(path)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a file, or a directory and its subdirectories, processing the oldest files first."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**STRICT_READ_OPTIONS, recursiveFileLookup=True)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer treat it as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
