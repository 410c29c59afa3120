"""JSON message topics backed by files or Kafka. Both backends expose the same schema."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from functools import partial
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftleft
from pyspark.sql.pandas.types import to_arrow_schema

from chainsift import schemas
from chainsift.errors import InvalidSettingsError
from chainsift.session import ship_library
from chainsift.settings import StreamingSettings
from chainsift.sources.folders import Folder
from chainsift.sources.inputs import stream_files
from chainsift.sources.logs import BatchLog

_PARTITION_BITS = 16
_READ_BATCH_SIZE = 4_096


class Topic(Protocol):
    """A topic whose messages have a `message_id`, a `received_at` timestamp and a JSON `payload`."""

    def subscribe(self) -> DataFrame:
        """Return the messages as a streaming DataFrame."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch of messages."""


class FileTopic(BatchLog):
    """A Parquet-backed topic that stores each published message exactly once.

    A batch's files are unordered and may be rewritten after an interruption. Once a batch is complete, a
    small manifest in `commits` lists its files, and consumers stream the manifests instead of the data files.
    """

    def __init__(
        self, folder: Folder, streaming: StreamingSettings = StreamingSettings()
    ):
        super().__init__(folder, schemas.MESSAGES)
        self._commits = folder / "commits"
        self._batches_per_trigger = streaming.max_files_per_trigger

    def subscribe(self) -> DataFrame:
        """Stream messages from the beginning, never splitting a published batch across micro-batches.

        Plain files written by an external producer have no known order, so no per-trigger limit applies to them.
        """
        if (
            not self._commits.exists()
            and not self.folder.children("batch-")
            and self.folder.size()
        ):
            return stream_files(self.spark, self.folder.path, schemas.MESSAGES)
        ship_library(self.spark)
        self._commits.create()
        manifest_df = stream_files(
            self.spark,
            self._commits.path,
            "value string",
            "text",
            self._batches_per_trigger,
        )
        read_batches = partial(
            _read_message_batches, self.folder.uri(), to_arrow_schema(self.schema)
        )
        return manifest_df.repartition(
            self.spark.sparkContext.defaultParallelism
        ).mapInArrow(read_batches, self.schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch, skipping it if it was already published."""
        super().append(
            df.withColumn("processing_seconds", lit(None).cast("double")), batch_id
        )
        batch_folder = self._batch(batch_id)
        batch_name = posixpath.basename(batch_folder.path)
        if not (self._commits / batch_name).exists():
            manifest = "".join(
                f"{batch_name}/part-{suffix}\n"
                for suffix in batch_folder.children("part-")
            )
            self._commits.write_bytes(batch_name, manifest.encode())


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. Writes are at-least-once: a restart may republish a batch."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        streaming: StreamingSettings = StreamingSettings(),
    ):
        self._spark = spark
        self._connection = {"kafka.bootstrap.servers": servers}
        self._name = name
        self._streaming = streaming

    def subscribe(self) -> DataFrame:
        """Stream messages using all cores, regardless of the topic's partition count."""
        reader = self._spark.readStream.format("kafka").options(
            **self._connection,
            subscribe=self._name,
            startingOffsets=self._streaming.starting_offsets,
            minPartitions=self._spark.sparkContext.defaultParallelism,
        )
        if self._streaming.max_offsets_per_trigger:
            reader = reader.option(
                "maxOffsetsPerTrigger", self._streaming.max_offsets_per_trigger
            )
        return messages_from_kafka(reader.load())

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Publish the payloads as unkeyed Kafka records."""
        records_df = df.select(col("payload").alias("value"))
        records_df.write.format("kafka").options(
            **self._connection, topic=self._name
        ).save()


def messages_from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. `message_id` is unique within the topic and preserves per-partition order."""
    return records_df.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
        lit(None).cast("double").alias("processing_seconds"),
    )


def open_topic(
    spark: SparkSession,
    location: str,
    streaming: StreamingSettings = StreamingSettings(),
) -> Topic:
    """Open the topic at `location`, either `kafka://host:port[,host:port]/name` or a folder path."""
    if location == "console":
        raise InvalidSettingsError(
            "the console keeps no messages; name a topic and set streaming.echo to print them too"
        )
    if not location.startswith("kafka://"):
        return FileTopic(Folder(spark, location), streaming)
    servers, _, name = location.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise InvalidSettingsError(
            f"a Kafka topic is written kafka://host:port/name, not {location}"
        )
    return KafkaTopic(spark, servers, name, streaming)


def _read_message_batches(
    folder: str, schema: pa.Schema, names: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    for name_batch in names:
        for name in name_batch["value"].to_pylist():
            with pq.ParquetFile(
                f"{path}/{name}", filesystem=fs, coerce_int96_timestamp_unit="us"
            ) as reader:
                yield from (
                    batch.cast(schema)
                    for batch in reader.iter_batches(
                        _READ_BATCH_SIZE, use_threads=False
                    )
                )
