"""Shared helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from chainsift import session
from chainsift.errors import InvalidSettingsError
from chainsift.settings import StreamingSettings
from chainsift.sources.folders import Folder
from chainsift.sources.logs import BatchLog, UpsertLog
from chainsift.sources.topics import Topic

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_POLL_SECONDS = 1


def start(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_dir: Folder,
    sinks: Sequence[BatchLog | Topic],
    streaming: StreamingSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `batch_handler` with each micro-batch and its ID. `sinks` lists the logs and topics it writes to."""
    for sink in sinks:
        if isinstance(sink, BatchLog):
            # A new checkpoint restarts batch IDs at 0, and the log would skip those batches as already committed.
            if not checkpoint_dir.exists() and sink.batches():
                raise InvalidSettingsError(
                    f"{sink.folder.path} was written under another checkpoint than {checkpoint_dir.path}"
                )
            sink.folder.create()

    writer = stream_df.writeStream.foreachBatch(batch_handler).outputMode(output_mode)
    if streaming.trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{streaming.trigger_seconds} seconds")
    return writer.option("checkpointLocation", checkpoint_dir.path).start()


def start_aggregate(
    aggregate_df: DataFrame,
    table: UpsertLog,
    checkpoint_dir: Folder,
    streaming: StreamingSettings,
) -> StreamingQuery:
    """Materialize a streaming aggregation in `table`. Spark manages the state and each batch upserts the changed rows."""

    def upsert_batch(changes_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # The batch must be evaluated to advance the state store, even if its output is already written.
            changes_df.write.format("noop").mode("append").save()
        else:
            table.append(changes_df, batch_id)

    with _use_rocksdb_state_store(aggregate_df.sparkSession):
        return start(
            aggregate_df,
            upsert_batch,
            checkpoint_dir,
            [table],
            streaming,
            output_mode="update",
        )


def start_with_new_keys(
    stream_df: DataFrame,
    keys_df: DataFrame,
    batch_handler: Callable[[DataFrame, DataFrame, int], None],
    checkpoint_dir: Folder,
    sinks: Sequence[BatchLog],
    streaming: StreamingSettings,
) -> StreamingQuery:
    """Call `batch_handler` with each micro-batch, its previously unseen keys from `keys_df`, and its ID.

    Keys are deduplicated in Spark's state store, so the lookup cost does not grow with the number of keys seen.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        checkpointed_df = session.checkpoint(batch_df)
        records_df = checkpointed_df.filter("_new IS NULL").drop("_new")
        new_keys_df = checkpointed_df.filter("_new IS NOT NULL").select("_new.*")
        batch_handler(records_df, new_keys_df, batch_id)

    distinct_keys_df = keys_df.distinct().select(struct("*").alias("_new"))
    combined_df = stream_df.unionByName(distinct_keys_df, allowMissingColumns=True)
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return start(combined_df, process_batch, checkpoint_dir, sinks, streaming)


def publish(
    messages: DataFrame, topic: Topic, batch_id: int, streaming: StreamingSettings
) -> None:
    """Publish a micro-batch of messages, also printing each payload to stdout if `streaming.echo` is set."""
    if streaming.echo:
        messages = session.checkpoint(messages)
        for message in messages.select("payload").toLocalIterator():
            sys.stdout.write(f"{message.payload}\n")
    topic.append(messages, batch_id)


def wait_for(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails or the wait is interrupted, stop the remaining queries."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store unless a provider is already configured. State never expires, so keep it off the heap."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
