"""Shuffle a few integers per corpus word as compressed blocks.

One row per entry would use several times the disk space of the texts and dominate the run time. Instead, a task
packs all its entries for a bucket into a single compressed row, a block, and Spark shuffles those blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, spark_partition_id

from chainsift.llm.arrays import find_run_bounds
from chainsift.llm.frames import get_shuffle_partitions

PACKED_BLOCK_SCHEMA = "address int, content binary"

# Target number of entries per bucket, limited because each bucket is processed in memory.
BUCKET_ENTRIES = 1_000_000


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length 64-bit columns using delta and zigzag encoding. Small deltas compress best."""
    deltas = np.diff(np.stack([column.view(np.int64) for column in columns]), prepend=0)
    return pack_bytewise((deltas << 1) ^ (deltas >> 63))


def unpack(payloads: Iterable[bytes], width: int) -> np.ndarray:
    """Decode payloads produced by `pack` and concatenate them into `width` signed columns."""
    parts = []
    for payload in payloads:
        zigzag = unpack_bytewise(payload, np.uint64, width)
        parts.append(np.cumsum(((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64), axis=1))
    return np.concatenate(parts, axis=1)


def pack_bytewise(columns: np.ndarray) -> bytes:
    """Compress the rows of a matrix one byte plane at a time, since the planes have different distributions."""
    planes = (
        columns.view(np.uint8)
        .reshape(*columns.shape, columns.itemsize)
        .transpose(0, 2, 1)
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=columns.nbytes)
    chunks = [
        compressor.compress(plane) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for column in planes.copy()
        for plane in column
    ]
    return b"".join([*chunks, compressor.flush()])


def unpack_bytewise(
    payload: bytes, dtype: np.typing.DTypeLike, width: int
) -> np.ndarray:
    """Decompress a `pack_bytewise` payload into the original matrix of `width` rows."""
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        width, np.dtype(dtype).itemsize, -1
    )
    items = np.empty((width, planes.shape[2], planes.shape[1]), np.uint8)
    # Copy plane by plane: a single transposed copy would move only a few bytes at a time.
    for byte_index in range(planes.shape[1]):
        items[:, :, byte_index] = planes[:, byte_index]
    return items.view(dtype)[:, :, 0]


class Buckets:
    """Partitions roughly `entries` entries of `width` integers each into buckets of bounded size.

    A task writes to at most `fan_out` addresses, which keeps blocks large. With more buckets than that, blocks are
    first shuffled to bucket groups and then split further, costing one extra shuffle per factor of `fan_out`.
    """

    def __init__(
        self,
        entries: int,
        width: int,
        bucket_entries: int = BUCKET_ENTRIES,
        fan_out: int = 2048,
    ):
        self.count = entries // bucket_entries + 1
        self.shuffles = max(math.ceil(math.log(self.count, fan_out)), 1)
        self._width = width
        self._load_entries = 2 * bucket_entries
        stage_fan_out = math.ceil(self.count ** (1 / self.shuffles))
        self._group_sizes = [
            stage_fan_out**remaining for remaining in reversed(range(self.shuffles))
        ]

    def of(self, fingerprints: np.ndarray) -> np.ndarray:
        """Map uniformly distributed unsigned fingerprints to bucket ids. The mapping is monotonic."""
        return ((fingerprints >> 32) * self.count >> 32).view(np.int64)

    def deal(self, bucket_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack entries into `PACKED_BLOCK_SCHEMA` rows to be shuffled to their buckets."""
        return _pack_blocks(bucket_ids, columns, self._group_sizes[0])

    def apply(
        self, blocks: DataFrame, func: Callable[..., pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Call `func` with the columns of each complete bucket. All entries for any one key must fit in memory."""

        def process_bucket(bucket: pa.Table) -> pa.Table:
            return pa.table(func(*unpack(bucket["content"].to_pylist(), self._width)))

        return self._delivered(blocks).applyInArrow(process_bucket, schema)

    def stream(
        self,
        blocks: DataFrame,
        func: Callable[..., Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Call `func` with each bucket as an iterator of chunks, each a matrix with a bounded number of entries.

        A typical bucket fits in one chunk. A bucket skewed by a hot key arrives in several, in no guaranteed order.
        """

        def process_bucket(
            bucket: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from func(self._loads(bucket, self._width))

        return self._delivered(blocks).applyInArrow(process_bucket, schema)

    def _delivered(self, blocks: DataFrame) -> GroupedData:
        for group_size, next_group_size in pairwise(self._group_sizes):
            blocks = self._divided(
                blocks, -(-self.count // group_size), next_group_size
            )
        return _group_by_address(blocks, self.count)

    def _divided(self, blocks: DataFrame, n_groups: int, group_size: int) -> DataFrame:
        def split_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for *columns, bucket_ids in self._loads(batches, self._width + 1):
                yield _pack_blocks(bucket_ids, columns, group_size)

        # A group need not be co-located to be split, so salting spreads a few large groups across all tasks. The
        # salt comes from the source partition id, so a retried task routes the same entries the same way.
        n_salts = max(get_shuffle_partitions(blocks) // n_groups, 1)
        salted = blocks.withColumn(
            "address", col("address") * n_salts + spark_partition_id() % n_salts
        )
        return _group_by_address(salted, n_groups * n_salts).applyInArrow(
            split_group, PACKED_BLOCK_SCHEMA
        )

    def _loads(
        self, batches: Iterator[pa.RecordBatch], width: int
    ) -> Iterator[np.ndarray]:
        buffered, n_entries = [], 0
        for payload in chain.from_iterable(
            batch["content"].to_pylist() for batch in batches
        ):
            buffered.append(payload)
            n_entries += zstandard.frame_content_size(payload) // (8 * width)
            if n_entries >= self._load_entries:
                yield unpack(buffered, width)
                buffered, n_entries = [], 0
        if buffered:
            yield unpack(buffered, width)


def _group_by_address(blocks: DataFrame, n_addresses: int) -> GroupedData:
    # Addresses are dense and evenly loaded, so round-robin assignment balances partitions better than hashing.
    return blocks.repartitionById(
        min(n_addresses, get_shuffle_partitions(blocks)), "address"
    ).groupBy("address")


def _pack_blocks(
    bucket_ids: np.ndarray, columns: Sequence[np.ndarray], group_size: int
) -> pa.RecordBatch:
    addresses = bucket_ids
    if group_size > 1:
        addresses, columns = bucket_ids // group_size, [*columns, bucket_ids]
    # Addresses span at most one fan-out, so their low 16 bits identify them and allow a linear-time radix sort.
    order = np.argsort(addresses.astype(np.uint16), kind="stable")
    addresses, columns = addresses[order].astype(np.int32), [
        column[order] for column in columns
    ]
    bounds = find_run_bounds(addresses)
    payloads = [
        pack([column[start:stop] for column in columns])
        for start, stop in pairwise(bounds)
    ]
    return pa.record_batch(
        {"address": addresses[bounds[:-1]], "content": pa.array(payloads, pa.binary())}
    )
