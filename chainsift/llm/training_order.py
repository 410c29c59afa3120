"""Write a corpus's token ids as pre-shuffled training shards.

Documents are concatenated in id order and split into sequences. A keyed Feistel permutation assigns each sequence
a slot (its position in training order) without a sort or a lookup table. Each slot range is written as one file of
fixed-size records, so a trainer can read sequentially and resume from any slot by computing its offset.

The output folder contains `shard-*.bin`, an `index` table and `manifest.json`, which is written last.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, zeroifnull

from chainsift.errors import InvalidSettingsError
from chainsift.llm.arrays import (
    to_binary_array,
    flatten_binary,
    splitmix64,
    find_run_bounds,
    slice_batches,
)
from chainsift.llm.files import ensure_empty_folder, new_file, open_file
from chainsift.llm.frames import checkpoint_and_clean_shuffles, get_shuffle_partitions
from chainsift.llm.packing import (
    split_at_multiples,
    store_tokens,
    compute_stream_positions,
    select_utf8_texts,
)
from chainsift.llm.vocabulary import BroadcastVocabulary
from chainsift.operators.skew import can_broadcast, lookup_join
from chainsift.session import get_shared_dir
from chainsift.sources.folders import Folder, TempFolder

MANIFEST_FILE = "manifest.json"

_FEISTEL_ROUNDS = 8
# Approximate tokens per run. A run stores documents with consecutive ids as one row with a single stream position.
_RUN_TOKENS = 1 << 18
_INDEX_SCHEMA = "slot long, sequence_id long, shard long, byte_offset long, n_tokens long, crc32 long"


class Permutation:
    """A keyed permutation of `range(size)` that can be evaluated independently for each element.

    A Feistel network permutes the integers below the next power of four. Out-of-range results are permuted again
    (cycle-walking), which takes fewer than four iterations on average.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
        self._round_keys = np.frombuffer(
            hashlib.shake_256(key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
        )

    def slots(self, sequence_ids: np.ndarray) -> np.ndarray:
        """Map sequence ids to their slots."""
        return self._walk(sequence_ids, self._round_keys)

    def sequence_ids(self, slots: np.ndarray) -> np.ndarray:
        """Map slots back to their sequence ids."""
        return self._walk(slots, self._round_keys[::-1])

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values, pending, mask = (
            values.astype(np.uint64),
            np.arange(len(values)),
            (1 << self._half_bits) - 1,
        )
        while len(pending):
            left = values[pending] >> self._half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (splitmix64(right ^ round_key) & mask)
            values[pending] = right << self._half_bits | left
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """The manifest metadata needed to locate any slot."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int

    @property
    def n_sequences(self) -> int:
        """The number of sequences, one per slot."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_training_shards(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    key: str,
    sequence_length: int = 4096,
    shard_sequences: int = 4096,
) -> DataFrame:
    """Write the shards to a new or empty folder and return their index.

    The index has one row per `slot`, with the pre-shuffle `sequence_id`, `shard`, `byte_offset`, `n_tokens` and the
    record's `crc32`. `end_id` terminates every document and pads the final partial sequence, so a null or empty text
    yields just `end_id`. Rows are not deduplicated. Output is byte-identical for the same documents and key,
    regardless of input partitioning. Use a different key to reshuffle for another epoch.
    """
    if min(sequence_length, shard_sequences) < 1:
        raise InvalidSettingsError(
            "a sequence needs at least one token, and a shard at least one sequence"
        )
    spark = documents.sparkSession
    folder = ensure_empty_folder(spark, path)
    vocabulary = BroadcastVocabulary(spark, tokenizer_path)
    staging = TempFolder(Folder(spark, get_shared_dir(spark)))
    try:
        tokenize = partial(_tokenize, vocabulary, end_id)
        runs = select_utf8_texts(documents).mapInArrow(
            tokenize, "doc_id long, n_tokens long, ids binary"
        )
        runs = store_tokens(runs, staging.path)
        n_runs, n_tokens = runs.agg(count("*"), zeroifnull(F.sum("n_tokens"))).first()
        layout = ShardLayout(
            n_tokens, sequence_length, shard_sequences, vocabulary.dtype.str, end_id
        )
        order = Permutation(layout.n_sequences, key)

        positioned = lookup_join(
            runs,
            compute_stream_positions(runs, ["doc_id"]),
            ["row"],
            "row",
            "inner",
            lookup_rows=n_runs,
        )
        pieces = positioned.mapInArrow(
            partial(_split_into_pieces, layout, order),
            "slot long, offset long, packed binary",
        )
        if not can_broadcast(runs, n_runs):
            # The join shuffles the token ids. Checkpoint so its shuffle files and the runs can be deleted to free disk.
            pieces = checkpoint_and_clean_shuffles(pieces)
            staging.remove()
        # Slots are dense, so range partitioning needs no sampling: each task gets the same number of whole shards.
        slots_per_task = (
            layout.n_sequences // (shard_sequences * get_shuffle_partitions(pieces)) + 1
        ) * shard_sequences
        partition_id = floor(col("slot") / slots_per_task).cast("int")
        partitioned = pieces.repartitionById(
            layout.n_sequences // slots_per_task + 1, partition_id
        )
        write = partial(_write_shards, folder.uri(), layout, order)
        (folder / "index").write_rows(
            partitioned.sortWithinPartitions("slot", "offset").mapInArrow(
                write, _INDEX_SCHEMA
            )
        )
    finally:
        staging.remove()
    folder.write_json(MANIFEST_FILE, asdict(layout))
    return spark.read.schema(_INDEX_SCHEMA).parquet((folder / "index").path)


def read_sequences(uri: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield training sequences from a completed output folder, starting at `first_slot`. Does not require Spark."""
    with open_file(f"{uri}/{MANIFEST_FILE}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    slot = first_slot
    while slot < layout.n_sequences:
        shard, n_skipped = divmod(slot, layout.shard_sequences)
        with open_file(_shard_uri(uri, shard)) as shard_file:
            shard_file.seek(n_skipped * layout.stride)
            for _ in range(
                min(layout.shard_sequences - n_skipped, layout.n_sequences - slot)
            ):
                yield np.frombuffer(
                    shard_file.read(layout.stride), layout.dtype, layout.sequence_length
                )
        slot = (shard + 1) * layout.shard_sequences


def _shard_uri(uri: str, shard: int) -> str:
    return f"{uri}/shard-{shard:08d}.bin"


def _tokenize(
    vocabulary: BroadcastVocabulary, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        bounds, ids = vocabulary.get().encode_documents(batch["text"], end_id)
        doc_ids = batch["doc_id"].to_numpy()
        runs = find_run_bounds(
            doc_ids - np.arange(len(doc_ids)), bounds[:-1] // _RUN_TOKENS
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[runs[:-1]],
                "n_tokens": np.diff(bounds[runs]),
                "ids": to_binary_array(bounds[runs], ids),
            }
        )


def _split_into_pieces(
    layout: ShardLayout, order: Permutation, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Token ids have too few repeats for Spark's shuffle codec, but entropy coding cuts their size by a third.
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in slice_batches(batches, "ids"):
        bounds, ids = flatten_binary(batch["ids"], layout.dtype)
        positions = batch["position"].to_numpy()
        run_indices, starts = split_at_multiples(
            positions, np.diff(bounds), layout.sequence_length
        )
        sequence_ids, offsets = np.divmod(
            positions[run_indices] + starts, layout.sequence_length
        )
        packed = [
            compressor.compress(ids[a:b])
            for a, b in pairwise([*(bounds[run_indices] + starts), len(ids)])
        ]
        yield pa.record_batch(
            {"slot": order.slots(sequence_ids), "offset": offsets, "packed": packed}
        )


def _write_shards(
    uri: str, layout: ShardLayout, order: Permutation, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()
    padding = np.full(layout.sequence_length, layout.end_id, layout.dtype).tobytes()
    pieces = chain.from_iterable(
        zip(batch["slot"].to_pylist(), batch["packed"]) for batch in batches
    )
    for shard, shard_pieces in groupby(
        pieces, lambda piece: piece[0] // layout.shard_sequences
    ):
        token_counts, checksums = [], []
        with new_file(_shard_uri(uri, shard)) as shard_file:
            for _, slot_pieces in groupby(shard_pieces, itemgetter(0)):
                ids = b"".join(
                    decompressor.decompress(packed.as_buffer())
                    for _, packed in slot_pieces
                )
                record = ids + padding[len(ids) :]
                shard_file.write(record)
                token_counts.append(len(ids) * layout.sequence_length // layout.stride)
                checksums.append(zlib.crc32(record))
        record_indices = np.arange(len(token_counts))
        slots = shard * layout.shard_sequences + record_indices
        yield pa.record_batch(
            {
                "slot": slots,
                "sequence_id": order.sequence_ids(slots),
                "shard": np.full(len(slots), shard),
                "byte_offset": record_indices * layout.stride,
                "n_tokens": token_counts,
                "crc32": checksums,
            }
        )
