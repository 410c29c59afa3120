"""BPE encoding via a distributed lookup table of distinct words, and decoding via an id-to-piece lookup.

Spark splits the texts into words. Each block of documents is dictionary-encoded into its distinct words and a
layout that records the word at each position. The distinct words are shuffled to the hash-partitioned word table,
where each is encoded once for the whole corpus. The token ids are shuffled back to the blocks and joined to the
layouts by position. Each word is shuffled once per block that contains it, regardless of its frequency.

Token ids are binary values of little-endian unsigned 32-bit integers. Read them with `numpy.frombuffer(ids, "<u4")`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id, split, when
from pyspark.sql.types import StructType

from chainsift.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    flatten_binary,
    chunk_by_size,
    find_run_bounds,
    slice_batches,
)
from chainsift.llm.frames import total_text_bytes, select_texts
from chainsift.llm.parcels import pack, pack_bytewise, unpack, unpack_bytewise
from chainsift.llm.vocabulary import BroadcastVocabulary
from chainsift.session import ship_library

_BLOCK_WORDS = 1_000_000

# Shared by requests, responses and layouts. Addresses are negative for blocks, non-negative for word table partitions.
_MESSAGE_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "sender": pa.int64(),
        "sizes": pa.binary(),
        "content": pa.binary(),
    }
)
_MESSAGE_DDL = "address long, sender long, sizes binary, content binary"


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, matching `tokenizers` output without added special tokens.

    A null or empty text yields no ids. Rows are not deduplicated.
    """
    vocabulary = BroadcastVocabulary(documents.sparkSession, tokenizer_path)
    corpus = select_texts(documents)
    # A partition holds only its distinct words in memory, and their count grows far more slowly than the corpus.
    parts = int(math.cbrt(total_text_bytes(corpus) / 1000)) + 1
    # Sort so that a retried task produces the same blocks.
    words = corpus.sortWithinPartitions("doc_id", "text").select(
        "doc_id", split("text", vocabulary.get().word_separator).alias("words")
    )
    messages = words.mapInArrow(
        partial(_emit_lookup_requests, parts), _MESSAGE_DDL
    ).repartition("address")
    # spark_partition_id() blocks predicate pushdown, so both filters reuse one shuffle and the texts are split once.
    is_layout = when(spark_partition_id() >= 0, col("address") < 0)
    requests = messages.filter(~is_layout)
    layouts = messages.filter(is_layout)
    responses = requests.groupBy("address").applyInArrow(
        _make_word_lookup(vocabulary), _MESSAGE_DDL
    )
    blocks = layouts.groupBy("address").cogroup(responses.groupBy("address"))
    return blocks.applyInArrow(
        partial(_join_by_position, vocabulary.dtype), "doc_id long, ids binary"
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `ids` into a `text` column, matching `tokenizers` output with special tokens included.

    The id-to-piece table is only as large as the vocabulary, so each task does the lookup locally. Null ids yield a
    null text, and out-of-vocabulary ids are skipped. An existing `text` column is replaced; all others are kept.
    """
    ship_library(encoded.sparkSession)
    vocabulary = BroadcastVocabulary(encoded.sparkSession, tokenizer_path)
    df = encoded.drop("text")
    return df.mapInArrow(
        partial(_join_pieces, vocabulary),
        StructType(list(df.schema)).add("text", "string"),
    )


def _emit_lookup_requests(
    parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_id = -(TaskContext.get().partitionId() << 32)
    for batch in batches:
        counts = batch["words"].value_lengths().to_numpy().astype(np.int64)
        for start, stop in chunk_by_size(counts, _BLOCK_WORDS):
            block_id -= 1
            words = batch["words"][start:stop].flatten().dictionary_encode()
            distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
            partition_ids = (
                np.fromiter(map(xxhash.xxh32_intdigest, distinct_words), np.int64)
                % parts
            )
            order = np.argsort(partition_ids, kind="stable")
            sorted_words, bounds = words.dictionary.take(order), find_run_bounds(
                partition_ids[order]
            )
            requests = [
                _encode_message(partition_ids[order[a]], block_id, sorted_words[a:b])
                for a, b in pairwise(bounds)
            ]
            yield _batch(
                [
                    *requests,
                    *_build_layout_messages(
                        block_id,
                        batch["doc_id"][start:stop],
                        counts[start:stop],
                        words,
                        partition_ids,
                    ),
                ]
            )


def _build_layout_messages(
    block_id: int,
    doc_ids: pa.Array,
    counts: np.ndarray,
    words: pa.Array,
    partition_ids: np.ndarray,
) -> list[tuple]:
    """Build a block's two self-addressed messages: word counts with doc ids, and partition ids with word codes."""
    # Dictionary codes are assigned in order of first occurrence, so first occurrences can be stored as 0.
    codes = words.indices.to_numpy() + 1
    codes[np.diff(np.maximum.accumulate(codes), prepend=0) > 0] = 0
    return [
        (block_id, -2, pack([counts]), pack([doc_ids.to_numpy()])),
        (block_id, -1, pack_bytewise(partition_ids[None]), pack_bytewise(codes[None])),
    ]


def _make_word_lookup(vocabulary: BroadcastVocabulary) -> Callable:
    def lookup_words(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode and cache words new to this word table partition, and yield the token ids each block requested."""
        cached_words, cached_ids = pa.array([], pa.string()), pa.array([], pa.binary())
        for batch in slice_batches(requests, "content"):
            payloads = _decode_messages(batch)
            words = pa.concat_arrays(
                [cached_words, *(payload.view(pa.string()) for payload in payloads)]
            ).dictionary_encode()
            new_ids = vocabulary.get().encode_words(
                words.dictionary[len(cached_words) :]
            )
            bounds = len(cached_words) + sizes_to_bounds(
                [len(payload) for payload in payloads]
            )
            cached_words, cached_ids = words.dictionary, pa.concat_arrays(
                [cached_ids, new_ids]
            )
            partition_id, blocks = batch["address"][0].as_py(), zip(
                batch["sender"].to_pylist(), pairwise(bounds)
            )
            yield _batch(
                [
                    _encode_message(
                        block_id, partition_id, cached_ids.take(words.indices[a:b])
                    )
                    for block_id, (a, b) in blocks
                ]
            )

    return lookup_words


def _join_by_position(dtype: np.dtype, layout: pa.Table, answers: pa.Table) -> pa.Table:
    documents, positions = layout.sort_by("sender").to_pylist()
    [counts], [doc_ids] = unpack([documents["sizes"]], 1), unpack(
        [documents["content"]], 1
    )
    [partition_ids] = unpack_bytewise(positions["sizes"], np.int64, 1)
    [codes] = unpack_bytewise(positions["content"], np.int32, 1)
    codes[codes == 0] = np.arange(1, len(partition_ids) + 1)

    inverse_order = np.empty_like(partition_ids)
    inverse_order[np.argsort(partition_ids, kind="stable")] = np.arange(
        len(partition_ids)
    )
    encoded_words = pa.concat_arrays(_decode_messages(answers.sort_by("sender")))
    bounds, ids = flatten_binary(
        encoded_words.take(inverse_order).take(codes - 1), dtype
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "ids": to_binary_array(bounds[sizes_to_bounds(counts)], ids.astype("<u4")),
        }
    )


def _encode_message(address: int, sender: int, values: pa.Array) -> tuple:
    bounds, data = flatten_binary(values)
    return (
        address,
        sender,
        pack_bytewise(np.diff(bounds).astype(np.int32)[None]),
        zstandard.compress(data, 1),
    )


def _batch(messages: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [list(column) for column in zip(*messages)], schema=_MESSAGE_SCHEMA
    )


def _decode_messages(messages: pa.Table | pa.RecordBatch) -> list[pa.Array]:
    size_arrays = (
        unpack_bytewise(packed, np.int32, 1)[0]
        for packed in messages["sizes"].to_pylist()
    )
    buffers = (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        for packed in messages["content"].to_pylist()
    )
    return [
        to_binary_array(sizes_to_bounds(sizes), buffer)
        for sizes, buffer in zip(size_arrays, buffers)
    ]


def _join_pieces(
    shared: BroadcastVocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = shared.get()
    for batch in slice_batches(batches, "ids"):
        bounds, ids = flatten_binary(batch["ids"], "<u4")
        oov_indices = np.flatnonzero(ids >= vocabulary.size)
        bounds = bounds - np.searchsorted(oov_indices, bounds)
        ids = np.delete(ids, oov_indices)
        pieces = pa.ListArray.from_arrays(
            bounds, vocabulary.pieces.take(ids), mask=batch["ids"].is_null()
        )
        if vocabulary.has_word_ends:
            decoded = pc.binary_join(pieces, b" ").view(pa.string())
        else:
            joined = pc.binary_join(pieces, b"").to_pylist()
            decoded = pa.array(
                [
                    None if raw is None else raw.decode(errors="replace")
                    for raw in joined
                ],
                pa.string(),
            )
        yield batch.append_column("text", decoded)
