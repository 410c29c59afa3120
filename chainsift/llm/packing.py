"""Pack documents into training sequences so that similar documents share a sequence.

Each document's hashed bag of tokens is randomly projected to four dimensions. Documents are sorted by the Hilbert
index of that point, so adjacent documents are also close in space. Their token ids are then concatenated and split
into fixed-length sequences. Only the last sequence can need padding. The sort shuffles keys, not token ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from chainsift.errors import InvalidSettingsError
from chainsift.llm.arrays import (
    to_binary_array,
    flatten_binary,
    splitmix64,
    concat_ranges,
    find_run_bounds,
    slice_batches,
)
from chainsift.llm.frames import select_texts
from chainsift.llm.vocabulary import BroadcastVocabulary
from chainsift.operators.ordering import with_running_totals
from chainsift.session import new_scratch_dir

_FEATURE_BITS = 16
_DIMENSIONS = 4
_GRID_BITS = 15


def pack_by_hilbert_order(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Pack documents in Hilbert order and return one row per document piece in a sequence.

    Each document is encoded as its token ids followed by `end_id`, `doc_tokens` in total, so a null or empty text
    yields only `end_id`. A piece holds `length` tokens from index `start`, stored in `ids` as little-endian uint32,
    and is placed at `offset` in sequence `sequence_id`. Ties on `curve_key` are broken by `doc_id`, and duplicate
    rows are packed separately. The result does not depend on how the input is partitioned.
    """
    if sequence_length < 1:
        raise InvalidSettingsError("a sequence needs at least one token")
    spark = documents.sparkSession
    vocabulary = BroadcastVocabulary(spark, tokenizer_path)
    tokenized = select_utf8_texts(documents).mapInArrow(
        partial(_tokenize_with_hilbert_keys, vocabulary, end_id, seed),
        "doc_id long, curve_key long, n_tokens long, ids binary",
    )
    tokens = store_tokens(tokenized, new_scratch_dir(spark))
    with_positions = tokens.drop("n_tokens").join(
        compute_stream_positions(tokens, ["curve_key", "doc_id"]).hint("shuffle_hash"),
        "row",
    )
    return with_positions.mapInArrow(
        partial(_split_into_pieces, vocabulary.dtype, sequence_length),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, curve_key long, "
        "ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`.

    Each row has the sequence's `ids`, its `n_tokens` before padding, and the `doc_ids` and `offsets` of its pieces.
    A short sequence is padded to `sequence_length`, unless its own length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("of"),
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - col("n_tokens")
    )
    parts = concat(
        col("of.ids"),
        array_repeat(lit(pad_id.to_bytes(4, "little")), pad_length.cast("int")),
    )
    return sequences.select(
        "sequence_id",
        aggregate(parts, lit(b""), lambda acc, part: concat(acc, part)).alias("ids"),
        "n_tokens",
        col("of.doc_id").alias("doc_ids"),
        col("of.offset").alias("offsets"),
    )


def select_utf8_texts(documents: DataFrame) -> DataFrame:
    """Apply `select_texts` and replace invalid UTF-8 bytes with the Unicode replacement character."""
    return select_texts(documents).withColumn("text", make_valid_utf8("text"))


def store_tokens(tokens: DataFrame, output_dir: str) -> DataFrame:
    """Materialise tokenised rows as Parquet with a unique `row` id, so counts can be read without the token ids."""
    with_row_ids = tokens.withColumn("row", monotonically_increasing_id())
    options = {
        "compression": "zstd",
        "parquet.enable.dictionary": "false",
        "parquet.block.size": 32 << 20,
    }
    with_row_ids.write.options(**options).parquet(output_dir)
    return tokens.sparkSession.read.schema(with_row_ids.schema).parquet(output_dir)


def compute_stream_positions(tokens: DataFrame, order_by: list[str]) -> DataFrame:
    """Return the start `position` of each stored `row` in the concatenated token stream, sorted by `order_by`."""
    sizes = tokens.select("row", "n_tokens", *order_by)
    ends = with_running_totals(
        sizes, [], [*order_by, "n_tokens", "row"], {"end": col("n_tokens")}
    )
    return ends.select("row", (col("end") - col("n_tokens")).alias("position"))


def split_at_multiples(
    positions: np.ndarray, sizes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split stream spans at every multiple of `length`. Return each piece's span index and offset in that span."""
    first_sequences = positions // length
    counts = (positions + sizes - 1) // length - first_sequences + 1
    span_indices = np.repeat(np.arange(len(sizes)), counts)
    return span_indices, np.maximum(
        concat_ranges(first_sequences, counts) * length - positions[span_indices], 0
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell. `cells` has one row of `bits`-bit coordinates per axis.

    See Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code; decode it with a running parity.
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys


def _tokenize_with_hilbert_keys(
    shared: BroadcastVocabulary,
    end_id: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    vocabulary = shared.get()
    features = (splitmix64(np.arange(vocabulary.size)) >> 64 - _FEATURE_BITS).astype(
        np.int64
    )
    projection_matrix = np.random.default_rng(seed).standard_normal(
        (_DIMENSIONS, 1 << _FEATURE_BITS)
    )
    for batch in slice_batches(batches):
        bounds, ids = vocabulary.encode_documents(batch["text"], end_id)
        points = _project(features[ids], bounds, projection_matrix)
        # Projections of a unit vector are roughly normal; this logistic function makes them roughly uniform.
        cells = ((1 << _GRID_BITS) - 1) / (1 + np.exp(-1.7 * points))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "curve_key": hilbert_keys(cells, _GRID_BITS),
                "n_tokens": np.diff(bounds),
                "ids": to_binary_array(bounds, ids),
            }
        )


def _project(
    features: np.ndarray, bounds: np.ndarray, projection_matrix: np.ndarray
) -> np.ndarray:
    """Project each document's unit vector, whose components are the square roots of relative feature frequencies."""
    keys = features + np.repeat(
        np.arange(len(bounds) - 1) << _FEATURE_BITS, np.diff(bounds)
    )
    keys.sort()
    run_bounds = find_run_bounds(keys)
    feature_ids = keys[run_bounds[:-1]] & (1 << _FEATURE_BITS) - 1
    weights = np.sqrt(np.diff(run_bounds))
    starts = np.searchsorted(run_bounds, bounds[:-1])
    sums = [
        np.add.reduceat(direction[feature_ids] * weights, starts)
        for direction in projection_matrix
    ]
    return np.array(sums) / np.sqrt(np.diff(bounds))


def _split_into_pieces(
    dtype: np.dtype, sequence_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "ids"):
        bounds, ids = flatten_binary(batch["ids"], dtype)
        positions = batch["position"].to_numpy()
        sizes = np.diff(bounds)
        doc_indices, starts = split_at_multiples(positions, sizes, sequence_length)
        piece_bounds = np.append(bounds[doc_indices] + starts, len(ids))
        sequence_ids, offsets = np.divmod(
            positions[doc_indices] + starts, sequence_length
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": np.diff(piece_bounds),
                "doc_tokens": sizes[doc_indices],
                "sequence_id": sequence_ids,
                "offset": offsets,
                "curve_key": batch["curve_key"].take(doc_indices),
                "ids": to_binary_array(piece_bounds, ids.astype("<u4")),
            }
        )
