"""Deduplicate passages across documents using sharded Aho-Corasick automata.

1. Fingerprint every sliding window of words to find spans that recur in later documents.
2. Extract those passages from the earlier document, so they can be matched by their actual text.
3. Hash-partition the documents into small shards. Each shard compiles the passages seen in any of its documents
   into an automaton and scans all its documents to locate every occurrence.

Each document is scanned by only one shard's automaton regardless of corpus size, and no word is removed on a
fingerprint match alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, pmod, struct, xxhash64

from chainsift.errors import InvalidSettingsError
from chainsift.llm.arrays import (
    SLICE_BYTES,
    sizes_to_bounds,
    count_per_segment,
    interval_mask,
    splitmix64,
    chunk_by_size,
    find_run_bounds,
    slice_batches,
)
from chainsift.llm.frames import (
    checkpoint_and_clean_shuffles,
    total_text_bytes,
    select_texts,
)
from chainsift.llm.parcels import PACKED_BLOCK_SCHEMA, Buckets
from chainsift.llm.words import Words
from chainsift.operators.skew import salted_join, semi_join_stored

_BYTES_PER_WORD = 6
# Long repeats are split into passages of at most this many windows, at boundaries that are the same for all copies.
_PASSAGE_WINDOWS = 1024
# An automaton uses about 60 bytes per byte of passage text. Shards over this limit build several, one at a time.
_AUTOMATON_BYTES = 1 << 20


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every run of `window` consecutive words that also appears in a document with a smaller id.

    Returns every row with all its columns, the deduplicated `text`, and `n_words` and `n_removed`, which overwrite
    existing columns of those names. Words are compared exactly, ignoring whitespace between them, and windows are
    matched against the original input. Remaining text keeps its whitespace. Repeats within a document, or between
    rows with the same id, are kept. A null text stays null. `shard_bytes` sets how much text shares an automaton
    and does not affect the result.
    """
    if window < 1:
        raise InvalidSettingsError("a window needs at least one word")
    corpus = select_texts(documents)
    corpus_bytes = total_text_bytes(corpus)
    shard = pmod(
        xxhash64(col("doc_id").cast("long")), lit(corpus_bytes // shard_bytes + 1)
    ).alias("shard")
    passages = _assign_passages_to_shards(
        corpus, shard, window, corpus_bytes // _BYTES_PER_WORD
    )

    sharded = documents.filter(col("doc_id").isNotNull()).select(
        shard,
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
        struct("*").withField("text", lit("")).alias("columns"),
    )
    schema = (
        sharded.select("columns", "text")
        .schema.add("n_words", "long")
        .add("n_removed", "long")
    )
    deduplicated = (
        sharded.groupBy("shard")
        .cogroup(passages.groupBy("shard"))
        .applyInArrow(_remove_passages, schema)
    )
    row_struct = col("columns")
    for name in ("text", "n_words", "n_removed"):
        row_struct = row_struct.withField(name, col(name))
    return deduplicated.select(row_struct.alias("columns")).select("columns.*")


def _assign_passages_to_shards(
    corpus: DataFrame, shard: Column, window: int, n_words: int
) -> DataFrame:
    """Return each candidate `passage` per `shard`, with the id of an earlier document containing it as `source`."""
    doc_buckets = Buckets(n_words, width=4)
    repeats = _find_repeated_windows(corpus, window, n_words, doc_buckets)
    spans = doc_buckets.apply(
        repeats,
        partial(_merge_adjacent_windows, window),
        "doc_id long, source long, start long, length long",
    )
    shard_spans = checkpoint_and_clean_shuffles(
        spans.select(shard, "source", "start", "length").distinct()
    )

    source_spans = shard_spans.groupBy(col("source").alias("doc_id")).agg(
        collect_set(struct("start", "length")).alias("at")
    )
    sources = semi_join_stored(corpus, source_spans, ["doc_id"]).join(
        source_spans, "doc_id"
    )
    passages = sources.mapInArrow(
        _extract_passages, "source long, start long, length long, passage binary"
    )
    # Salt the join: a passage shared by much of the corpus is a hot key, since every shard needs it.
    shard_passages = salted_join(
        shard_spans, passages, ["source", "start", "length"], spread_by="shard"
    )
    return shard_passages.select("shard", "source", "passage")


def _find_repeated_windows(
    corpus: DataFrame, window: int, n_words: int, doc_buckets: Buckets
) -> DataFrame:
    """Return packed blocks listing each document's windows that also appear in an earlier document.

    Fingerprints dominate disk usage and are written once per shuffle. To limit the peak, they are processed in as
    many passes (`waves`) as a single pass would need shuffles, and each pass frees its shuffle files before the next.
    """
    waves = Buckets(n_words, width=3).shuffles
    window_buckets = Buckets(n_words // waves, width=3)
    # Sort so that a retried task produces the same batch slices.
    sorted_corpus = corpus.sortWithinPartitions("doc_id")

    def find_matches(wave: int) -> DataFrame:
        postings = sorted_corpus.mapInArrow(
            partial(_emit_window_postings, window, window_buckets, wave, waves),
            PACKED_BLOCK_SCHEMA,
        )
        return checkpoint_and_clean_shuffles(
            window_buckets.stream(
                postings, partial(_match_windows, doc_buckets), PACKED_BLOCK_SCHEMA
            )
        )

    return reduce(DataFrame.union, map(find_matches, range(waves)))


def _emit_window_postings(
    window: int,
    buckets: Buckets,
    wave: int,
    waves: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit a (fingerprint, document id, position) posting for each window in one pass.

    Within a batch slice, only the first document containing a fingerprint is emitted under it. Later documents
    match that one through a slice-specific salted key, so a very common passage does not skew a single bucket.
    """
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        keys, window_starts, counts = words.windows(window)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
        positions = window_starts - np.repeat(words.bounds[:-1], counts)
        in_wave = keys % waves == wave
        keys = keys[in_wave]
        doc_ids = doc_ids[in_wave]
        positions = positions[in_wave]

        dup_idx, first_idx = _find_duplicate_indices(keys, doc_ids)
        salted_keys = splitmix64(keys[first_idx] ^ splitmix64(~doc_ids[first_idx]))
        keys[dup_idx] = salted_keys
        first_idx, unique_idx = np.unique(first_idx, return_index=True)
        keys = np.concatenate([keys, salted_keys[unique_idx]])
        posting_idx = np.concatenate([np.arange(len(doc_ids)), first_idx])
        yield buckets.deal(
            buckets.of(keys), keys, doc_ids[posting_idx], positions[posting_idx]
        )


def _match_windows(
    buckets: Buckets, loads: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Emit each window that also appears in an earlier document, with that document's id and the position shift.

    Any earlier document is a valid source, so only each window's earliest occurrence so far is kept between chunks.
    """
    entries, dup_idx = np.empty((3, 0), np.int64), []
    for chunk in loads:
        earliest = np.delete(entries, dup_idx, axis=1)
        keys, doc_ids, positions = entries = np.concatenate([earliest, chunk], axis=1)
        order = np.argsort(doc_ids, kind="stable")
        dup_idx, first_idx = (
            order[indices]
            for indices in _find_duplicate_indices(keys[order], doc_ids[order])
        )
        shifts = positions[first_idx] - positions[dup_idx]
        yield buckets.deal(
            buckets.of(splitmix64(doc_ids[dup_idx])),
            doc_ids[dup_idx],
            positions[dup_idx],
            doc_ids[first_idx],
            shifts,
        )


def _find_duplicate_indices(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending indices of keys seen in an earlier document, and the indices of their first occurrences."""
    order = np.argsort(keys)
    bounds = find_run_bounds(keys[order])
    first_idx = np.empty_like(order)
    first_idx[order] = np.repeat(
        np.minimum.reduceat(order, bounds[:-1]), np.diff(bounds)
    )
    dup_idx = np.flatnonzero(doc_ids[first_idx] != doc_ids)
    return dup_idx, first_idx[dup_idx]


def _merge_adjacent_windows(window: int, *matches: np.ndarray) -> pa.RecordBatch:
    """Merge windows that are consecutive in both documents into spans of the source document."""
    order = np.lexsort(matches[::-1])
    doc_ids, positions, sources, shifts = (column[order] for column in matches)
    starts = positions + shifts
    bounds = find_run_bounds(
        doc_ids,
        sources,
        shifts,
        positions - np.arange(len(order)),
        starts // _PASSAGE_WINDOWS,
    )
    run_starts = bounds[:-1]
    lengths = np.diff(bounds) + window - 1
    return pa.record_batch(
        {
            "doc_id": doc_ids[run_starts],
            "source": sources[run_starts],
            "start": starts[run_starts],
            "length": lengths,
        }
    )


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        normalised, space_offsets = _normalise_whitespace(words)
        doc_idx = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["at"]).to_numpy()
        )
        starts, lengths = (
            field.to_numpy() for field in batch["at"].flatten().flatten()
        )
        # A span can only be out of bounds when two texts share an id.
        in_bounds = starts + lengths <= words.counts[doc_idx]
        doc_idx = doc_idx[in_bounds]
        starts = starts[in_bounds]
        lengths = lengths[in_bounds]
        first_words = words.bounds[doc_idx] + starts
        spans = pa.record_batch(
            {
                "source": batch["doc_id"].take(doc_idx),
                "start": starts,
                "length": lengths,
            }
        )
        byte_starts, byte_stops = (
            space_offsets[first_words],
            space_offsets[first_words + lengths] + 1,
        )
        # Emit in chunks: a text with many near-duplicates has overlapping passages that can far exceed its own size.
        for start, stop in chunk_by_size(byte_stops - byte_starts, SLICE_BYTES):
            passages = [
                normalised[a:b]
                for a, b in zip(byte_starts[start:stop], byte_stops[start:stop])
            ]
            yield spans[start:stop].append_column("passage", pa.array(passages))


def _normalise_whitespace(words: Words) -> tuple[bytes, np.ndarray]:
    """Return the words with a single space before, between and after them, plus the byte offsets of those spaces."""
    keep_mask, data = ~words.blank, words.data.copy()
    keep_mask[words.ends], data[words.ends] = True, 0x20
    return b" " + data[keep_mask].tobytes(), sizes_to_bounds(
        words.ends - words.starts + 1
    )


def _remove_passages(documents: pa.Table, passages: pa.Table) -> pa.Table:
    texts = documents["text"].combine_chunks().cast(pa.binary())
    words = Words(texts)
    remove_mask = _flag_repeated_words(words, documents["doc_id"].to_pylist(), passages)
    n_removed = count_per_segment(remove_mask, words.bounds)
    is_changed = n_removed > 0
    replacements = pa.array(
        [
            _remove_words(words, doc_idx, remove_mask)
            for doc_idx in np.flatnonzero(is_changed)
        ],
        pa.binary(),
    )
    deduplicated = pc.replace_with_mask(texts, pa.array(is_changed), replacements).view(
        pa.string()
    )
    return pa.table(
        {
            "columns": documents["columns"],
            "text": deduplicated,
            "n_words": words.counts,
            "n_removed": n_removed,
        }
    )


def _flag_repeated_words(
    words: Words, doc_ids: list[int], passages: pa.Table
) -> np.ndarray:
    """Return a mask of the words covered by a passage from an earlier document."""
    normalised, space_offsets = _normalise_whitespace(words)
    # Latin-1 maps each byte to one character, so the automaton's match positions are byte offsets.
    stream = normalised.decode("latin-1")
    text_bounds = space_offsets[words.bounds].tolist()
    match_spans = [
        (start + first, start + last)
        for automaton in _build_automata(passages)
        for doc_id, (start, stop) in zip(doc_ids, pairwise(text_bounds))
        for first, last in _find_match_spans(
            automaton, doc_id, stream[start : stop + 1]
        )
    ]
    starts, stops = np.searchsorted(
        space_offsets, np.array(match_spans, np.int64).reshape(-1, 2).T
    )
    return interval_mask(starts, stops, len(words.starts))


def _find_match_spans(
    automaton: ahocorasick.Automaton, doc_id: int, text: str
) -> list[tuple[int, int]]:
    """Return the inclusive (first, last) offsets of the merged spans covered by passages from earlier documents."""
    spans = []
    for last, (source, size) in automaton.iter(text):
        if source < doc_id:
            first = last + 1 - size
            while spans and spans[-1][1] >= first:
                first = min(first, spans.pop()[0])
            spans.append((first, last))
    return spans


def _build_automata(passages: pa.Table) -> Iterator[ahocorasick.Automaton]:
    distinct = passages.group_by("passage", use_threads=False).aggregate(
        [("source", "min")]
    )
    patterns = distinct["passage"].to_pylist()
    sources = distinct["source_min"].to_pylist()
    for start, stop in chunk_by_size(
        [len(pattern) for pattern in patterns], _AUTOMATON_BYTES
    ):
        automaton = ahocorasick.Automaton()
        for pattern, source in zip(patterns[start:stop], sources[start:stop]):
            automaton.add_word(pattern.decode("latin-1"), (source, len(pattern)))
        automaton.make_automaton()
        yield automaton


def _remove_words(words: Words, doc_idx: int, remove_mask: np.ndarray) -> bytes:
    """Return one document's text without the flagged words and their trailing whitespace."""
    word_slice = slice(words.bounds[doc_idx], words.bounds[doc_idx + 1])
    start = words.byte_bounds[doc_idx]
    stop = words.byte_bounds[doc_idx + 1] - 1
    keep_mask = np.repeat(
        np.append(True, ~remove_mask[word_slice]),
        np.diff(words.starts[word_slice], prepend=start, append=stop),
    )
    return words.data[start:stop][keep_mask].tobytes()
