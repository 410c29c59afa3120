"""Vectorized BPE tokenization of word and text arrays within a Spark task."""

from __future__ import annotations

import json
import os
import string
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from chainsift.errors import InvalidSettingsError
from chainsift.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    flatten_binary,
    chunk_by_size,
    concat_ranges,
)

# The normalizer and pre-tokenizer steps that identify a tokenizer with an end-of-word suffix. It lowercases, drops
# whitespace, and splits into letter runs, single digits and other characters.
_WORD_END_STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Latin-1 letters, whose character class and lowercase mapping are stable across Unicode versions.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = f"^[{_PLAIN_LETTERS}]{{1,24}}[[:punct:]]*$"

# `tokenizers` uses about 100 bytes of memory per token, so keep its batches small.
_TOKENIZER_BATCH_BYTES = 1 << 18


class BroadcastVocabulary:
    """A tokenizer file that is read once, broadcast to the executors and loaded once per Python worker."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self.dtype = _load(definition).dtype
        self._definition = spark.sparkContext.broadcast(definition)

    def get(self) -> Vocabulary:
        """Return the vocabulary, loading it if it is not cached."""
        return _load(self._definition.value)


@lru_cache(maxsize=2)
def _load(definition: str) -> Vocabulary:
    return Vocabulary(definition)


class Vocabulary:
    """A `tokenizers` byte-level BPE that marks word boundaries with an end-of-word suffix or leading spaces.

    Token ids match the library's output without added special tokens, truncation or padding. They are packed into
    binary values as `dtype` integers, the narrowest little-endian type that fits the vocabulary.
    """

    def __init__(self, definition: str):
        # Avoid oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        config = json.loads(definition)
        self.has_word_ends = _has_end_of_word_suffix(config)
        if not (self.has_word_ends or _has_leading_spaces(config)):
            raise InvalidSettingsError(
                "the tokenizer must be a byte-level BPE, with word ends or with leading spaces"
            )
        self._merges = _BpeMerges(config["model"]) if self.has_word_ends else None

    @property
    def word_separator(self) -> str:
        """A Java regex that splits texts into words without changing their token ids."""
        return r"[\x20\x09-\x0D]+" if self.has_word_ends else r"(?=\x20[\p{L}\p{N}])"

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Plain words use a vectorized path several times faster than `tokenizers`."""
        if not self.has_word_ends:
            return self._by_library(words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        plain_words = words.filter(is_plain)
        stem_ids = self._merges.apply(
            pc.utf8_lower(pc.ascii_rtrim(plain_words, string.punctuation)), self.dtype
        )
        punct = pc.utf8_ltrim(plain_words, _PLAIN_LETTERS).dictionary_encode()
        plain_ids = pc.binary_join_element_wise(
            stem_ids, self._by_library(punct.dictionary).take(punct.indices), b""
        )
        fallback_ids = self._by_library(words.filter(pc.invert(is_plain)))
        plain_mask = is_plain.to_numpy(zero_copy_only=False)
        indices = (
            np.where(
                plain_mask,
                np.cumsum(plain_mask),
                len(plain_words) + np.cumsum(~plain_mask),
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, fallback_ids]).take(indices)

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending `end_id` to each, and return (bounds, ids)."""
        if self.has_word_ends:
            word_lists = pc.ascii_split_whitespace(texts)
            words = word_lists.flatten().dictionary_encode()
            bounds, ids = flatten_binary(
                self.encode_words(words.dictionary).take(words.indices), self.dtype
            )
            bounds = bounds[sizes_to_bounds(word_lists.value_lengths().to_numpy())]
        else:
            bounds, ids = flatten_binary(self._by_library(texts), self.dtype)
        return bounds + np.arange(len(bounds)), np.insert(ids, bounds[1:], end_id)

    @cached_property
    def pieces(self) -> pa.Array:
        """A lookup table from token id to decoded bytes."""
        tokens = [
            self._tokenizer.id_to_token(token_id) for token_id in range(self.size)
        ]
        if self.has_word_ends:
            return pa.array([token.encode() for token in tokens], pa.binary())
        byte_decoder = {
            symbol: bytes([byte]) for byte, symbol in enumerate(_byte_symbols())
        }
        return pa.array(
            [
                b"".join(byte_decoder.get(c) or c.encode() for c in token)
                for token in tokens
            ],
            pa.binary(),
        )

    def _by_library(self, texts: pa.Array) -> pa.Array:
        sizes, ids = [], [np.empty(0, self.dtype)]
        for start, stop in chunk_by_size(
            pc.binary_length(texts).to_numpy() + 16, _TOKENIZER_BATCH_BYTES
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[start:stop].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            sizes += map(len, id_lists)
            ids.append(np.fromiter(chain.from_iterable(id_lists), self.dtype))
        return to_binary_array(sizes_to_bounds(sizes), np.concatenate(ids))


class _BpeMerges:
    """The merge rules of a BPE model with an end-of-word suffix."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._inner_ids = np.array(
            [vocab[symbol] for symbol in _byte_symbols()], np.int32
        )
        self._final_ids = np.array(
            [vocab[symbol + suffix] for symbol in _byte_symbols()], np.int32
        )
        self._pairs = pd.Index(
            [(vocab[left] << 32) + vocab[right] for left, right in pairs],
            dtype=np.int64,
        )
        self._results = np.array(
            [vocab[left + right] for left, right in pairs], np.int32
        )

    def apply(self, words: pa.Array, dtype: np.dtype) -> pa.Array:
        """Return the token ids of each word. Words must be non-empty.

        Each iteration merges the lowest-rank pair in every word with `width` symbols left, then batches the results
        with the words that are one symbol shorter. Rows are padded on both sides with a sentinel that never merges.
        """
        bounds, data = flatten_binary(words)
        lengths = np.diff(bounds)
        symbols = self._inner_ids[data]
        symbols[bounds[1:] - 1] = self._final_ids[data[bounds[1:] - 1]]
        max_length = lengths.max(initial=0)
        n_ids = np.zeros_like(lengths)
        active = np.empty(0, np.int64)
        table = np.empty((0, max_length + 2), np.int32)
        ranks = np.empty((0, max_length + 1), np.uint32)
        for width in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_rows = np.full((len(new_indices), width + 2), -1, np.int32)
            new_rows[:, 1:-1] = symbols[bounds[new_indices, None] + np.arange(width)]
            active = np.concatenate([active, new_indices])
            table = np.concatenate([table, new_rows])
            ranks = np.concatenate(
                [ranks, self._ranks(new_rows[:, :-1], new_rows[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(active)), merge_pos]
            done = min_ranks >= len(self._results)
            (
                symbols[bounds[active[done], None] + np.arange(width)],
                n_ids[active[done]],
            ) = (table[done, 1:-1], width)

            table = _drop_rows_and_cells(table, merge_pos + 1, done)
            ranks = _drop_rows_and_cells(ranks, merge_pos, done)
            active = active[~done]
            merge_pos = merge_pos[~done]
            merged_ids = self._results[min_ranks[~done]]
            row_indices = np.arange(len(active))
            table[row_indices, merge_pos] = merged_ids
            ranks[row_indices, merge_pos - 1] = self._ranks(
                table[row_indices, merge_pos - 1], merged_ids
            )
            ranks[row_indices, merge_pos] = self._ranks(
                merged_ids, table[row_indices, merge_pos + 1]
            )
        return to_binary_array(
            sizes_to_bounds(n_ids),
            symbols[concat_ranges(bounds[:-1], n_ids)].astype(dtype),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank. Pairs without a rule get -1, which wraps to the maximum uint32."""
        keys = (left.astype(np.int64) << 32) + right
        return (
            self._pairs.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )


def _drop_rows_and_cells(
    matrix: np.ndarray, columns: np.ndarray, dropped_rows: np.ndarray
) -> np.ndarray:
    """Return `matrix` without `dropped_rows` and without the cell at `columns[i]` in each remaining row i."""
    keep_mask = np.ones(matrix.shape, bool)
    keep_mask[np.arange(len(matrix)), columns] = False
    keep_mask[dropped_rows] = False
    return matrix[keep_mask].reshape(-1, matrix.shape[1] - 1)


def _byte_symbols() -> list[str]:
    """Return the byte-level BPE alphabet: visible Latin-1 maps to itself, other bytes to U+0100 and up."""
    code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(code_points))
        for byte in range(0x100)
    ]


def _has_end_of_word_suffix(config: dict) -> bool:
    model = config["model"]
    normalizers = (config["normalizer"] or {}).get("normalizers", [])
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        bool(model.get("end_of_word_suffix"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and [step["type"] for step in normalizers + pre_tokenizers] == _WORD_END_STEPS
        and pre_tokenizers[0]["pattern"] == {"Regex": _WORD_END_PATTERN}
        and not pre_tokenizers[1]["add_prefix_space"]
        and config["decoder"] is None
    )


def _has_leading_spaces(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type")
        == (config["decoder"] or {}).get("type")
        == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
