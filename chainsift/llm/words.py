"""Vectorized word splitting and 64-bit n-gram fingerprints, without allocating a Python object per word."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from chainsift.llm.arrays import flatten_binary, splitmix64, concat_ranges

# Words up to this many bytes use vectorized hashing in 8-byte chunks. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32
_LENGTH_SEEDS = splitmix64(np.arange(1, _SHORT_WORD_BYTES + 2))
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Words:
    """Word offsets for an array of texts, split on ASCII whitespace (space and U+0009 to U+000D).

    `data` holds the newline-terminated UTF-8 texts at the offsets in `byte_bounds`. Word i is
    `data[starts[i]:ends[i]]`, and text t has `counts[t]` words, starting at word index `bounds[t]`.
    """

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.byte_bounds, self.data = flatten_binary(terminated)
        self.blank = (self.data == 0x20) | (self.data - np.uint8(0x09) < 5)
        edges = np.flatnonzero(np.diff(self.blank, prepend=True))
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def fingerprints(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        first_chunks = uint64_view[self.starts] & _BYTE_MASKS.take(lengths, mode="clip")
        hashes = splitmix64(first_chunks ^ _LENGTH_SEEDS.take(lengths, mode="clip"))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunks = uint64_view[self.starts[pending] + offset] & _BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = splitmix64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (fingerprints, start word indices, counts per text) for each text's n-grams of `width` words."""
        hashes, span = self.fingerprints, 1
        while span < width:
            step = min(span, width - span)
            hashes = splitmix64(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
            span += step
        counts = np.maximum(self.counts - width + 1, 0)
        start_indices = concat_ranges(self.bounds[:-1], counts)
        return hashes[start_indices], start_indices, counts
