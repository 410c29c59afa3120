"""Test the executor-side primitives: word fingerprints and packed shuffles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainsift.llm.arrays import splitmix64
from chainsift.llm.parcels import PACKED_BLOCK_SCHEMA, Buckets, pack, unpack
from chainsift.llm.words import Words
from chainsift.session import ship_library
from tests.llm.corpora import words_of
from tests.support import collect_sorted_tuples

TEXT_FRAGMENTS = [
    "a",
    "b",
    "\x00",
    "é",
    "a" * 7,
    "a" * 31,
    " ",
    " ",
    "\n",
    "\x0b",
    "\x1c",
]
TEXT_STRATEGY = st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map(
    "".join
)


@settings(deadline=None)
@given(st.lists(TEXT_STRATEGY, max_size=5), st.integers(1, 7))
def test_ngram_fingerprints_match_iff_words_match(texts, ngram_size):
    ngrams = [
        tuple(words[i : i + ngram_size])
        for words in map(words_of, texts)
        for i in range(len(words) - ngram_size + 1)
    ]
    fingerprints = Words(pa.array(texts, pa.string())).windows(ngram_size)[0].tolist()
    assert len(fingerprints) == len(ngrams)
    assert (
        len(set(fingerprints))
        == len(set(ngrams))
        == len(set(zip(fingerprints, ngrams)))
    )


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1))
def test_pack_unpack_round_trips_int64_values(values):
    columns = [np.array(values), np.array(values[::-1])]
    assert unpack([pack(columns)] * 2, 2).tolist() == [values * 2, values[::-1] * 2]


@pytest.mark.parametrize("fan_out", [3, 2048])
def test_equal_keys_share_a_bucket_regardless_of_shuffle_count(spark, fan_out):
    ship_library(spark)
    buckets = Buckets(1000, width=1, bucket_entries=50, fan_out=fan_out)

    def partition_keys(batches):
        for batch in batches:
            keys = batch["id"].to_numpy() % 100
            yield buckets.deal(buckets.of(splitmix64(keys)), keys)

    def count_by_key(keys):
        return pa.record_batch(
            list(np.unique(keys, return_counts=True)), names=["key", "count"]
        )

    counts_df = buckets.apply(
        spark.range(0, 1000, 1, 3).mapInArrow(partition_keys, PACKED_BLOCK_SCHEMA),
        count_by_key,
        "key long, count long",
    )
    assert collect_sorted_tuples(counts_df) == [(key, 10) for key in range(100)]


@pytest.mark.parametrize("fan_out", [3, 2048])
def test_hot_key_is_streamed_to_one_bucket_in_bounded_chunks(spark, fan_out):
    ship_library(spark)
    buckets = Buckets(3000, width=1, bucket_entries=50, fan_out=fan_out)

    def partition_skewed_keys(batches):
        for batch in batches:
            for ids in batch["id"].to_numpy().reshape(-1, 10):
                keys = np.where(ids % 3 == 0, 0, ids)
                yield buckets.deal(buckets.of(splitmix64(keys)), keys)

    def summarize_chunk_sizes(chunks):
        sizes = [chunk.shape[1] for chunk in chunks]
        yield pa.record_batch({"entries": [sum(sizes)], "largest_load": [max(sizes)]})

    packed_df = spark.range(0, 3000, 1, 3).mapInArrow(
        partition_skewed_keys, PACKED_BLOCK_SCHEMA
    )
    entry_counts, max_chunk_sizes = zip(
        *collect_sorted_tuples(
            buckets.stream(
                packed_df, summarize_chunk_sizes, "entries long, largest_load long"
            )
        )
    )
    assert sum(entry_counts) == 3000 and max(entry_counts) >= 1000
    assert max(max_chunk_sizes) <= 100 * buckets.shuffles + 10
