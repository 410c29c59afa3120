"""Test shuffled token shards: the permutation and a lossless write/read round trip."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainsift.errors import JobError
from chainsift.llm.queries import tokenizer_path
from chainsift.llm.training_order import (
    Permutation,
    read_sequences,
    write_training_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_reference_token_ids,
    generate_words,
)
from tests.support import rows, collect_sorted_tuples


@settings(deadline=None)
@given(st.integers(0, 3000), st.text())
def test_permutation_assigns_unique_slots_and_is_invertible(size, key):
    permutation = Permutation(size, key)
    slots = permutation.slots(np.arange(size))
    assert sorted(slots) == list(range(size))
    assert permutation.sequence_ids(slots).tolist() == list(range(size))


def test_slots_are_uncorrelated_across_keys_input_order_and_neighbours():
    slots_a, slots_b = (
        Permutation(10_000, key).slots(np.arange(10_000)) for key in ("a", "b")
    )
    for left, right in [
        (slots_a, slots_b),
        (slots_a, np.arange(10_000)),
        (slots_a[1:], slots_a[:-1]),
    ]:
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.05


def test_large_permutation_needs_no_lookup_table():
    permutation = Permutation(10**13, "key")
    sequence_ids = np.array([0, 12345, 10**13 - 1])
    assert (
        permutation.sequence_ids(permutation.slots(sequence_ids)).tolist()
        == sequence_ids.tolist()
    )


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_shards_contain_full_corpus_and_reads_resume_from_any_slot(
    spark, tmp_path, file
):
    rng = random.Random(9)
    corpus = [
        *enumerate([*EDGE_CASE_TEXTS, " ".join(generate_words(rng, 20_000))]),
        (3, "one"),
        (-7, "first"),
        (10**12, "last"),
    ]
    documents_df = make_documents_df(spark, [*corpus, (None, "x")])
    index = write_training_shards(
        documents_df,
        str(tmp_path),
        tokenizer_path(file),
        2,
        "key",
        64,
        shard_sequences=50,
    )
    index, sequences = sorted(rows(index), key=lambda row: row["slot"]), list(
        read_sequences(str(tmp_path))
    )

    assert [
        (row["slot"], row["shard"], row["byte_offset"], row["crc32"]) for row in index
    ] == [
        (slot, slot // 50, slot % 50 * 128, zlib.crc32(ids))
        for slot, ids in enumerate(sequences)
    ]
    unshuffled_index = sorted(index, key=lambda row: row["sequence_id"])
    expected_ids = get_reference_token_ids(
        tokenizer_path(file),
        [text for _, text in sorted(corpus, key=lambda row: row[0])],
    )
    token_stream = [
        token
        for row in unshuffled_index
        for token in sequences[row["slot"]][: row["n_tokens"]]
    ]
    assert unshuffled_index != index and token_stream == [
        token for ids in expected_ids for token in [*ids, 2]
    ]
    for slot in (49, 50, 173, len(sequences)):
        assert np.array_equal(
            list(read_sequences(str(tmp_path), slot)), sequences[slot:]
        )


def test_shard_contents_are_independent_of_input_order_and_partitioning(
    spark, tmp_path, as_if_large
):
    rng = random.Random(10)
    corpus = [(i, " ".join(generate_words(rng, 40))) for i in range(60)]
    input_dfs = {
        "sorted": make_documents_df(spark, corpus, 1),
        "shuffled": make_documents_df(spark, rng.sample(corpus, 60), 5),
    }
    index_from_sorted, index_from_shuffled = (
        collect_sorted_tuples(
            write_training_shards(
                df, str(tmp_path / name), tokenizer_path(), 2, "key", 32, 7
            )
        )
        for name, df in input_dfs.items()
    )
    assert index_from_sorted == index_from_shuffled


def test_empty_input_commits_output_that_cannot_be_overwritten(spark, tmp_path):
    assert (
        rows(
            write_training_shards(
                make_documents_df(spark, []), str(tmp_path), tokenizer_path(), 2, "key"
            )
        )
        == []
    )
    assert list(read_sequences(str(tmp_path))) == []
    with pytest.raises(JobError):
        write_training_shards(
            make_documents_df(spark, [(1, "text")]),
            str(tmp_path),
            tokenizer_path(),
            2,
            "key",
        )
