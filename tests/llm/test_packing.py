"""Tests for Hilbert-order packing: every token is packed exactly once, and adjacent documents are similar."""

from __future__ import annotations

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from chainsift.llm import queries
from chainsift.llm.packing import (
    assemble_sequences,
    hilbert_keys,
    pack_by_hilbert_order,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_reference_token_ids,
    generate_words,
)
from tests.support import rows, collect_sorted_tuples


def assert_packed(
    pieces: list[dict], corpus: list[tuple], sequence_length: int
) -> None:
    """Assert that the pieces, in sequence order, are contiguous and reconstruct each document exactly once."""
    reference_ids = get_reference_token_ids(
        queries.tokenizer_path(), [text for _, text in corpus]
    )
    token_ids_by_doc = {
        doc_id: np.array([*token_ids, 2], "<u4")
        for (doc_id, _), token_ids in zip(corpus, reference_ids)
    }
    position, start, completed_doc_ids = 0, 0, []
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        token_ids, stop = token_ids_by_doc[piece["doc_id"]], start + piece["length"]
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            position, sequence_length
        )
        assert 0 < piece["length"] <= sequence_length - piece["offset"]
        assert (piece["start"], piece["doc_tokens"]) == (start, len(token_ids))
        assert piece["ids_crc32"] == zlib.crc32(token_ids[start:stop])
        position = position + piece["length"]
        start = stop % len(token_ids)
        completed_doc_ids += [piece["doc_id"]] * (start == 0)
    assert sorted(completed_doc_ids) == sorted(doc_id for doc_id, _ in corpus)


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_edge_case_long_and_duplicate_rows_pack_independently_of_partitioning(
    spark, at_any_size
):
    corpus = [
        *enumerate(
            [*EDGE_CASE_TEXTS * 2, " ".join(generate_words(random.Random(7), 20_000))]
        ),
        (7, EDGE_CASE_TEXTS[7]),
    ]
    packed_dfs = [
        pack_by_hilbert_order(
            make_documents_df(spark, [*corpus, (None, "x")], n_partitions),
            queries.tokenizer_path(),
            2,
            100,
        )
        for n_partitions in (1, 4)
    ]
    assert_packed(
        [row | {"ids_crc32": zlib.crc32(row["ids"])} for row in rows(packed_dfs[0])],
        corpus,
        100,
    )
    assert collect_sorted_tuples(packed_dfs[0]) == collect_sorted_tuples(packed_dfs[1])


def test_hilbert_order_groups_documents_by_topic(spark):
    rng = random.Random(8)
    topics = [
        "cat dog bird fish horse",
        "red green blue pink grey",
        "one two three four five",
        "sun rain snow wind fog",
    ]
    corpus = [
        (i, " ".join(rng.choices(topics[i % 4].split(), k=80))) for i in range(200)
    ]
    ordered_docs = collect_sorted_tuples(
        pack_by_hilbert_order(
            make_documents_df(spark, corpus), queries.tokenizer_path(), 2
        ),
        "curve_key",
        "doc_id",
    )
    assert np.mean([a % 4 == b % 4 for (_, a), (_, b) in pairwise(ordered_docs)]) > 0.9


@pytest.mark.parametrize(
    ("n_words", "last"), [(12, [320, 320, 2] + [0] * 7), (13, [320, 320, 320, 2])]
)
def test_last_sequence_is_padded_unless_its_length_is_a_power_of_two(
    spark, n_words, last
):
    pieces_df = pack_by_hilbert_order(
        make_documents_df(spark, [(1, "a " * n_words)]),
        queries.tokenizer_path(),
        2,
        sequence_length=10,
    )
    sequences = collect_sorted_tuples(
        assemble_sequences(pieces_df, pad_id=0, sequence_length=10),
        "sequence_id",
        "ids",
    )
    assert [np.frombuffer(token_ids, "<u4").tolist() for _, token_ids in sequences] == [
        [320] * 10,
        last,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            pack_by_hilbert_order(
                make_documents_df(spark, []), queries.tokenizer_path(), 2
            )
        )
        == []
    )


def test_query_packs_sample_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    corpus = collect_sorted_tuples(
        queries.table(spark, sf_dir, "documents"), "doc_id", "text"
    )
    assert_packed(rows(queries.packed_pieces(spark, sf_dir)), corpus, 4096)
