"""Test token encoding and decoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from chainsift.errors import InvalidSettingsError
from chainsift.llm import queries, word_table
from chainsift.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_reference_token_ids,
    generate_words,
)
from tests.support import rows, collect_sorted_tuples

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@pytest.fixture(scope="module")
def word_ends() -> tuple[Vocabulary, Tokenizer]:
    tokenizer_json = Path(queries.tokenizer_path()).read_text(encoding="utf-8")
    return Vocabulary(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("aaeEtThnsSéÉßÿ×  \n.,'!1") | st.text(), max_size=6))
def test_vectorized_bpe_matches_reference_token_ids(word_ends, texts):
    vocabulary, tokenizer = word_ends
    offsets, ids = vocabulary.encode_documents(pa.array(texts, pa.string()), end_id=2)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_round_trip_matches_reference_for_edge_case_and_long_texts(spark, file):
    path = queries.tokenizer_path(file)
    corpus = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a  b \n c  d ",
                " ".join(generate_words(random.Random(6), 100_000)),
            ]
        ),
        (3, "one"),
    ]
    encoded_df = word_table.encode(
        make_documents_df(spark, [*corpus, (None, "x")]), path
    )
    actual = [
        (i, np.frombuffer(ids, "<u4").tolist(), text)
        for i, ids, text in collect_sorted_tuples(word_table.decode(encoded_df, path))
    ]
    expected_ids = get_reference_token_ids(path, [text for _, text in corpus])
    expected_texts = Tokenizer.from_file(path).decode_batch(
        expected_ids, skip_special_tokens=False
    )
    assert actual == sorted(
        zip([doc_id for doc_id, _ in corpus], expected_ids, expected_texts)
    )


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_decode_skips_unknown_ids_and_handles_truncated_utf8(spark, file):
    path = queries.tokenizer_path(file)
    ids = [500, 4_000_000, 160, 600]
    encoded_df = spark.createDataFrame(
        [(np.array(ids, "<u4").tobytes(), "old"), (None, "old")],
        "ids binary, text string",
    )
    expected = Tokenizer.from_file(path).decode(ids, skip_special_tokens=False)
    assert collect_sorted_tuples(word_table.decode(encoded_df, path), "text") == [
        (None,),
        (expected,),
    ]


def test_encode_reuses_exchange_to_split_texts_once(spark):
    encoded_df = word_table.encode(
        make_documents_df(spark, [(1, "some words")]), queries.tokenizer_path()
    )
    encoded_df.collect()
    assert (
        "ReusedExchange" in encoded_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("corpus", [[], [(1, None)]])
def test_input_without_words_produces_no_token_ids(spark, corpus):
    encoded_df = word_table.encode(
        make_documents_df(spark, corpus), queries.tokenizer_path()
    )
    assert rows(encoded_df) == [{"doc_id": doc_id, "ids": b""} for doc_id, _ in corpus]


def test_rejects_tokenizer_that_does_not_encode_words_independently():
    with pytest.raises(InvalidSettingsError):
        Vocabulary(Tokenizer(models.BPE({"a": 0}, [])).to_str())


def test_round_trip_query_matches_reference_hashes_on_sample_data(
    spark, data_root, word_ends
):
    data_dir, (_, tokenizer) = str(data_root / "sf0.01"), word_ends
    doc_ids, texts = zip(
        *collect_sorted_tuples(
            queries.table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    assert collect_sorted_tuples(queries.token_round_trip(spark, data_dir)) == [
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(
                tokenizer.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc_id, ids in zip(
            doc_ids, get_reference_token_ids(queries.tokenizer_path(), texts)
        )
    ]
