"""Tests for repeated passage removal against a brute-force sliding-window reference."""

from __future__ import annotations

import random
from functools import partial

import pytest

from chainsift.llm import queries
from chainsift.llm.parcels import Buckets
from chainsift.llm.passages import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_words,
    run_reference_sql,
    words_of,
)
from tests.support import assert_same_rows, configured, rows, collect_sorted_tuples


def deduplicate_with_reference(corpus: list[tuple], window: int) -> list[tuple]:
    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(corpus, key=lambda row: row[0]):
        words, removed_indices = words_of(text), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_indices.update(range(start, start + window))
        results.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                [word for i, word in enumerate(words) if i not in removed_indices],
            )
        )
    return sorted(results)


def deduplicate_with_spark(
    spark, corpus: list[tuple], window: int, **options
) -> list[tuple]:
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, corpus), window, **options
    )
    return sorted(
        (*row[:3], words_of(row[3]))
        for row in collect_sorted_tuples(
            deduplicated_df, "doc_id", "n_words", "n_removed", "text"
        )
    )


@pytest.mark.parametrize("window", [1, 7, 50])
def test_duplicates_edits_and_shared_passages_match_reference(spark, window):
    rng = random.Random(window)
    base_words = generate_words(rng, 400)
    passage = generate_words(rng, 60)
    texts = [
        " ".join(apply_random_edits(rng, base_words, rng.randint(0, 6)))
        for _ in range(25)
    ]
    texts += [
        "\n ".join(
            generate_words(rng, 20)
            + passage[rng.randint(0, 12) :]
            + generate_words(rng, 5)
        )
        for _ in range(40)
    ]
    texts += [
        " ".join(rng.choices("ab", k=120)) for _ in range(10)
    ] + EDGE_CASE_TEXTS * 2
    corpus = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    corpus += [corpus[3], (2**63 - 1, texts[0]), (-(2**63), texts[30])]
    assert deduplicate_with_spark(
        spark, corpus, window, shard_bytes=10_000
    ) == deduplicate_with_reference(corpus, window)


def test_frequent_passage_matches_reference_with_multiple_passes_and_bucket_overflow(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        "chainsift.llm.passages.Buckets",
        partial(Buckets, bucket_entries=30, fan_out=16),
    )
    rng = random.Random(2)
    passage = generate_words(rng, 12)
    texts = [
        " ".join(
            generate_words(rng, 3) + apply_random_edits(rng, passage, rng.randint(0, 1))
        )
        for _ in range(300)
    ]
    corpus = list(zip(rng.sample(range(1000), len(texts)), texts))
    corpus += corpus[:20]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert deduplicate_with_spark(
            spark, corpus, 7, shard_bytes=100
        ) == deduplicate_with_reference(corpus, 7)


def test_very_long_document_is_deduplicated_in_full(spark, as_if_large):
    rng = random.Random(1)
    long_doc = generate_words(rng, 250_000)
    corpus = [
        (1, " ".join(long_doc)),
        (2, " ".join(apply_random_edits(rng, long_doc, 5))),
    ]
    assert deduplicate_with_spark(spark, corpus, 50) == deduplicate_with_reference(
        corpus, 50
    )


def test_removes_repeated_window_in_every_context_within_a_document(spark):
    corpus = [(1, "a b c d e"), (2, "a b c d e x b c d y")]
    assert deduplicate_with_spark(spark, corpus, 3) == [
        (1, 5, 0, list("abcde")),
        (2, 10, 8, ["x", "y"]),
    ]


def test_preserves_remaining_whitespace_and_other_columns(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "a b c"),
            (2, " x\n\na  b\tc y\n"),
            (3, "xa b c"),
            (4, None),
            (None, "a b c"),
        ],
    )
    deduplicated_df = remove_repeated_passages(docs_df, window=3)
    assert deduplicated_df.columns == [*docs_df.columns, "n_removed"]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "shard") == [
        (1, "a b c", "extra"),
        (2, " x\n\ny\n", "extra"),
        (3, "xa b c", "extra"),
        (4, None, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_with_spark(spark, [], 50) == []


def test_query_matches_reference_sql(spark, data_root):
    sf_dir = data_root / "sf0.01"
    expected = run_reference_sql(sf_dir, "repeated_passages")
    assert any(row["n_removed"] for row in expected)
    assert_same_rows(rows(queries.repeated_passages(spark, str(sf_dir))), expected)
