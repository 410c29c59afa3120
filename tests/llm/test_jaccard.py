"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from functools import partial
from itertools import accumulate, chain, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainsift.llm import queries
from chainsift.llm.divide_skip import merge_skip
from chainsift.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from chainsift.llm.parcels import Buckets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_words,
    run_reference_sql,
    words_of,
)
from tests.support import assert_same_rows, configured, rows, collect_sorted_tuples


def get_shingles(text: str | None, width: int) -> frozenset:
    words = words_of((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def compute_expected_pairs(
    shingle_sets: dict[int, frozenset], threshold: float
) -> dict[tuple, float]:
    return {
        (larger_id, smaller_id): len(a & b) / len(a | b)
        for (smaller_id, a), (larger_id, b) in combinations(
            sorted(shingle_sets.items()), 2
        )
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    }


def compute_expected_components(
    shingle_sets: dict[int, frozenset], threshold: float
) -> dict[int, int]:
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for pair in compute_expected_pairs(shingle_sets, threshold):
        min_label, max_label = sorted(labels[doc_id] for doc_id in pair)
        labels = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in labels.items()
        }
    return labels


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build one large and several small clusters, a chain with disjoint ends, a shared passage and edge cases."""
    rng = random.Random(5)
    base_words = generate_words(rng, 100)
    chain_words = generate_words(rng, 300)
    passage = generate_words(rng, 60)
    texts = [apply_random_edits(rng, base_words, rng.randint(0, 4)) for _ in range(150)]
    for _ in range(15):
        cluster_words = generate_words(rng, rng.randint(20, 200))
        texts += [
            apply_random_edits(rng, cluster_words, rng.randint(0, 3)) for _ in range(3)
        ]
    texts += [chain_words[start : start + 80] for start in range(0, 200, 5)]
    texts += [generate_words(rng, rng.randint(1, 15)) + passage for _ in range(30)]
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + ["one two", "ONE  two", "école", "École"]
    )
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 15), min_size=1).map(sorted)), st.integers(1, 6))
def test_merge_skip_finds_all_values_meeting_min_count(posting_lists, min_count):
    entries = list(chain(*posting_lists))
    offsets = [0, *accumulate(map(len, posting_lists))]
    expected = sorted(
        (value, count)
        for value, count in Counter(entries).items()
        if count >= min_count
    )
    assert list(merge_skip(entries, offsets, min_count)) == expected


@pytest.mark.parametrize(
    ("width", "threshold", "shard_shingles"), [(4, 0.85, 500_000), (5, 0.8, 1_000)]
)
def test_components_match_brute_force(spark, corpus, width, threshold, shard_shingles):
    corpus_with_duplicates = corpus + corpus[:5]
    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in corpus}
    labels = compute_expected_components(shingle_sets, threshold)
    components_df = find_similarity_components(
        make_documents_df(spark, [*corpus_with_duplicates, (None, "one")]),
        width,
        threshold,
        shard_shingles,
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id])
        for doc_id, _ in corpus_with_duplicates
    )


def test_components_are_correct_when_frequent_shingles_overflow_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "chainsift.llm.jaccard.Buckets", partial(Buckets, bucket_entries=20, fan_out=16)
    )
    rng = random.Random(7)
    passage = generate_words(rng, 12)
    suffixes = [generate_words(rng, 12) for _ in range(80)]
    corpus = [
        (i, " ".join(passage + rng.choice(suffixes) + generate_words(rng, 1)))
        for i in range(150)
    ]
    labels = compute_expected_components(
        {doc_id: get_shingles(text, 5) for doc_id, text in corpus}, 0.8
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        components_df = find_similarity_components(make_documents_df(spark, corpus))
    assert collect_sorted_tuples(components_df, "doc_id", "component_id") == sorted(
        labels.items()
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, corpus, as_if_large):
    shingle_sets = {doc_id: get_shingles(text, 5) for doc_id, text in corpus}
    representative_ids = {
        doc_id: (
            min(i for i in shingle_sets if shingle_sets[i] == shingles)
            if shingles
            else doc_id
        )
        for doc_id, shingles in shingle_sets.items()
    }
    expected = compute_expected_pairs(
        {doc_id: shingle_sets[doc_id] for doc_id in representative_ids.values()}, 0.8
    )
    pairs_df, membership_df = find_similar_pairs(
        make_documents_df(spark, corpus), shard_shingles=3_000
    )
    assert collect_sorted_tuples(membership_df) == sorted(representative_ids.items())
    assert collect_sorted_tuples(pairs_df) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def test_threshold_is_inclusive_and_smallest_id_is_kept(spark):
    docs_df = make_documents_df(
        spark,
        [
            (3, "a b c d"),
            (2, "a b c d e"),
            (5, "p q r"),
            (4, "p q r s"),
            (6, None),
            (7, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df, width=1, threshold=0.8)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (2,),
        (4,),
        (5,),
        (6,),
        (7,),
    ]


def test_texts_larger_than_a_shard_are_compared_in_full(spark):
    rng = random.Random(6)
    long_doc = generate_words(rng, 120_000)
    texts = [
        long_doc,
        apply_random_edits(rng, long_doc, 500),
        long_doc[:90_000] + generate_words(rng, 30_000),
    ]
    components_df = find_similarity_components(
        make_documents_df(spark, list(enumerate(map(" ".join, texts)))),
        shard_shingles=1_000,
    )
    assert collect_sorted_tuples(components_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_similarity_components(make_documents_df(spark, []))) == []


def test_query_matches_reference_sql(spark, data_root):
    sf_dir = data_root / "sf0.01"
    components_df = queries.near_duplicate_components(spark, str(sf_dir))
    assert_same_rows(
        rows(components_df), run_reference_sql(sf_dir, "near_duplicate_components")
    )
