"""Test quality metrics against a plain Python reference, and the false rejection guarantee of certified cutoffs."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit, when, xxhash64

from chainsift.llm import queries
from chainsift.llm.quality import (
    binomial_cdf,
    binomial_upper_bound,
    compute_certified_cutoffs,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    words_of,
)
from tests.support import collect_by_key, rows, collect_sorted_tuples

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(doc_id: int, text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_labels_df(spark, labels: list[tuple]):
    return spark.createDataFrame(labels, "doc_id long, quality int")


def test_only_base_rules_reject_edge_case_texts_without_labels(spark):
    rng = random.Random(2)
    boundary_text = " ".join(["a b c d e", *map(str, range(40)), "a b c d e"])
    texts = [
        *EDGE_CASE_TEXTS,
        "a#\n \na#\n \na# \r\na#\n<b>",
        boundary_text,
        boundary_text.replace(" 7", ""),
    ]
    corpus = [*enumerate([*texts, " ".join(generate_words(rng, 200_000))]), (3, "one")]
    quality_df = evaluate_quality(
        make_documents_df(spark, [*corpus, (None, "x")]).withColumn("lang", lit(None)),
        make_labels_df(spark, []),
    )
    assert collect_sorted_tuples(quality_df, *BASE_COLUMNS) == sorted(
        compute_expected_metrics(*row) for row in corpus
    )
    assert all(
        row["kept"] is not row["base_failed"] and row["cutoff"] is None
        for row in rows(quality_df)
    )


def test_quality_query_matches_reference_metrics_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    corpus = collect_sorted_tuples(
        queries.table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_tuples(
        queries.quality_verdicts(spark, data_dir), *BASE_COLUMNS
    ) == [compute_expected_metrics(*row) for row in corpus]


def test_keeps_good_and_rejects_bad_documents_in_holdout_set(spark, data_root):
    documents_df, labels_df = (
        queries.table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = xxhash64("doc_id") % 2 == 0
    holdout_df = evaluate_quality(documents_df, labels_df.filter(~is_held_out)).join(
        labels_df.filter(is_held_out), "doc_id"
    )
    keep_rates_df = (
        holdout_df.filter(~col("base_failed"))
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")).alias("kept"))
    )
    keep_rates = collect_by_key(keep_rates_df, "quality", "kept")
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1


@pytest.mark.parametrize(
    ("successes", "trials"), [(0, 0), (0, 59), (3, 100), (40, 40), (25, 700)]
)
def test_binomial_cdf_matches_exact_sum(successes, trials):
    expected = sum(
        math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k)
        for k in range(successes + 1)
    )
    assert binomial_cdf(successes, trials, 0.05) == pytest.approx(expected)


def test_binomial_upper_bound_matches_closed_form_for_zero_successes():
    assert binomial_upper_bound(0, 59, 0.05) == pytest.approx(1 - 0.05 ** (1 / 59))


def test_false_rejection_bound_holds_across_all_strata_when_bad_documents_lower_cutoffs(
    spark,
):
    # Good documents have severities uniform on [0, 1.1], so each cutoff's true false rejection rate is known.
    rng = random.Random(3)
    scored_rows = [
        (i, str(i % 40), False, rng.uniform(0 if i < 12_000 else 0.6, 1.1))
        for i in range(30_000)
    ]
    scored_df = spark.createDataFrame(
        scored_rows, "doc_id long, stratum string, base_failed boolean, severity double"
    )
    labels_df = make_labels_df(spark, [(i, int(i < 12_000)) for i in range(30_000)])
    cutoffs = rows(
        compute_certified_cutoffs(scored_df, labels_df, max_false_rejection=0.23)
    )
    assert len(cutoffs) == 40
    assert all(
        0 < 1 - row["cutoff"] / 1.1 <= 0.23 and row["false_rejection_bound"] <= 0.23
        for row in cutoffs
    )


def test_stratum_cutoff_requires_enough_distinct_labeled_documents(spark):
    rng = random.Random(4)
    corpus = [(i, " ".join(generate_words(rng, 30))) for i in range(110)]
    corpus += [(i, "### ".join(generate_words(rng, 30))) for i in (-1, -2, 200)]
    documents_df = make_documents_df(spark, corpus).withColumn(
        "lang", when(col("doc_id") < 100, "many").otherwise("few")
    )
    labels_df = make_labels_df(
        spark,
        [(i, 1) for i in range(110)] * 20 + [(-1, 0), (-2, None), (None, 1), (200, 0)],
    )
    filtered_df = drop_low_quality(documents_df, labels_df)
    assert filtered_df.columns == documents_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (i,) for i in [*range(110), 200]
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            evaluate_quality(
                make_documents_df(spark, []),
                make_labels_df(spark, [(1, 1)]),
                stratum="group",
            )
        )
        == []
    )
