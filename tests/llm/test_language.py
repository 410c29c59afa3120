"""Tests for language identification: held-out accuracy and signal precedence. The pages are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from chainsift.llm import queries
from chainsift.llm.language import identify_languages, train_text_model
from tests.support import rows, collect_sorted_tuples

ENGLISH_TEXT = (
    "the weather is nice and the children are playing with their friends in the garden"
)
GERMAN_TEXT = (
    "das wetter ist schön und die kinder spielen mit ihren freunden draußen im garten"
)


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        ("en", ENGLISH_TEXT),
        ("de", GERMAN_TEXT),
        (None, ENGLISH_TEXT),
        ("", GERMAN_TEXT),
        ("fr", None),
    ]
    return train_text_model(
        spark.createDataFrame(training_rows, "lang string, text string")
    )


def make_pages_df(spark, pages: list[tuple]):
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(
        2
    )
    return df.selectExpr("*", "1 host", "2 votes", "3 text")


def test_text_model_accuracy_on_held_out_documents(spark, data_root):
    docs_df = queries.table(spark, str(data_root / "sf0.01"), "documents")
    held_out_df = docs_df.filter("doc_id % 2 = 0").withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )
    predictions_df = identify_languages(
        held_out_df.withColumn("url", lit("")),
        train_text_model(docs_df.filter("doc_id % 2 = 1")),
    )
    assert (
        np.mean(
            [
                predicted == expected
                for predicted, expected in collect_sorted_tuples(
                    predictions_df.join(held_out_df, "page_id"), "language", "lang"
                )
            ]
        )
        >= 0.97
    )


def test_sample_page_predictions_match_declared_language(spark, data_root):
    predictions = rows(queries.page_languages(spark, str(data_root / "sf0.01")))
    assert (
        np.mean(
            [row["text_language"] == row["declared_language"] for row in predictions]
        )
        >= 0.9
    )
    assert (
        np.mean([row["language"] == row["declared_language"] for row in predictions])
        >= 0.95
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    spark, model, at_any_size
):
    crawl = [(100 + i, f"http://site{i}.example.com/", ENGLISH_TEXT) for i in range(90)]
    crawl += [
        (200 + i, f"https://user@Zeitung.example.org:8080/{i}", GERMAN_TEXT)
        for i in range(40)
    ]
    crawl += [
        (300 + i, f"https://english.example.org/{i}", ENGLISH_TEXT) for i in range(15)
    ]
    cases = {
        ("http://site1.example.com/", f'<html lang="en">{GERMAN_TEXT}'): "de",
        (
            "http://new.example.net/",
            f"<script>{GERMAN_TEXT * 9}</script><!-- {GERMAN_TEXT} --><p>{ENGLISH_TEXT}",
        ): "en",
        ("http://new.example.net/", "<HTML class=a LANG='de-AT'>404"): "de",
        (
            "http://new.example.net/",
            '<meta http-equiv="Content-Language" content="de">',
        ): "de",
        ("http://zeitung.example.org/", None): "de",
        ("http://english.example.org/", ""): "en",
        ("http://sibling.example.org/", ""): "de",
        ("http://example.de/", ""): "de",
        (None, '<html lang="xx">'): "en",
    }
    predictions_df = identify_languages(
        make_pages_df(spark, crawl + [(i, *case) for i, case in enumerate(cases)]),
        model,
    )
    assert collect_sorted_tuples(
        predictions_df.filter("page_id < 100"), "page_id", "language"
    ) == list(enumerate(cases.values()))


def test_ties_on_edge_case_rows_resolve_to_first_language(spark, model):
    edge_cases = [
        (1, None, None),
        (1, None, None),
        (None, "::", "<a " * 50_000 + ">"),
        (2, "//", "<script>" * 50_000),
    ]
    predictions_df = identify_languages(
        make_pages_df(spark, edge_cases[:2] + edge_cases[3:]), model
    )
    assert collect_sorted_tuples(predictions_df) == [
        (page_id, "de", 0.5, None, None, None) for page_id in (1, 1, 2)
    ]
    assert identify_languages(make_pages_df(spark, edge_cases), model).count() == 4


def test_empty_input_returns_no_rows_and_untrained_model_returns_undetermined(
    spark, model
):
    assert rows(identify_languages(make_pages_df(spark, []), model)) == []
    untrained_model = train_text_model(
        spark.createDataFrame([], "lang string, text string")
    )
    assert collect_sorted_tuples(
        identify_languages(
            make_pages_df(spark, [(1, None, ENGLISH_TEXT)]), untrained_model
        ),
        "language",
    ) == [("und",)]
