"""Stage-by-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import random

from pyspark.sql.functions import length, lit

import corpus_pipeline
from chainsift.session import checkpoint_to_parquet
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_words,
)
from tests.llm.test_packing import assert_packed
from tests.support import collect_by_key, rows

# Synthetic test address.
EMAIL_ADDRESS = "some.one@mail.example.com"


def write_inputs(spark, input_dir, corpus: list[tuple], labels: list[tuple]):
    docs_df = make_documents_df(spark, corpus).withColumns(
        {"lang": lit("en"), "n_chars": length("text").cast("long")}
    )
    docs_df.write.parquet(str(input_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(input_dir / "labels.parquet")
    )
    return spark.read.parquet(str(input_dir / "documents.parquet"))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(13)
    clean_docs = [generate_words(rng, 200) for _ in range(80)]
    new_words = generate_words(rng, 100)
    dirty_docs = {
        100: [word + "###" for word in generate_words(rng, 100)],
        101: apply_random_edits(rng, clean_docs[0], 1),
        102: clean_docs[1][:60] + new_words,
        103: clean_docs[2][:70],
        104: [*generate_words(rng, 30), EMAIL_ADDRESS],
    }
    corpus = {
        doc_id: " ".join(words)
        for doc_id, words in [*enumerate(clean_docs), *dirty_docs.items()]
    }
    edge_cases = list(enumerate(EDGE_CASE_TEXTS[:6], 200))
    docs_df = write_inputs(
        spark,
        tmp_path,
        [*corpus.items(), *edge_cases],
        [(i, 1) for i in range(80)] + [(100, 0)],
    )

    schema, dropped_ids_by_stage, texts = (
        docs_df.schema,
        [],
        collect_by_key(docs_df, "doc_id", "text"),
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df, previous_texts = (
            checkpoint_to_parquet(stage(spark, docs_df, str(tmp_path))),
            texts,
        )
        texts = collect_by_key(docs_df, "doc_id", "text")
        dropped_ids_by_stage.append(set(previous_texts) - set(texts))
        assert docs_df.schema == schema
    assert dropped_ids_by_stage == [{100, *dict(edge_cases)}, {101}, {103}, set()]
    assert all(texts[doc_id] == corpus[doc_id] for doc_id in range(80))
    assert (
        texts[102] == " ".join(new_words)
        and EMAIL_ADDRESS not in texts[104]
        and "@" in texts[104]
    )
    assert all(
        row["n_chars"] == len(row["text"]) and row["n_words"] == "extra"
        for row in rows(docs_df)
    )
    assert_packed(
        rows(corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))),
        list(texts.items()),
        4096,
    )


def test_returns_no_rows_when_all_documents_are_filtered_out(spark, tmp_path):
    write_inputs(spark, tmp_path, [(1, None), (2, "too short"), (2, "too short")], [])
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
