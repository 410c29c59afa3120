"""Turn raw documents into packed training sequences: filter, deduplicate, replace personal data and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages but the
last preserve their input columns. See each operator's docstring for how it handles edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct

from chainsift.llm.jaccard import drop_near_duplicates
from chainsift.llm.packing import pack_by_hilbert_order
from chainsift.llm.passages import remove_repeated_passages
from chainsift.llm.quality import drop_low_quality
from chainsift.llm.queries import END_ID, get_surrogate_key, table, tokenizer_path
from chainsift.llm.surrogates import replace_personal_data
from chainsift.session import checkpoint_to_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using thresholds certified on the `labels` table."""
    return drop_low_quality(docs, table(spark, sf_dir, "labels"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and drop documents this empties."""
    deduplicated_df = remove_repeated_passages(_nest_columns(docs), window=50)
    return _unnest_columns(
        deduplicated_df.filter("n_removed = 0 OR n_removed < n_words"), docs
    )


def disguise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data (PII) with surrogate values."""
    return _unnest_columns(
        replace_personal_data(_nest_columns(docs), get_surrogate_key(spark)), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into 4096-token sequences, returning each document piece with its token ids."""
    return pack_by_hilbert_order(docs, tokenizer_path(), END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", disguise_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result to Parquet in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with columns that an operator adds."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("original")
    )


def _unnest_columns(transformed_df: DataFrame, docs: DataFrame) -> DataFrame:
    row_struct = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row_struct = row_struct.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return transformed_df.select(row_struct.alias("columns")).select("columns.*")
