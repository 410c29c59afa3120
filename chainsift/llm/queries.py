"""Run each corpus operator on a directory of input tables, with results small enough to compare between runs."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, regexp_replace, sha2, trim

from chainsift.errors import InvalidSettingsError
from chainsift.llm import (
    jaccard,
    language,
    neighbours,
    packing,
    passages,
    quality,
    training_order,
    word_table,
)
from chainsift.llm.surrogates import replace_personal_data
from chainsift.session import new_scratch_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

# The sample key is public. For real data, set this Spark config to a secret key.
SURROGATE_KEY_SETTING = "spark.chainsift.surrogateSecret"
_SAMPLE_KEY = "sample-tables"


def table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `input_dir`."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """Return the path of a tokenizer file in the directory given by the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise InvalidSettingsError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the key this session uses to generate PII surrogates."""
    return spark.conf.get(SURROGATE_KEY_SETTING, _SAMPLE_KEY)


def surrogate_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the number of replacements."""
    return replace_personal_data(
        table(spark, input_dir, "documents").select("doc_id", "text"),
        get_surrogate_key(spark),
    )


def near_duplicate_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.85 on four-word shingles."""
    return jaccard.find_similarity_components(
        table(spark, input_dir, "documents"), width=4, threshold=0.85
    )


def training_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write one epoch's shuffled token shards to the shared scratch directory and return each sequence's location."""
    documents = table(spark, input_dir, "documents")
    return training_order.write_training_shards(
        documents, new_scratch_dir(spark), tokenizer_path(), END_ID, "epoch-0"
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it is kept under its language's certified cutoff."""
    return quality.evaluate_quality(
        table(spark, input_dir, "documents"), table(spark, input_dir, "labels")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("severity", "worst_rule", "cutoff"),
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum of its token ids."""
    return packing.pack_by_hilbert_order(
        table(spark, input_dir, "documents"), tokenizer_path(), END_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, searching all embeddings."""
    embeddings = table(spark, input_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def token_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = word_table.encode(table(spark, input_dir, "documents"), tokenizer_path())
    return word_table.decode(encoded, tokenizer_path()).select(
        "doc_id",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def page_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify each page's language using a text model trained on all documents."""
    model = language.train_text_model(table(spark, input_dir, "documents"))
    return language.identify_languages(table(spark, input_dir, "pages"), model)


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return how many words passage deduplication removes from each document, with a digest of the remaining words."""
    deduplicated = passages.remove_repeated_passages(
        table(spark, input_dir, "documents").select("doc_id", "text")
    )
    # The pattern skips single spaces, since those no-op replacements would dominate the cost.
    normalised = trim(
        regexp_replace("text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(normalised, 256).alias("kept_sha256")
    )


def get_duckdb_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of the named query, which reads from a `documents` view."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
