"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from chainsift.llm.queries import get_duckdb_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One\ttwo",
    "no break or\x1fother\x85space\x00here",
    "ÉCOLE Straße İstanbul ΟΔΟΣ é ́x 漢字かな 🙂🙂 ǅ µª",
    "it's we'LL 'd don't!! a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> 3.14 x_y end' ,lead",
    "x" * 70 + " " + "x" * 70 + "y " + "z" * 5000,
    "again " * 300,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = """
    shard row columns unwanted stratum level group digest ids count original n_words n_replaced a.b
""".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    syllables = "ba de fi go hu ka lé mi no pü ra so ti".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words


def make_documents_df(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding CONFLICTING_COLUMNS to expose name collisions."""
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(n_partitions)
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def get_reference_token_ids(
    tokenizer_path: str, texts: list[str | None]
) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def run_reference_sql(sf_dir: Path, query_name: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.read_parquet(str(sf_dir / "documents.parquet")).create_view(
            "documents"
        )
        return connection.sql(get_duckdb_sql(query_name)).to_arrow_table().to_pylist()
