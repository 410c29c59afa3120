"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from chainsift.operators.skew import broadcast_if_small
from chainsift.session import checkpoint, ship_library


def select_texts(documents_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` from rows with a non-null ID, and ship this package to the executors."""
    ship_library(documents_df.sparkSession)
    return documents_df.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )


def total_text_bytes(documents_df: DataFrame) -> int:
    """Return the total size of the `text` column in bytes, used to partition the workload."""
    return documents_df.agg(F.sum(octet_length("text"))).first()[0] or 0


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and immediately delete its shuffle files to free disk space for the next step."""
    checkpointed_df = checkpoint(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def exclude_documents(documents_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded_df`, preserving the schema."""
    ids_df = checkpoint(excluded_df.select(col("doc_id").alias("unwanted")))
    return documents_df.join(
        broadcast_if_small(ids_df, ids_df.count()),
        documents_df["doc_id"] == ids_df["unwanted"],
        "left_anti",
    )
