"""Coarse pre-filter for candidate transactions: watched sender, large value, high gas, contract call or token transfer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exists,
    greatest,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from chainsift.functions import signals
from chainsift.operators.blocks import (
    CHAIN_POSITION,
    extract_transactions,
    is_transfer_log,
)
from chainsift.operators.skew import lookup_join

REASON_FLAGS = (
    "is_watched",
    "is_large",
    "is_high_gas",
    "is_contract_call",
    "has_token_transfers",
)
_MAX_LISTED_PER_BLOCK = 3


def normalize_watchlist(watchlist: DataFrame) -> DataFrame:
    """Lowercase and deduplicate the addresses in a manually maintained watchlist, dropping nulls."""
    return watchlist.select(lower("address").alias("address")).dropna().distinct()


def candidate_transactions(transactions: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the transactions that match at least one of `REASON_FLAGS`, with a column for each flag."""
    flagged = transactions.select(
        "hash",
        "from_address",
        "value",
        *_transaction_reason_flags(),
        signals.has_token_transfers().alias("has_token_transfers"),
    )
    return (
        _with_is_watched(flagged, watchlist)
        .filter(_has_any_reason())
        .select("hash", "from_address", "value", *REASON_FLAGS)
    )


def summarize_blocks(
    blocks: DataFrame, receipts: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return the transaction count, candidate count and first three candidates per block, including empty blocks."""
    transactions = extract_transactions(blocks).select(
        *CHAIN_POSITION, "hash", "from_address", "value", *_transaction_reason_flags()
    )
    transfer_hashes = (
        receipts.filter(exists("logs", is_transfer_log))
        .select(
            col("transaction_hash").alias("hash"),
            lit(True).alias("has_token_transfers"),
        )
        .distinct()
    )
    flagged = lookup_join(
        transactions.distinct(), transfer_hashes, ["hash"], spread_by="block_number"
    )

    # The collect_list below is bounded by the size of the block, which already fit in a single input row.
    candidate = when(
        _has_any_reason(),
        struct("transaction_index", struct("hash", "value").alias("shown")),
    )
    block_entries = (
        _with_is_watched(flagged, watchlist)
        .select("block_number", "hash", candidate.alias("candidate"))
        .unionByName(blocks.select("block_number"), allowMissingColumns=True)
    )
    return block_entries.groupBy("block_number").agg(
        count("hash").alias("transaction_count"),
        count("candidate").alias("candidate_count"),
        F.slice(sort_array(collect_list("candidate")), 1, _MAX_LISTED_PER_BLOCK)[
            "shown"
        ].alias("first_candidates"),
    )


def _transaction_reason_flags() -> list[Column]:
    return [
        signals.is_large().alias("is_large"),
        signals.is_high_gas().alias("is_high_gas"),
        signals.is_contract_call().alias("is_contract_call"),
    ]


def _has_any_reason() -> Column:
    return greatest(*REASON_FLAGS)


def _with_is_watched(transactions: DataFrame, watchlist: DataFrame) -> DataFrame:
    watched_addresses = normalize_watchlist(watchlist).withColumn(
        "is_watched", lit(True)
    )
    senders = transactions.withColumn("address", lower("from_address"))
    return (
        lookup_join(senders, watched_addresses, ["address"], spread_by="hash")
        .fillna({"is_watched": False})
        .drop("address")
    )
