"""Build the production data marts that analysts query."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from chainsift.functions import scores, signals
from chainsift.functions.amounts import eth_literal, fee_wei, wei_to_eth
from chainsift.functions.clock import utc_date, utc_hour
from chainsift.operators.layout import DayLayout
from chainsift.operators.profiles import with_balances
from chainsift.operators.rows import deduplicate_by_hash
from chainsift.operators.skew import can_broadcast, is_hot, lookup_join
from chainsift.session import checkpoint
from chainsift.settings import ScoringSettings

# Production wallet columns updated on every run, mapped to their source columns in the scored profile.
_UPDATE_COLUMN_MAP = {
    "score": "score",
    "total_volume": "total_volume",
    "transaction_count": "transaction_count",
    "success_rate": "success_rate",
    "mev_activity_score": "mev_score_normalized",
    "defi_interaction_score": "contract_interaction_rate",
    "last_activity": "last_transaction",
}

# Estimated size in Spark's row format of a hash, two addresses and a dozen short fields.
_ENRICHED_ROW_BYTES = 320


def upsert_wallets(
    published: DataFrame,
    scored: DataFrame,
    features: DataFrame,
    run_time: datetime | None,
) -> DataFrame:
    """Upsert scored wallets into the production wallets, leaving the others unchanged.

    An existing wallet keeps `first_detected`, and keeps its category unless `features` provides one.
    """
    updates = _with_category(scored, features).select(
        col("from_address").alias("wallet_address"),
        struct("category", *_UPDATE_COLUMN_MAP.values()).alias("fresh"),
    )

    def update_if_scored(column: str, value: Column) -> Column:
        return when(col("fresh").isNotNull(), value).otherwise(col(column))

    return (
        published.join(updates, "wallet_address", "full")
        .withColumns(
            {
                **{
                    column: update_if_scored(column, col("fresh")[source])
                    for column, source in _UPDATE_COLUMN_MAP.items()
                },
                "wallet_category": coalesce("fresh.category", "wallet_category"),
                "first_detected": coalesce("first_detected", lit(run_time)),
                "last_updated": update_if_scored("last_updated", lit(run_time)),
            }
        )
        .drop("fresh")
        .transform(with_confidence_level)
    )


def with_audit_timestamps(
    updates: DataFrame,
    existing: DataFrame,
    key: str,
    created_column: str,
    run_time: datetime | None,
) -> DataFrame:
    """Carry over each key's creation timestamp from `existing`, defaulting to `run_time` for new keys."""
    joined = updates.join(existing.select(key, created_column), key, "left")
    return joined.withColumn(created_column, coalesce(created_column, lit(run_time)))


def with_confidence_level(wallets: DataFrame) -> DataFrame:
    """Add the production wallet table's `confidence_level` column, derived from the score."""
    return wallets.withColumn(
        "confidence_level", scores.confidence_level(scores.comparable("score"))
    )


def get_top_wallets(published: DataFrame) -> DataFrame:
    """Return the high-scoring published wallets with their confidence levels."""
    return published.filter(col("score") >= scores.TOP_WALLET_SCORE).select(
        "wallet_address",
        "score",
        "wallet_category",
        "total_volume",
        "transaction_count",
        "success_rate",
        "last_activity",
        scores.confidence_level(col("score")).alias("confidence_level"),
    )


def daily_performance(
    transactions: DataFrame, payments: DataFrame | None = None
) -> DataFrame:
    """Aggregate volume, transaction count, success rate, gas spent in ETH and hourly bursts per sender and day.

    `payments` is an optional precomputed result of `get_distinct_payments(transactions)`.
    """
    hour = utc_hour("block_timestamp").alias("hour")
    fee = fee_wei().alias("fee")
    required_columns = ["from_address", "to_address", hour, "value", "status", fee]
    deduplicated = (
        deduplicate_by_hash(transactions, *required_columns)
        if payments is None
        else payments.select(*required_columns)
    )
    hourly = deduplicated.groupBy("from_address", "to_address", "hour").agg(
        count("*").alias("transactions"),
        count_if(signals.is_successful()).alias("successes"),
        F.sum("value").alias("volume"),
        F.sum("fee").alias("fees"),
    )
    return hourly.groupBy(
        col("from_address").alias("wallet_address"),
        utc_date("hour").alias("date_recorded"),
    ).agg(
        F.sum("volume").alias("daily_volume"),
        F.sum("transactions").alias("daily_transactions"),
        (F.sum("successes") / F.sum("transactions")).alias("daily_success_rate"),
        wei_to_eth(F.sum("fees")).alias("daily_gas_spent"),
        count_if(col("transactions") > signals.BURST_LIMIT).alias(
            "daily_mev_opportunities"
        ),
    )


def enriched_transactions(
    transactions: DataFrame, scored: DataFrame, features: DataFrame, chain: str
) -> DataFrame:
    """Deduplicate transactions and add the fee, the chain, and the sender's score, qualification and tier.

    The result is partitioned by day, ready to write. Deduplication reuses that shuffle.
    """
    columns = [
        "block_number",
        "block_timestamp",
        "from_address",
        "to_address",
        "value",
        "gas_price",
        "gas_used",
    ]
    senders = _with_category(scored, features).select(
        "from_address",
        "is_qualified",
        col("score").alias("confidence"),
        col("category").alias("wallet_tier"),
    )
    senders = checkpoint(senders)
    layout = DayLayout.of(transactions)
    n_sender_rows = senders.count()
    key_counts = transactions.groupBy("from_address").count()

    def join_senders(df: DataFrame, lookup: DataFrame) -> DataFrame:
        return lookup_join(
            df,
            lookup,
            ["from_address"],
            "hash",
            lookup_rows=n_sender_rows,
            key_counts=key_counts,
        )

    def repartition_and_deduplicate(df: DataFrame) -> DataFrame:
        partitioned = layout.deal(df, _ENRICHED_ROW_BYTES)
        return deduplicate_by_hash(
            partitioned,
            *partitioned.drop("hash").columns,
            sorted_by=["block_date", "block_timestamp", "_slice"],
        )

    # Duplicates share a block, so only a hot block can contain enough of them to overload a single task.
    has_hot_block = is_hot(transactions, layout.largest_block)
    projected = (
        deduplicate_by_hash(transactions, *columns)
        if has_hot_block
        else transactions.select("hash", *columns)
    )
    if can_broadcast(senders, n_sender_rows):
        enriched = join_senders(repartition_and_deduplicate(projected), senders)
    else:
        # This join shuffles, so run it first. `_listing` distinguishes join fan-out from duplicate transactions.
        enriched = repartition_and_deduplicate(
            join_senders(
                projected, senders.withColumn("_listing", monotonically_increasing_id())
            )
        )
    return enriched.select(
        col("hash").alias("transaction_hash"),
        *columns,
        wei_to_eth(fee_wei()).alias("transaction_fee"),
        lit(chain).alias("blockchain"),
        "is_qualified",
        "confidence",
        "wallet_tier",
        "block_date",
    )


def wallet_insights(
    scored: DataFrame,
    features: DataFrame,
    balances: DataFrame,
    chain: str,
    scoring: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """Return each scored wallet's key metrics, tier, balance and balance-based whale flag."""
    return with_balances(
        _with_category(scored, features), balances, "from_address"
    ).select(
        col("from_address").alias("wallet_address"),
        lit(chain).alias("blockchain"),
        "total_volume",
        "avg_gas_price",
        col("transactions_per_day").alias("transaction_frequency"),
        "success_rate",
        "unique_contracts",
        col("activity_days").alias("wallet_age_days"),
        col("score").alias("confidence_score"),
        coalesce("category", lit("retail")).alias("tier"),
        "balance",
        (col("balance") >= eth_literal(scoring.whale_balance)).alias("is_whale"),
    )


def _with_category(scored: DataFrame, features: DataFrame) -> DataFrame:
    return scored.join(
        features.select("from_address", "category"), "from_address", "left"
    )
