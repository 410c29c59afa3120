"""Running metrics for the transaction topic, computed from parsed messages in streaming or batch mode.

Each task aggregates partially before rows reach the state store, so a high-volume sender costs no more
than a low-volume one. Late messages are never dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    percentile_approx,
    unix_millis,
    zeroifnull,
)

from chainsift.functions import scores, signals
from chainsift.functions.clock import utc_hour
from chainsift.operators.candidates import normalize_watchlist
from chainsift.operators.feed import filter_accepted
from chainsift.operators.skew import lookup_join, semi_join_stored
from chainsift.session import checkpoint
from chainsift.settings import AlertingSettings

# Delay percentiles have a relative rank error of at most 1 / accuracy.
_DELAY_PERCENTILE_ACCURACY = 1_000


def filter_accepted_with_sender(parsed: DataFrame) -> DataFrame:
    """Return accepted messages with a non-empty sender address."""
    return filter_accepted(parsed).filter(signals.is_non_empty("from_address"))


def counterparty_totals(parsed: DataFrame) -> DataFrame:
    """Aggregate totals per sender and recipient.

    Grouping by the pair allows an exact count of distinct recipients without keeping a set in the
    state store, which would grow without bound for a high-volume sender.
    """
    group_keys = col("from_address").alias("address"), coalesce(
        "to_address", lit("")
    ).alias("recipient")
    return (
        filter_accepted_with_sender(parsed)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("transaction_count"),
            F.sum("value").alias("total_volume"),
            F.sum(zeroifnull("gas_used")).alias("total_gas_used"),
            count_if(signals.is_successful()).alias("successful_transactions"),
            count_if(signals.is_high_gas()).alias("high_gas_transactions"),
            count_if(signals.is_large()).alias("large_transactions"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def aggregate_wallet_state(counterparties: DataFrame) -> DataFrame:
    """Roll up stored `counterparty_totals` to one row per sender."""

    def sum_columns(*names: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    return counterparties.groupBy("address").agg(
        *sum_columns(
            "transaction_count",
            "total_volume",
            "total_gas_used",
            "successful_transactions",
        ),
        count_if(col("recipient") != "").alias("unique_contracts"),
        *sum_columns("high_gas_transactions", "large_transactions"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def hourly_bursts(parsed: DataFrame) -> DataFrame:
    """Find senders with more than five transactions to one recipient in a clock hour of block time."""
    return (
        _with_hour_start(filter_accepted_with_sender(parsed), "block_timestamp")
        .groupBy(
            "from_address",
            coalesce("to_address", lit("")).alias("to_address"),
            "hour_start",
        )
        .agg(
            count("*").alias("transaction_count"),
            F.sum("value").alias("total_volume"),
            count_if(signals.is_high_gas()).alias("high_gas_transactions"),
        )
        .filter(col("transaction_count") > signals.BURST_LIMIT)
    )


def feed_delay(
    parsed: DataFrame, alerting: AlertingSettings = AlertingSettings()
) -> DataFrame:
    """Compute the message count, latency goal misses, and p50 and p99 delay per arrival hour."""
    delay_ms = unix_millis("received_at") - unix_millis("block_timestamp")
    percentiles = percentile_approx(delay_ms, [0.5, 0.99], _DELAY_PERCENTILE_ACCURACY)
    return (
        _with_hour_start(filter_accepted(parsed), "received_at")
        .groupBy("hour_start")
        .agg(
            count("*").alias("messages"),
            count_if(delay_ms >= alerting.latency_goal_ms).alias("slow_messages"),
            percentiles[0].alias("p50_ms"),
            percentiles[1].alias("p99_ms"),
        )
    )


def known_wallet_moves(
    parsed: DataFrame, watchlist: DataFrame, published: DataFrame
) -> DataFrame:
    """Return the messages in a micro-batch whose sender is on the watchlist or is a published top wallet."""
    watched_wallets = normalize_watchlist(watchlist).select(
        col("address").alias("wallet_address"), lit(True).alias("is_watched")
    )
    sender = lower("from_address").alias("wallet_address")
    transactions = checkpoint(
        filter_accepted_with_sender(parsed).select(
            "message_id", sender, "hash", "to_address", "value"
        )
    )
    known_wallets = (
        semi_join_stored(published, transactions, ["wallet_address"])
        .select("wallet_address", col("score").alias("wallet_score"), "wallet_category")
        .join(watched_wallets, "wallet_address", "full")
        .fillna({"is_watched": False})
        .filter(col("is_watched") | (col("wallet_score") >= scores.TOP_WALLET_SCORE))
    )
    return lookup_join(
        transactions,
        known_wallets,
        ["wallet_address"],
        spread_by="message_id",
        how="inner",
    ).select(
        "message_id",
        "wallet_address",
        "is_watched",
        "wallet_score",
        "wallet_category",
        "hash",
        "to_address",
        "value",
    )


def _with_hour_start(messages: DataFrame, timestamp_column: str) -> DataFrame:
    return messages.filter(col("block_timestamp").isNotNull()).withColumn(
        "hour_start", utc_hour(timestamp_column)
    )
