"""Dashboard reports on stored transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    percentile_approx,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from chainsift.functions import signals
from chainsift.functions.clock import utc_hour
from chainsift.operators.marts import get_top_wallets
from chainsift.operators.periods import get_date_range
from chainsift.operators.rows import deduplicate_by_hash
from chainsift.operators.skew import lookup_join

DAYS_PER_WEEK = 7
# A spike is a day with at least MIN_SPIKE_TRANSACTIONS and more than SPIKE_FACTOR times the previous week's daily mean.
MIN_SPIKE_TRANSACTIONS = 10
SPIKE_FACTOR = 3

# 2^15 registers estimate a distinct count with a standard error of 0.6%.
_HLL_PRECISION_BITS = 15
# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def detect_activity_spikes(transactions: DataFrame) -> DataFrame:
    """Find days when a sender's transaction count spiked relative to the previous week. The first week is baseline only."""
    min_date, _ = get_date_range(transactions)
    daily = (
        deduplicate_by_hash(transactions, "from_address", signals.block_date(), "value")
        .groupBy("from_address", "block_date")
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("value").alias("total_volume"),
        )
    )
    # Each sender now has one row per day, so the number of days bounds the window partition size.
    previous_week_window = (
        Window.partitionBy("from_address")
        .orderBy(unix_date("block_date"))
        .rangeBetween(-DAYS_PER_WEEK, -1)
    )
    count = col("transaction_count")
    return (
        daily.withColumn(
            "previous_week_count", zeroifnull(F.sum(count).over(previous_week_window))
        )
        .filter(datediff("block_date", lit(min_date)) >= DAYS_PER_WEEK)
        .filter(
            (count >= MIN_SPIKE_TRANSACTIONS)
            & (DAYS_PER_WEEK * count > SPIKE_FACTOR * col("previous_week_count"))
        )
        .select(
            "from_address",
            "block_date",
            "transaction_count",
            "previous_week_count",
            "total_volume",
        )
    )


def aggregate_category_activity(
    transactions: DataFrame, published_wallets: DataFrame
) -> DataFrame:
    """Aggregate transactions, wallets, volume, gas price and success rate by day and the sender's published category."""
    # Pre-aggregate to one row per sender and day to avoid a skewed join.
    per_sender = (
        deduplicate_by_hash(
            transactions,
            "from_address",
            signals.block_date(),
            "value",
            "gas_price",
            "status",
        )
        .groupBy(col("from_address").alias("wallet_address"), "block_date")
        .agg(*_call_aggregates("gas_price"))
    )
    return (
        per_sender.join(
            published_wallets.select("wallet_address", "wallet_category"),
            "wallet_address",
            "left",
        )
        .groupBy(
            "block_date", coalesce("wallet_category", lit("unknown")).alias("category")
        )
        .agg(
            F.sum("calls").alias("transaction_count"),
            F.count("*").alias("wallets"),
            F.sum("volume").alias("total_volume"),
            _avg_per_call("gas").alias("avg_gas_price"),
            _avg_per_call("successes").alias("success_rate"),
        )
    )


def aggregate_contract_usage(
    transactions: DataFrame, published_wallets: DataFrame
) -> DataFrame:
    """Aggregate calls, callers, success rate, volume, gas used and top-wallet calls by contract and method."""
    calls = transactions.filter(
        signals.is_non_empty("to_address")
        & (length("input_data") >= signals.METHOD_ID_LENGTH)
    )
    per_caller = (
        deduplicate_by_hash(
            calls,
            "to_address",
            signals.method_id(),
            "from_address",
            "value",
            "gas_used",
            "status",
        )
        .groupBy(col("to_address").alias("contract"), "method_id", "from_address")
        .agg(*_call_aggregates("gas_used"))
        .withColumn("method", struct("contract", "method_id"))
    )
    top_wallets = get_top_wallets(published_wallets).select(
        col("wallet_address").alias("from_address"), lit(True).alias("is_top")
    )
    sender_counts = calls.groupBy("from_address").count()
    return (
        lookup_join(
            per_caller,
            top_wallets,
            ["from_address"],
            spread_by="method",
            key_counts=sender_counts,
        )
        .groupBy("contract", "method_id")
        .agg(
            F.sum("calls").alias("calls"),
            F.count("*").alias("callers"),
            _avg_per_call("successes").alias("success_rate"),
            F.sum("volume").alias("total_volume"),
            _avg_per_call("gas").alias("avg_gas_used"),
            F.sum(when(col("is_top"), col("calls")).otherwise(0)).alias(
                "top_wallet_calls"
            ),
        )
    )


def estimate_active_wallets(transactions: DataFrame) -> DataFrame:
    """Estimate distinct senders and recipients for each day and for the rolling week ending on that day.

    One pass builds a HyperLogLog sketch per day; weekly estimates come from the union of the daily sketches.
    """
    address_by_role = {
        "senders": col("from_address"),
        "recipients": signals.recipient(),
    }
    sketches = transactions.groupBy(signals.block_date()).agg(
        *(
            hll_sketch_agg(address, _HLL_PRECISION_BITS).alias(role)
            for role, address in address_by_role.items()
        )
    )
    is_same_day = col("days_later") == 0
    estimates = []
    for role in address_by_role:
        estimates.append(
            F.max(when(is_same_day, hll_sketch_estimate(role))).alias(f"daily_{role}")
        )
        estimates.append(
            hll_sketch_estimate(hll_union_agg(role)).alias(f"weekly_{role}")
        )
    return (
        sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(DAYS_PER_WEEK - 1)))
        )
        .groupBy(date_add("block_date", "days_later").alias("block_date"))
        .agg(*estimates)
        .filter(col("daily_senders").isNotNull())
    )


def compute_gas_price_percentiles(transactions: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 gas prices per UTC hour, with the exact count and maximum gas price."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    percentile_values = percentile_approx(
        "gas_price", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return transactions.groupBy(utc_hour("block_timestamp").alias("hour_start")).agg(
        F.count("*").alias("transaction_count"),
        *(percentile_values[index].alias(name) for index, name in enumerate(quantiles)),
        F.max("gas_price").alias("max_gas_price"),
    )


def _call_aggregates(gas_column: str) -> list[Column]:
    return [
        F.count("*").alias("calls"),
        count_if(signals.is_successful()).alias("successes"),
        F.sum("value").alias("volume"),
        F.sum(col(gas_column).cast("double")).alias("gas"),
    ]


def _avg_per_call(total_column: str) -> Column:
    return F.sum(total_column) / F.sum("calls")
