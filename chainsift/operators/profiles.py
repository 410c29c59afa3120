"""Behaviour profiles of sending wallets. Every input row is counted, and value received is never included.

All metrics use partial aggregation before the shuffle, and distinct counts group by the
(wallet, value) pair first, so high-volume wallets do not cause task skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    lower,
    stddev_samp,
    try_divide,
    when,
)

from chainsift import schemas
from chainsift.functions import scores, signals
from chainsift.functions.amounts import wei_to_eth
from chainsift.functions.clock import utc_date, utc_hour
from chainsift.operators.quantiles import compute_discrete_quantiles
from chainsift.operators.rows import last_per_key
from chainsift.session import checkpoint
from chainsift.settings import ScoringSettings

ACTIVITY_COLUMNS = (
    "transaction_count",
    "total_volume",
    "avg_transaction_value",
    "value_volatility",
    "avg_gas_price",
    "successful_transactions",
    "unique_recipients",
    "unique_contracts",
    "success_rate",
    "recipient_diversity",
    "contract_interaction_rate",
    "first_transaction",
    "last_transaction",
    "activity_days",
    "transactions_per_day",
)
MEV_COLUMNS = (
    "transaction_count",
    "high_gas_transactions",
    "potential_sandwich_attacks",
    "mev_score",
)
GAS_COLUMNS = ("transaction_count", "avg_gas_price", "gas_price_90th", "gas_efficiency")


@dataclass(frozen=True)
class OverlappingPeriods:
    """Configuration for aggregating over periods that share transactions.

    `copy` replicates each row once per period that contains it, using only the `by` columns to assign periods.
    `tasks` is the number of partitions used to aggregate the replicated rows.
    """

    copy: Callable[[DataFrame], DataFrame]
    by: Sequence[str]
    tasks: int


def additive_aggregates() -> list[Column]:
    """Return the per-sender aggregates that can be merged across sets of transactions."""
    return [
        F.count("*").alias("transaction_count"),
        F.sum("value").alias("total_volume"),
        count_if(signals.is_successful()).alias("successful_transactions"),
        count_if(signals.is_high_gas()).alias("high_gas_transactions"),
        F.min("block_timestamp").alias("first_transaction"),
        F.max("block_timestamp").alias("last_transaction"),
    ]


def build_wallet_profiles(transactions: DataFrame) -> DataFrame:
    """Compute the activity and MEV metrics for each sender.

    `unique_contracts` counts contracts created. `potential_sandwich_attacks` counts hourly bursts to one
    recipient. The standard deviation needs a separate scan, which the optimizer prunes unless it is selected.
    """
    volatility = transactions.groupBy("from_address").agg(
        stddev_samp("value").alias("value_volatility")
    )
    return _aggregate_activity(transactions, ["from_address"]).join(
        volatility, "from_address", "left"
    )


def build_mev_profiles(transactions: DataFrame) -> DataFrame:
    """Compute only the MEV metrics for each sender, without reading `contract_address`."""
    without_contract_address = transactions.withColumn(
        "contract_address", lit(None).cast("string")
    )
    return _aggregate_activity(without_contract_address, ["from_address"]).select(
        "from_address", *MEV_COLUMNS
    )


def build_full_profiles(
    transactions: DataFrame,
    group_by: Sequence[str] = (),
    *,
    gathered: bool = False,
    overlap: OverlappingPeriods | None = None,
) -> DataFrame:
    """Compute all batch scoring metrics per sender, optionally within the `group_by` columns, in two scans.

    The first scan aggregates activity, which also identifies the hot senders. The second computes the exact
    90th-percentile gas price. `gas_efficiency` is the mean gas price divided by that percentile.

    Set `gathered` if the transactions are already partitioned by sender and have no hot senders, to avoid another shuffle.
    With `overlap`, the `group_by` columns come from `overlap.copy` rather than from the transactions.
    """
    keys = [*group_by, "from_address"]
    replicated = transactions if overlap is None else overlap.copy(transactions)
    quantile_args = keys, "gas_price", 0.9, "gas_price_90th"
    if gathered:
        # Null keys get no percentile, consistent with the join below.
        p90_gas_prices = compute_discrete_quantiles(
            replicated.dropna(subset=keys), *quantile_args, all_ordinary=True
        )
        profiles = _aggregate_activity(
            transactions, keys, overlap, beside=p90_gas_prices
        )
    else:
        activity = checkpoint(_aggregate_activity(transactions, keys, overlap))
        key_counts = activity.select(*keys, col("transaction_count").alias("count"))
        profiles = activity.join(
            compute_discrete_quantiles(replicated, *quantile_args, key_counts),
            keys,
            "left",
        )
    return profiles.withColumn(
        "gas_efficiency", try_divide("avg_gas_price", "gas_price_90th")
    )


def with_balances(
    wallets: DataFrame, readings: DataFrame, address_column: str
) -> DataFrame:
    """Add each wallet's `balance` in ETH from its latest successful reading, defaulting to 0."""
    valid_readings = readings.filter(col("balance_wei").isNotNull()).select(
        lower("address").alias("_holder"), "fetched_at", "balance_wei"
    )
    latest_readings = last_per_key(
        valid_readings, ["_holder"], ["fetched_at", "balance_wei"]
    )
    balance = coalesce(wei_to_eth(col("balance_wei")), lit(0).cast(schemas.TOTAL))
    return wallets.join(
        latest_readings, lower(address_column) == col("_holder"), "left"
    ).select(*wallets.columns, balance.alias("balance"))


def build_wallet_snapshots(
    transactions: DataFrame,
    balances: DataFrame,
    settings: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """Compute each sender's activity, balance and snapshot score. Here `unique_contracts` counts distinct recipients."""
    activity = transactions.groupBy(col("from_address").alias("address")).agg(
        F.count("*").alias("transaction_count"),
        F.sum("value").alias("total_volume"),
        signals.success_rate().alias("success_rate"),
        avg("gas_price").alias("avg_gas_price"),
        count_distinct(signals.recipient()).alias("unique_contracts"),
        F.min("block_timestamp").alias("first_seen"),
        F.max("block_timestamp").alias("last_seen"),
    )
    return with_balances(activity, balances, "address").withColumn(
        "snapshot_score", scores.snapshot_score(settings)
    )


def _aggregate_activity(
    transactions: DataFrame,
    keys: Sequence[str],
    overlap: OverlappingPeriods | None = None,
    beside: DataFrame | None = None,
) -> DataFrame:
    """Compute totals and distinct counts in one scan, rolling up from hour to counterparty to sender.

    A contract created by a transaction is treated as a second counterparty that does not contribute to totals.
    `beside` holds extra metrics, one row per key. They are unioned into the final rollup, because a join would
    shuffle both sides by all the keys.
    """
    is_created = col("is_created")
    creation_flags = when(col("contract_address").isNull(), lit([False])).otherwise(
        lit([False, True])
    )
    hourly = (
        transactions.withColumn("is_created", explode(creation_flags))
        .groupBy(
            *(keys if overlap is None else ["from_address", *overlap.by]),
            "is_created",
            when(is_created, col("contract_address"))
            .otherwise(col("to_address"))
            .alias("counterparty"),
            when(~is_created, utc_hour("block_timestamp")).alias("hour"),
        )
        .agg(
            *additive_aggregates(),
            F.sum(col("gas_price").cast("double")).alias("gas_prices"),
        )
    )
    sum_columns = (
        "transaction_count",
        "total_volume",
        "successful_transactions",
        "high_gas_transactions",
        "gas_prices",
    )
    agg_funcs = dict.fromkeys([*sum_columns, "potential_sandwich_attacks"], F.sum)
    agg_funcs |= {"first_transaction": F.min, "last_transaction": F.max}
    if overlap is not None:
        # Replicate hourly rows only after their last shuffle. The time range bounds the rows per sender and counterparty.
        hourly = (
            overlap.copy(
                hourly.repartition(overlap.tasks, "from_address", "counterparty")
            )
            .groupBy(*keys, "is_created", "counterparty", "hour")
            .agg(
                *(
                    agg_func(name).alias(name)
                    for name, agg_func in agg_funcs.items()
                    if name in hourly.columns
                )
            )
        )

    count = col("transaction_count")
    agg_exprs = [
        agg_func(when(~is_created, col(name))).alias(name)
        for name, agg_func in agg_funcs.items()
    ]
    partial_aggregates = (
        hourly.withColumn(
            "potential_sandwich_attacks", (count > signals.BURST_LIMIT).cast("int")
        )
        .groupBy(*keys, "is_created", "counterparty")
        .agg(*agg_exprs)
    )
    extra_agg_exprs = []
    if beside is not None:
        partial_aggregates = partial_aggregates.unionByName(
            beside, allowMissingColumns=True
        )
        extra_agg_exprs = [
            F.max(name).alias(name) for name in beside.columns if name not in keys
        ]

    activity_days = datediff(
        utc_date("last_transaction"), utc_date("first_transaction")
    )
    return (
        partial_aggregates.groupBy(*keys)
        .agg(
            *agg_exprs,
            F.count(when(~is_created, col("counterparty"))).alias("unique_recipients"),
            count_if(is_created).alias("unique_contracts"),
            *extra_agg_exprs,
        )
        .withColumns(
            {
                "avg_gas_price": col("gas_prices") / count,
                "avg_transaction_value": col("total_volume").cast("double") / count,
                "success_rate": col("successful_transactions") / count,
                "recipient_diversity": col("unique_recipients") / count,
                "contract_interaction_rate": col("unique_contracts") / count,
                "activity_days": activity_days,
                "transactions_per_day": count / greatest(activity_days, lit(1)),
                "mev_score": scores.weighted_sum(scores.MEV_WEIGHTS) / count,
            }
        )
        .drop("gas_prices")
    )
