"""Wallet profit and loss (PnL) estimates and risk scores for the production tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from chainsift import schemas
from chainsift.functions import scores, signals
from chainsift.functions.amounts import fee_wei, wei_to_eth
from chainsift.functions.clock import utc_date
from chainsift.operators.profiles import additive_aggregates, with_balances
from chainsift.operators.rows import get_distinct_payments, deduplicate_by_hash
from chainsift.operators.valuation import compute_transfer_values

# Weight of each risk factor in the risk score.
RISK_WEIGHTS = {
    "failure_rate": 0.25,
    "high_gas_share": 0.2,
    "counterparty_concentration": 0.2,
    "largest_transfer_share": 0.15,
    "thin_history": 0.2,
}
# Transaction count at which the `thin_history` factor reaches 0.
_MIN_ESTABLISHED_TRANSACTIONS = 100

_TOKEN_VALUE_TYPE = "decimal(38,14)"


def daily_pnl(
    transactions: DataFrame, prices: DataFrame, payments: DataFrame | None = None
) -> DataFrame:
    """Aggregate ETH and token inflows, outflows and gas per address and day, with the net as `pnl_estimate`.

    All amounts are in ETH. Tokens are valued at the latest price as of the transfer; transfers without a price are
    excluded and counted in `unvalued_transfers`. A failed transaction transfers nothing but still costs gas.
    `payments` is an optional precomputed result of `get_distinct_payments(transactions)`.
    """
    keys = ["wallet_address", "date_recorded"]
    payments = get_distinct_payments(transactions) if payments is None else payments
    entries = _build_eth_entries(payments).unionByName(
        _build_token_entries(transactions, prices), allowMissingColumns=True
    )
    sums = (
        zeroifnull(F.sum(name)).alias(name)
        for name in entries.columns
        if name not in keys
    )
    received, sent, gas = (
        col(name).cast(schemas.AMOUNT)
        for name in ("eth_received", "eth_sent", "gas_spent")
    )
    net_eth = received - sent - gas
    net_tokens = col("tokens_received") - col("tokens_sent")
    return (
        entries.groupBy(*keys)
        .agg(*sums)
        .withColumn("pnl_estimate", net_eth.cast("double") + net_tokens.cast("double"))
        .withColumns(
            {
                name: col(name).cast("double")
                for name in ("tokens_received", "tokens_sent")
            }
        )
    )


def with_return_on_balance(pnl: DataFrame, balances: DataFrame) -> DataFrame:
    """Add `return_on_balance` to `daily_pnl` rows: the PnL divided by the address's latest balance."""
    return with_balances(pnl, balances, "wallet_address").withColumn(
        "return_on_balance", try_divide("pnl_estimate", col("balance").cast("double"))
    )


def profit_consistency(pnl: DataFrame) -> DataFrame:
    """Compute each wallet's win rate, longest winning streak and maximum drawdown from `daily_pnl` rows.

    Inactive days are not counted and do not end a streak. Maximum drawdown is the largest drop in cumulative PnL,
    which starts at 0. A wallet has at most one row per day, so the date range bounds its window partition size.
    """
    running_window = (
        Window.partitionBy("wallet_address")
        .orderBy("date_recorded")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_profitable = scores.comparable("pnl_estimate") > 0
    last_unprofitable_row = zeroifnull(
        F.max(when(~is_profitable, col("place"))).over(running_window)
    )
    peak = greatest(F.max("total").over(running_window), lit(0.0))
    return (
        pnl.withColumns(
            {
                "place": F.count("*").over(running_window),
                "total": F.sum("pnl_estimate").over(running_window),
            }
        )
        .withColumns(
            {
                "streak": col("place") - last_unprofitable_row,
                "drawdown": peak - col("total"),
            }
        )
        .groupBy("wallet_address")
        .agg(
            F.count("*").alias("active_days"),
            count_if(is_profitable).alias("profitable_days"),
            (count_if(is_profitable) / F.count("*")).alias("win_rate"),
            F.max("streak").alias("longest_streak"),
            max_by("total", "place").alias("total_pnl"),
            stddev_samp("pnl_estimate").alias("pnl_volatility"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def compute_risk_scores(
    transactions: DataFrame, published: DataFrame, payments: DataFrame | None = None
) -> DataFrame:
    """Score the risk of following each published wallet from 0 to 1, and include the five risk factors.

    Each factor is a ratio: the failure rate, the share of high-gas transactions, the volume share of the top
    counterparty, the volume share of the largest transfer, and the shortfall from an established history.
    A wallet without transactions is scored from its published metrics. Factors that cannot be computed are null
    and the remaining weights are renormalized. `payments` is an optional precomputed result of
    `get_distinct_payments(transactions)`.
    """
    required_columns = [
        "from_address",
        "to_address",
        "block_timestamp",
        "value",
        "status",
        "gas_price",
    ]
    payments = (
        deduplicate_by_hash(transactions, *required_columns)
        if payments is None
        else payments
    )
    per_counterparty = payments.groupBy(
        col("from_address").alias("wallet_address"), "to_address"
    ).agg(*additive_aggregates(), F.max("value").alias("largest"))
    count = F.sum("transaction_count")
    volume = F.sum("total_volume").cast("double")
    observed_metrics = per_counterparty.groupBy("wallet_address").agg(
        count.alias("observed_transactions"),
        (1 - F.sum("successful_transactions") / count).alias("failure_rate"),
        (F.sum("high_gas_transactions") / count).alias("high_gas_share"),
        try_divide(F.max("total_volume").cast("double"), volume).alias(
            "counterparty_concentration"
        ),
        try_divide(F.max("largest").cast("double"), volume).alias(
            "largest_transfer_share"
        ),
    )

    history_length = greatest("observed_transactions", "transaction_count", lit(0))
    weighted_risk = scores.weighted_sum(
        RISK_WEIGHTS, {name: zeroifnull(name) for name in RISK_WEIGHTS}
    )
    non_null_weight = scores.weighted_sum(
        RISK_WEIGHTS, {name: col(name).isNotNull() for name in RISK_WEIGHTS}
    )
    return (
        published.join(observed_metrics, "wallet_address", "left")
        .withColumns(
            {
                "observed_transactions": zeroifnull("observed_transactions"),
                "failure_rate": coalesce("failure_rate", 1 - col("success_rate")),
                "thin_history": 1
                - scores.capped_ratio(history_length, _MIN_ESTABLISHED_TRANSACTIONS),
            }
        )
        .select(
            "wallet_address",
            "observed_transactions",
            *RISK_WEIGHTS,
            (weighted_risk / non_null_weight).alias("risk_score"),
        )
    )


def _build_eth_entries(payments: DataFrame) -> DataFrame:
    zero = lit(0).cast(schemas.TOTAL)

    def build_entry(
        address: Column,
        received: Column = zero,
        sent: Column = zero,
        gas: Column = zero,
    ) -> Column:
        amounts = (
            received.alias("eth_received"),
            sent.alias("eth_sent"),
            gas.alias("gas_spent"),
        )
        return struct(address.alias("wallet_address"), *amounts)

    transferred = when(signals.is_successful(), col("value")).otherwise(zero)
    entries = array(
        build_entry(col("from_address"), sent=transferred, gas=wei_to_eth(fee_wei())),
        build_entry(when(transferred > 0, signals.recipient()), received=transferred),
    )
    dated_entries = payments.select(
        utc_date("block_timestamp").alias("date_recorded"), inline(entries)
    )
    return dated_entries.filter(col("wallet_address").isNotNull())


def _build_token_entries(transactions: DataFrame, prices: DataFrame) -> DataFrame:
    # Cast to decimal so that sums do not depend on row order.
    value_eth, zero = (
        value.cast(_TOKEN_VALUE_TYPE) for value in (col("value_eth"), lit(0))
    )

    def build_entry(address_column: str, received: Column, sent: Column) -> Column:
        amounts = received.alias("tokens_received"), sent.alias("tokens_sent")
        return struct(col(address_column).alias("wallet_address"), *amounts)

    return (
        compute_transfer_values(transactions.filter(signals.is_successful()), prices)
        .filter(col("from_address") != col("to_address"))
        .select(
            utc_date("block_timestamp").alias("date_recorded"),
            inline(
                array(
                    build_entry("to_address", value_eth, zero),
                    build_entry("from_address", zero, value_eth),
                )
            ),
            value_eth.isNull().cast("int").alias("unvalued_transfers"),
        )
        .filter(signals.is_non_empty("wallet_address"))
    )
