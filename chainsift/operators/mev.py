"""Detect maximal extractable value (MEV) patterns: sandwich attacks, arbitrage and liquidations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    forall,
    get,
    greatest,
    inline,
    lag,
    lead,
    lit,
    lower,
    posexplode,
    size,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from chainsift.functions import signals, uint256
from chainsift.functions.amounts import fee_wei, wei_to_eth
from chainsift.operators.blocks import decode_transfer_logs
from chainsift.operators.ordering import with_lag_and_lead
from chainsift.operators.rows import deduplicate_by_hash
from chainsift.operators.skew import lookup_join, split_hot_keys, semi_join_stored
from chainsift.operators.valuation import token_aggregates, compute_transfer_values
from chainsift.session import checkpoint

_DEFAULT_TOKEN_TOTALS = {
    "tokens_received": 0.0,
    "tokens_sent": 0.0,
    "unvalued_transfers": 0,
}


def detect_sandwich_attacks(transactions: DataFrame) -> DataFrame:
    """Find successful calls whose previous and next calls, per block and contract, both come from one other sender."""
    partition_keys = ["block_number", "to_address"]
    sort_keys = ["transaction_index", "hash"]
    calls = transactions.filter(
        signals.is_successful()
        & signals.is_contract_call()
        & col("transaction_index").isNotNull()
    ).select(*partition_keys, *sort_keys, "from_address")

    call = struct("hash", "from_address")
    window = Window.partitionBy(*partition_keys).orderBy(*sort_keys)
    regular_calls, hot_calls = split_hot_keys(calls, partition_keys)
    # Repartition first so that deduplication and the lag/lead window share one shuffle.
    sequenced_calls = (
        regular_calls.repartition(*partition_keys)
        .distinct()
        .withColumns(
            {"previous": lag(call).over(window), "following": lead(call).over(window)}
        )
    )
    if hot_calls is not None:
        sequenced_calls = sequenced_calls.unionByName(
            with_lag_and_lead(hot_calls.distinct(), partition_keys, sort_keys, call)
        )

    attacker = col("previous.from_address")
    return sequenced_calls.filter(
        (attacker == col("following.from_address")) & (attacker != col("from_address"))
    ).select(
        col("hash").alias("victim_hash"),
        "block_number",
        col("to_address").alias("contract"),
        attacker.alias("attacker"),
        col("from_address").alias("victim"),
        col("previous.hash").alias("front_hash"),
        col("following.hash").alias("back_hash"),
    )


def detect_arbitrage(transactions: DataFrame) -> DataFrame:
    """Find successful transactions whose transfers form a cycle that returns more of the first token to the sender."""
    hops = size("token_transfers")
    sender = col("from_address")
    first = get("token_transfers", 0)
    last = get("token_transfers", hops - 1)
    hop_matches = zip_with(
        array_prepend("token_transfers.to_address", sender),
        array_append("token_transfers.from_address", sender),
        lambda recipient, next_sender: recipient == next_sender,
    )
    return (
        transactions.filter(
            signals.is_successful()
            & (hops >= 2)
            & (first["contract_address"] == last["contract_address"])
        )
        .filter(forall(hop_matches, lambda is_match: is_match))
        .filter(
            uint256.is_valid_amount(first["value"])
            & uint256.is_valid_amount(last["value"])
        )
        .filter(uint256.is_greater(last["value"], first["value"]))
        .select(
            "hash",
            "from_address",
            "block_number",
            first["contract_address"].alias("token"),
            hops.alias("hops"),
            uint256.subtract(last["value"], first["value"]).alias("profit"),
        )
        .distinct()
    )


def liquidators(lending: DataFrame, markets: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate liquidation attempts, outcomes and `profit` in ETH after gas per wallet.

    An attempt calls a listed market's liquidation method or emits that market's liquidation event, for example when a
    bot uses its own contract. A successful attempt counts as one liquidation per event, with a minimum of one.
    Token transfers to and from the wallet are valued as of the transfer time. A failed attempt only costs gas.
    """
    attempts = checkpoint(_find_liquidation_attempts(lending, markets))
    successful_attempts = attempts.filter(signals.is_successful())
    transfers_by_wallet = compute_transfer_values(
        successful_attempts, prices, "wallet_address"
    ).groupBy("wallet_address")
    borrowers = successful_attempts.select(
        "wallet_address", explode("borrowers").alias("borrower")
    ).groupBy("wallet_address")
    return (
        attempts.groupBy("wallet_address")
        .agg(
            count("*").alias("attempts"),
            count_if(~signals.is_successful()).alias("failed_attempts"),
            F.sum(
                when(signals.is_successful(), greatest("events", lit(1))).otherwise(0)
            ).alias("liquidations"),
            wei_to_eth(F.sum("fee")).alias("gas_spent"),
        )
        .join(
            borrowers.agg(count_distinct("borrower").alias("borrowers")),
            "wallet_address",
            "left",
        )
        .join(
            transfers_by_wallet.agg(*token_aggregates("wallet_address")),
            "wallet_address",
            "left",
        )
        .fillna(_DEFAULT_TOKEN_TOTALS | {"borrowers": 0})
        .select(
            "wallet_address",
            "attempts",
            "failed_attempts",
            "liquidations",
            "borrowers",
            *_DEFAULT_TOKEN_TOTALS,
            "gas_spent",
        )
        .withColumn(
            "profit", col("tokens_received") - col("tokens_sent") - col("gas_spent")
        )
    )


def earnings(
    transactions: DataFrame, liquidator_stats: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute PnL per wallet and strategy, in ETH after gas. `liquidator_stats` is the output of `liquidators`.

    Revenue is the value of the tokens the wallet received in its MEV transactions; cost is the tokens and ETH
    it sent. A transaction that closes one sandwich and opens the next is counted once.
    """
    keys = ["wallet_address", "strategy"]
    arbitrages = detect_arbitrage(transactions).select(
        "from_address", lit("arbitrage"), array("hash")
    )
    attacks = detect_sandwich_attacks(transactions).select(
        "attacker", lit("sandwich"), array("front_hash", "back_hash")
    )
    extractions = checkpoint(arbitrages.union(attacks).toDF(*keys, "hashes"))
    legs = extractions.select(*keys, explode("hashes").alias("hash")).distinct()

    eth_paid = when(
        ~col("from_address").eqNullSafe(col("to_address")), col("value")
    ).alias("paid")
    projected = transactions.select(
        "hash", "block_timestamp", "token_transfers", eth_paid, fee_wei().alias("fee")
    )
    leg_transactions = checkpoint(
        semi_join_stored(projected, legs, ["hash"]).distinct().join(legs, "hash")
    )
    eth_costs = leg_transactions.groupBy(*keys).agg(
        F.sum("paid").alias("paid"), wei_to_eth(F.sum("fee")).alias("gas_spent")
    )
    token_totals = (
        compute_transfer_values(leg_transactions, prices, *keys)
        .groupBy(*keys)
        .agg(*token_aggregates("wallet_address"))
    )

    cost = col("tokens_sent") + zeroifnull("paid")
    strategy_totals = (
        extractions.groupBy(*keys)
        .count()
        .join(eth_costs, keys)
        .join(token_totals, keys, "left")
        .fillna(_DEFAULT_TOKEN_TOTALS)
    )
    return (
        strategy_totals.select(
            *keys, "count", "tokens_received", cost, "unvalued_transfers", "gas_spent"
        )
        .union(
            liquidator_stats.select(
                "wallet_address",
                lit("liquidation"),
                "liquidations",
                *_DEFAULT_TOKEN_TOTALS,
                "gas_spent",
            )
        )
        .toDF(
            *keys, "extractions", "revenue", "cost", "unvalued_transfers", "gas_spent"
        )
        .withColumn("profit", col("revenue") - col("cost") - col("gas_spent"))
    )


def _find_liquidation_attempts(lending: DataFrame, markets: DataFrame) -> DataFrame:
    """Return one row per attempt, with its count of liquidation `events` and their `borrowers`. Matching ignores case."""

    def build_signature(
        kind: str,
        market: Column | str,
        selector: Column | str,
        borrower: Column | None = None,
    ) -> Column:
        fields = {
            "kind": lit(kind),
            "market": market,
            "mark": selector,
            "borrower": lit(borrower).cast("string"),
        }
        return struct(*(lower(field).alias(name) for name, field in fields.items()))

    def build_event_signature(log: Column) -> Column:
        return build_signature(
            "event", log["address"], get(log["topics"], 0), get(log["topics"], 1)
        )

    market_signatures = array(
        build_signature("call", "market", "liquidation_method"),
        build_signature("event", "market", "liquidation_topic"),
    )
    known_signatures = (
        markets.select(inline(market_signatures)).drop("borrower").dropna().distinct()
    )
    call_signature = build_signature("call", "to_address", signals.method_id())
    signature_array = array_append(
        coalesce(transform("logs", build_event_signature), array()), call_signature
    )
    signatures = lending.select(
        "hash", posexplode(signature_array).alias("place", "sign")
    ).select("hash", "place", "sign.*")
    matches = (
        lookup_join(
            signatures,
            known_signatures,
            known_signatures.columns,
            spread_by="hash",
            how="left_semi",
        )
        .groupBy("hash")
        .agg(
            size(collect_set(when(col("kind") == "event", col("place")))).alias(
                "events"
            ),
            collect_set("borrower").alias("borrowers"),
        )
    )
    sender = col("from_address").alias("wallet_address")
    fee = fee_wei().alias("fee")
    return deduplicate_by_hash(
        lending, sender, "block_timestamp", "status", fee, decode_transfer_logs()
    ).join(matches, "hash")
