"""Queries for token flows, MEV and wallet graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainsift.operators import graph, mev, tokens, valuation
from chainsift.sources.dataset import Dataset


def token_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inflows and outflows per address and token without loss of precision."""
    return tokens.compute_net_flows(
        tokens.extract_token_movements(Dataset(spark, data_dir).transactions())
    )


def top_wallet_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tokens per day, ranked by the number of top wallets that received them."""
    dataset = Dataset(spark, data_dir)
    return tokens.top_wallet_tokens(
        dataset.transactions(), dataset.table("published_wallets")
    )


def sandwich_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely sandwich attacks: a wallet calls a contract just before and after another wallet in one block."""
    return mev.detect_sandwich_attacks(Dataset(spark, data_dir).transactions())


def arbitrage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely arbitrage: the sender transfers a token and receives more of it back in the same transaction."""
    return mev.detect_arbitrage(Dataset(spark, data_dir).transactions())


def liquidation_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's loan liquidation attempts and the resulting profit in ETH, net of gas."""
    dataset = Dataset(spark, data_dir)
    return mev.liquidators(
        *map(dataset.table, ("lending_transactions", "lending_markets", "token_prices"))
    )


def value_token_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each token transfer in ETH using the latest price as of the transfer time."""
    dataset = Dataset(spark, data_dir)
    return valuation.compute_transfer_values(
        dataset.transactions(), dataset.table("token_prices")
    )


def wallet_mev_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's PnL from arbitrage, sandwich attacks and liquidations in ETH, net of gas."""
    dataset = Dataset(spark, data_dir)
    return mev.earnings(
        dataset.transactions(),
        liquidation_patterns(spark, data_dir),
        dataset.table("token_prices"),
    )


def watchlist_fund_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all addresses reachable from a watchlist wallet via large transfers, with their hop count and origin."""
    dataset = Dataset(spark, data_dir)
    return graph.trace_funds(dataset.transactions(), dataset.table("watchlist"))


def linked_wallet_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of addresses linked by large plain transfers."""
    return graph.find_linked_groups(Dataset(spark, data_dir).transactions())
