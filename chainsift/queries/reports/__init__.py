"""Queries for the production tables and dashboard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from chainsift.operators import exposure, marts, reports, transactions
from chainsift.operators.scoring import scored_wallets
from chainsift.plans import production
from chainsift.settings import THRESHOLD_PRESETS
from chainsift.sources.dataset import Dataset
from chainsift.sources.warehouse import Warehouse


def publish_production_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly scored wallets into the published wallets and return the production wallet table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    transactions_df = dataset.transactions()
    production.import_wallets(dataset.table("published_wallets"), warehouse)
    production.publish_wallets(
        transactions_df,
        scored_wallets(transactions_df),
        dataset.table("wallet_features"),
        warehouse,
    )
    return warehouse.wallets.read().drop("risk_score")


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled refresh and return control totals for the staging and production tables."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    production.import_wallets(dataset.table("published_wallets"), warehouse)
    prices = dataset.table("token_prices")
    features = dataset.table("wallet_features")
    return production.refresh_warehouse(
        dataset.transactions(), prices, warehouse, features=features
    )


def wallet_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the insights table with each sender's profile, score, tier, balance and whale flag."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    scores = scored_wallets(dataset.transactions())
    production.publish_insights(
        scores,
        dataset.table("wallet_features"),
        dataset.table("wallet_balances"),
        warehouse,
    )
    return warehouse.wallet_insights.read()


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of transactions enriched with fee, chain and sender attributes."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    transactions_df = dataset.transactions()
    production.publish_enriched_transactions(
        transactions_df,
        scored_wallets(transactions_df),
        dataset.table("wallet_features"),
        warehouse,
    )
    return warehouse.enriched_transactions.read().drop("block_date")


def alerted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of high-scoring transactions, with severity and characteristics."""
    warehouse = Warehouse.scratch(spark)
    production.publish_alerted_transactions(
        Dataset(spark, data_dir).transactions(), warehouse
    )
    return warehouse.alerted_transactions.read().drop("processed_at", "block_date")


def wallet_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of daily volume, success rate, gas spent and bursts per wallet."""
    warehouse = Warehouse.scratch(spark)
    production.publish_daily_performance(
        Dataset(spark, data_dir).transactions(), warehouse
    )
    return warehouse.daily_performance.read().drop("pnl_estimate")


def wallet_pnl_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's stored daily ETH and token PnL, net of gas, with its return on balance."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    production.publish_profits(
        dataset.transactions(), dataset.table("token_prices"), warehouse
    )
    return exposure.with_return_on_balance(
        warehouse.daily_pnl.read(), dataset.table("wallet_balances")
    )


def wallet_profit_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's share of profitable days, longest winning streak and maximum drawdown."""
    dataset = Dataset(spark, data_dir)
    return exposure.profit_consistency(
        exposure.daily_pnl(dataset.transactions(), dataset.table("token_prices"))
    )


def wallet_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of risk scores and underlying risk indicators for each production wallet."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    transactions_df = dataset.transactions()
    production.import_wallets(dataset.table("published_wallets"), warehouse)
    production.publish_wallets(
        transactions_df,
        scored_wallets(transactions_df),
        warehouse.wallet_features.read(),
        warehouse,
    )
    return warehouse.wallet_risk.read()


def top_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-scoring published wallets with their confidence level, ordered by score descending."""
    return marts.get_top_wallets(
        Dataset(spark, data_dir).table("published_wallets")
    ).orderBy(desc("score"))


def daily_alert_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics for alerted transactions, ordered by date descending."""
    transactions_df = Dataset(spark, data_dir).transactions()
    alerted = transactions.alerted_transactions(
        transactions_df, columns=transactions.REPORTED_COLUMNS
    )
    return transactions.compute_daily_alert_stats(alerted).orderBy(desc("block_date"))


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each preset threshold, counting daily alerts before and after the cooldown is applied."""
    return transactions.backtest_thresholds(
        Dataset(spark, data_dir).transactions(), THRESHOLD_PRESETS
    )


def wallet_activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in daily wallet activity relative to the preceding week."""
    return reports.detect_activity_spikes(Dataset(spark, data_dir).transactions())


def category_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily outgoing volume and gas costs by wallet category."""
    dataset = Dataset(spark, data_dir)
    return reports.aggregate_category_activity(
        dataset.transactions(), dataset.table("published_wallets")
    )


def contract_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls by contract and method, counting distinct callers and calls from top wallets."""
    dataset = Dataset(spark, data_dir)
    return reports.aggregate_contract_usage(
        dataset.transactions(), dataset.table("published_wallets")
    )


def approx_active_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and seven-day distinct counts of active senders and recipients."""
    return reports.estimate_active_wallets(Dataset(spark, data_dir).transactions())


def approx_gas_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper percentiles of gas prices per hour."""
    return reports.compute_gas_price_percentiles(
        Dataset(spark, data_dir).transactions()
    )
