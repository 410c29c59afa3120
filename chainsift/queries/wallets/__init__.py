"""Wallet profiling, scoring, clustering and ranking queries over the transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainsift.functions.scores import BATCH_WEIGHTS
from chainsift.ml import clustering
from chainsift.operators import profiles, running, scoring
from chainsift.operators.blocks import build_lake_transactions
from chainsift.operators.periods import filter_to_scoring_period
from chainsift.plans.lake import update_wallet_stats
from chainsift.plans.scoring import score_wallets
from chainsift.settings import THRESHOLD_PRESETS
from chainsift.sources.dataset import Dataset
from chainsift.sources.warehouse import Warehouse


def wallet_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals, dispersion statistics, distinct counts and derived ratios for each sender."""
    return _profiles(spark, data_dir).select("from_address", *profiles.ACTIVITY_COLUMNS)


def wallet_mev_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's high-gas transaction and hourly burst counts, and the resulting MEV score."""
    return profiles.build_mev_profiles(Dataset(spark, data_dir).transactions())


def wallet_gas_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's exact 90th-percentile gas price and its mean gas price relative to that percentile."""
    return profiles.build_full_profiles(Dataset(spark, data_dir).transactions()).select(
        "from_address", *profiles.GAS_COLUMNS
    )


def wallet_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's batch score and its six components."""
    return _load_scored_wallets(spark, data_dir).select(
        "from_address", *BATCH_WEIGHTS, "score"
    )


def ranked_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wallets that qualify over the full history, ranked by score."""
    ranked_df = scoring.rank_qualified(_load_scored_wallets(spark, data_dir))
    return ranked_df.select(
        "from_address",
        "rank",
        "score",
        "total_volume",
        "transaction_count",
        "success_rate",
    )


def scoring_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scored wallets and those that qualify at the default and production thresholds."""
    thresholds = {name: THRESHOLD_PRESETS[name] for name in ("default", "production")}
    return scoring.summarize_run(_load_scored_wallets(spark, data_dir), thresholds)


def scale_cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eleven scaled clustering features for each sender."""
    return clustering.scale_features(_profiles(spark, data_dir))


def cluster_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's behaviour cluster and category, plus the four features used to label the categories."""
    features_df = _profiles(spark, data_dir).select(
        "from_address", *clustering.CLUSTER_FEATURES
    )
    return clustering.with_clusters(features_df).select(
        "from_address", "cluster", "category", *clustering.CATEGORY_FEATURES.values()
    )


def batch_wallet_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled scoring job on the last seven days and return the staged profiles with each wallet's rank."""
    warehouse = Warehouse.scratch(spark)
    score_wallets(
        filter_to_scoring_period(Dataset(spark, data_dir).transactions()), warehouse
    )
    staged_df = warehouse.wallet_features.read().select(
        "from_address",
        "transaction_count",
        "total_volume",
        "success_rate",
        "avg_gas_price",
        "unique_recipients",
        "unique_contracts",
        "mev_score",
        "score",
        "cluster",
        "category",
        "is_qualified",
    )
    return staged_df.join(
        warehouse.ranked_wallets.read().select("from_address", "rank"),
        "from_address",
        "left",
    )


def backfill_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's seven-day score and rank for every historical run date."""
    return scoring.compute_daily_score_history(Dataset(spark, data_dir).transactions())


def wallet_behaviour_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each active wallet's score for the latest week with the previous week."""
    return scoring.compute_behaviour_changes(Dataset(spark, data_dir).transactions())


def new_wallet_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wallets that currently qualify but are not yet published as high scorers."""
    return scoring.find_new_detections(
        _load_scored_wallets(spark, data_dir),
        Dataset(spark, data_dir).table("published_wallets"),
    )


def wallet_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's activity, current balance and snapshot score."""
    dataset = Dataset(spark, data_dir)
    return profiles.build_wallet_snapshots(
        dataset.transactions(), dataset.table("wallet_balances")
    )


def wallet_running_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's running totals and score after every transaction, accumulated in chain order."""
    metric_columns = [
        "transaction_count",
        "total_volume",
        "success_rate",
        "unique_contracts",
        "high_gas_transactions",
    ]
    history_df = running.compute_chain_history(Dataset(spark, data_dir).transactions())
    return history_df.select("hash", "from_address", *metric_columns, "score")


def incremental_wallet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored all-time statistics after a historical load and an incremental load of new blocks."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    update_wallet_stats(dataset.transactions(), warehouse)
    update_wallet_stats(
        build_lake_transactions(
            dataset.table("raw_blocks"), dataset.table("raw_receipts")
        ),
        warehouse,
    )
    return warehouse.wallet_stats.read()


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.build_wallet_profiles(Dataset(spark, data_dir).transactions())


def _load_scored_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.scored_wallets(Dataset(spark, data_dir).transactions())
