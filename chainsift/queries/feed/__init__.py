"""Queries over the transaction topic: parsing, scoring and each stream's output after processing the backlog."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chainsift import schemas
from chainsift.operators import live
from chainsift.operators.feed import parse_transactions, parse_payloads
from chainsift.operators.transactions import FLAGS, score_messages
from chainsift.sources.dataset import Dataset
from chainsift.sources.topics import FileTopic
from chainsift.sources.warehouse import Warehouse
from chainsift.streaming import monitors, scoring
from chainsift.streaming.runner import wait_for
from chainsift.streaming.staging import start_staging_load

_FEED_TABLE = "transaction_feed"


def parse_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into typed columns, with a reject reason for invalid messages."""
    fields = [
        "hash",
        "block_number",
        "block_timestamp",
        "from_address",
        "to_address",
        "value",
        "gas_price",
    ]
    parsed = parse_transactions(Dataset(spark, data_dir).table(_FEED_TABLE))
    return parsed.select("message_id", "reject_reason", *fields, "gas_used", "status")


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four flags and the transaction score for each valid message."""
    scored = score_messages(
        parse_transactions(Dataset(spark, data_dir).table(_FEED_TABLE))
    )
    return scored.select("message_id", "hash", "from_address", *FLAGS, "score")


def stream_transaction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an alert for each message that meets the score threshold and return the alert topic's contents."""
    warehouse = Warehouse.scratch(spark)
    topic = FileTopic(warehouse.root / "alert_topic")
    wait_for(
        scoring.start_transaction_alerts(
            Dataset(spark, data_dir).stream(_FEED_TABLE), topic, warehouse
        )
    )
    return _read_topic_payloads(topic, schemas.TRANSACTION_ALERT)


def stream_wallet_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a wallet update for each message whose sender's updated score is above the threshold."""
    warehouse = Warehouse.scratch(spark)
    topic = FileTopic(warehouse.root / "wallet_topic")
    wait_for(
        scoring.start_wallet_updates(
            Dataset(spark, data_dir).stream(_FEED_TABLE), topic, warehouse
        )
    )
    return _read_topic_payloads(topic, schemas.WALLET_UPDATE).drop("alert_type")


def stream_transaction_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the real-time scoring job and return the union of its two output topics."""
    warehouse = Warehouse.scratch(spark)
    alert_topic = FileTopic(warehouse.root / "alert_topic")
    wallet_topic = FileTopic(warehouse.root / "wallet_topic")
    wait_for(
        *scoring.start_scoring(
            Dataset(spark, data_dir).stream(_FEED_TABLE),
            alert_topic,
            wallet_topic,
            warehouse,
        )
    )

    alerts = _read_topic_payloads(
        alert_topic, schemas.TRANSACTION_ALERT
    ).withColumnRenamed("from_address", "wallet_address")
    updates = _read_topic_payloads(wallet_topic, schemas.WALLET_UPDATE)
    combined = alerts.unionByName(
        updates.withColumnRenamed("trigger_transaction", "transaction_hash"),
        allowMissingColumns=True,
    )
    metric_cols = ["score", "transaction_count", "total_volume"]
    return combined.select(
        "alert_type",
        "message_id",
        "alert_time",
        "wallet_address",
        "transaction_hash",
        *metric_cols,
    )


def load_staging_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staging table, deduplicating by hash to keep the first message that has all required columns."""
    return (
        _after(start_staging_load, spark, data_dir)
        .staged_transactions.read()
        .drop("block_date")
    )


def stream_wallet_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running totals for each sender."""
    return live.aggregate_wallet_state(
        _after(monitors.start_wallet_state, spark, data_dir).counterparty_totals.read()
    )


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each monitoring threshold that a message exceeds."""
    return _after(
        monitors.start_threshold_alerts, spark, data_dir
    ).threshold_alerts.read()


def stream_hourly_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders with more than five transactions to the same recipient in a one-hour tumbling window."""
    return _after(monitors.start_hourly_bursts, spark, data_dir).hourly_bursts.read()


def stream_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics for alerted transactions, handling duplicate and late messages."""
    return _after(monitors.start_daily_stats, spark, data_dir).live_daily_stats.read()


def stream_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly transaction arrival latency with the latency target."""
    return _after(monitors.start_feed_delay, spark, data_dir).feed_delay.read()


def stream_known_wallet_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions sent by watchlist wallets and published top wallets."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    watchlist = dataset.table("watchlist")
    published_wallets = dataset.table("published_wallets")
    wait_for(
        monitors.start_known_wallet_monitor(
            dataset.stream(_FEED_TABLE),
            lambda: watchlist,
            lambda: published_wallets,
            warehouse,
        )
    )
    return warehouse.known_wallet_moves.read()


def _after(
    start: Callable[[DataFrame, Warehouse], StreamingQuery],
    spark: SparkSession,
    data_dir: str,
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    wait_for(start(Dataset(spark, data_dir).stream(_FEED_TABLE), warehouse))
    return warehouse


def _read_topic_payloads(topic: FileTopic, schema: str) -> DataFrame:
    return parse_payloads(topic.read(), schema).withColumnRenamed(
        "timestamp", "alert_time"
    )
