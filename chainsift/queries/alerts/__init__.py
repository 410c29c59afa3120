"""Queries over the two alert topics, covering each processing step and the end-to-end alert service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from chainsift.operators import alert_metrics, alerts, notifications
from chainsift.plans.production import record_alerts
from chainsift.sources.dataset import Dataset
from chainsift.sources.topics import FileTopic
from chainsift.sources.warehouse import Warehouse
from chainsift.streaming.alerts import start_alert_handling
from chainsift.streaming.live_path import start_realtime_pipeline
from chainsift.streaming.runner import wait_for

_IDENTITY_COLUMNS = (
    "feed",
    "message_id",
    "received_at",
    "alert_type",
    "wallet_address",
)


def union_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the alerts from both topics, with common alert type and wallet columns."""
    return _load_decoded_alerts(
        spark,
        data_dir,
        "transaction_hash",
        "value",
        "total_volume",
        "gas_price",
        "score",
    )


def alert_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's severity, based on the thresholds for its type."""
    return _load_decoded_alerts(spark, data_dir, "severity").drop(
        "received_at", "wallet_address"
    )


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each alert passes the rate limit of one per hour for its type and wallet."""
    return alerts.evaluate_cooldowns(_load_decoded_alerts(spark, data_dir))


def route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipients and channels for each alert that passed the rate limit."""
    return alerts.deliveries(
        _load_passed_alerts(spark, data_dir, "severity"),
        Dataset(spark, data_dir).table("alert_recipients"),
    )


def chat_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue a chat message for each passed alert above the lowest severity and return the outbox."""
    outbox = Warehouse.scratch(spark).chat_outbox
    outbox.append(
        notifications.build_chat_messages(
            _load_passed_alerts(spark, data_dir, "severity", "payload")
        ),
        outbox.next_batch(),
    )
    return outbox.read().drop("message")


def email_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue an email for each passed alert of critical or high severity and return the outbox."""
    outbox = Warehouse.scratch(spark).email_outbox
    outbox.append(
        notifications.build_emails(
            _load_passed_alerts(spark, data_dir, "severity", "payload")
        ),
        outbox.next_batch(),
    )
    return outbox.read().drop("body")


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of passed alerts, deduplicated by ID to keep the latest arrival."""
    warehouse = Warehouse.scratch(spark)
    record_alerts(
        _load_passed_alerts(spark, data_dir, "severity", "transaction_hash", "payload"),
        warehouse,
    )
    return warehouse.alert_history.read().drop("feed", "message_id", "alert_date")


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed and suppressed alerts by type and severity."""
    return alert_metrics.alert_counts(
        alerts.evaluate_cooldowns(_load_decoded_alerts(spark, data_dir, "severity"))
    )


def latest_alert_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's latest alerted score and the latest alerted transaction value."""
    gauges = alert_metrics.get_latest_gauges(
        _load_passed_alerts(spark, data_dir, "value", "score")
    )
    return gauges.select("gauge", "wallet_address", "reading", "received_at")


def alert_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative histogram of processing latency for all messages in both topics."""
    return alert_metrics.build_latency_histogram(_load_messages(spark, data_dir))


def stream_alert_handling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert service and return the passed alerts with queued delivery counts per channel."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    feeds = dataset.stream("alert_feed"), dataset.stream("wallet_update_feed")
    wait_for(
        start_alert_handling(
            *feeds, lambda: dataset.table("alert_recipients"), warehouse
        )
    )
    return _with_deliveries(
        warehouse.handled_alerts.read()
        .filter("passed")
        .select(*_IDENTITY_COLUMNS, "severity"),
        warehouse,
    )


def stream_transactions_to_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every alert published by scoring, with its rate limit result, delivery counts and processing time."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    topics = FileTopic(warehouse.root / "alert_topic"), FileTopic(
        warehouse.root / "wallet_topic"
    )
    feed = dataset.stream("transaction_feed")
    wait_for(
        *start_realtime_pipeline(
            feed, *topics, lambda: dataset.table("alert_recipients"), warehouse
        )
    )
    return _with_deliveries(warehouse.handled_alerts.read(), warehouse).select(
        *(
            "alert_type",
            "message_id",
            col("received_at").alias("alert_time"),
            "wallet_address",
            "score",
            "severity",
        ),
        *("passed", "chat_deliveries", "email_deliveries", "processing_seconds"),
    )


def _with_deliveries(handled_alerts: DataFrame, warehouse: Warehouse) -> DataFrame:
    join_keys = ["feed", "message_id"]
    count_exprs = {
        f"{channel}_deliveries": count_if(col("channel") == channel)
        for channel in alerts.CHANNEL_SEVERITIES
    }
    delivery_counts = (
        warehouse.deliveries.read()
        .groupBy(*join_keys)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return handled_alerts.join(delivery_counts, join_keys, "left").fillna(
        0, list(count_exprs)
    )


def _load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return alerts.merge_feeds(
        dataset.table("alert_feed"), dataset.table("wallet_update_feed")
    )


def _load_decoded_alerts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return alerts.decode_alerts(_load_messages(spark, data_dir)).select(
        *_IDENTITY_COLUMNS, *columns
    )


def _load_passed_alerts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return alerts.rate_limit_alerts(_load_decoded_alerts(spark, data_dir, *columns))
