"""Catalog of all tables maintained by the jobs and their paths under the warehouse root."""

from __future__ import annotations

from pyspark.sql import SparkSession

from chainsift import schemas
from chainsift.session import new_scratch_dir
from chainsift.sources.folders import Folder
from chainsift.sources.logs import BatchLog, UpsertLog, MergeOnReadLog
from chainsift.sources.tables import DatePartitionedTable, SnapshotTable, Table


class Warehouse:
    """The tables under a root folder, shared between upstream and downstream jobs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self.checkpoints = self.root / "checkpoints"

        lake = self.root / "lake"
        self.transactions = DatePartitionedTable(
            lake / "transactions", schemas.LAKE, sort_by=["from_address"]
        )
        self.rejected_entries = DatePartitionedTable(
            lake / "rejected_entries", schemas.REJECTED_ENTRIES
        )
        self.violations = SnapshotTable(lake / "violations", schemas.VIOLATIONS)
        self.rule_counts = SnapshotTable(lake / "rule_counts", schemas.RULE_COUNTS)
        self.wallet_stats = UpsertLog(
            lake / "wallet_stats", schemas.WALLET_STATS, ["from_address"]
        )
        self.counted_hashes = UpsertLog(
            lake / "counted_hashes", "hash string", ["hash"]
        )
        self.counted_recipients = UpsertLog(
            lake / "counted_recipients",
            "from_address string, to_address string",
            ["from_address", "to_address"],
        )

        staging = self.root / "staging"
        self.staged_transactions = DatePartitionedTable(
            staging / "transactions", schemas.STAGED_TRANSACTIONS
        )
        self.wallet_features = SnapshotTable(
            staging / "wallet_features", schemas.STAGED_PROFILES
        )
        self.ranked_wallets = SnapshotTable(
            staging / "ranked_wallets", schemas.RANKED_WALLETS
        )

        production = self.root / "production"
        self.wallets = SnapshotTable(production / "wallets", schemas.PRODUCTION_WALLETS)
        self.wallet_insights = SnapshotTable(
            production / "wallet_insights", schemas.WALLET_INSIGHTS
        )
        self.alerted_transactions = DatePartitionedTable(
            production / "alerted_transactions", schemas.ALERTED_TRANSACTIONS
        )
        self.enriched_transactions = DatePartitionedTable(
            production / "enriched_transactions", schemas.ENRICHED_TRANSACTIONS
        )
        self.daily_performance = DatePartitionedTable(
            production / "daily_performance", schemas.DAILY_PERFORMANCE, "date_recorded"
        )
        self.daily_pnl = DatePartitionedTable(
            production / "daily_pnl", schemas.DAILY_PNL, "date_recorded"
        )
        self.wallet_risk = SnapshotTable(
            production / "wallet_risk", schemas.WALLET_RISK
        )
        self.profit_consistency = SnapshotTable(
            production / "profit_consistency", schemas.PROFIT_CONSISTENCY
        )
        self.liquidators = SnapshotTable(
            production / "liquidators", schemas.LIQUIDATORS
        )
        self.mev_earnings = SnapshotTable(
            production / "mev_earnings", schemas.MEV_EARNINGS
        )

        models = self.root / "models"
        self.classifiers = models / "classifiers"
        self.model_metrics = BatchLog(models / "metrics", schemas.MODEL_METRICS)
        self.classification_reports = SnapshotTable(
            models / "classification_reports", schemas.CLASSIFICATION_REPORTS
        )
        self.feature_importances = SnapshotTable(
            models / "feature_importances", schemas.FEATURE_IMPORTANCES
        )
        self.predicted_wallets = SnapshotTable(
            models / "predicted_wallets", schemas.PREDICTED_WALLETS
        )

        live = self.root / "live"
        self.published_blocks = UpsertLog(
            live / "published_blocks", "block_number bigint", ["block_number"]
        )
        self.publisher_clock = BatchLog(live / "publisher_clock", "next_micros bigint")
        self.receipt_outcomes = UpsertLog(
            live / "receipt_outcomes", schemas.RECEIPT_OUTCOMES, ["hash"]
        )
        self.unpublished_entries = BatchLog(
            live / "unpublished_entries", schemas.REJECTED_ENTRIES
        )
        self.unscored_messages = BatchLog(
            live / "unscored_messages", schemas.REJECTED_MESSAGES
        )
        self.unstaged_messages = BatchLog(
            live / "unstaged_messages", schemas.REJECTED_MESSAGES
        )
        self.running_wallets = UpsertLog(
            live / "running_wallets", schemas.RUNNING_WALLETS, ["from_address"]
        )
        self.counterparty_totals = UpsertLog(
            live / "counterparty_totals",
            schemas.COUNTERPARTY_TOTALS,
            ["address", "recipient"],
        )
        self.threshold_alerts = BatchLog(
            live / "threshold_alerts", schemas.THRESHOLD_ALERTS
        )
        self.known_wallet_moves = BatchLog(
            live / "known_wallet_moves", schemas.KNOWN_WALLET_MOVES
        )
        self.hourly_bursts = UpsertLog(
            live / "hourly_bursts",
            schemas.HOURLY_BURSTS,
            ["from_address", "to_address", "hour_start"],
        )
        self.feed_delay = UpsertLog(
            live / "feed_delay", schemas.FEED_DELAY, ["hour_start"]
        )
        self.live_alerted_transactions = BatchLog(
            live / "alerted_transactions", schemas.ALERTED_TRANSACTIONS
        )
        self.daily_wallets = UpsertLog(
            live / "daily_wallets",
            schemas.DAILY_WALLETS,
            ["block_date", "from_address"],
        )
        self.live_daily_stats = UpsertLog(
            live / "daily_stats", schemas.DAILY_ALERT_STATS, ["block_date"]
        )

        alerts = self.root / "alerts"
        self.broken_alerts = BatchLog(alerts / "broken", schemas.REJECTED_ALERTS)
        self.waiting_alerts = BatchLog(alerts / "waiting", schemas.WAITING_ALERTS)
        self.backlog_ends = alerts / "backlog_ends"
        self.handled_alerts = BatchLog(alerts / "handled", schemas.HANDLED_ALERTS)
        self.cooldowns = UpsertLog(
            alerts / "cooldowns", schemas.COOLDOWNS, ["alert_type", "cooldown_wallet"]
        )
        self.deliveries = BatchLog(alerts / "deliveries", schemas.DELIVERIES)
        self.chat_outbox = BatchLog(alerts / "chat_outbox", schemas.CHAT_OUTBOX)
        self.email_outbox = BatchLog(alerts / "email_outbox", schemas.EMAIL_OUTBOX)
        arrival_order = ["processed_at", "feed", "message_id"]
        self.alert_history = MergeOnReadLog(
            alerts / "history",
            schemas.ALERT_HISTORY,
            ["alert_id"],
            arrival_order,
            "alert_date",
        )
        self.alert_counts = UpsertLog(
            alerts / "counts", schemas.ALERT_COUNTS, ["alert_type", "severity"]
        )
        self.alert_gauges = UpsertLog(
            alerts / "gauges", schemas.GAUGES, ["gauge", "series"]
        )
        self.alert_latency = UpsertLog(
            alerts / "latency", schemas.LATENCY_HISTOGRAM, ["bucket"]
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_dir(spark))

    def tables(self) -> dict[str, Table]:
        """Return all tables, keyed by name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table)
        }
