"""End-to-end real-time pipeline, from the transaction topic to the outboxes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chainsift.settings import Settings
from chainsift.sources.topics import Topic
from chainsift.sources.warehouse import Warehouse
from chainsift.streaming.alerts import start_alert_handling
from chainsift.streaming.runner import wait_for
from chainsift.streaming.scoring import start_scoring


def start_realtime_pipeline(
    messages: DataFrame,
    alert_topic: Topic,
    wallet_topic: Topic,
    read_recipients: Callable[[], DataFrame],
    warehouse: Warehouse,
    settings: Settings = Settings(),
) -> list[StreamingQuery]:
    """Start the scoring queries and the alert service that consumes their two output topics.

    Without a trigger interval, each query stops at the end of its backlog, so scoring runs to completion first.
    """
    settings = settings.updated({"alerting": {"feeds_from_scoring": True}})
    scoring_queries = start_scoring(
        messages, alert_topic, wallet_topic, warehouse, settings
    )
    if settings.streaming.trigger_seconds is None:
        wait_for(*scoring_queries)
    feeds = alert_topic.subscribe(), wallet_topic.subscribe()
    return [
        *scoring_queries,
        start_alert_handling(*feeds, read_recipients, warehouse, settings),
    ]
