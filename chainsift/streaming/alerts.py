"""Streaming service that rate-limits, routes and records alerts."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nanvl,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from chainsift.functions.clock import MICROS_PER_SECOND
from chainsift.operators import alert_metrics, alerts, notifications
from chainsift.session import checkpoint, run_concurrently
from chainsift.settings import Settings
from chainsift.sources.inputs import stream_files
from chainsift.sources.logs import UpsertLog
from chainsift.sources.warehouse import Warehouse
from chainsift.streaming.runner import start, wait_for


def start_alert_handling(
    transaction_alerts: DataFrame,
    wallet_updates: DataFrame,
    read_recipients: Callable[[], DataFrame],
    warehouse: Warehouse,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Merge both alert topics, assign severities, apply rate limits, and count, route and record the alerts that pass.

    The same alert type and wallet may appear in both feeds, so an alert is buffered until both feeds reach its
    timestamp or the backlog ends. A backlog with a per-trigger limit is therefore drained before this returns.
    Feeds from the scoring job have no alert type in common and are never buffered.

    Cooldowns and totals are persisted with every micro-batch and read as of the previous batch, so a
    replayed batch makes the same decisions without double counting.
    """
    streaming = settings.streaming
    is_bounded = streaming.trigger_seconds is None and streaming.backlog_is_complete
    is_single_batch = not (
        streaming.max_files_per_trigger or streaming.max_offsets_per_trigger
    )
    should_buffer = not (
        settings.alerting.feeds_from_scoring or (is_bounded and is_single_batch)
    )
    service = _AlertService(read_recipients, warehouse, settings, should_buffer)

    # A marker file in this folder enters the stream as a row with a null feed and flushes all buffered alerts.
    warehouse.backlog_ends.create()
    end_markers_df = stream_files(
        warehouse.spark, warehouse.backlog_ends.path, "value string", "text"
    ).toDF("payload")
    merged_df = alerts.merge_feeds(transaction_alerts, wallet_updates).unionByName(
        end_markers_df, allowMissingColumns=True
    )
    decoded_df = alerts.decode_messages(merged_df, settings.alerting)

    def start_query() -> StreamingQuery:
        sinks = [warehouse.handled_alerts, warehouse.cooldowns]
        return start(
            decoded_df,
            service.handle,
            warehouse.checkpoints / "alert_handling",
            sinks,
            streaming,
        )

    if should_buffer and is_bounded:
        wait_for(start_query())
        warehouse.backlog_ends.write_json(uuid.uuid4().hex, True)
    return start_query()


class _AlertService:
    """Micro-batch handler for the alert stream."""

    def __init__(
        self,
        read_recipients: Callable[[], DataFrame],
        warehouse: Warehouse,
        settings: Settings,
        should_buffer: bool,
    ):
        self._read_recipients = read_recipients
        self._tables = warehouse
        self._alerting = settings.alerting
        self._waits = should_buffer

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write to the outboxes, then update metrics, history and cooldown state.

        A message with no processing time is assigned the batch's average time per message, up to the outbox writes.
        """
        start_time = time.perf_counter()
        tables = self._tables
        decoded_df = checkpoint(batch_df)
        n_rows, n_messages = decoded_df.agg(count("*"), count("feed")).first()
        messages = decoded_df.filter(col("feed").isNotNull())
        ready_df = self._due(
            messages.filter(col("reject_reason").isNull()),
            batch_id,
            is_last=n_rows > n_messages,
        )
        passed_df = checkpoint(
            alerts.rate_limit_alerts(
                ready_df, self._alerting, self._earlier_passes(ready_df, batch_id)
            )
        )
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: tables.chat_outbox.append(
                    notifications.build_chat_messages(passed_df), batch_id
                ),
                lambda: tables.email_outbox.append(
                    notifications.build_emails(passed_df, self._alerting), batch_id
                ),
                lambda: tables.deliveries.append(
                    alerts.deliveries(passed_df, self._read_recipients()), batch_id
                ),
            ],
        )

        avg_seconds = lit((time.perf_counter() - start_time) / max(n_messages, 1))
        timing_columns = {
            "processing_seconds": nanvl(
                coalesce("processing_seconds", avg_seconds), avg_seconds
            )
        }
        latency_df = alert_metrics.build_latency_histogram(
            messages.withColumns(timing_columns)
        )
        counts_df = passed_df.groupBy("alert_type", "severity").agg(
            count("*").alias("passed_alerts")
        )
        passed_flags_df = passed_df.select(
            "feed", "message_id", lit(True).alias("passed")
        )
        handled_df = ready_df.join(
            passed_flags_df, ["feed", "message_id"], "left"
        ).fillna({"passed": False})
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: _update_gauges(tables.alert_gauges, passed_df, batch_id),
                lambda: _add_to_totals(tables.alert_counts, counts_df, batch_id),
                lambda: _add_to_totals(tables.alert_latency, latency_df, batch_id),
                lambda: tables.alert_history.append(
                    alerts.build_alert_history(passed_df), batch_id
                ),
                lambda: tables.cooldowns.append(
                    alerts.get_cooldown_state(passed_df), batch_id
                ),
                lambda: tables.broken_alerts.append(
                    messages.filter(col("reject_reason").isNotNull()), batch_id
                ),
                lambda: tables.handled_alerts.append(
                    handled_df.withColumns(timing_columns), batch_id
                ),
            ],
        )

    def _due(self, incoming_df: DataFrame, batch_id: int, is_last: bool) -> DataFrame:
        """Return the incoming and previously buffered alerts that are ready to process, and buffer the rest."""
        buffer_log = self._tables.waiting_alerts
        pending_df = incoming_df.select(*buffer_log.schema.names)
        if buffer_log.has(batch_id - 1):
            pending_df = pending_df.union(buffer_log.read_batches([batch_id - 1]))
        if is_last or not (self._waits or buffer_log.has(batch_id)):
            return pending_df
        is_ready = alerts.is_before_watermark(pending_df)
        buffer_log.append(pending_df.filter(~is_ready), batch_id)
        return pending_df.filter(is_ready)

    def _earlier_passes(self, ready_df: DataFrame, batch_id: int) -> DataFrame | None:
        """Return when each cooldown key last passed the rate limit.

        If a late alert predates that time, also include the history from one cooldown before the earliest late alert.
        """
        if batch_id == 0:
            return None
        keyed_df = alerts.with_cooldown_key(ready_df)
        keys = list(alerts.COOLDOWN_KEY)
        last_passed_df = checkpoint(
            self._tables.cooldowns.read(before=batch_id, matching=keyed_df).toDF(
                *keys, "passed_at"
            )
        )
        oldest_df = (
            keyed_df.groupBy(*keys)
            .agg(F.min("received_at").alias("oldest"))
            .join(last_passed_df, keys)
        )
        earliest_late_micros = (
            oldest_df.filter("oldest < passed_at")
            .agg(unix_micros(F.min("oldest")))
            .first()[0]
        )
        if earliest_late_micros is None:
            return last_passed_df
        cutoff = timestamp_micros(
            lit(
                earliest_late_micros
                - self._alerting.cooldown_seconds * MICROS_PER_SECOND
            )
        )
        history_df = self._tables.handled_alerts.read(before=batch_id).filter(
            col("received_at") > cutoff
        )
        return last_passed_df.union(
            alerts.with_cooldown_key(history_df.filter("passed")).select(
                *keys, "received_at"
            )
        )


def _add_to_totals(table: UpsertLog, increments_df: DataFrame, batch_id: int) -> None:
    sums = (
        F.sum(name).alias(name)
        for name in increments_df.columns
        if name not in table.keys
    )
    table.append(
        increments_df.unionByName(table.read(before=batch_id))
        .groupBy(*table.keys)
        .agg(*sums),
        batch_id,
    )


def _update_gauges(table: UpsertLog, passed_df: DataFrame, batch_id: int) -> None:
    previous_df = table.read(
        before=batch_id, matching=alert_metrics.get_latest_gauges(passed_df)
    )
    table.append(alert_metrics.get_latest_gauges(passed_df, previous_df), batch_id)
