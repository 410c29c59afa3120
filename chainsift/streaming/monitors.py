"""Streaming queries that maintain monitoring tables from the transaction topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chainsift.operators import live, transactions
from chainsift.operators.feed import ARRIVAL_ORDER, parse_transactions
from chainsift.operators.rows import first_per_key
from chainsift.session import checkpoint, run_concurrently
from chainsift.settings import Settings
from chainsift.sources.warehouse import Warehouse
from chainsift.streaming.runner import start, start_aggregate, start_with_new_keys


def start_wallet_state(
    messages: DataFrame, warehouse: Warehouse, settings: Settings = Settings()
) -> StreamingQuery:
    """Maintain totals per sender and counterparty; `live.aggregate_wallet_state` rolls them up per wallet."""
    totals_df = live.counterparty_totals(parse_transactions(messages))
    table = warehouse.counterparty_totals
    return start_aggregate(
        totals_df, table, warehouse.checkpoints / "wallet_state", settings.streaming
    )


def start_hourly_bursts(
    messages: DataFrame, warehouse: Warehouse, settings: Settings = Settings()
) -> StreamingQuery:
    """Maintain the hourly bursts table. Counts only increase, so an emitted burst is never retracted."""
    bursts_df = live.hourly_bursts(parse_transactions(messages))
    return start_aggregate(
        bursts_df,
        warehouse.hourly_bursts,
        warehouse.checkpoints / "hourly_bursts",
        settings.streaming,
    )


def start_feed_delay(
    messages: DataFrame, warehouse: Warehouse, settings: Settings = Settings()
) -> StreamingQuery:
    """Maintain hourly metrics on transaction arrival latency."""
    delay_df = live.feed_delay(parse_transactions(messages), settings.alerting)
    return start_aggregate(
        delay_df,
        warehouse.feed_delay,
        warehouse.checkpoints / "feed_delay",
        settings.streaming,
    )


def start_threshold_alerts(
    messages: DataFrame, warehouse: Warehouse, settings: Settings = Settings()
) -> StreamingQuery:
    """Record an alert for every monitoring threshold that a message exceeds."""
    scored_df = transactions.score_messages(
        parse_transactions(messages), settings.scoring
    )
    alerts_df = transactions.threshold_alerts(scored_df, settings.alerting)
    table = warehouse.threshold_alerts
    return start(
        alerts_df,
        table.append,
        warehouse.checkpoints / "threshold_alerts",
        [table],
        settings.streaming,
    )


def start_known_wallet_monitor(
    messages: DataFrame,
    read_watchlist: Callable[[], DataFrame],
    read_published: Callable[[], DataFrame],
    warehouse: Warehouse,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Record transactions sent by watchlisted and top wallets. Both lists are reloaded for every micro-batch."""
    table = warehouse.known_wallet_moves

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            live.known_wallet_moves(
                parse_transactions(batch_df), read_watchlist(), read_published()
            ),
            batch_id,
        )

    return start(
        messages,
        process_batch,
        warehouse.checkpoints / "known_wallet_moves",
        [table],
        settings.streaming,
    )


def start_daily_stats(
    messages: DataFrame, warehouse: Warehouse, settings: Settings = Settings()
) -> StreamingQuery:
    """Maintain daily stats on alerted transactions, deduplicating by hash and keeping the first message.

    Each micro-batch adds its new transactions to the stored daily aggregates. A separate log tracks the wallets
    already counted for each date.
    """
    alert_log = warehouse.live_alerted_transactions
    wallet_log = warehouse.daily_wallets
    stats_log = warehouse.live_daily_stats

    def process_batch(
        batch_df: DataFrame, new_hashes_df: DataFrame, batch_id: int
    ) -> None:
        deduped_df = first_per_key(batch_df, ["transaction_hash"], ARRIVAL_ORDER)
        deduped_df = checkpoint(
            deduped_df.join(new_hashes_df, "transaction_hash", "left_semi")
        )
        new_wallets_df = checkpoint(
            wallet_log.unseen(
                deduped_df.select(*wallet_log.keys).dropna().distinct(), before=batch_id
            )
        )
        stats_df = transactions.add_to_daily_stats(
            stats_log.read(before=batch_id, matching=deduped_df),
            deduped_df,
            new_wallets_df,
        )
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: alert_log.append(
                    deduped_df.withColumnRenamed("received_at", "processed_at"),
                    batch_id,
                ),
                lambda: wallet_log.append(new_wallets_df, batch_id),
                lambda: stats_log.append(stats_df, batch_id),
            ],
        )

    scored_df = transactions.score_messages(
        parse_transactions(messages), settings.scoring
    )
    alerted_df = transactions.filter_by_threshold(
        scored_df, settings.scoring.threshold
    ).dropna(subset=["hash", "block_timestamp"])
    records_df = transactions.build_alert_records(alerted_df, *ARRIVAL_ORDER)
    checkpoint_dir = warehouse.checkpoints / "daily_stats"
    sinks = [alert_log, wallet_log, stats_log]
    hashes_df = records_df.select("transaction_hash")
    return start_with_new_keys(
        records_df, hashes_df, process_batch, checkpoint_dir, sinks, settings.streaming
    )
