"""Real-time scoring: consume the transaction topic and publish to the alert and wallet topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chainsift.operators import feed, running
from chainsift.operators.live import filter_accepted_with_sender
from chainsift.operators.transactions import build_alert_messages, score_messages
from chainsift.session import checkpoint, run_concurrently
from chainsift.settings import Settings
from chainsift.sources.topics import Topic
from chainsift.sources.warehouse import Warehouse
from chainsift.streaming.runner import publish, start

_COMMON_FIELDS = ("hash", "from_address", "to_address", "value", "gas_price")
_ALERT_FIELDS = (
    *_COMMON_FIELDS,
    "stated_gas_price",
    "block_number",
    "call_data",
    "moves_tokens",
)
_WALLET_FIELDS = (*_COMMON_FIELDS, "status")


def start_scoring(
    messages: DataFrame,
    alert_topic: Topic,
    wallet_topic: Topic,
    warehouse: Warehouse,
    settings: Settings = Settings(),
) -> list[StreamingQuery]:
    """Start transaction alerts and wallet updates as separate queries, so alerts never block on wallet state."""
    return [
        start_transaction_alerts(messages, alert_topic, warehouse, settings),
        start_wallet_updates(messages, wallet_topic, warehouse, settings),
    ]


def start_transaction_alerts(
    messages: DataFrame,
    topic: Topic,
    warehouse: Warehouse,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Publish an alert for each message whose score meets the threshold, and quarantine rejected messages."""
    quarantine = warehouse.unscored_messages

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_df, rejected_df = feed.split_accepted_rejected(
            feed.parse_transactions(batch_df), _ALERT_FIELDS
        )
        alerts_df = build_alert_messages(
            score_messages(accepted_df, settings.scoring), settings.scoring
        )
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: publish(alerts_df, topic, batch_id, settings.streaming),
                lambda: quarantine.append(rejected_df, batch_id),
            ],
        )

    sinks = [topic, quarantine]
    return start(
        messages,
        process_batch,
        warehouse.checkpoints / "transaction_alerts",
        sinks,
        settings.streaming,
    )


def start_wallet_updates(
    messages: DataFrame,
    topic: Topic,
    warehouse: Warehouse,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Publish an update after each message that leaves its sender's running score above the threshold.

    A per-key stateful function would route all messages for a hot sender through one task. To avoid that skew,
    each micro-batch computes distributed running totals, initialized from the state persisted by the previous
    batch. A replayed batch starts from the same state, so nothing is double counted.
    """
    state_log = warehouse.running_wallets

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        transactions_df = checkpoint(batch_df)
        initial_state_df = checkpoint(
            state_log.read(before=batch_id, matching=transactions_df)
        )
        totals_df = checkpoint(
            running.compute_running_totals(
                transactions_df, feed.ARRIVAL_ORDER, initial_state_df
            )
        )
        updates_df = running.build_update_messages(totals_df, settings.scoring)
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: publish(updates_df, topic, batch_id, settings.streaming),
                lambda: state_log.append(
                    running.compute_final_state(totals_df, initial_state_df), batch_id
                ),
            ],
        )

    accepted_df = filter_accepted_with_sender(feed.parse_transactions(messages)).select(
        *feed.ARRIVAL_ORDER, *_WALLET_FIELDS
    )
    return start(
        accepted_df,
        process_batch,
        warehouse.checkpoints / "wallet_updates",
        [topic, state_log],
        settings.streaming,
    )
