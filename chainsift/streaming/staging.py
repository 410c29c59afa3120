"""Load the transaction topic into the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from chainsift.functions.signals import block_date
from chainsift.operators import feed
from chainsift.operators.rows import first_per_key
from chainsift.settings import Settings
from chainsift.sources.warehouse import Warehouse
from chainsift.streaming.runner import start_with_new_keys

_STARTED_EMPTY_MARKER = "began_empty.json"


def start_staging_load(
    messages: DataFrame, warehouse: Warehouse, settings: Settings = Settings()
) -> StreamingQuery:
    """Insert the first valid message for each hash, and quarantine invalid messages with their reject reason.

    Hashes are deduplicated using streaming state. The table is checked for existing hashes only when that state is
    insufficient: when a batch is retried, or when the table predates the stream. This makes the load idempotent.
    """
    table = warehouse.staged_transactions
    quarantine = warehouse.unstaged_messages
    checkpoint_dir = warehouse.checkpoints / "staging_load"

    def process_batch(
        batch_df: DataFrame, new_hashes_df: DataFrame, batch_id: int
    ) -> None:
        new_df = first_per_key(
            feed.filter_accepted(batch_df), ["hash"], feed.ARRIVAL_ORDER
        ).join(new_hashes_df, "hash", "left_semi")
        new_df = new_df.withColumns(
            {"created_at": col("received_at"), "block_date": block_date()}
        )
        if (
            batch_id == 0
            and not table.days()
            and not (checkpoint_dir / _STARTED_EMPTY_MARKER).exists()
        ):
            checkpoint_dir.write_json(_STARTED_EMPTY_MARKER, True)
        # Write to the quarantine first, so a retry can tell whether an earlier attempt may have inserted rows.
        is_first_attempt = not quarantine.has(batch_id)
        quarantine.append(batch_df.filter(col("reject_reason").isNotNull()), batch_id)
        if is_first_attempt and (checkpoint_dir / _STARTED_EMPTY_MARKER).exists():
            table.insert(new_df)
        else:
            table.insert_missing(new_df, ["hash"])

    parsed_df = feed.drop_accepted_payloads(
        feed.validate_required_columns(feed.parse_transactions(messages)), feed.FIELDS
    )
    hashes_df = feed.filter_accepted(parsed_df).select("hash")
    return start_with_new_keys(
        parsed_df,
        hashes_df,
        process_batch,
        checkpoint_dir,
        [quarantine],
        settings.streaming,
    )
