"""Stream landed blocks and publish their transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from chainsift.functions.clock import MICROS_PER_SECOND
from chainsift.operators import blocks as chain
from chainsift.operators.feed import build_transaction_messages
from chainsift.session import checkpoint, run_concurrently
from chainsift.settings import Settings
from chainsift.sources.topics import Topic
from chainsift.sources.warehouse import Warehouse
from chainsift.streaming.runner import publish, start


def start_block_publisher(
    blocks: DataFrame,
    receipts: DataFrame,
    topic: Topic,
    warehouse: Warehouse,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Publish each transaction in a block stream once, enriched with its receipt if that has arrived.

    Tracking published block numbers instead of a high-water mark accepts late blocks while dropping
    duplicates. A late block is timestamped just after everything already published, so the topic stays in arrival
    order and consumers can read it at any rate.

    Receipts are also streamed: each is decoded once and stored in a table keyed by transaction hash.
    """
    published_log = warehouse.published_blocks
    receipt_log = warehouse.receipt_outcomes
    quarantine = warehouse.unpublished_entries
    clock = warehouse.publisher_clock

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = chain.deduplicate_blocks(
            batch_df.filter(col("block_number").isNotNull()).select(*blocks.columns)
        )
        outcomes_df = chain.receipt_outcomes(
            batch_df.filter(col("transaction_hash").isNotNull())
        )
        new_blocks_df, _ = run_concurrently(
            batch_df.sparkSession,
            [
                lambda: checkpoint(published_log.unseen(deduped_df, before=batch_id)),
                lambda: receipt_log.append(outcomes_df, batch_id),
            ],
        )
        transactions_df = chain.extract_transactions(new_blocks_df)
        enriched_df = chain.with_receipt_outcomes(
            transactions_df,
            receipt_log.read(before=batch_id + 1, matching=transactions_df),
        )
        min_micros = (
            clock.read_batches([batch_id - 1]).first().next_micros
            if batch_id > 0
            else None
        )
        max_micros = greatest(F.max("block_time") * MICROS_PER_SECOND, lit(min_micros))
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: publish(
                    build_transaction_messages(enriched_df, min_micros),
                    topic,
                    batch_id,
                    settings.streaming,
                ),
                lambda: clock.append(
                    new_blocks_df.agg((max_micros + 1).alias("next_micros")), batch_id
                ),
                lambda: quarantine.append(
                    chain.rejected_entries(new_blocks_df), batch_id
                ),
                lambda: published_log.append(new_blocks_df, batch_id),
            ],
        )

    if settings.streaming.start_block is not None:
        blocks = blocks.filter(col("block_number") >= settings.streaming.start_block)
    combined_df = blocks.unionByName(receipts, allowMissingColumns=True)
    sinks = [topic, quarantine, published_log, receipt_log]
    return start(
        combined_df,
        process_batch,
        warehouse.checkpoints / "block_publisher",
        sinks,
        settings.streaming,
    )
