"""Jobs that load, repair, read and validate the transaction lake, and maintain all-time wallet statistics."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, zeroifnull

from chainsift import schemas
from chainsift.errors import SchemaMismatchError
from chainsift.functions.clock import SECONDS_PER_DAY, to_aware_datetime, utc_date
from chainsift.operators import quality
from chainsift.operators.blocks import (
    CHAIN_POSITION,
    build_lake_transactions,
    rejected_entries,
)
from chainsift.operators.periods import (
    between,
    get_max_timestamp,
    resolve_scoring_period,
)
from chainsift.operators.profiles import additive_aggregates
from chainsift.operators.rows import deduplicate_by_hash
from chainsift.session import checkpoint, run_concurrently
from chainsift.settings import Settings
from chainsift.sources.inputs import read_files
from chainsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def ingest_blocks(blocks: DataFrame, receipts: DataFrame, warehouse: Warehouse) -> None:
    """Ingest blocks into the lake, overwriting only the date partitions they belong to.

    If an existing partition has a block that is missing from the input, the input is not a full replay of that day.
    That partition is upserted instead to avoid data loss.
    """
    table = warehouse.transactions
    input_days, partial_days = [], []
    if table.days() or warehouse.rejected_entries.days():
        input_blocks = checkpoint(
            blocks.select("block_number", _block_date().alias(table.day)).distinct()
        )
        input_days = table.days_in(input_blocks)
        existing_blocks = (
            table.read(input_days).select("block_number", table.day).distinct()
        )
        partial_days = table.days_in(
            existing_blocks.join(input_blocks, "block_number", "left_anti")
        )
    full_day_blocks = blocks.filter(~_block_date().isin(partial_days))
    overwrite_days = sorted(set(input_days) - set(partial_days))
    run_concurrently(
        warehouse.spark,
        [
            lambda: table.replace_days(
                build_lake_transactions(full_day_blocks, receipts), overwrite_days
            ),
            lambda: warehouse.rejected_entries.replace_days(
                rejected_entries(full_day_blocks), overwrite_days
            ),
        ],
    )
    if partial_days:
        log.warning(
            "the blocks cover only part of %s; merging them in",
            ", ".join(map(str, sorted(partial_days))),
        )
        merge_blocks(
            blocks.filter(_block_date().isin(partial_days)), receipts, warehouse
        )


def filter_blocks_by_date(
    blocks: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Filter blocks to an inclusive UTC date range. The bounds support predicate pushdown to file statistics."""
    if start_date is not None:
        blocks = blocks.filter(
            col("block_time") >= int(to_aware_datetime(start_date).timestamp())
        )
    if end_date is not None:
        blocks = blocks.filter(
            col("block_time")
            < int(to_aware_datetime(end_date).timestamp()) + SECONDS_PER_DAY
        )
    return blocks


def merge_blocks(blocks: DataFrame, receipts: DataFrame, warehouse: Warehouse) -> None:
    """Upsert any set of blocks into the lake. An existing transaction is replaced only by one with a receipt."""
    transactions = build_lake_transactions(blocks, receipts)
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.transactions.merge(
                transactions,
                ["hash"],
                replaces=lambda incoming, _: incoming["has_receipt"],
            ),
            lambda: warehouse.rejected_entries.insert_missing(
                rejected_entries(blocks), CHAIN_POSITION
            ),
        ],
    )


def import_transactions(
    transactions: DataFrame, warehouse: Warehouse, keep_repeats: bool = False
) -> None:
    """Import full days from an existing transaction table into the lake, inferring `has_receipt` from `gas_used`."""
    source_df = transactions if keep_repeats else transactions.distinct()
    enriched_df = source_df.withColumns(
        {"has_receipt": col("gas_used") > 0, "block_date": utc_date("block_timestamp")}
    )
    warehouse.transactions.replace_days(enriched_df)


def read_period(
    warehouse: Warehouse, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Read lake transactions from `start` to `end`, as in `between`. Other partitions are not listed or scanned."""
    start_date = date.min if start is None else to_aware_datetime(start).date()
    end_date = date.max if end is None else to_aware_datetime(end).date()
    table = warehouse.transactions
    return between(
        table.read(day for day in table.days() if start_date <= day <= end_date),
        start,
        end,
    )


def read_scoring_period(
    warehouse: Warehouse, settings: Settings = Settings()
) -> DataFrame:
    """Read lake transactions for the configured scoring period."""
    return read_period(
        warehouse,
        *resolve_scoring_period(settings.scoring, warehouse.transactions.last_day),
    )


def get_latest_block_time(warehouse: Warehouse) -> datetime | None:
    """Return the lake's latest block time, used as the run timestamp. Only the last partition is read."""
    table = warehouse.transactions
    return get_max_timestamp(table.read([table.last_day()]))


def validate_transactions(
    path: str, warehouse: Warehouse, settings: Settings = Settings()
) -> None:
    """Validate the Parquet table at `path`, and write its violations and per-rule counts."""
    actual_schema = (
        warehouse.spark.read.option("mergeSchema", True).parquet(path).schema
    )
    if mismatches := quality.find_schema_mismatches(actual_schema):
        raise SchemaMismatchError(
            f"{path} does not have the declared columns: {'; '.join(mismatches)}"
        )
    transactions = read_files(warehouse.spark, path, schemas.TRANSACTIONS)
    warehouse.violations.replace(quality.violations(transactions, settings.validation))
    warehouse.rule_counts.replace(
        quality.rule_counts(transactions, warehouse.violations.read())
    )


def update_wallet_stats(transactions: DataFrame, warehouse: Warehouse) -> None:
    """Incrementally update all-time wallet statistics from a batch of transactions, without rescanning history.

    Two state tables track the hashes and sender-recipient pairs already counted, so a batch can
    overlap earlier ones. Writing the statistics last commits the batch: until then, its state entries
    are ignored and a retry overwrites them.
    """
    batch_id = warehouse.wallet_stats.next_batch()
    required_columns = [
        "from_address",
        "to_address",
        "block_timestamp",
        "value",
        "status",
        "gas_price",
    ]
    pair_columns = ["from_address", "to_address"]
    new_transactions = checkpoint(
        warehouse.counted_hashes.unseen(
            deduplicate_by_hash(transactions, *required_columns), before=batch_id
        )
    )
    address_pairs = new_transactions.select(*pair_columns).dropna().distinct()
    address_pairs = checkpoint(
        warehouse.counted_recipients.unseen(address_pairs, before=batch_id)
    )

    partial_stats = (
        new_transactions.groupBy("from_address")
        .agg(*additive_aggregates())
        .unionByName(
            address_pairs.select("from_address", lit(1).alias("unique_recipients")),
            allowMissingColumns=True,
        )
        .unionByName(
            warehouse.wallet_stats.read(before=batch_id, matching=new_transactions)
        )
    )
    sum_columns = (
        "transaction_count",
        "total_volume",
        "successful_transactions",
        "high_gas_transactions",
    )
    merged_stats = partial_stats.groupBy("from_address").agg(
        *(F.sum(name).alias(name) for name in sum_columns),
        zeroifnull(F.sum("unique_recipients")).alias("unique_recipients"),
        F.min("first_transaction").alias("first_transaction"),
        F.max("last_transaction").alias("last_transaction"),
    )
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.counted_hashes.replace_batch(new_transactions, batch_id),
            lambda: warehouse.counted_recipients.replace_batch(address_pairs, batch_id),
        ],
    )
    warehouse.wallet_stats.append(merged_stats, batch_id)


def _block_date() -> Column:
    return utc_date(timestamp_seconds("block_time"))
