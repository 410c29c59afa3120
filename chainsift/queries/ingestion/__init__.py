"""Queries that ingest raw blocks and receipts into the transaction lake and validate the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainsift import schemas
from chainsift.operators import blocks, candidates
from chainsift.operators.feed import parse_payloads
from chainsift.operators.transactions import backfill_alerts
from chainsift.plans import lake
from chainsift.sources.dataset import Dataset
from chainsift.sources.topics import FileTopic
from chainsift.sources.warehouse import Warehouse
from chainsift.streaming.blocks import start_block_publisher
from chainsift.streaming.runner import wait_for


def flatten_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten deduplicated blocks into one normalised row per valid entry, with exact ETH amounts."""
    return blocks.extract_transactions(
        blocks.deduplicate_blocks(Dataset(spark, data_dir).table("raw_blocks"))
    )


def decode_token_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the ERC-20 transfers in all receipts, with exact 256-bit amounts."""
    return blocks.token_transfers(Dataset(spark, data_dir).table("raw_receipts"))


def ingest_blocks_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw blocks and receipts into the date-partitioned lake and return its transactions."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    lake.ingest_blocks(
        dataset.table("raw_blocks"), dataset.table("raw_receipts"), warehouse
    )
    return warehouse.transactions.read()


def rejected_block_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected block entries with their position and reject reason so they can be refetched."""
    return blocks.rejected_entries(Dataset(spark, data_dir).table("raw_blocks")).drop(
        "entry"
    )


def merge_blocks_into_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw blocks into the existing transactions, backfilling missing receipt data."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    lake.import_transactions(dataset.transactions(), warehouse)
    lake.merge_blocks(
        dataset.table("raw_blocks"), dataset.table("raw_receipts"), warehouse
    )
    return warehouse.transactions.read().drop("has_receipt")


def scan_recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the batch job's one-week scoring period from the date-partitioned lake."""
    warehouse = Warehouse.scratch(spark)
    lake.import_transactions(
        Dataset(spark, data_dir).transactions(), warehouse, keep_repeats=True
    )
    return lake.read_scoring_period(warehouse).drop("has_receipt", "block_date")


def stream_new_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream transactions from raw blocks to the transaction topic and return its contents."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    topic = FileTopic(warehouse.root / "transaction_topic")
    wait_for(
        start_block_publisher(
            dataset.stream("raw_blocks"),
            dataset.stream("raw_receipts"),
            topic,
            warehouse,
        )
    )
    return parse_payloads(topic.read(), schemas.TRANSACTIONS).drop("message_id")


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation rule violations in the stored transactions."""
    return _run_validation(spark, data_dir).violations.read()


def validation_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per rule and nulls per required column, including zero counts."""
    return _run_validation(spark, data_dir).rule_counts.read()


def block_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's total and candidate transaction counts, with its first three candidates."""
    dataset = Dataset(spark, data_dir)
    return candidates.summarize_blocks(
        dataset.table("raw_blocks"),
        dataset.table("raw_receipts"),
        dataset.table("watchlist"),
    )


def block_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing block ranges and chain halts."""
    return blocks.find_block_gaps(Dataset(spark, data_dir).table("raw_blocks"))


def receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions without a receipt and receipts without a transaction."""
    dataset = Dataset(spark, data_dir)
    return blocks.find_unmatched_receipts(
        dataset.table("raw_blocks"), dataset.table("raw_receipts")
    )


def candidate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions sent by watchlist wallets or flagged as large, urgent or complex, with the match reasons."""
    dataset = Dataset(spark, data_dir)
    return candidates.candidate_transactions(
        dataset.transactions(), dataset.table("watchlist")
    )


def blocks_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts from raw blocks after an outage, assigning severity and applying the rate limit."""
    dataset = Dataset(spark, data_dir)
    return backfill_alerts(
        blocks.build_lake_transactions(
            dataset.table("raw_blocks"), dataset.table("raw_receipts")
        )
    )


def _run_validation(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    lake.validate_transactions(
        Dataset(spark, data_dir).path("blockchain_transactions"), warehouse
    )
    return warehouse
