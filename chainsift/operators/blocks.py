"""Transaction extraction from raw blocks and receipts, plus data quality checks on ingested data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    lower,
    posexplode,
    struct,
    substring,
    timestamp_seconds,
    to_json,
    transform,
    when,
)

from chainsift import schemas
from chainsift.functions import uint256
from chainsift.functions.amounts import wei_to_eth
from chainsift.functions.signals import block_date
from chainsift.operators.ordering import with_lag_and_lead
from chainsift.operators.rows import first_per_key
from chainsift.operators.skew import lookup_join
from chainsift.settings import ValidationSettings

# First topic of an ERC-20 `Transfer(address,address,uint256)` log.
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"

CHAIN_POSITION = ("block_number", "transaction_index")


def deduplicate_blocks(blocks: DataFrame) -> DataFrame:
    """Drop redelivered blocks, keeping one row per block number."""
    return blocks.dropDuplicates(["block_number"])


def extract_transactions(blocks: DataFrame) -> DataFrame:
    """Return one normalised row per valid transaction entry in each input block."""
    entry = col("entry")
    return (
        _entries(blocks)
        .filter(col("reject_reason").isNull())
        .select(
            entry["hash"].alias("hash"),
            *CHAIN_POSITION,
            "block_timestamp",
            lower(entry["from_address"]).alias("from_address"),
            coalesce(lower(entry["to_address"]), lit("")).alias("to_address"),
            wei_to_eth(entry["value_wei"], schemas.AMOUNT).alias("value"),
            entry["gas_price"].alias("gas_price"),
            entry["gas"].alias("gas_limit"),
            entry["input_data"].alias("input_data"),
        )
    )


def rejected_entries(blocks: DataFrame) -> DataFrame:
    """Return the distinct entries that `extract_transactions` drops, with their chain position and reject reason."""
    return (
        _entries(blocks)
        .filter(col("reject_reason").isNotNull())
        .select(
            *CHAIN_POSITION,
            "reject_reason",
            to_json("entry", {"ignoreNullFields": "false"}).alias("entry"),
            block_date(),
        )
        .distinct()
    )


def token_transfers(receipts: DataFrame) -> DataFrame:
    """Return one row per ERC-20 transfer log, with its exact amount. Duplicate receipts are counted once."""
    log = col("log")
    return (
        receipts.select(
            "transaction_hash", posexplode("logs").alias("log_index", "log")
        )
        .filter(is_transfer_log(log))
        .select(
            "transaction_hash", "log_index", _decode_transfer(log).alias("transfer")
        )
        .distinct()
        .select("transaction_hash", "log_index", "transfer.*")
    )


def build_lake_transactions(blocks: DataFrame, receipts: DataFrame) -> DataFrame:
    """Build one data lake row per hash, at its earliest chain position, with receipt data and `block_date`.

    Both sides are deduplicated by hash, and the join reuses those two shuffles.
    """
    transactions = first_per_key(extract_transactions(blocks), ["hash"], CHAIN_POSITION)
    joined = transactions.join(receipt_outcomes(receipts), "hash", "left")
    return _fill_missing_receipts(joined).withColumn("block_date", block_date())


def with_receipt_outcomes(transactions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join `receipt_outcomes` to a batch of transactions, where a hash may appear at multiple chain positions."""
    return _fill_missing_receipts(
        lookup_join(transactions, outcomes, ["hash"], spread_by="block_number")
    )


def receipt_outcomes(receipts: DataFrame) -> DataFrame:
    """Select the receipt fields used to enrich transactions, deduplicated by hash."""
    return receipts.select(
        col("transaction_hash").alias("hash"),
        "gas_used",
        "status",
        lower("contract_address").alias("contract_address"),
        decode_transfer_logs(),
    ).dropDuplicates(["hash"])


def find_block_gaps(
    blocks: DataFrame, validation: ValidationSettings = ValidationSettings()
) -> DataFrame:
    """Find blocks that follow missing block numbers or exceed the maximum time gap since the previous block."""
    block_times = blocks.select("block_number", "block_time").distinct()
    gaps = with_lag_and_lead(
        block_times, [], ["block_number"], struct("block_number", "block_time")
    ).select(
        "block_number",
        col("previous.block_number").alias("previous_block"),
        (col("block_number") - col("previous.block_number") - 1).alias(
            "missing_blocks"
        ),
        (col("block_time") - col("previous.block_time")).alias("gap_seconds"),
    )
    problem = when(col("missing_blocks") > 0, "missing_blocks").when(
        col("gap_seconds") > validation.max_block_gap_seconds, "slow_block"
    )
    return gaps.withColumn("problem", problem).filter(col("problem").isNotNull())


def find_unmatched_receipts(blocks: DataFrame, receipts: DataFrame) -> DataFrame:
    """Find hashes that have a block entry but no receipt, or a receipt but no block entry."""
    entry_hashes = blocks.select(
        explode("txs.hash").alias("hash"),
        "block_number",
        lit(False).alias("has_receipt"),
    )
    receipt_hashes = receipts.select(
        col("transaction_hash").alias("hash"), lit(True).alias("has_receipt")
    )
    problem = when(~col("has_receipt"), "no_receipt").when(
        col("block_number").isNull(), "no_transaction"
    )
    return (
        entry_hashes.unionByName(receipt_hashes, allowMissingColumns=True)
        .filter(col("hash").isNotNull())
        .groupBy("hash")
        .agg(
            F.min("block_number").alias("block_number"),
            bool_or("has_receipt").alias("has_receipt"),
        )
        .select("hash", problem.alias("problem"), "block_number")
        .filter(col("problem").isNotNull())
    )


def decode_transfer_logs() -> Column:
    """Decode a receipt's `logs` into a `token_transfers` array, in log order."""
    return transform(F.filter("logs", is_transfer_log), _decode_transfer).alias(
        "token_transfers"
    )


def is_transfer_log(log: Column) -> Column:
    """Check whether a log is a well-formed ERC-20 transfer. NFT transfers have no amount and are excluded."""
    signature, sender, recipient = (get(log["topics"], index) for index in range(3))
    return (
        log["address"].isNotNull()
        & (lower(signature) == TRANSFER_TOPIC)
        & _is_hex(sender, "{64}")
        & _is_hex(recipient, "{64}")
        & _is_hex(log["log_data"], "{1,64}")
    )


def _fill_missing_receipts(joined: DataFrame) -> DataFrame:
    """Fill nulls after a left join to `receipt_outcomes`. A missing receipt defaults to success with no gas used."""
    return joined.withColumns(
        {
            "has_receipt": col("status").isNotNull(),
            "gas_used": coalesce("gas_used", lit(0)),
            "status": coalesce("status", lit(1)),
            "token_transfers": coalesce(
                "token_transfers", array().cast(schemas.TOKEN_TRANSFERS)
            ),
        }
    )


def _is_hex(text: Column, quantifier: str) -> Column:
    return text.rlike(rf"\A0[xX]\p{{XDigit}}{quantifier}\z")


def _decode_transfer(log: Column) -> Column:
    def decode_address(topic_index: int) -> Column:
        return concat(
            lit("0x"), lower(substring(get(log["topics"], topic_index), -40, 40))
        )

    return struct(
        lower(log["address"]).alias("contract_address"),
        decode_address(1).alias("from_address"),
        decode_address(2).alias("to_address"),
        uint256.from_hex(substring(log["log_data"], 3, 64)).alias("value"),
    )


def _entries(blocks: DataFrame) -> DataFrame:
    entry = col("entry")
    reason = when(entry.isNull(), "null_entry")
    for field in ("hash", "from_address", "gas_price", "gas", "value_wei"):
        reason = reason.when(entry[field].isNull(), f"missing_{field}")
    reason = reason.when(~entry["value_wei"].rlike(r"\A[0-9]{1,36}\z"), "bad_value_wei")
    return blocks.select(
        "block_number", "block_time", posexplode("txs").alias("position", "entry")
    ).select(
        "block_number",
        col("position").cast("bigint").alias("transaction_index"),
        timestamp_seconds("block_time").alias("block_timestamp"),
        "entry",
        reason.alias("reject_reason"),
    )
