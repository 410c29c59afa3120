"""Builders for small test inputs. All addresses, hashes and messages are synthetic."""

from __future__ import annotations

import itertools
import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chainsift import schemas
from chainsift.operators.blocks import TRANSFER_TOPIC
from chainsift.operators.rows import create_literal_df

BASE_TIME = datetime(2024, 3, 1, tzinfo=UTC)
GWEI = 10**9
ETH = 10**18
ABSENT = object()

_numbers = itertools.count(1)


def time_at(**offset: float) -> datetime:
    """Return BASE_TIME plus an offset, e.g. `time_at(days=1, minutes=30)`."""
    return BASE_TIME + timedelta(**offset)


def table(spark: SparkSession, schema: str, records: list[dict]) -> DataFrame:
    """Build a DataFrame from records, filling missing columns with null."""
    column_names = StructType.fromDDL(schema).names
    return create_literal_df(
        spark,
        [[record.get(name) for name in column_names] for record in records],
        schema,
    )


def make_transaction(sender: str = "0xa", value: float | str = 1, **changes) -> dict:
    """Build a successful plain transfer with a unique hash."""
    sequence_number = next(_numbers)
    return {
        "hash": f"0x{sequence_number:08x}",
        "block_number": sequence_number,
        "transaction_index": 0,
        "block_timestamp": BASE_TIME,
        "from_address": sender,
        "to_address": "0xb",
        "value": Decimal(str(value)),
        "gas_price": 20 * GWEI,
        "gas_limit": 30_000,
        "input_data": "0x",
        "gas_used": 21_000,
        "status": 1,
        "contract_address": None,
        "token_transfers": [],
    } | changes


def transactions(spark: SparkSession, *records: dict) -> DataFrame:
    return table(spark, schemas.TRANSACTIONS, list(records))


def make_transfer(
    sender: str | None,
    recipient: str | None,
    amount: int | str | None,
    token: str | None = "0xt",
) -> dict:
    value = str(amount) if isinstance(amount, int) else amount
    return {
        "contract_address": token,
        "from_address": sender,
        "to_address": recipient,
        "value": value,
    }


def make_block_transaction(hash: str | None, **changes) -> dict:
    """Build an entry for a block's transaction list."""
    defaults = {
        "from_address": "0xA",
        "to_address": "0xB",
        "value_wei": str(ETH),
        "gas_price": GWEI,
        "gas": 21_000,
    }
    return {"hash": hash, **defaults, "input_data": "0x"} | changes


def block(block_number: int, txs: list | None, time: datetime = BASE_TIME) -> dict:
    return {
        "block_number": block_number,
        "block_time": int(time.timestamp()),
        "txs": txs,
    }


def make_blocks_df(spark: SparkSession, *records: dict) -> DataFrame:
    return table(spark, schemas.BLOCKS, list(records))


def make_transfer_log(amount: int = 1, **changes) -> dict:
    topics = [TRANSFER_TOPIC, "0x" + "0" * 24 + "A" * 40, "0x" + "0" * 24 + "b" * 40]
    return {
        "address": "0xTOKEN",
        "topics": topics,
        "log_data": f"0x{amount:064x}",
    } | changes


def make_receipt(hash: str, logs: list | None = (), **changes) -> dict:
    return {
        "transaction_hash": hash,
        "gas_used": 21_000,
        "status": 1,
        "logs": logs and list(logs),
    } | changes


def make_receipts_df(spark: SparkSession, *records: dict) -> DataFrame:
    return table(spark, schemas.RECEIPTS, list(records))


def payload(**changes) -> str:
    """Build a JSON payload for the transaction topic, omitting fields set to ABSENT."""
    fields = (
        make_transaction()
        | {"value": 1, "block_timestamp": "2024-03-01T00:00:00"}
        | changes
    )
    return json.dumps(
        {name: value for name, value in fields.items() if value is not ABSENT}
    )


def message(text: str | dict | None, time: datetime = BASE_TIME, **changes) -> dict:
    """Build a topic message with a unique, monotonically increasing id."""
    text = json.dumps(text) if isinstance(text, dict) else text
    return {
        "message_id": next(_numbers),
        "received_at": time,
        "payload": text,
    } | changes


def make_messages_df(spark: SparkSession, *records: dict) -> DataFrame:
    return table(spark, schemas.MESSAGES, list(records))


def make_published_wallet(address: str, score: float, **changes) -> dict:
    return {
        "wallet_address": address,
        "score": score,
        "first_detected": time_at(days=-30),
    } | changes


def make_watchlist_df(spark: SparkSession, *addresses: str | None) -> DataFrame:
    return table(
        spark, schemas.WATCHLIST, [{"address": address} for address in addresses]
    )
