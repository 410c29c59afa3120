"""Parse the transaction topic's JSON messages into typed columns, and serialize transactions as messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    regexp_replace,
    shiftleft,
    struct,
    timestamp_micros,
    when,
)
from pyspark.sql.types import StructType

from chainsift import schemas
from chainsift.functions import json_values as J
from chainsift.functions.clock import parse_utc
from chainsift.functions.reuse import evaluate_once
from chainsift.session import checkpoint

ARRIVAL_ORDER = ("received_at", "message_id")

_TEXT_FIELDS = ("hash", "from_address", "to_address", "input_data", "contract_address")
_INTEGER_FIELDS = {
    "block_number": "bigint",
    "gas_used": "bigint",
    "gas_limit": "bigint",
    "status": "int",
}
FIELDS = (
    *_TEXT_FIELDS,
    *_INTEGER_FIELDS,
    "block_timestamp",
    "value",
    "gas_price",
    "token_transfers",
)

_POSITION_BITS = 24


def parse_transactions(messages: DataFrame) -> DataFrame:
    """Add the parsed payload fields and a `reject_reason` to every message. Supports batch and streaming input.

    A message is rejected as 'not_object' unless it is a single JSON object, and as 'bad_number' if its value
    or gas price is present but invalid or out of range. All parsed fields of a rejected message are null. In
    accepted messages, a field of the wrong type is null. A missing value or gas price defaults to 0 in `value`
    and `gas_price`, and stays null in `stated_value` and `stated_gas_price`.
    """
    document = col("_document")
    value = J.parse_eth_amount(col("payload"), document, "value", exact=True)
    numeric_fields = {
        "stated_value": value,
        "stated_gas_price": J.parse_integer(document["gas_price"]),
    }
    has_invalid_value = document["value"].isNotNull() & col("stated_value").isNull()
    has_invalid_gas_price = (
        document["gas_price"].isNotNull() & col("stated_gas_price").isNull()
    )
    reason = when(document.isNull(), "not_object").when(
        has_invalid_value | has_invalid_gas_price, "bad_number"
    )

    fields = {
        **{name: J.text(document[name]) for name in _TEXT_FIELDS},
        **{
            name: J.parse_integer(document[name], data_type)
            for name, data_type in _INTEGER_FIELDS.items()
        },
        **{name: col(name) for name in numeric_fields},
        "block_timestamp": parse_utc(J.text(document["block_timestamp"])),
        "value": coalesce("stated_value", lit(0)),
        "gas_price": coalesce("stated_gas_price", lit(0)),
        # Producers omit the call data for plain transfers.
        "call_data": when(document["input_data"].isNull(), "0x").otherwise(
            J.text(document["input_data"])
        ),
        "moves_tokens": J.is_non_empty_array(document["token_transfers"]),
        # Reparse the raw payload (only if this column is selected): a variant would coerce 78-digit amounts to double.
        "token_transfers": J.parse_records(
            col("payload"), "token_transfers", schemas.TOKEN_TRANSFERS, "value"
        ),
    }
    is_accepted = col("reject_reason").isNull()
    return (
        messages.select(
            *ARRIVAL_ORDER,
            "payload",
            J.parse_object(col("payload"), FIELDS).alias("_document"),
        )
        .withColumns(numeric_fields)
        .withColumn("reject_reason", evaluate_once(reason))
        .withColumns({name: when(is_accepted, field) for name, field in fields.items()})
        .drop("_document")
    )


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the messages that have no reject reason."""
    return parsed.filter(col("reject_reason").isNull())


def split_accepted_rejected(
    parsed: DataFrame, fields: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return accepted messages with the given fields and rejected messages with their payload, parsing only once."""
    checkpointed = checkpoint(drop_accepted_payloads(parsed, fields))
    return filter_accepted(checkpointed), checkpointed.filter(
        col("reject_reason").isNotNull()
    )


def drop_accepted_payloads(parsed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select the given fields, keeping the raw payload only for rejected messages."""
    payload = when(col("reject_reason").isNotNull(), col("payload")).alias("payload")
    return parsed.select(*ARRIVAL_ORDER, "reject_reason", payload, *fields)


def validate_required_columns(parsed: DataFrame) -> DataFrame:
    """Reject messages with a null required transaction column as 'missing_<column>', unless already rejected."""
    source_columns = {"value": "stated_value", "gas_price": "stated_gas_price"}
    missing_reasons = [
        when(col(source_columns.get(name, name)).isNull(), f"missing_{name}")
        for name in schemas.REQUIRED_TRANSACTION_COLUMNS
    ]
    return parsed.withColumn(
        "reject_reason", coalesce("reject_reason", *missing_reasons)
    )


def build_transaction_messages(
    transactions: DataFrame, earliest_micros: int | None = None
) -> DataFrame:
    """Build one message per transaction. IDs and timestamps come from the chain, so replays are deterministic.

    For blocks older than `earliest_micros`, `received_at` is clamped to that time.
    """
    record = struct(*StructType.fromDDL(schemas.TRANSACTIONS).names)
    return transactions.select(
        (shiftleft("block_number", _POSITION_BITS) + col("transaction_index")).alias(
            "message_id"
        ),
        greatest(
            "block_timestamp", timestamp_micros(lit(earliest_micros).cast("long"))
        ).alias("received_at"),
        _unquote_token_amounts(J.to_payload(record, J.SECONDS_FORMAT)).alias("payload"),
    )


def parse_payloads(messages: DataFrame, schema: str) -> DataFrame:
    """Parse messages published by this library into their ID and payload fields."""
    return messages.select(
        "message_id", inline(array(J.from_payload(col("payload"), schema)))
    )


def _unquote_token_amounts(payload: Column) -> Column:
    # The topic encodes token amounts as numbers. Quotes inside JSON strings are escaped, so only real fields can match.
    return regexp_replace(payload, r'"value":"(0|[1-9][0-9]*)"', r'"value":$1')
