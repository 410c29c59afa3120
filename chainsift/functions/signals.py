"""Predicates and derived columns over the standard transaction schema. Predicates never return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    lower,
    size,
    substring,
    when,
)

from chainsift.functions.amounts import WEI_PER_GWEI, eth_literal
from chainsift.functions.clock import utc_date

# Thresholds above which a transaction is flagged as large or high-gas.
LARGE_VALUE_ETH = 10
HIGH_GAS_PRICE_WEI = 100 * WEI_PER_GWEI
# Length of the calldata prefix: "0x" plus the four-byte method ID.
METHOD_ID_LENGTH = 10
# A burst is more than this many transactions from one sender to one recipient within a clock hour.
BURST_LIMIT = 5


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def is_non_empty(col_name: str) -> Column:
    """Return whether a string column is neither null nor empty."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def is_successful() -> Column:
    """Return whether the transaction succeeded."""
    return col("status").eqNullSafe(1)


def success_rate() -> Column:
    """Return an aggregate expression for the fraction of successful transactions."""
    return count_if(is_successful()) / count("*")


def recipient() -> Column:
    """Return the recipient address, or null for a contract creation."""
    return when(is_non_empty("to_address"), col("to_address"))


def block_date() -> Column:
    """Return the UTC date of the transaction's block."""
    return utc_date("block_timestamp").alias("block_date")


def method_id() -> Column:
    """Extract the lowercase method ID (function selector) from the calldata."""
    return lower(substring("input_data", 1, METHOD_ID_LENGTH)).alias("method_id")


def is_large() -> Column:
    """Return whether the transaction value exceeds `LARGE_VALUE_ETH`."""
    return null_as_false(col("value") > eth_literal(LARGE_VALUE_ETH))


def is_high_gas() -> Column:
    """Return whether the gas price exceeds `HIGH_GAS_PRICE_WEI`, indicating a bid for priority."""
    return null_as_false(col("gas_price") > HIGH_GAS_PRICE_WEI)


def is_contract_call() -> Column:
    """Return whether the transaction calls a contract with arguments after the method ID."""
    return is_non_empty("to_address") & null_as_false(
        length("input_data") > METHOD_ID_LENGTH
    )


def has_token_transfers() -> Column:
    """Return whether the transaction has at least one token transfer."""
    return null_as_false(size("token_transfers") > 0)
