"""Exact conversions between wei, gwei and ETH."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit

from chainsift import schemas

WEI_PER_GWEI = 10**9


def eth_literal(amount: float) -> Column:
    """Return an ETH amount as a decimal literal. With a double, amounts one wei apart would compare equal."""
    return lit(Decimal(str(amount)))


def wei_to_eth(wei: Column, result_type: str = schemas.TOTAL) -> Column:
    """Convert an integer wei amount, given as a string or numeric column, to ETH.

    Scales using scientific notation, because dividing 38-digit decimals keeps only six decimal places.
    """
    return concat(wei.cast("string"), lit("E-18")).try_cast(result_type)


def fee_wei() -> Column:
    """Return the transaction's gas fee in wei. Uses decimals because the product can overflow 64 bits."""
    return col("gas_price").cast("decimal(19,0)") * col("gas_used").cast(
        "decimal(19,0)"
    )
