"""Token inflows and outflows by address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    when,
    zeroifnull,
)

from chainsift.functions import signals, uint256
from chainsift.operators.marts import get_top_wallets
from chainsift.operators.rows import deduplicate_by_hash
from chainsift.operators.skew import lookup_join

_LIMB_COLUMNS = [f"limb_{index}" for index in range(uint256.LIMBS)]


def is_complete_transfer(transfer: Column) -> Column:
    """Return whether a transfer has a token contract, a sender, a recipient and a valid amount."""
    has_addresses = concat(
        transfer["contract_address"], transfer["from_address"], transfer["to_address"]
    ).isNotNull()
    return has_addresses & uint256.is_valid_amount(transfer["value"])


def extract_token_movements(transactions: DataFrame) -> DataFrame:
    """Deduplicate transactions and explode each complete token transfer into an inflow row and an outflow row.

    The uint256 amount is split into limb columns so that it can be summed.
    """
    transfer = col("transfer")
    transfer_legs = array(
        struct(transfer["to_address"].alias("address"), lit(True).alias("is_inflow")),
        struct(
            transfer["from_address"].alias("address"), lit(False).alias("is_inflow")
        ),
    )
    return (
        deduplicate_by_hash(
            transactions.filter(signals.has_token_transfers()), "token_transfers"
        )
        .withColumn("transfer", explode("token_transfers"))
        .filter(is_complete_transfer(transfer))
        .withColumns(dict(zip(_LIMB_COLUMNS, uint256.to_limbs(transfer["value"]))))
        .select(
            transfer["contract_address"].alias("token"),
            *_LIMB_COLUMNS,
            inline(transfer_legs),
        )
    )


def compute_net_flows(movements: DataFrame) -> DataFrame:
    """Return transfer counts per token and address, with exact `received`, `sent` and `net` amounts as strings."""
    is_inflow = col("is_inflow")

    def sum_limbs(condition: Column) -> Column:
        return struct(
            *(
                zeroifnull(F.sum(when(condition, col(limb)))).alias(limb)
                for limb in _LIMB_COLUMNS
            )
        )

    def to_decimal_string(struct_column: str) -> Column:
        return uint256.from_limbs([col(struct_column)[limb] for limb in _LIMB_COLUMNS])

    return (
        movements.groupBy("token", "address")
        .agg(
            count_if(is_inflow).alias("transfers_in"),
            count_if(~is_inflow).alias("transfers_out"),
            sum_limbs(is_inflow).alias("received"),
            sum_limbs(~is_inflow).alias("sent"),
        )
        .withColumns(
            {
                "received": to_decimal_string("received"),
                "sent": to_decimal_string("sent"),
            }
        )
        .withColumn("net", uint256.subtract(col("received"), col("sent")))
    )


def top_wallet_tokens(
    transactions: DataFrame, published: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's `top_n` tokens by the number of top wallets receiving them, regardless of transaction sender."""
    transfers = (
        transactions.select(
            "hash",
            "block_timestamp",
            posexplode("token_transfers").alias("position", "transfer"),
        )
        .select(
            "hash",
            "position",
            signals.block_date(),
            col("transfer.contract_address").alias("token"),
            col("transfer.to_address").alias("wallet_address"),
        )
        .dropna()
    )
    inflows = (
        transfers.distinct().groupBy("block_date", "token", "wallet_address").count()
    )
    top_wallets = get_top_wallets(published).select("wallet_address")
    # Spark applies the rank limit in each task before the shuffle, so no task processes all of a day's tokens.
    rank_window = Window.partitionBy("block_date").orderBy(
        desc("wallets"), desc("transfers"), "token"
    )
    counts_by_wallet = transfers.groupBy("wallet_address").count()
    return (
        lookup_join(
            inflows,
            top_wallets,
            ["wallet_address"],
            spread_by="token",
            how="left_semi",
            key_counts=counts_by_wallet,
        )
        .groupBy("block_date", "token")
        .agg(count("*").alias("wallets"), F.sum("count").alias("transfers"))
        .select(
            "block_date",
            row_number().over(rank_window).alias("rank"),
            "token",
            "wallets",
            "transfers",
        )
        .filter(col("rank") <= top_n)
    )
