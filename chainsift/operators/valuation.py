"""Point-in-time valuation of token transfers in ETH."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    lower,
    posexplode,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from chainsift.functions import signals
from chainsift.functions.clock import utc_date
from chainsift.operators.ordering import with_lag_and_lead
from chainsift.operators.rows import deduplicate_by_hash
from chainsift.operators.skew import lookup_join
from chainsift.operators.tokens import is_complete_transfer
from chainsift.session import checkpoint

# No real ETH amount is this large, so values at or above it are treated as unknown.
_MAX_PLAUSIBLE_VALUE = 1e18


def compute_transfer_values(
    transactions: DataFrame, prices: DataFrame, *extra_columns: str
) -> DataFrame:
    """Deduplicate transactions and return each complete token transfer with its `value_eth` at the last known price.

    `extra_columns` are passed through from the transaction. Without a quote, `quoted_at` and `value_eth` are null.
    """
    transfer = col("transfer")
    quote = col("quote")
    transfers = (
        deduplicate_by_hash(
            transactions.filter(signals.has_token_transfers()),
            "block_timestamp",
            "token_transfers",
            *extra_columns,
        )
        .select("*", posexplode("token_transfers").alias("transfer_index", "transfer"))
        .filter(is_complete_transfer(transfer))
        .select(
            "hash", "transfer_index", "block_timestamp", "transfer.*", *extra_columns
        )
        .withColumnRenamed("contract_address", "token")
    )
    value_eth = (
        concat_ws("E-", "value", quote["decimals"].cast("string")).cast("double")
        * quote["price_eth"]
    )
    return with_latest_quote(transfers, prices, spread_by="hash").select(
        *transfers.columns,
        "quote.quoted_at",
        when(value_eth < _MAX_PLAUSIBLE_VALUE, value_eth).alias("value_eth"),
    )


def with_latest_quote(
    events: DataFrame, prices: DataFrame, spread_by: str
) -> DataFrame:
    """As-of join each row to the latest valid `quote` for its `token` at or before its `block_timestamp`.

    Tokens match case-insensitively, and timestamp ties resolve to the highest price. Events are not sorted, so hot
    tokens add no extra cost: each quote is bucketed into the days it is in effect, and each event joins only to its
    own day. A token's last quote never expires and is joined on the token alone.
    """
    price = col("price_eth")
    # Spark orders NaN above infinity, so the upper bound also excludes NaN.
    is_valid = (
        col("token").isNotNull()
        & (price >= 0)
        & (price < math.inf)
        & col("decimals").between(0, 255)
    )
    quotes = (
        prices.filter(is_valid)
        .groupBy(lower("token").alias("_token"), "quoted_at")
        .agg(F.max(struct("quoted_at", "price_eth", "decimals")).alias("quote"))
    )
    quotes = checkpoint(
        with_lag_and_lead(quotes, ["_token"], ["quoted_at"], col("quoted_at"))
    )
    last_quotes = quotes.filter(col("following").isNull()).select(
        "_token", col("quote").alias("_last")
    )
    quotes_by_day = (
        quotes.withColumn(
            "_day", explode(sequence(_epoch_day("quoted_at"), _epoch_day("following")))
        )
        .groupBy("_token", "_day")
        .agg(collect_list("quote").alias("_in_force"))
    )

    keyed_events = events.withColumns(
        {"_token": lower("token"), "_day": _epoch_day("block_timestamp")}
    )
    joined = lookup_join(
        lookup_join(keyed_events, last_quotes, ["_token"], spread_by),
        quotes_by_day,
        ["_token", "_day"],
        spread_by,
    )
    candidate_quotes = array_append(coalesce("_in_force", array()), col("_last"))
    as_of_quote = array_max(
        F.filter(
            candidate_quotes, lambda quote: quote["quoted_at"] <= col("block_timestamp")
        )
    )
    return joined.select(*events.columns, as_of_quote.alias("quote"))


def token_aggregates(wallet_column: str) -> list[Column]:
    """Return aggregates over `compute_transfer_values`: a wallet's value received, value sent and unvalued transfer count."""
    is_recipient = col("to_address") == col(wallet_column)
    is_sender = col("from_address") == col(wallet_column)
    return [
        zeroifnull(F.sum(when(is_recipient & ~is_sender, col("value_eth")))).alias(
            "tokens_received"
        ),
        zeroifnull(F.sum(when(is_sender & ~is_recipient, col("value_eth")))).alias(
            "tokens_sent"
        ),
        count_if((is_recipient != is_sender) & col("value_eth").isNull()).alias(
            "unvalued_transfers"
        ),
    ]


def _epoch_day(timestamp_column: str) -> Column:
    return unix_date(utc_date(timestamp_column))
