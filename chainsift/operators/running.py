"""Per-sender running totals and running score after each transaction.

The same operator handles batch replay of the lake and incremental stream processing. Streaming only adds
an initial state row per wallet, holding the totals from previous micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    max_by,
    size,
    struct,
    when,
)

from chainsift.functions import json_values as J
from chainsift.functions import scores, signals
from chainsift.operators.ordering import with_running_totals
from chainsift.operators.rows import deduplicate_by_hash
from chainsift.settings import ScoringSettings

WALLET_UPDATE = "wallet_update"

_ADDITIVE_COLUMNS = (
    "transaction_count",
    "total_volume",
    "successful_transactions",
    "high_gas_transactions",
)
_TOTAL_COLUMNS = (*_ADDITIVE_COLUMNS, "unique_contracts")


def compute_running_totals(
    transactions: DataFrame,
    order_by: Sequence[str],
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Return each transaction with its sender's running totals, `success_rate` and running `score`.

    The last `order_by` column must uniquely identify a transaction. `initial_state` has the schema returned by
    `compute_final_state`. `unique_contracts` is the running count of distinct recipients, computed by counting
    the sender's first transaction to each recipient.
    """
    id_column = order_by[-1]
    first_interactions = (
        transactions.filter(signals.is_non_empty("to_address"))
        .groupBy("from_address", col("to_address").alias("new_recipient"))
        .agg(F.min(struct(*order_by))[id_column].alias(id_column))
    )
    if initial_state is not None:
        known_recipients = initial_state.select(
            "from_address", explode("recipients").alias("new_recipient")
        )
        first_interactions = first_interactions.join(
            known_recipients, ["from_address", "new_recipient"], "left_anti"
        )

    increments = transactions.join(
        first_interactions.drop("from_address"), id_column, "left"
    ).select(
        *dict.fromkeys(["hash", "from_address", *order_by, "new_recipient"]),
        lit(1).alias("transaction_count"),
        col("value").alias("total_volume"),
        signals.is_successful().cast("int").alias("successful_transactions"),
        signals.is_high_gas().cast("int").alias("high_gas_transactions"),
        col("new_recipient").isNotNull().cast("int").alias("unique_contracts"),
    )
    if initial_state is not None:
        # Initial state rows have nulls in the `order_by` columns, so they sort before the wallet's transactions.
        initial_totals = initial_state.select(
            "from_address",
            *_ADDITIVE_COLUMNS,
            size("recipients").alias("unique_contracts"),
        )
        increments = increments.unionByName(initial_totals, allowMissingColumns=True)

    return (
        with_running_totals(
            increments,
            ["from_address"],
            order_by,
            {name: col(name) for name in _TOTAL_COLUMNS},
        )
        .filter(col(id_column).isNotNull())
        .withColumn(
            "success_rate", col("successful_transactions") / col("transaction_count")
        )
        .withColumn("score", scores.running_score())
    )


def compute_final_state(history: DataFrame, initial_state: DataFrame) -> DataFrame:
    """Compute the next micro-batch's state for each wallet in `history`, the output of `compute_running_totals`.

    Recipients beyond the diversity cap cannot affect the score and are not stored, which bounds the state per wallet.
    """
    is_within_cap = col("unique_contracts") <= scores.DIVERSITY_CAP
    latest_state = history.groupBy("from_address").agg(
        max_by(struct(*_ADDITIVE_COLUMNS), "transaction_count").alias("totals"),
        collect_list(when(is_within_cap, col("new_recipient"))).alias("new_recipients"),
    )
    recipients = concat(coalesce("recipients", array()), "new_recipients")
    return latest_state.join(
        initial_state.select("from_address", "recipients"), "from_address", "left"
    ).select("from_address", "totals.*", recipients.alias("recipients"))


def compute_chain_history(transactions: DataFrame) -> DataFrame:
    """Compute running totals for stored transactions in chain order. Those with a null index sort last in their block."""
    order_by = ["block_number", "_unindexed", "transaction_index", "hash"]
    required_columns = [
        "block_number",
        "transaction_index",
        "from_address",
        "to_address",
        "value",
        "status",
        "gas_price",
    ]
    deduplicated = deduplicate_by_hash(transactions, *required_columns).withColumn(
        "_unindexed", col("transaction_index").isNull()
    )
    return compute_running_totals(deduplicated, order_by).drop("_unindexed")


def build_update_messages(
    history: DataFrame, settings: ScoringSettings = ScoringSettings()
) -> DataFrame:
    """Build a wallet topic message for each streamed transaction whose running score exceeds the threshold."""
    update = struct(
        lit(WALLET_UPDATE).alias("alert_type"),
        col("from_address").alias("wallet_address"),
        "score",
        "transaction_count",
        "total_volume",
        "success_rate",
        col("received_at").alias("timestamp"),
        col("hash").alias("trigger_transaction"),
    )
    return history.filter(scores.comparable("score") > settings.threshold).select(
        "message_id",
        "received_at",
        J.to_payload(update, J.MICROS_FORMAT).alias("payload"),
    )
