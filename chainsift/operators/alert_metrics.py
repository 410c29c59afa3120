"""Alert processing metrics as dashboard tables: counters, gauges and a latency histogram."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    struct,
    when,
    zeroifnull,
)

from chainsift.operators.alerts import ARRIVAL_ORDER
from chainsift.operators.rows import last_per_key
from chainsift.operators.running import WALLET_UPDATE
from chainsift.operators.transactions import TRANSACTION_ALERT

# Histogram bucket upper bounds in seconds, matching the Prometheus client defaults.
LATENCY_BUCKETS = (
    "0.005",
    "0.01",
    "0.025",
    "0.05",
    "0.075",
    "0.1",
    "0.25",
    "0.5",
    "0.75",
    "1.0",
    "2.5",
    "5.0",
    "7.5",
    "10.0",
    "+Inf",
)


def alert_counts(evaluated_alerts: DataFrame) -> DataFrame:
    """Count the alerts passed and suppressed by the cooldown, per type and severity."""
    return evaluated_alerts.groupBy("alert_type", "severity").agg(
        count_if("passed").alias("passed_alerts"),
        count_if(~col("passed")).alias("suppressed_alerts"),
    )


def get_latest_gauges(
    passed_alerts: DataFrame, previous_gauges: DataFrame | None = None
) -> DataFrame:
    """Return the latest reading of each `series`: one score per wallet and one global transaction value.

    `previous_gauges` is an earlier result of this function. Its readings are kept unless a passed alert is newer.
    """
    is_update = col("alert_type") == WALLET_UPDATE
    wallet = coalesce("wallet_address", lit("unknown"))
    readings = passed_alerts.filter(
        is_update | ((col("alert_type") == TRANSACTION_ALERT) & (col("value") > 0))
    ).select(
        when(is_update, "wallet_score").otherwise("transaction_value").alias("gauge"),
        when(is_update, wallet).otherwise("all").alias("series"),
        wallet.alias("wallet_address"),
        when(is_update, col("score"))
        .otherwise(col("value").cast("double"))
        .alias("reading"),
        *ARRIVAL_ORDER,
    )
    if previous_gauges is not None:
        readings = readings.unionByName(previous_gauges)
    return last_per_key(readings, ["gauge", "series"], ARRIVAL_ORDER)


def build_latency_histogram(messages: DataFrame) -> DataFrame:
    """Build a cumulative histogram of `processing_seconds`, with the total count and sum on every row."""
    seconds = col("processing_seconds")
    buckets = [
        struct(
            lit(bound).alias("bucket"),
            count_if(seconds <= float(bound)).alias("cumulative_count"),
        )
        for bound in LATENCY_BUCKETS
    ]
    return (
        messages.filter(seconds.isNotNull() & ~isnan(seconds))
        .agg(
            array(*buckets).alias("buckets"),
            count("*").alias("total_count"),
            zeroifnull(F.sum(seconds)).alias("total_seconds"),
        )
        .select(inline("buckets"), "total_count", "total_seconds")
    )
