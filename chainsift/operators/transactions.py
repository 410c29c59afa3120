"""Transaction-level scoring, and the alerts and reports derived from the scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from chainsift.functions import json_values as J
from chainsift.functions import scores, signals
from chainsift.functions.amounts import WEI_PER_GWEI, eth_literal
from chainsift.functions.literals import literal_map
from chainsift.operators.blocks import CHAIN_POSITION
from chainsift.operators.cooldown import rate_limit_events, compute_pass_times
from chainsift.operators.feed import filter_accepted
from chainsift.operators.rows import deduplicate_by_hash
from chainsift.session import checkpoint
from chainsift.settings import AlertingSettings, ScoringSettings

TRANSACTION_ALERT = "transaction"
FLAGS = tuple(scores.TRANSACTION_WEIGHTS)
# Alert record columns required by the daily report.
REPORTED_COLUMNS = ("block_date", "from_address", "value", "score", "severity")


def score_transactions(
    transactions: DataFrame, scoring: ScoringSettings = ScoringSettings()
) -> DataFrame:
    """Add the four flags and the `score` to stored transactions."""
    return _with_score(
        transactions, col("input_data"), signals.has_token_transfers(), scoring
    )


def score_messages(
    parsed_messages: DataFrame, scoring: ScoringSettings = ScoringSettings()
) -> DataFrame:
    """Return accepted messages from the transaction topic with the four flags and the `score`."""
    return _with_score(
        filter_accepted(parsed_messages), col("call_data"), col("moves_tokens"), scoring
    )


def filter_by_threshold(scored: DataFrame, threshold: Column | float) -> DataFrame:
    """Return the transactions that score at or above the alert threshold."""
    return scored.filter(col("score") >= threshold)


def build_alert_messages(
    scored_messages: DataFrame, scoring: ScoringSettings = ScoringSettings()
) -> DataFrame:
    """Build an alert topic payload for each message that meets the threshold."""
    alert = struct(
        lit(TRANSACTION_ALERT).alias("alert_type"),
        col("hash").alias("transaction_hash"),
        "from_address",
        "to_address",
        "value",
        col("stated_gas_price").alias("gas_price"),
        "score",
        "block_number",
        col("received_at").alias("timestamp"),
        struct(*FLAGS).alias("characteristics"),
    )
    payload = J.to_payload(alert, J.MICROS_FORMAT)
    return filter_by_threshold(scored_messages, scoring.threshold).select(
        "message_id", "received_at", payload.alias("payload")
    )


def build_alert_records(alerts: DataFrame, *extra_columns: str) -> DataFrame:
    """Project scored transactions onto the schema of the alerted transactions table."""
    return alerts.select(
        col("hash").alias("transaction_hash"),
        "block_number",
        "block_timestamp",
        "from_address",
        "to_address",
        "value",
        "gas_price",
        "score",
        scores.transaction_severity().alias("severity"),
        struct(*FLAGS).alias("characteristics"),
        signals.block_date(),
        *extra_columns,
    )


def alerted_transactions(
    transactions: DataFrame,
    scoring: ScoringSettings = ScoringSettings(),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return deduplicated alert records for stored transactions that meet the threshold.

    If `columns` is given, only those columns and `transaction_hash` are selected.
    """
    records = build_alert_records(
        filter_by_threshold(
            score_transactions(transactions, scoring), scoring.threshold
        )
    )
    return (
        records if columns is None else records.select("transaction_hash", *columns)
    ).distinct()


def compute_daily_alert_stats(records: DataFrame) -> DataFrame:
    """Aggregate alert records into daily statistics."""
    return records.groupBy("block_date").agg(
        count("*").alias("transaction_count"),
        count_distinct("from_address").alias("unique_wallets"),
        F.sum("value").alias("total_volume"),
        avg("score").alias("avg_score"),
        count_if(col("severity") == "CRITICAL").alias("critical_alerts"),
        count_if(col("severity") == "HIGH").alias("high_alerts"),
    )


def add_to_daily_stats(
    existing_stats: DataFrame, records: DataFrame, new_wallets: DataFrame
) -> DataFrame:
    """Merge new records into the daily statistics. `new_wallets` has one row per wallet not yet counted that day."""
    new_stats = compute_daily_alert_stats(records).withColumn("unique_wallets", lit(0))
    wallet_increments = new_wallets.select("block_date", lit(1).alias("unique_wallets"))
    agg_exprs = {
        name: F.sum(name) for name in existing_stats.columns if name != "block_date"
    }
    agg_exprs["avg_score"] = F.sum(col("avg_score") * col("transaction_count")) / F.sum(
        "transaction_count"
    )
    partial_stats = existing_stats.unionByName(new_stats).unionByName(
        wallet_increments, allowMissingColumns=True
    )
    return partial_stats.groupBy("block_date").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


def threshold_alerts(
    scored_messages: DataFrame, alerting: AlertingSettings = AlertingSettings()
) -> DataFrame:
    """Return one row for each monitoring threshold that a message exceeds."""

    def build_rule(
        name: str, exceeded: Column, observed: Column, threshold: float
    ) -> Column:
        metric_fields = observed.cast("double").alias("observed"), lit(
            float(threshold)
        ).alias("threshold")
        return when(exceeded, struct(lit(name).alias("rule"), *metric_fields))

    value = col("value")
    gas_gwei = col("gas_price") / WEI_PER_GWEI
    score = col("score")
    rules = array(
        build_rule(
            "large_transaction",
            value > eth_literal(alerting.large_transaction),
            value,
            alerting.large_transaction,
        ),
        build_rule(
            "unusual_gas",
            gas_gwei > alerting.unusual_gas_gwei,
            gas_gwei,
            alerting.unusual_gas_gwei,
        ),
        build_rule(
            "high_confidence",
            score > alerting.high_confidence,
            score,
            alerting.high_confidence,
        ),
    )
    return (
        scored_messages.select("message_id", "hash", "from_address", inline(rules))
        .filter(col("rule").isNotNull())
        .select("message_id", "rule", "hash", "from_address", "observed", "threshold")
    )


def backfill_alerts(
    transactions: DataFrame,
    scoring: ScoringSettings = ScoringSettings(),
    alerting: AlertingSettings = AlertingSettings(),
) -> DataFrame:
    """Backfill alerts and their severity for distinct transactions, rate-limited by block time."""
    order_by = ["block_timestamp", *CHAIN_POSITION]
    alerts = filter_by_threshold(
        score_transactions(transactions, scoring), scoring.threshold
    )
    alerts = checkpoint(
        alerts.select("hash", *order_by, "from_address", "value", "score")
    )
    return rate_limit_events(
        alerts, ["from_address"], order_by, alerting.cooldown_seconds
    ).select(
        "hash",
        "block_number",
        "block_timestamp",
        "from_address",
        "value",
        "score",
        scores.transaction_severity().alias("severity"),
    )


def backtest_thresholds(
    transactions: DataFrame,
    thresholds: Mapping[str, float],
    scoring: ScoringSettings = ScoringSettings(),
    alerting: AlertingSettings = AlertingSettings(),
) -> DataFrame:
    """Count raised alerts, their distinct senders and the alerts that pass the cooldown, per named threshold and day."""
    candidates = filter_by_threshold(
        score_transactions(transactions, scoring), min(thresholds.values())
    )
    candidates = checkpoint(
        deduplicate_by_hash(
            candidates, "from_address", "block_timestamp", "score"
        ).drop("hash")
    )
    candidates_by_threshold = candidates.select(
        "*", explode(literal_map(thresholds)).alias("setting", "threshold")
    )
    alerts = filter_by_threshold(candidates_by_threshold, col("threshold"))

    group_keys = "setting", signals.block_date()
    pass_times = compute_pass_times(
        alerts,
        ["setting", "from_address"],
        "block_timestamp",
        alerting.cooldown_seconds,
    )
    return (
        alerts.groupBy(*group_keys)
        .agg(
            count("*").alias("raised_alerts"),
            count_distinct("from_address").alias("wallets"),
        )
        .join(
            pass_times.groupBy(*group_keys).count(), ["setting", "block_date"], "left"
        )
        .select(
            "setting",
            "block_date",
            "raised_alerts",
            zeroifnull("count").alias("passed_alerts"),
            "wallets",
        )
    )


def _with_score(
    df: DataFrame,
    call_data: Column,
    has_token_transfers: Column,
    scoring: ScoringSettings,
) -> DataFrame:
    empty_call_data = ["", "0x"] if scoring.strict_calldata else [""]
    flags = {
        "is_large_transaction": signals.is_large(),
        "is_high_gas": signals.is_high_gas(),
        "has_contract_interaction": signals.null_as_false(
            ~call_data.isin(empty_call_data)
        ),
        "has_token_transfers": has_token_transfers,
    }
    return df.withColumns(flags).withColumn(
        "score", scores.weighted_sum(scores.TRANSACTION_WEIGHTS)
    )
