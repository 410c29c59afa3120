"""Alert processing: merging the two alert topics, severity classification, rate limiting, routing and history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    nullif,
    regexp_extract,
    unix_micros,
    when,
    zeroifnull,
)

from chainsift.functions import json_values as J
from chainsift.functions import scores, signals
from chainsift.functions.clock import utc_date
from chainsift.functions.literals import literal_map
from chainsift.operators import cooldown
from chainsift.operators.rows import last_per_key
from chainsift.operators.running import WALLET_UPDATE
from chainsift.operators.skew import lookup_join
from chainsift.operators.transactions import TRANSACTION_ALERT
from chainsift.session import checkpoint
from chainsift.settings import AlertingSettings

FEEDS = ("alerts", "wallets")
ARRIVAL_ORDER = ("received_at", "feed", "message_id")
COOLDOWN_KEY = ("alert_type", "cooldown_wallet")

# Severities routed to each notification channel.
CHANNEL_SEVERITIES = {
    "chat": ["CRITICAL", "HIGH", "MEDIUM"],
    "email": ["CRITICAL", "HIGH"],
}

_PAYLOAD_FIELDS = (
    "alert_type",
    "type",
    "wallet_address",
    "from_address",
    "transaction_hash",
    "trigger_transaction",
    "value",
    "total_volume",
    "gas_price",
    "score",
)


def merge_feeds(transaction_alerts: DataFrame, wallet_updates: DataFrame) -> DataFrame:
    """Union the messages of both topics, tagging each with its `feed`. Supports streaming DataFrames."""
    alerts_feed, wallets_feed = map(lit, FEEDS)
    return transaction_alerts.withColumn("feed", alerts_feed).unionByName(
        wallet_updates.withColumn("feed", wallets_feed)
    )


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Decode messages with `decode_messages` and drop the rejected ones."""
    return decode_messages(messages).filter(col("reject_reason").isNull())


def decode_messages(
    messages: DataFrame, alerting: AlertingSettings = AlertingSettings()
) -> DataFrame:
    """Parse messages into a common schema with `severity`, setting `reject_reason` if the payload is not a JSON object.

    The two topics use different field names for the type, wallet and transaction; either name is accepted.
    Fields of the wrong JSON type are treated as missing, and missing numbers default to 0. Scores summed
    by the scoring job have their floating-point noise removed before severity is assigned.
    """
    payload = col("payload")
    document = col("_document")

    def get_text(field: str) -> Column:
        return J.text(document[field])

    def first_non_empty(*fields: str) -> Column:
        return coalesce(*(nullif(get_text(field), lit("")) for field in fields))

    alert_type = col("alert_type")
    score = scores.comparable("score") if alerting.feeds_from_scoring else col("score")
    severity = (
        when(alert_type == TRANSACTION_ALERT, scores.transaction_severity())
        .when(alert_type == WALLET_UPDATE, scores.wallet_severity(score))
        .otherwise("LOW")
    )
    return (
        messages.select(
            "*", J.parse_object(payload, _PAYLOAD_FIELDS).alias("_document")
        )
        .select(
            "feed",
            "message_id",
            "received_at",
            coalesce(first_non_empty("alert_type", "type"), lit("unknown")).alias(
                "alert_type"
            ),
            first_non_empty("wallet_address", "from_address").alias("wallet_address"),
            coalesce(
                get_text("transaction_hash"), get_text("trigger_transaction")
            ).alias("transaction_hash"),
            zeroifnull(J.parse_eth_amount(payload, document, "value")).alias("value"),
            zeroifnull(J.parse_eth_amount(payload, document, "total_volume")).alias(
                "total_volume"
            ),
            zeroifnull(J.parse_integer(document["gas_price"])).alias("gas_price"),
            zeroifnull(J.parse_number(document["score"], "double")).alias("score"),
            "payload",
            "processing_seconds",
            when(document.isNull(), "not_object").alias("reject_reason"),
        )
        .withColumn("severity", severity)
    )


def is_before_watermark(alerts: DataFrame) -> Column:
    """Return a predicate for alerts older than every feed's latest alert, so no earlier alert can still arrive."""
    feed_watermarks = alerts.agg(
        *(
            F.max(when(col("feed") == feed, unix_micros("received_at")))
            for feed in FEEDS
        )
    ).first()
    return (
        lit(False)
        if None in tuple(feed_watermarks)
        else unix_micros("received_at") < min(feed_watermarks)
    )


def evaluate_cooldowns(
    alerts: DataFrame, alerting: AlertingSettings = AlertingSettings()
) -> DataFrame:
    """Evaluate the rate limit per type and wallet, adding `passed` and `last_passed_at` to every alert."""
    keyed_alerts = checkpoint(with_cooldown_key(alerts))
    return cooldown.with_cooldown_status(
        keyed_alerts, COOLDOWN_KEY, ARRIVAL_ORDER, alerting.cooldown_seconds
    ).select(*alerts.columns, "passed", "last_passed_at")


def rate_limit_alerts(
    alerts: DataFrame,
    alerting: AlertingSettings = AlertingSettings(),
    previous_passes: DataFrame | None = None,
) -> DataFrame:
    """Return the alerts that pass the rate limit, regardless of severity.

    `previous_passes` holds the cooldown key and `passed_at` of alerts that already passed and cannot be retracted.
    """
    keyed_alerts = with_cooldown_key(alerts)
    if previous_passes is not None:
        keyed_alerts = cooldown.filter_outside_cooldown(
            keyed_alerts,
            previous_passes,
            COOLDOWN_KEY,
            ARRIVAL_ORDER,
            alerting.cooldown_seconds,
        )
    passed_alerts = cooldown.rate_limit_events(
        checkpoint(keyed_alerts), COOLDOWN_KEY, ARRIVAL_ORDER, alerting.cooldown_seconds
    )
    return passed_alerts.select(*alerts.columns)


def with_cooldown_key(alerts: DataFrame) -> DataFrame:
    """Add `cooldown_wallet`. Alerts without a wallet share one cooldown per type."""
    return alerts.withColumn("cooldown_wallet", coalesce("wallet_address", lit("")))


def get_cooldown_state(passed_alerts: DataFrame) -> DataFrame:
    """Return the time of the latest passed alert for each cooldown key."""
    return (
        with_cooldown_key(passed_alerts)
        .groupBy(*COOLDOWN_KEY)
        .agg(F.max("received_at").alias("last_passed_at"))
    )


def filter_for_channel(passed_alerts: DataFrame, channel: str) -> DataFrame:
    """Keep the alerts whose severity is routed to `channel`."""
    return passed_alerts.filter(col("severity").isin(*CHANNEL_SEVERITIES[channel]))


def deliveries(passed_alerts: DataFrame, recipients: DataFrame) -> DataFrame:
    """Route alerts by severity, returning one row per alert, matching channel and distinct recipient."""
    channel_severities = literal_map(CHANNEL_SEVERITIES)[col("channel")]
    routes = (
        recipients.filter(signals.is_non_empty("recipient"))
        .select("channel", "recipient", explode(channel_severities).alias("severity"))
        .distinct()
    )
    routed = lookup_join(
        passed_alerts.select("feed", "message_id", "severity"),
        routes,
        ["severity"],
        "message_id",
        "inner",
    )
    return routed.select("feed", "message_id", "channel", "recipient", "severity")


def build_alert_history(passed_alerts: DataFrame) -> DataFrame:
    """Build history rows from passed alerts, keeping the latest arrival for each `alert_id`.

    The id concatenates the producer's timestamp, the wallet and the alert type. `alert_date` is the date
    of that timestamp, falling back to the arrival date.
    """
    producer_timestamp = J.text(col("_document")["timestamp"])
    id_parts = (
        coalesce(part, lit("None"))
        for part in (producer_timestamp, col("wallet_address"), col("alert_type"))
    )
    producer_date = regexp_extract("alert_id", r"\A20\d\d-\d\d-\d\d", 0).try_cast(
        "date"
    )
    entries = passed_alerts.select(
        "*", J.parse_object(col("payload"), ["timestamp"]).alias("_document")
    ).select(
        concat_ws("_", *id_parts).alias("alert_id"),
        "alert_type",
        "severity",
        "wallet_address",
        "transaction_hash",
        col("payload").alias("alert_data"),
        *ARRIVAL_ORDER,
    )
    return (
        last_per_key(entries, ["alert_id"], ARRIVAL_ORDER)
        .withColumnRenamed("received_at", "processed_at")
        .withColumn("alert_date", coalesce(producer_date, utc_date("processed_at")))
    )
