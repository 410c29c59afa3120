"""Build chat and email notifications for alerts. They are written to outbox tables; nothing is sent."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    struct,
    to_json,
    unix_seconds,
    when,
    zeroifnull,
)

from chainsift.functions import json_values as J
from chainsift.functions.literals import literal_map
from chainsift.operators.alerts import filter_for_channel
from chainsift.operators.transactions import TRANSACTION_ALERT
from chainsift.settings import AlertingSettings

# Colour of a chat message, by severity.
SEVERITY_COLORS = {"CRITICAL": "#FF0000", "HIGH": "#FF8000", "MEDIUM": "#FFFF00"}

# Display labels for transaction flags in emails.
FLAG_LABELS = {
    "is_large_transaction": "Large Transaction",
    "is_high_gas": "High Gas",
    "has_contract_interaction": "Contract Interaction",
    "has_token_transfers": "Token Transfers",
}

_PAYLOAD_FIELDS = (
    "transaction_hash",
    "from_address",
    "to_address",
    "value",
    "gas_price",
    "score",
    "block_number",
    "timestamp",
    "wallet_address",
    "total_volume",
    "transaction_count",
    "success_rate",
    "trigger_transaction",
)


def build_chat_messages(alerts: DataFrame) -> DataFrame:
    """Build a message for each alert routed to chat, returning its components and the JSON to post in `message`."""

    def format_inline_code(field: str) -> Column:
        return format_string("`%s`", _get_text(field, absent="N/A"))

    def build_fields(values: dict[str, Column]) -> Column:
        return array(
            *(
                struct(lit(key).alias("title"), value.alias("value"))
                for key, value in values.items()
            )
        )

    transaction_fields = {
        "Transaction Hash": format_inline_code("transaction_hash"),
        "Value": _format_ether("value", 4),
        "From Address": format_inline_code("from_address"),
        "Score": _format_decimal("score", 3),
        "Gas Price": _format_gwei("gas_price"),
    }
    wallet_fields = {
        "Wallet Address": format_inline_code("wallet_address"),
        **_format_wallet_metrics(),
    }
    heading = _choose_by_alert_type(lit("Transaction Alert"), lit("Wallet Update"))
    attachments = array(struct("color", "title", "fields", "ts"))
    return (
        _with_parsed_payload(filter_for_channel(alerts, "chat"))
        .select(
            "feed",
            "message_id",
            literal_map(SEVERITY_COLORS)[col("severity")].alias("color"),
            format_string("%s (%s)", heading, "severity").alias("title"),
            _choose_by_alert_type(
                build_fields(transaction_fields), build_fields(wallet_fields)
            ).alias("fields"),
            unix_seconds("received_at").alias("ts"),
        )
        .withColumn("message", to_json(struct(attachments.alias("attachments"))))
    )


def build_emails(
    alerts: DataFrame, settings: AlertingSettings = AlertingSettings()
) -> DataFrame:
    """Build an email for each alert routed to email, returning its components and the text to send in `body`."""

    def format_lines(values: dict[str, Column]) -> Column:
        return array(
            *(concat(lit(f"{label}: "), value) for label, value in values.items())
        )

    def format_flag(name: str) -> Column:
        return when(
            J.is_true(col("payload"), "characteristics", name), "True"
        ).otherwise("False")

    transaction_fields = {
        "Transaction Hash": _get_text("transaction_hash"),
        "From Address": _get_text("from_address"),
        "To Address": _get_text("to_address"),
        "Value": _format_ether("value", 4),
        "Score": _format_decimal("score", 3),
        "Gas Price": _format_gwei("gas_price"),
        "Block Number": coalesce(
            J.parse_integer(_get_field("block_number")).cast("string"), lit("None")
        ),
        "Timestamp": _get_text("timestamp"),
        **{label: format_flag(name) for name, label in FLAG_LABELS.items()},
    }
    wallet_fields = {
        "Wallet Address": _get_text("wallet_address"),
        **_format_wallet_metrics(),
        "Trigger Transaction": _get_text("trigger_transaction"),
    }
    link_path = _choose_by_alert_type(
        concat(lit("/tx/"), _get_text("transaction_hash")),
        concat(lit("/address/"), _get_text("wallet_address")),
    )
    body = format_string(
        "Severity: %s\n%s\n\nView on the explorer: %s%s\n",
        "severity",
        array_join("details", "\n"),
        lit(settings.explorer_url.rstrip("/")),
        "link_path",
    )
    return (
        _with_parsed_payload(filter_for_channel(alerts, "email"))
        .withColumns(
            {
                "subject": format_string("[%s] Alert - %s", "severity", "alert_type"),
                "details": _choose_by_alert_type(
                    format_lines(transaction_fields), format_lines(wallet_fields)
                ),
                "link_path": link_path,
            }
        )
        .select(
            "feed", "message_id", "subject", "details", "link_path", body.alias("body")
        )
    )


def _with_parsed_payload(alerts: DataFrame) -> DataFrame:
    return alerts.select(
        "*", J.parse_object(col("payload"), _PAYLOAD_FIELDS).alias("_document")
    )


def _choose_by_alert_type(for_transaction: Column, for_wallet: Column) -> Column:
    return when(col("alert_type") == TRANSACTION_ALERT, for_transaction).otherwise(
        for_wallet
    )


def _format_wallet_metrics() -> dict[str, Column]:
    return {
        "Score": _format_decimal("score", 3),
        "Total Volume": _format_ether("total_volume", 2),
        "Transaction Count": _format_decimal("transaction_count", 0),
        "Success Rate": _format_percent("success_rate"),
    }


def _get_field(name: str) -> Column:
    return col("_document")[name]


def _get_text(field: str, absent: str = "None") -> Column:
    return coalesce(J.text(_get_field(field)), lit(absent))


def _get_decimal(field: str, scale: int) -> Column:
    # Parse directly to decimal so that 2.675 rounds to 2.68; going through a double would give 2.67.
    return zeroifnull(J.parse_number(_get_field(field), f"decimal(28,{scale})"))


def _format_decimal(field: str, scale: int) -> Column:
    return _get_decimal(field, scale).cast("string")


def _format_ether(field: str, scale: int) -> Column:
    return concat(_format_decimal(field, scale), lit(" ETH"))


def _format_gwei(field: str) -> Column:
    return concat(
        (_get_decimal(field, 6) * lit(Decimal("1e-9")))
        .cast("decimal(38,1)")
        .cast("string"),
        lit(" Gwei"),
    )


def _format_percent(field: str) -> Column:
    return concat(
        (_get_decimal(field, 3) * 100).cast("decimal(38,1)").cast("string"), lit("%")
    )
