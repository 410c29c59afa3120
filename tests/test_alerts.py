"""Test alert severity, routing, formatting and persistence. All messages and recipients are synthetic."""

from __future__ import annotations

import json
import math

from chainsift import schemas
from chainsift.operators import alert_metrics, alerts, notifications
from chainsift.plans.production import record_alerts
from chainsift.settings import AlertingSettings
from tests.builders import time_at, message, make_messages_df, table
from tests.support import collect_by_key, rows, collect_sorted_tuples

TRANSACTION_ALERT = {"alert_type": "transaction"}
WALLET_UPDATE = {"type": "wallet_update"}


def decode(spark, alert_messages=(), wallet_messages=()):
    return alerts.decode_alerts(
        alerts.merge_feeds(
            make_messages_df(spark, *alert_messages),
            make_messages_df(spark, *wallet_messages),
        )
    )


def test_decode_falls_back_to_alternate_field_names(spark):
    fallback_payload = {
        "alert_type": "",
        "type": "x",
        "wallet_address": 7,
        "from_address": "0xA",
        "trigger_transaction": "0x1",
    }
    empty_hash_payload = {
        "transaction_hash": "",
        "trigger_transaction": "0x1",
        "from_address": "",
        "value": "5",
        "score": None,
    }
    decoded_df = decode(
        spark,
        [message(fallback_payload), message(None), message("[{}]")],
        [message(empty_hash_payload)],
    )
    assert collect_sorted_tuples(
        decoded_df,
        "feed",
        "alert_type",
        "wallet_address",
        "transaction_hash",
        "value",
        "score",
    ) == [
        ("alerts", "x", "0xA", "0x1", 0, 0.0),
        ("wallets", "unknown", None, "", 0, 0.0),
    ]


def test_severity_thresholds_depend_on_alert_type(spark):
    cases = [
        (TRANSACTION_ALERT | {"value": 1000.01}, "CRITICAL"),
        (TRANSACTION_ALERT | {"value": 1000, "score": 0.95}, "HIGH"),
        (TRANSACTION_ALERT | {"value": 100, "score": 0.8}, "MEDIUM"),
        (TRANSACTION_ALERT | {"value": 10, "score": 0.6}, "LOW"),
        (TRANSACTION_ALERT | {"value": "5000", "score": None}, "LOW"),
        (WALLET_UPDATE | {"score": 0.91, "total_volume": 501}, "CRITICAL"),
        (WALLET_UPDATE | {"score": 0.91, "total_volume": 500}, "HIGH"),
        (WALLET_UPDATE | {"score": 0.8, "total_volume": 9999}, "MEDIUM"),
        ({"alert_type": "Transaction", "value": 5000}, "LOW"),
    ]
    decoded_df = decode(spark, [message(payload) for payload, _ in cases])
    assert [
        severity
        for _, severity in collect_sorted_tuples(decoded_df, "message_id", "severity")
    ] == [expected for _, expected in cases]


def test_cooldown_spans_both_feeds_and_ignores_severity(spark):
    medium_alert = TRANSACTION_ALERT | {"from_address": "0xa", "value": 11}
    critical_alert = medium_alert | {"value": 5000}
    wallet_messages = [
        message(medium_alert, message_id=1),
        message(critical_alert, time_at(minutes=1), message_id=2),
    ]
    alert_messages = [
        message(medium_alert, message_id=3),
        message(medium_alert | {"from_address": "0xA"}, message_id=4),
        message(TRANSACTION_ALERT, message_id=5),
        message(TRANSACTION_ALERT | {"from_address": ""}, message_id=6),
        message(WALLET_UPDATE | {"wallet_address": "0xa"}, message_id=7),
    ]
    decoded_df = decode(spark, alert_messages, wallet_messages)
    assert collect_sorted_tuples(
        alerts.rate_limit_alerts(decoded_df), "message_id"
    ) == [(3,), (4,), (5,), (7,)]
    counts_df = alert_metrics.alert_counts(alerts.evaluate_cooldowns(decoded_df))
    assert ("transaction", "CRITICAL", 0, 1) in collect_sorted_tuples(counts_df)


def test_routes_by_severity(spark, at_any_size):
    recipient_rows = [
        ("chat", "hook"),
        ("chat", "hook"),
        ("chat", ""),
        ("email", "a@example.invalid"),
        ("email", None),
    ]
    recipient_rows += [
        ("pager", "rota"),
        (None, "nobody"),
        ("Email", "b@example.invalid"),
    ]
    recipients_df = table(
        spark,
        schemas.RECIPIENTS,
        [
            {"channel": channel, "recipient": recipient}
            for channel, recipient in recipient_rows
        ],
    )
    decoded_df = decode(
        spark,
        [message(TRANSACTION_ALERT | {"value": value}) for value in (1, 11, 101, 1001)],
    )
    assert collect_sorted_tuples(
        alerts.deliveries(decoded_df, recipients_df), "severity", "channel", "recipient"
    ) == [
        ("CRITICAL", "chat", "hook"),
        ("CRITICAL", "email", "a@example.invalid"),
        ("HIGH", "chat", "hook"),
        ("HIGH", "email", "a@example.invalid"),
        ("MEDIUM", "chat", "hook"),
    ]


def test_chat_messages_round_decimal_values_half_up(spark):
    transaction_payload = TRANSACTION_ALERT | {
        "transaction_hash": "0x%s",
        "value": 12345.00005,
        "score": 0.8005,
        "gas_price": 31_450_000_000,
    }
    wallet_payload = WALLET_UPDATE | {
        "from_address": "0xa",
        "total_volume": 2.675,
        "transaction_count": "82",
        "success_rate": 0.9875,
    }
    decoded_df = decode(
        spark,
        [message(transaction_payload, time_at(seconds=1.9))],
        [message(wallet_payload)],
    )
    messages_by_title = collect_by_key(
        notifications.build_chat_messages(decoded_df), "title"
    )

    critical = messages_by_title["Transaction Alert (CRITICAL)"]
    medium = messages_by_title["Wallet Update (MEDIUM)"]
    assert [field["value"] for field in critical["fields"]] == [
        "`0x%s`",
        "12345.0001 ETH",
        "`N/A`",
        "0.801",
        "31.5 Gwei",
    ]
    assert [field["value"] for field in medium["fields"]] == [
        "`N/A`",
        "0.000",
        "2.68 ETH",
        "0",
        "98.8%",
    ]
    assert (critical["color"], critical["ts"]) == (
        "#FF0000",
        time_at(seconds=1).timestamp(),
    )
    assert json.loads(critical["message"]) == {
        "attachments": [
            {name: critical[name] for name in ("color", "title", "fields", "ts")}
        ]
    }


def test_emails_render_missing_fields_as_none(spark):
    flags = {
        "is_large_transaction": True,
        "is_high_gas": "true",
        "has_contract_interaction": 1,
    }
    payload = TRANSACTION_ALERT | {
        "value": 1.5e2,
        "gas_price": None,
        "block_number": "7",
        "to_address": "",
        "characteristics": flags,
    }
    decoded_df = decode(
        spark, [message(payload), message(TRANSACTION_ALERT | {"value": 11})]
    )
    (email,) = rows(
        notifications.build_emails(
            decoded_df, AlertingSettings(explorer_url="https://explorer.invalid/")
        )
    )
    assert email["subject"] == "[HIGH] Alert - transaction"
    assert email["body"].splitlines() == [
        "Severity: HIGH",
        "Transaction Hash: None",
        "From Address: None",
        "To Address: ",
        "Value: 150.0000 ETH",
        "Score: 0.000",
        "Gas Price: 0.0 Gwei",
        "Block Number: None",
        "Timestamp: None",
        "Large Transaction: True",
        "High Gas: False",
        "Contract Interaction: False",
        "Token Transfers: False",
        "",
        "View on the explorer: https://explorer.invalid/tx/None",
    ]


def test_upsert_keeps_latest_alert_per_id_regardless_of_write_order(spark, warehouse):
    payload = TRANSACTION_ALERT | {
        "from_address": "0xa",
        "timestamp": "2024-02-29T23:00:00",
    }
    earlier_df = decode(spark, [message(payload), message({"timestamp": 5})])
    later_df = decode(spark, [message(payload | {"value": 11}, time_at(days=2))])
    for batch_df in (earlier_df, later_df, earlier_df, later_df):
        record_alerts(batch_df, warehouse)
    assert collect_sorted_tuples(
        warehouse.alert_history.read(), "alert_id", "severity", "processed_at"
    ) == [
        ("2024-02-29T23:00:00_0xa_transaction", "MEDIUM", time_at(days=2)),
        ("None_None_unknown", "LOW", time_at()),
    ]


def test_gauges_keep_latest_reading(spark):
    alert_messages = [
        message(TRANSACTION_ALERT | {"value": value}, time_at(hours=hour))
        for hour, value in enumerate((5, 7, 0))
    ]
    wallet_messages = [
        message(WALLET_UPDATE | {"wallet_address": "0xa", "score": score})
        for score in (0.9, 0.85)
    ] + [message(WALLET_UPDATE)]
    gauges_df = alert_metrics.get_latest_gauges(
        decode(spark, alert_messages, wallet_messages)
    )
    assert collect_sorted_tuples(gauges_df, "gauge", "wallet_address", "reading") == [
        ("transaction_value", "unknown", 7.0),
        ("wallet_score", "0xa", 0.85),
        ("wallet_score", "unknown", 0.0),
    ]


def test_latency_histogram_has_inclusive_bounds_and_skips_null_and_nan(spark):
    messages_df = make_messages_df(
        spark,
        *(
            message(None, processing_seconds=s)
            for s in (0.005, 0.0051, 10.0, 11.0, None, math.nan)
        ),
    )
    histogram = collect_by_key(
        alert_metrics.build_latency_histogram(messages_df), "bucket"
    )
    bounds = "0.005", "0.01", "7.5", "10.0", "+Inf"
    assert [histogram[bound]["cumulative_count"] for bound in bounds] == [1, 2, 2, 3, 4]
    assert {
        (row["total_count"], round(row["total_seconds"], 4))
        for row in histogram.values()
    } == {(4, 21.0101)}
