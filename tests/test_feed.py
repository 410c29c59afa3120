"""Tests for parsing and serializing transaction topic messages. The malformed payloads are synthetic."""

from __future__ import annotations

import json
import random
from decimal import Decimal

import pytest

from chainsift import schemas
from chainsift.operators import feed
from chainsift.operators.transactions import (
    build_alert_messages,
    score_messages,
    threshold_alerts,
)
from chainsift.settings import ScoringSettings
from tests.builders import (
    ABSENT,
    GWEI,
    time_at,
    message,
    make_messages_df,
    payload,
    make_transaction,
    transactions,
    make_transfer,
)
from tests.support import configured, collect_by_key, rows, collect_sorted_tuples


def parse(spark, payloads):
    return feed.parse_transactions(make_messages_df(spark, *map(message, payloads)))


def read(spark, column, payloads):
    return collect_by_key(parse(spark, payloads), "payload", column)


def test_payload_must_be_single_json_object(spark):
    invalid_payloads = [
        None,
        "",
        " ",
        "null",
        "5",
        '"{}"',
        "[]",
        "[{}]",
        "{bad",
        '{"a": 1',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid_payloads += [
        '{"a": 01}',
        '{"a": "x\ty"}',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{}}",
        "{},",
        "{}\n{}",
        "{} // note",
    ]
    assert read(spark, "reject_reason", invalid_payloads) == dict.fromkeys(
        invalid_payloads, "not_object"
    )
    valid_payloads = [
        "{}",
        ' \n{ "memo" : [1, {"value": null}] }\t',
        '{"Value": "x"}',
        '{"memo": 1, "memo": 2}',
    ]
    assert read(spark, "reject_reason", valid_payloads) == dict.fromkeys(valid_payloads)


def test_payload_cannot_spoof_parser_envelope(spark):
    spoofed_payloads = [
        '{"value":50},{"__end_of_message__":true}]} junk',
        '{}],"items":[{"value":50}',
    ]
    assert read(spark, "reject_reason", spoofed_payloads) == dict.fromkeys(
        spoofed_payloads, "not_object"
    )


@pytest.mark.parametrize("allowed", ["true", "false"])
def test_nested_duplicate_keys_are_allowed_regardless_of_session_config(spark, allowed):
    text = '{"value":1.000000000000000001,"status":{"a":1,"a":2},"token_transfers":[{"value":1,"value":2}],"hash":"[5"}'
    with configured(spark, {"spark.sql.variant.allowDuplicateKeys": allowed}):
        parsed_df = parse(spark, [text, text + "}", '{"value":{"a":1,"a":2}}'])
        assert collect_sorted_tuples(
            parsed_df, "reject_reason", "value", "status", "moves_tokens", "hash"
        ) == [
            (None, Decimal("1.000000000000000001"), None, True, "[5"),
            ("bad_number", None, None, None, None),
            ("not_object", None, None, None, None),
        ]


def test_token_amounts_expand_to_exact_decimal_strings(spark):
    amounts = {
        "1e30": "1" + "0" * 30,
        "1.234567890123456789012345E+40": "1234567890123456789012345" + "0" * 16,
        "100.0": "100",
        "2500e-2": "25",
        "-5e-3": "-0.005",
        "0.0": "0",
        "1e99999": "1e99999",
        '"1e30"': "1e30",
        str(2**256 - 1): str(2**256 - 1),
    }
    text = (
        '{"token_transfers": ['
        + ", ".join(f'{{"value" : {amount}}}' for amount in amounts)
        + ", null]}"
    )
    *transfers, last = read(spark, "token_transfers", [text])[text]
    assert [transfer["value"] for transfer in transfers] == list(
        amounts.values()
    ) and last is None


def test_fuzzed_payload_rejection_matches_strict_json_parser(spark):
    rng = random.Random(0)
    valid_payload = '{"hash": "a", "memo": ["b", {}], "token_transfers": [{"value": 1}, true], "status": 1, "input_data": "c"}'

    def mutate_payload():
        text = valid_payload
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(text))
            text = (
                text[:index]
                + rng.choice(["", *'{}[]",:\\0-.ex \t'])
                + text[index + rng.choice([0, 1, 1, 4]) :]
            )
        return text

    def get_expected_reject_reason(text):
        try:
            return None if isinstance(json.loads(text), dict) else "not_object"
        except json.JSONDecodeError:
            return "not_object"

    reject_reasons = read(
        spark, "reject_reason", {mutate_payload() for _ in range(20_000)}
    )
    assert [
        text
        for text, reason in reject_reasons.items()
        if reason != get_expected_reject_reason(text)
    ] == []


def test_value_and_gas_price_must_be_representable_numbers(spark):
    values = [
        "null",
        '"5"',
        "true",
        "[5]",
        "{}",
        "1e18",
        "1" + "0" * 18,
        "1e400",
        "1e-19",
        "0.1234567890123456789",
    ]
    prices = ["null", '"5"', "false", "1.5", "15e-1", str(2**63), "1e19"]
    invalid_payloads = [f'{{"value": {text}}}' for text in values] + [
        f'{{"gas_price": {text}}}' for text in prices
    ]
    assert read(spark, "reject_reason", invalid_payloads) == dict.fromkeys(
        invalid_payloads, "bad_number"
    )


def test_rejected_message_has_null_parsed_fields(spark):
    (row,) = rows(parse(spark, [payload(value="5")]))
    assert {name for name, value in row.items() if value is not None} == {
        "message_id",
        "received_at",
        "payload",
        "reject_reason",
    }


def test_numbers_are_parsed_without_precision_loss(spark):
    values = [
        "0",
        "-0.0",
        "0e0",
        "0E-18",
        "1e-18",
        "1.5E+3",
        "-2.5",
        "999999999999999999.999999999999999999",
    ]
    values += ["1.234567890123456789012e3", "1." + "0" * 50]
    assert read(spark, "value", [f'{{"value": {text}}}' for text in values]) == {
        f'{{"value": {text}}}': Decimal(text) for text in values
    }
    prices = {
        f'{{"gas_price": {text}}}': int(Decimal(text))
        for text in (str(2**63 - 1), "100.0", "3e10", "-1")
    }
    assert read(spark, "gas_price", prices) == prices


def test_other_fields_are_null_on_type_mismatch(spark):
    mistyped_fields = {
        "hash": 5,
        "from_address": ["0xa"],
        "to_address": True,
        "block_number": "7",
        "gas_used": 1.5,
        "status": 2**31,
    }
    (row,) = rows(parse(spark, [payload(**mistyped_fields)]))
    assert row["reject_reason"] is None
    assert {name: row[name] for name in mistyped_fields} == dict.fromkeys(
        mistyped_fields
    )
    assert collect_sorted_tuples(
        parse(spark, [payload(hash=' 0xAb "é" ', status=True)]), "hash", "status"
    ) == [(' 0xAb "é" ', None)]


def test_block_timestamp_is_parsed_as_utc_with_strict_format(spark):
    invalid_timestamps = [
        "2024-03-01 02:30:00",
        "2024-03-01T02:30:00Z",
        "2024-03-01T02:30:00.5",
        "2024-03-01",
        "2024-3-1T2:30:00",
    ]
    invalid_timestamps += [
        "2024-02-30T00:00:00",
        "2024-03-01T24:00:00",
        "2024-03-01T02:30:00\n",
        1709260200,
        None,
    ]
    expected = {
        payload(block_timestamp=text): None
        for text in [*invalid_timestamps, "0000-01-01T00:00:00"]
    }
    expected[payload(block_timestamp="2024-03-10T02:30:00")] = time_at(
        days=9, hours=2, minutes=30
    )
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert read(spark, "block_timestamp", expected) == expected


def test_messages_get_expected_scores(spark):
    expected = {
        "{}": 0.3,
        '{"input_data": "0x"}': 0.3,
        '{"input_data": ""}': 0.0,
        '{"input_data": 7, "token_transfers": {"0": 1}}': 0.0,
        '{"input_data": null, "token_transfers": [null]}': 0.2,
        '{"input_data": null, "token_transfers": "[1]", "value": 10, "gas_price": 100000000000}': 0.0,
        '{"value": 10.000000000000000001, "gas_price": 100000000001, "token_transfers": []}': 0.8,
        '{"value": 11, "gas_price": 2e11, "token_transfers": [{}]}': 1.0,
    }
    assert (
        collect_by_key(
            score_messages(parse(spark, [*expected, "[]"])), "payload", "score"
        )
        == expected
    )
    strict_scores_df = score_messages(
        parse(spark, ["{}", '{"input_data": "0x"}', '{"input_data": "0x1"}']),
        ScoringSettings(strict_calldata=True),
    )
    assert collect_sorted_tuples(strict_scores_df, "score") == [(0.0,), (0.0,), (0.3,)]


def test_alert_payload_includes_null_fields(spark):
    messages_df = make_messages_df(
        spark,
        message('{"value": 12.5, "token_transfers": [1]}', time_at(microseconds=1_500)),
    )
    (alert,) = rows(
        build_alert_messages(score_messages(feed.parse_transactions(messages_df)))
    )
    assert json.loads(alert["payload"]) == {
        "alert_type": "transaction",
        "transaction_hash": None,
        "from_address": None,
        "to_address": None,
        "value": 12.5,
        "gas_price": None,
        "score": 0.8,
        "block_number": None,
        "timestamp": "2024-03-01T00:00:00.001500",
        "characteristics": {
            "is_large_transaction": True,
            "is_high_gas": False,
            "has_contract_interaction": True,
            "has_token_transfers": True,
        },
    }


def test_alert_thresholds_are_exclusive(spark):
    at_threshold = payload(value=100, gas_price=500 * GWEI)
    above_threshold = payload(
        value=100.5, gas_price=500 * GWEI + 1, token_transfers=[{}]
    )
    alerts_df = threshold_alerts(
        score_messages(parse(spark, [at_threshold, above_threshold]))
    )
    assert collect_sorted_tuples(alerts_df, "rule", "observed", "threshold") == [
        ("high_confidence", 1.0, 0.9),
        ("large_transaction", 100.5, 100.0),
        ("unusual_gas", 500.000000001, 500.0),
    ]


def test_rejects_payloads_missing_required_columns(spark):
    expected = {
        payload(**{name: ABSENT}): f"missing_{name}"
        for name in schemas.REQUIRED_TRANSACTION_COLUMNS
    }
    expected |= {
        payload(hash="", to_address=ABSENT): None,
        payload(value=None): "bad_number",
    }
    assert (
        collect_by_key(
            feed.validate_required_columns(parse(spark, expected)),
            "payload",
            "reject_reason",
        )
        == expected
    )


def test_transaction_message_round_trip_is_lossless(spark):
    edge_case_tx = make_transaction(
        value="123456789012345678.000000000000000001",
        input_data='{"value":"1"}',
        token_transfers=[
            make_transfer("0xa", "0xb", 2**256 - 1),
            make_transfer("0xb", None, 0),
        ],
    )
    transactions_df = transactions(
        spark,
        edge_case_tx,
        make_transaction(value=0, to_address=None),
        make_transaction(value="1e-18"),
    )
    messages_df = feed.build_transaction_messages(transactions_df)

    decoded_payload = json.loads(rows(messages_df)[0]["payload"], parse_float=Decimal)
    assert (decoded_payload["value"], decoded_payload["contract_address"]) == (
        edge_case_tx["value"],
        None,
    )
    assert decoded_payload["token_transfers"][0]["value"] == 2**256 - 1
    assert rows(
        feed.parse_payloads(messages_df, schemas.TRANSACTIONS).drop("message_id")
    ) == rows(transactions_df)
    columns = transactions_df.drop("transaction_index").columns
    assert collect_sorted_tuples(
        feed.parse_transactions(messages_df), *columns
    ) == collect_sorted_tuples(transactions_df, *columns)
