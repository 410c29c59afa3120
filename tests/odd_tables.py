"""Synthetic edge-case data for every input table, within each table's key and required-column constraints.

Values are sampled from small pools of nulls, empty strings, mixed-case text and numbers at or near each threshold,
so ties, duplicates and boundary cases are frequent.
"""

from __future__ import annotations

import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chainsift.sources.dataset import INPUT_SCHEMAS
from tests.builders import (
    ABSENT,
    ETH,
    GWEI,
    time_at,
    make_published_wallet,
    make_receipt,
    make_transfer,
    make_transfer_log,
)

SENDERS = ["0xhot"] * 5 + ["0xHOT", "0xa", "0xb", "0xc", " 0xa", "", "unknown"]
ADDRESSES = [*SENDERS, None, "0xpool", "0xpool", "0xpool"]
VALUES = [
    "0",
    "0.000999999999999999",
    "0.001",
    "10",
    "10.000000000000000001",
    "100",
    "101",
    "1000",
    "2500.12345",
    "-3",
]
GAS_PRICES = [
    0,
    1,
    100 * GWEI,
    100 * GWEI + 1,
    500 * GWEI,
    1_000 * GWEI,
    1_000 * GWEI + 1,
    2**60 + 1,
]
CALL_DATA = [None, "", "0x", "0xA9059CBB", "0xa9059cbb0", "0xa9059cbb0", "0xé9059cb"]
AMOUNTS = [
    "0",
    "5",
    "007",
    "9" * 26,
    "1" + "0" * 38,
    "9" * 78,
    "9" * 79,
    "",
    "-1",
    None,
]
SCORES = [0.0, 0.5, 0.6, 0.7, 0.8, 0.8005, 0.9, 0.95, 1.0]
CATEGORIES = [None, "", "whale", "Whale", "retail", "unknown"]
MALFORMED_PAYLOADS = [None, "", "null", "[{}]", '{"value": 1', "{} {}", "{}"]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return output_dir


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case records for every input table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_timestamp():
        minute = pick([0, 0, 0, 1, 30, 59, 60, 61, 120, 1_439])
        return time_at(
            days=pick([0, 1, 2, 7, 8, 9, 9, 9, 15, 16]),
            minutes=minute,
            microseconds=pick([0, 0, 0, 1, 999_999]),
        )

    def random_array(make_element):
        size = pick([None, 0, 1, 2, 2, 9])
        return (
            None
            if size is None
            else [make_element() if rng.random() < 0.9 else None for _ in range(size)]
        )

    def shuffle_with_duplicates(records):
        return rng.sample(
            all_records := records + rng.choices(records, k=len(records) // 4),
            len(all_records),
        )

    def random_hash():
        return f"0x{rng.randrange(550, 700):x}"

    def random_transfer():
        return make_transfer(
            pick(ADDRESSES),
            pick(ADDRESSES),
            pick(AMOUNTS),
            pick(["0xt", "0xt", "0xt", "0xT", "", None]),
        )

    def random_transaction(index):
        return {
            "hash": f"0x{index:x}",
            "block_number": pick([1, 2, 3, 3, 5, index]),
            "transaction_index": pick([None, 0, 1, 2, 7]),
            "block_timestamp": random_timestamp(),
            "from_address": pick([*SENDERS, f"0xrare{index % 30}"]),
            "to_address": pick([*ADDRESSES, f"0xrare{index % 70}"]),
            "value": Decimal(pick(VALUES)),
            "gas_price": pick(GAS_PRICES),
            "gas_limit": 1,
            "input_data": pick(CALL_DATA),
            "gas_used": pick([0, 21_000, 2**33]),
            "status": pick([1] * 12 + [0, 2]),
            "contract_address": pick([None, None, "", "0xNew", "0xnew"]),
            "token_transfers": random_array(random_transfer),
        }

    def random_block_transaction():
        return {
            "hash": pick([None, *(random_hash() for _ in range(9))]),
            "from_address": pick(ADDRESSES),
            "to_address": pick(ADDRESSES),
            "value_wei": pick(
                [
                    None,
                    "1.5",
                    "0",
                    "0011" + "0" * 18,
                    "9" * 34,
                    str(10 * ETH),
                    str(101 * ETH),
                ]
            ),
            "gas_price": pick([None, *GAS_PRICES]),
            "gas": pick([None, *range(9)]),
            "input_data": pick(CALL_DATA),
        }

    def random_transfer_log():
        overrides = pick(
            [
                {},
                {},
                {},
                {"address": None},
                {"topics": None},
                {"log_data": "0x"},
                {"log_data": "0xF"},
            ]
        )
        return make_transfer_log(
            rng.getrandbits(pick([1, 64, 65, 121, 256])), **overrides
        )

    def random_lending_transaction(index):
        def random_event_log():
            topics = [pick(["0xE1", "0xe2", None]), pick(ADDRESSES)][
                : pick([0, 1, 2, 2])
            ]
            return pick(
                [
                    {"address": pick(ADDRESSES), "topics": topics},
                    random_transfer_log(),
                    make_transfer_log(700, address="0xt"),
                ]
            )

        return random_transaction(index) | {
            "from_address": "0x" + pick("abc") * 40,
            "logs": random_array(random_event_log),
        }

    def random_feed(get_field_options, count):
        def random_payload():
            fields = {
                name: pick([*options * 4, None, ABSENT, "5", True])
                for name, options in get_field_options().items()
            }
            return json.dumps(
                {name: value for name, value in fields.items() if value is not ABSENT}
            )

        return [
            {
                "message_id": message_id,
                "received_at": random_timestamp(),
                "payload": (
                    pick(MALFORMED_PAYLOADS) if rng.random() < 0.1 else random_payload()
                ),
                "processing_seconds": pick(
                    [None, float("nan"), -1.0, 0.005, 0.1, 10.0, 99.0]
                ),
            }
            for message_id in rng.sample(range(-5, count), count)
        ]

    eth_amounts = [0, 10, 10.5, 100, 100.00005, 500, 1_000, 2_500.125, 1.5e-05]

    def get_transaction_field_options():
        return {
            "hash": [random_hash() for _ in range(5)],
            "block_number": [1, 2, 3, 4],
            "block_timestamp": [
                f"{random_timestamp():%Y-%m-%dT%H:%M:%S}",
                *["2024-03-01T00:59:59"] * 3,
            ],
            "from_address": SENDERS,
            "to_address": ["", "0xpool", *(f"0x{rng.randrange(90)}" for _ in range(3))],
            "value": eth_amounts,
            "gas_price": GAS_PRICES,
            "gas_used": [0, 1, 2, 21_000],
            "gas_limit": [1, 2, 3, 4],
            "status": [1] * 9 + [0],
            "input_data": CALL_DATA,
            "token_transfers": [
                [],
                [make_transfer("0xa", None, 0) | {"value": 2**256 - 1}],
            ],
        }

    def get_alert_field_options():
        alert_types = ["transaction", "wallet_update"]
        return {
            pick(["alert_type", "type"]): [*alert_types, *alert_types, ""],
            **{
                name: [pick(SENDERS)]
                for name in ("wallet_address", "from_address", "to_address")
            },
            **{
                name: [random_hash()]
                for name in ("transaction_hash", "trigger_transaction")
            },
            **dict.fromkeys(("value", "total_volume"), eth_amounts),
            **dict.fromkeys(("score", "success_rate"), SCORES),
            **dict.fromkeys(
                ("gas_price", "block_number", "transaction_count"),
                [0, 82, 31_450_000_000],
            ),
            "timestamp": ["2024-03-01T00:00:00", "2024-13-45", ""],
            "characteristics": [{"is_high_gas": pick([True, False, "true", None])}],
        }

    def random_wallet_features(index):
        count_columns = (
            "unique_recipients",
            "unique_contracts",
            "high_gas_transactions",
            "potential_sandwich_attacks",
        )
        rate_columns = (
            "avg_transaction_value",
            "transactions_per_day",
            "contract_interaction_rate",
            "mev_score",
        )
        return {
            "from_address": [*dict.fromkeys(SENDERS), *map(str, range(99))][index],
            "transaction_count": pick([None, 0, 9, 10, 10, 11, 500]),
            "total_volume": pick(
                [
                    None,
                    Decimal("9999.999999999999999999"),
                    Decimal(10_000),
                    Decimal(10**6),
                ]
            ),
            "success_rate": pick([None, 0.75, 0.9, 1.0]),
            "avg_gas_price": pick([None, 0.0, 5e10, rng.uniform(0, 1e12)]),
            **{name: pick([None, 0, 3, 8]) for name in count_columns},
            **{name: pick([None, 0.3, 0.5, 0.9]) for name in rate_columns},
            "category": pick(CATEGORIES),
            "score": pick([None, *SCORES]),
        }

    return {
        "blockchain_transactions": shuffle_with_duplicates(
            [random_transaction(index) for index in range(600)]
        ),
        "raw_blocks": shuffle_with_duplicates(
            [
                {
                    "block_number": block_number,
                    "block_time": int(random_timestamp().timestamp()),
                    "txs": random_array(random_block_transaction),
                }
                for block_number in rng.sample(range(120), 90)
            ]
        ),
        "raw_receipts": shuffle_with_duplicates(
            [
                make_receipt(
                    f"0x{index:x}",
                    random_array(random_transfer_log),
                    gas_used=pick([0, 7]),
                    status=pick([0, 1]),
                )
                for index in range(580, 720)
            ]
        ),
        "transaction_feed": random_feed(get_transaction_field_options, 600),
        "alert_feed": random_feed(get_alert_field_options, 200),
        "wallet_update_feed": random_feed(get_alert_field_options, 200),
        "wallet_balances": [
            {
                "address": pick(SENDERS).upper(),
                "balance_wei": wei,
                "fetched_at": time_at(days=pick([0, 1])),
            }
            for wei in rng.choices(
                [None, 0, 100 * ETH, 100 * ETH + 1, 1_000 * ETH - 1, 1_000 * ETH], k=16
            )
        ],
        "wallet_features": [random_wallet_features(index) for index in range(100)],
        "published_wallets": [
            make_published_wallet(
                address, pick(SCORES), wallet_category=pick(CATEGORIES)
            )
            for address in ("0xhot", "0xHOT", "0xa", "0xb", "", "0xpool", "0xsilent")
        ],
        "token_prices": [
            {
                "token": pick(["0xt", "0xT", "0xtoken", None]),
                "quoted_at": random_timestamp(),
                "price_eth": pick(
                    [None, -1.0, 0.0, 0.5, 2.0, 2.0, float("nan"), float("inf")]
                ),
                "decimals": pick([None, -1, 0, 2, 26, 255, 256]),
            }
            for _ in range(80)
        ],
        "lending_transactions": shuffle_with_duplicates(
            [random_lending_transaction(index) for index in range(200)]
        ),
        "lending_markets": [
            {"market": market, "liquidation_method": method, "liquidation_topic": topic}
            for market, method, topic in 2
            * [("0xPOOL", "0xa9059CBB", "0xe1"), ("0xhot", None, "0xE2"), (None,) * 3]
        ],
        "watchlist": [
            {"address": address}
            for address in (None, "", "0XC", "0xc", " 0xb", "0xnever")
        ],
        "alert_recipients": [
            {
                "channel": pick(["chat", "email", "Chat", None]),
                "recipient": pick(["one", "two", "", None]),
            }
            for _ in range(20)
        ],
    }
