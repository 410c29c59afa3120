"""Test decoding of raw blocks and receipts. The malformed entries and logs are synthetic."""

from __future__ import annotations

from decimal import Decimal

from chainsift.operators import blocks as chain
from chainsift.operators.candidates import summarize_blocks, candidate_transactions
from tests.builders import (
    ETH,
    GWEI,
    BASE_TIME,
    time_at,
    block,
    make_blocks_df,
    make_block_transaction,
    make_receipt,
    make_receipts_df,
    make_transaction,
    transactions,
    make_transfer,
    make_transfer_log,
    make_watchlist_df,
)
from tests.support import collect_by_key, rows, collect_sorted_tuples


def test_extract_transactions_normalizes_fields(spark):
    contract_creation = make_block_transaction(
        "0xH",
        from_address=" 0xAB",
        to_address=None,
        value_wei="1234567890123456789",
        input_data=None,
    )
    assert rows(
        chain.extract_transactions(
            make_blocks_df(spark, block(7, [None, contract_creation]))
        )
    ) == [
        {
            "hash": "0xH",
            "block_number": 7,
            "transaction_index": 1,
            "block_timestamp": BASE_TIME,
            "from_address": " 0xab",
            "to_address": "",
            "value": Decimal("1.234567890123456789"),
            "gas_price": GWEI,
            "gas_limit": 21_000,
            "input_data": None,
        }
    ]


def test_every_entry_is_either_valid_or_rejected_with_reason(spark):
    required_fields = "from_address", "gas_price", "gas", "value_wei"
    invalid_cases = [
        (None, "null_entry"),
        (make_block_transaction(None), "missing_hash"),
        *(
            (make_block_transaction("0x1", **{name: None}), f"missing_{name}")
            for name in required_fields
        ),
        *(
            (make_block_transaction("0x1", value_wei=text), "bad_value_wei")
            for text in ("", "-1", "1e5", "0x1", "1\n", "9" * 37)
        ),
    ]
    raw_block = block(
        1,
        [
            *(entry for entry, _ in invalid_cases),
            make_block_transaction("0xgood", value_wei="9" * 36),
        ],
    )
    blocks_df = make_blocks_df(
        spark, raw_block, raw_block, block(2, None), block(3, [])
    )
    assert collect_sorted_tuples(
        chain.rejected_entries(blocks_df), "transaction_index", "reject_reason"
    ) == [(index, reason) for index, (_, reason) in enumerate(invalid_cases)]
    valid_df = chain.extract_transactions(chain.deduplicate_blocks(blocks_df))
    assert collect_sorted_tuples(valid_df, "hash", "transaction_index") == [
        ("0xgood", len(invalid_cases))
    ]


def test_only_well_formed_transfer_logs_are_decoded(spark):
    topics = make_transfer_log()["topics"]
    malformed_logs = [
        None,
        make_transfer_log(address=None),
        *(
            make_transfer_log(topics=invalid_topics)
            for invalid_topics in (
                None,
                [],
                topics[:2],
                topics[::-1],
                [*topics[:2], None],
            )
        ),
        make_transfer_log(topics=[*topics[:2], topics[2][:-1]]),
        *(
            make_transfer_log(log_data=data)
            for data in (None, "", "0x", "0xzz", "12", "0x1\n", "0x" + "1" * 65)
        ),
    ]
    uppercase_log = make_transfer_log(
        topics=[topic.upper() for topic in topics] + ["0x"], log_data="0XF"
    )
    receipt = make_receipt(
        "0x1",
        [
            *malformed_logs,
            make_transfer_log(2**256 - 1),
            uppercase_log,
            make_transfer_log(0),
        ],
        status=0,
    )
    transfers_df = chain.token_transfers(
        make_receipts_df(spark, receipt, receipt, make_receipt("0x2", None))
    )
    expected_addresses = "0xtoken", "0x" + "a" * 40, "0x" + "b" * 40
    assert collect_sorted_tuples(transfers_df) == [
        ("0x1", len(malformed_logs) + offset, *expected_addresses, str(amount))
        for offset, amount in enumerate((2**256 - 1, 15, 0))
    ]


def test_joins_receipts_and_defaults_missing_receipt_to_success(spark):
    blocks_df = make_blocks_df(
        spark,
        block(
            1,
            [
                make_block_transaction("0x1"),
                make_block_transaction("0x2"),
                make_block_transaction("0x3"),
            ],
        ),
    )
    failed_receipt = make_receipt(
        "0x1",
        [make_transfer_log(9), make_transfer_log(3)],
        status=0,
        gas_used=5,
        contract_address="0xNEW",
    )
    transactions_by_hash = collect_by_key(
        chain.build_lake_transactions(
            blocks_df,
            make_receipts_df(
                spark, failed_receipt, failed_receipt, make_receipt("0x2", None)
            ),
        ),
        "hash",
    )

    def get_receipt_fields(row):
        amounts = [transfer["value"] for transfer in row["token_transfers"]]
        return (
            row["has_receipt"],
            row["status"],
            row["gas_used"],
            row["contract_address"],
            amounts,
        )

    assert get_receipt_fields(transactions_by_hash["0x1"]) == (
        True,
        0,
        5,
        "0xnew",
        ["9", "3"],
    )
    assert get_receipt_fields(transactions_by_hash["0x2"]) == (
        True,
        1,
        21_000,
        None,
        [],
    )
    assert get_receipt_fields(transactions_by_hash["0x3"]) == (False, 1, 0, None, [])


def test_deduplicates_by_hash_keeping_first_valid_occurrence(spark):
    blocks_df = make_blocks_df(
        spark,
        block(9, [make_block_transaction("0x1")]),
        block(
            8,
            [
                make_block_transaction("0x1", gas=None),
                make_block_transaction("0x1"),
                make_block_transaction("0x1"),
            ],
        ),
    )
    transactions_df = chain.build_lake_transactions(blocks_df, make_receipts_df(spark))
    assert collect_sorted_tuples(
        transactions_df, "hash", "block_number", "transaction_index"
    ) == [("0x1", 8, 1)]


def test_detects_missing_block_ranges_and_slow_blocks(spark, at_any_size):
    seconds_by_block = {1: 0, 2: 300, 3: 601, 10**12: 602, 10**12 + 1: 604}
    raw_blocks = [
        block(block_number, None, time_at(seconds=seconds))
        for block_number, seconds in seconds_by_block.items()
    ]
    assert collect_sorted_tuples(
        chain.find_block_gaps(make_blocks_df(spark, *raw_blocks, *raw_blocks))
    ) == [
        (3, 2, 0, 301, "slow_block"),
        (10**12, 3, 10**12 - 4, 1, "missing_blocks"),
    ]


def test_reconciliation_includes_rejected_entries(spark):
    blocks_df = make_blocks_df(
        spark,
        block(
            5,
            [
                make_block_transaction("0x1"),
                make_block_transaction("0x2", gas=None),
                None,
                make_block_transaction(None),
            ],
        ),
        block(4, [make_block_transaction("0x1")]),
    )
    unmatched_df = chain.find_unmatched_receipts(
        blocks_df,
        make_receipts_df(
            spark, make_receipt("0x2"), make_receipt("0x3"), make_receipt("0x3")
        ),
    )
    assert collect_sorted_tuples(unmatched_df) == [
        ("0x1", "no_receipt", 4),
        ("0x3", "no_transaction", None),
    ]


def test_candidates_exceed_a_threshold_or_match_the_watchlist(spark, at_any_size):
    boundary_fields = {"value": 10, "gas_price": 100 * GWEI, "input_data": "0x12345678"}
    cases = {
        "none": {},
        "null": {"input_data": None, "to_address": None, "token_transfers": None},
        "creation": {"input_data": "0x123456789", "to_address": ""},
        "is_watched": {"sender": "0xWatched"},
        "is_large": {"value": "10.000000000000000001"},
        "is_high_gas": {"gas_price": 100 * GWEI + 1},
        "is_contract_call": {"input_data": "0x123456789"},
        "has_token_transfers": {"token_transfers": [make_transfer("0xa", "0xb", 1)]},
    }
    transactions_df = transactions(
        spark,
        *(
            make_transaction(hash=name, **boundary_fields | overrides)
            for name, overrides in cases.items()
        ),
    )
    candidates_by_hash = collect_by_key(
        candidate_transactions(
            transactions_df,
            make_watchlist_df(spark, "0XWATCHED", "0xwatched", None, " 0xa"),
        ),
        "hash",
    )
    assert {
        name: [flag for flag, value in row.items() if value is True]
        for name, row in candidates_by_hash.items()
    } == {name: [name] for name in list(cases)[3:]}


def test_block_summaries_list_first_three_candidates_and_include_empty_blocks(
    spark, at_any_size
):
    large_value = {"value_wei": str(11 * ETH)}
    block_with_candidates = block(
        1,
        [
            make_block_transaction("0x9", **large_value),
            make_block_transaction("0x8"),
            make_block_transaction("0x7"),
            make_block_transaction("0x6", from_address="0xW"),
            make_block_transaction("0x5", **large_value),
        ],
    )
    summaries_df = summarize_blocks(
        make_blocks_df(
            spark,
            block_with_candidates,
            block_with_candidates,
            block(2, None),
            block(3, [None]),
        ),
        make_receipts_df(
            spark,
            make_receipt("0x7", [make_transfer_log()]),
            make_receipt("0x8", [make_transfer_log(log_data="0x")]),
        ),
        make_watchlist_df(spark, "0xw"),
    )
    assert collect_sorted_tuples(
        summaries_df,
        "block_number",
        "transaction_count",
        "candidate_count",
        "first_candidates.hash",
    ) == [
        (1, 5, 4, ["0x9", "0x7", "0x6"]),
        (2, 0, 0, []),
        (3, 0, 0, []),
    ]
