"""Tests for batch job outputs, rerun behaviour and handling of invalid input."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import array, col, create_map, dayofmonth, lit

from chainsift import schemas
from chainsift.errors import SchemaMismatchError
from chainsift.ml.features import STORED_FEATURES
from chainsift.operators import exposure
from chainsift.operators.marts import (
    daily_performance,
    enriched_transactions,
    get_top_wallets,
)
from chainsift.operators.rows import create_literal_df
from chainsift.operators.scoring import scored_wallets
from chainsift.plans import lake, production
from chainsift.plans.scoring import ScoringReport, score_wallets
from chainsift.settings import Settings
from chainsift.sources import external
from chainsift.sources.inputs import read_files
from tests.builders import (
    ETH,
    GWEI,
    BASE_TIME,
    time_at,
    block,
    make_blocks_df,
    make_block_transaction,
    make_published_wallet,
    make_receipt,
    make_receipts_df,
    table,
    make_transaction,
    transactions,
    make_transfer,
)
from tests.support import (
    assert_same_rows,
    configured,
    with_read_counter,
    list_data_files,
    collect_by_key,
    rows,
    collect_sorted_tuples,
)


def test_reingesting_day_overwrites_only_its_partition(spark, warehouse):
    first_block = block(1, [make_block_transaction("0x1"), None])
    second_block = block(
        2,
        [make_block_transaction("0x2"), make_block_transaction("0x3", gas=None)],
        time_at(days=1),
    )
    lake.ingest_blocks(
        make_blocks_df(spark, first_block, second_block),
        make_receipts_df(spark),
        warehouse,
    )
    assert collect_sorted_tuples(
        warehouse.rejected_entries.read(), "block_number", "transaction_index"
    ) == [(1, 1), (2, 1)]
    original_files = list_data_files(
        warehouse.transactions.folder / "block_date=2024-03-01"
    )

    refetched_block = block(
        2,
        [make_block_transaction("0x2"), make_block_transaction("0x3")],
        time_at(days=1),
    )
    lake.ingest_blocks(
        make_blocks_df(spark, refetched_block),
        make_receipts_df(spark, make_receipt("0x2")),
        warehouse,
    )
    assert collect_by_key(warehouse.transactions.read(), "hash", "has_receipt") == {
        "0x1": False,
        "0x2": True,
        "0x3": False,
    }
    assert collect_sorted_tuples(
        warehouse.rejected_entries.read(), "block_number", "transaction_index"
    ) == [(1, 1)]
    assert (
        list_data_files(warehouse.transactions.folder / "block_date=2024-03-01")
        == original_files
    )


def test_partial_day_ingest_preserves_other_blocks(spark, warehouse):
    existing_blocks = [
        block(1, [make_block_transaction("0x1"), None]),
        block(2, [make_block_transaction("0x2")]),
        block(3, [make_block_transaction("0xorphan")], time_at(days=1)),
    ]
    lake.ingest_blocks(
        make_blocks_df(spark, *existing_blocks), make_receipts_df(spark), warehouse
    )
    incoming_df = make_blocks_df(
        spark,
        existing_blocks[1],
        block(3, [make_block_transaction("0x3")], time_at(days=1)),
    )
    lake.ingest_blocks(
        incoming_df, make_receipts_df(spark, make_receipt("0x2")), warehouse
    )
    assert collect_by_key(warehouse.transactions.read(), "hash", "has_receipt") == {
        "0x1": False,
        "0x2": True,
        "0x3": False,
    }
    assert collect_sorted_tuples(warehouse.rejected_entries.read(), "block_number") == [
        (1,)
    ]


def test_date_filter_includes_full_start_and_end_days(spark):
    timestamps = [
        time_at(seconds=-1),
        BASE_TIME,
        time_at(days=2, seconds=-1),
        time_at(days=2),
    ]
    blocks_df = make_blocks_df(
        spark,
        *(
            block(block_number, [], timestamp)
            for block_number, timestamp in enumerate(timestamps)
        ),
    )
    assert collect_sorted_tuples(
        lake.filter_blocks_by_date(blocks_df, BASE_TIME.date(), time_at(days=1).date()),
        "block_number",
    ) == [(1,), (2,)]


@pytest.mark.parametrize("landing_format", ["parquet", "json"])
def test_ingest_fails_on_corrupt_or_missing_files(
    spark, warehouse, tmp_path, landing_format
):
    # Write a synthetic, deliberately corrupt file.
    corrupt_path = tmp_path / "blocks"
    corrupt_path.write_text('{"block_number": 1, "block_time": 1, "txs": [{"ha')
    ignore_corrupt_conf = {"spark.sql.files.ignoreCorruptFiles": "true"}
    with configured(spark, ignore_corrupt_conf), pytest.raises(
        Exception, match="FAILED_READ"
    ):
        lake.ingest_blocks(
            read_files(spark, str(corrupt_path), schemas.BLOCKS, landing_format),
            make_receipts_df(spark),
            warehouse,
        )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_files(spark, str(tmp_path / "missing"), schemas.BLOCKS, landing_format)


def test_read_period_prunes_partitions_outside_date_range(spark, warehouse):
    txs = [
        make_transaction(hash=f"0x{day}", block_timestamp=time_at(days=day))
        for day in range(4)
    ]
    lake.import_transactions(transactions(spark, *txs), warehouse)
    for day in ("2024-03-01", "2024-03-04"):
        Path(
            warehouse.transactions.folder.path, f"block_date={day}", "damaged.parquet"
        ).write_text("made-up junk")

    in_range_df = lake.read_period(
        warehouse, time_at(days=1).date(), time_at(days=2).date()
    )
    assert collect_sorted_tuples(in_range_df, "hash") == [("0x1",), ("0x2",)]
    with pytest.raises(Exception, match="FAILED_READ"):
        warehouse.transactions.read().collect()


def test_merge_updates_existing_transaction_only_with_receipt(spark, warehouse):
    existing_txs = [
        make_transaction(hash=tx_hash, gas_used=0, contract_address="0xKept")
        for tx_hash in ("0x1", "0x2")
    ]
    lake.import_transactions(
        transactions(spark, *existing_txs, *existing_txs), warehouse
    )
    for _ in range(2):
        incoming_df = make_blocks_df(
            spark,
            block(
                1,
                [
                    make_block_transaction("0x1"),
                    make_block_transaction("0x2"),
                    make_block_transaction("0x3"),
                    None,
                ],
            ),
        )
        lake.merge_blocks(
            incoming_df, make_receipts_df(spark, make_receipt("0x1")), warehouse
        )
        assert collect_sorted_tuples(
            warehouse.transactions.read(), "hash", "gas_used", "contract_address"
        ) == [
            ("0x1", 21_000, None),
            ("0x2", 0, "0xKept"),
            ("0x3", 0, None),
        ]
        assert warehouse.rejected_entries.read().count() == 1


def test_validation_reports_violations_and_counts_per_rule(spark, warehouse, tmp_path):
    duplicate_tx = make_transaction(hash="twice", value=0, block_number=-9)
    transactions_df = transactions(
        spark,
        make_transaction(value="0.001", gas_price=1_000 * GWEI, block_number=-3),
        make_transaction(
            block_number=-2, block_timestamp=time_at(seconds=300), gas_limit=None
        ),
        make_transaction(
            hash="late",
            block_number=-1,
            block_timestamp=time_at(seconds=600, microseconds=1),
        ),
        duplicate_tx,
        duplicate_tx,
    )
    transactions_df.write.parquet(str(tmp_path / "good"))
    lake.validate_transactions(str(tmp_path / "good"), warehouse)
    assert collect_sorted_tuples(
        warehouse.violations.read(), "hash", "rule", "row_count"
    ) == [
        ("late", "block_time_gap", 1),
        ("twice", "repeated_hash", 2),
        ("twice", "value_too_low", 2),
    ]
    counts = collect_by_key(warehouse.rule_counts.read(), "rule", "violations")
    assert (
        counts.items()
        >= {
            "gas_price_too_high": 0,
            "value_too_low": 1,
            "null_gas_limit": 1,
            "null_hash": 0,
        }.items()
    )

    transactions_df.drop("status").withColumn(
        "value", col("value").cast("double")
    ).write.parquet(str(tmp_path / "drifted"))
    with pytest.raises(
        SchemaMismatchError,
        match="value should be .* but is double; status should be int but is missing",
    ):
        lake.validate_transactions(str(tmp_path / "drifted"), warehouse)


def test_wallet_stats_are_idempotent_across_repeated_and_interrupted_loads(
    spark, warehouse, monkeypatch
):
    duplicate_tx = make_transaction("0xa", 1)
    first_batch_df = transactions(
        spark,
        duplicate_tx,
        duplicate_tx,
        make_transaction("0xquiet", 5, to_address=None),
    )
    second_batch_df = transactions(
        spark,
        duplicate_tx | {"value": 99},
        make_transaction("0xa", 2),
        make_transaction("0xa", 4, to_address=""),
    )
    lake.update_wallet_stats(first_batch_df, warehouse)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse.wallet_stats, "append", raise_interrupted)
        lake.update_wallet_stats(second_batch_df, warehouse)
    for batch_df in (first_batch_df, second_batch_df, second_batch_df):
        lake.update_wallet_stats(batch_df, warehouse)
    stats = collect_sorted_tuples(
        warehouse.wallet_stats.read(),
        "from_address",
        "transaction_count",
        "total_volume",
        "unique_recipients",
    )
    assert stats == [("0xa", 3, 7, 2), ("0xquiet", 1, 5, 0)]


def test_scoring_overwrites_staging_tables_unless_period_is_empty(spark, warehouse):
    whale_txs = [
        make_transaction("0xwhale", 1_000, gas_price=200 * GWEI) for _ in range(10)
    ]
    transactions_df = transactions(
        spark,
        *whale_txs,
        make_transaction("0xsmall"),
        make_transaction("0xlater", block_timestamp=time_at(days=30)),
    )

    def run_scoring(**period):
        settings = Settings().updated({"scoring": period})
        return score_wallets(
            lake.read_scoring_period(warehouse, settings), warehouse, settings
        )

    assert run_scoring() == ScoringReport(0, 0, 0.0)
    lake.import_transactions(transactions_df, warehouse)
    assert run_scoring(end=time_at(days=20).date()) == ScoringReport(0, 0, 0.0)
    assert not (warehouse.root / "staging").exists()

    assert run_scoring(end=time_at(days=7).date()) == ScoringReport(2, 1, 0.5)
    assert {*STORED_FEATURES, "category"} <= set(
        warehouse.wallet_features.read().columns
    )
    assert collect_sorted_tuples(
        warehouse.ranked_wallets.read(), "from_address", "rank"
    ) == [("0xwhale", 1)]

    assert run_scoring() == ScoringReport(1, 0, 0.0)
    assert collect_sorted_tuples(warehouse.wallet_features.read(), "from_address") == [
        ("0xlater",)
    ]
    assert warehouse.ranked_wallets.read().isEmpty()


def test_production_refresh_is_idempotent(spark, warehouse):
    published_wallets = [
        make_published_wallet("0xa", 0.1, wallet_category="whale"),
        make_published_wallet("0xsilent", 0.7),
    ]
    production.import_wallets(
        table(spark, schemas.PUBLISHED_WALLETS, published_wallets), warehouse
    )
    transactions_df = transactions(
        spark,
        make_transaction("0xa", 20, gas_price=200 * GWEI),
        make_transaction("0xnew", block_timestamp=time_at(days=1)),
    )
    balances_df = table(
        spark,
        schemas.BALANCES,
        [{"address": "0xA", "balance_wei": 1_000 * ETH, "fetched_at": BASE_TIME}],
    )
    table_names = (
        "wallets",
        "wallet_insights",
        "enriched_transactions",
        "alerted_transactions",
        "daily_performance",
    )
    table_names += ("daily_pnl", "wallet_risk")

    prices_df = table(spark, schemas.TOKEN_PRICES, [])
    production.refresh_production(
        transactions_df, prices_df, warehouse, balances=balances_df
    )
    snapshot = {
        name: collect_sorted_tuples(warehouse.tables()[name].read())
        for name in table_names
    }
    assert [len(table_rows) for table_rows in snapshot.values()] == [
        3,
        2,
        2,
        1,
        2,
        4,
        3,
    ]
    production.import_wallets(
        table(spark, schemas.PUBLISHED_WALLETS, published_wallets), warehouse
    )
    production.refresh_production(
        transactions_df,
        prices_df,
        warehouse,
        balances=balances_df,
        since=time_at(days=1).date(),
    )
    assert {
        name: collect_sorted_tuples(warehouse.tables()[name].read())
        for name in table_names
    } == snapshot

    columns = (
        "wallet_address",
        "wallet_category",
        "confidence_level",
        "first_detected",
        "last_updated",
    )
    assert collect_sorted_tuples(warehouse.wallets.read(), *columns) == [
        ("0xa", "whale", "Low", time_at(days=-30), time_at(days=1)),
        ("0xnew", None, "Low", time_at(days=1), time_at(days=1)),
        ("0xsilent", None, "Medium", time_at(days=-30), None),
    ]
    assert collect_by_key(
        warehouse.wallet_insights.read(), "wallet_address", "is_whale"
    ) == {"0xa": True, "0xnew": False}


def test_later_refresh_preserves_creation_timestamps_and_stores_risk_and_pnl(
    spark, warehouse
):
    txs = [
        make_transaction("0xwhale", 1_000, gas_price=200 * GWEI, gas_used=0)
        for _ in range(10)
    ]
    prices_df = table(spark, schemas.TOKEN_PRICES, [])
    first_run = time_at(days=1, hours=3)
    second_run = time_at(days=2, hours=4)
    for run_time in (first_run, second_run):
        txs.append(make_transaction("0xsmall", block_timestamp=run_time, gas_used=0))
        totals_df = production.refresh_warehouse(
            transactions(spark, *txs), prices_df, warehouse
        )

    assert collect_sorted_tuples(
        warehouse.wallet_features.read(), "from_address", "created_at", "updated_at"
    ) == [
        ("0xsmall", second_run, second_run),
        ("0xwhale", first_run, second_run),
    ]
    assert collect_sorted_tuples(
        warehouse.ranked_wallets.read(), "first_detected", "last_updated"
    ) == [(first_run, second_run)]
    assert (
        collect_sorted_tuples(warehouse.alerted_transactions.read(), "processed_at")
        == [(first_run,)] * 10
    )
    assert collect_sorted_tuples(
        warehouse.daily_performance.read(), "pnl_estimate"
    ) == [(-10_000,), (-1,), (-1,)]
    assert all(
        0 < risk < 1
        for (risk,) in collect_sorted_tuples(warehouse.wallets.read(), "risk_score")
    )
    assert ("performance", 3, -10_002, None, None) in collect_sorted_tuples(totals_df)


def test_refresh_steps_share_source_scans(spark, warehouse):
    transactions_df = transactions(
        spark,
        *(
            make_transaction(block_timestamp=time_at(days=day, hours=1))
            for day in range(20)
        ),
    )
    instrumented_df, read_counter = with_read_counter(transactions_df)
    production.refresh_warehouse(
        instrumented_df, table(spark, schemas.TOKEN_PRICES, []), warehouse
    )
    # Two scans per scoring pass, plus one each for the calendar, the empty-period check, payments, tokens and alerts.
    assert read_counter.value <= 9 * transactions_df.count()


def test_tables_built_from_shared_payments_match_standalone_results(spark, warehouse):
    duplicate_tx = make_transaction(
        value=5,
        token_transfers=[make_transfer("0xa", "0xb", 7), make_transfer("0xa", None, 1)],
    )
    same_value_txs = [make_transaction(value=2), make_transaction(value=2)]
    edge_case_txs = [
        make_transaction(to_address=None),
        make_transaction(to_address="", status=0),
        make_transaction(None, hash=None),
    ]
    transactions_df = transactions(
        spark,
        duplicate_tx,
        duplicate_tx,
        *same_value_txs,
        *edge_case_txs,
        make_transaction("0xc", block_timestamp=time_at(days=1)),
    )
    prices_df = table(spark, schemas.TOKEN_PRICES, [])
    production.refresh_production(transactions_df, prices_df, warehouse)

    risk_df = warehouse.wallet_risk.read()
    performance_df = warehouse.daily_performance.read().drop("pnl_estimate")
    assert collect_by_key(performance_df, "wallet_address", "daily_transactions") == {
        "0xa": 5,
        "0xc": 1,
        None: 1,
    }
    for actual_df, expected_df in [
        (
            risk_df,
            exposure.compute_risk_scores(
                transactions_df, warehouse.wallets.read().drop("risk_score")
            ),
        ),
        (performance_df, daily_performance(transactions_df)),
        (warehouse.daily_pnl.read(), exposure.daily_pnl(transactions_df, prices_df)),
    ]:
        assert_same_rows(rows(actual_df), rows(expected_df.select(*actual_df.columns)))


def test_incremental_refresh_preserves_earlier_days_and_scores_risk_on_full_history(
    spark, warehouse
):
    high_score_txs = [
        make_transaction(
            value=20, gas_price=200 * GWEI, block_timestamp=time_at(days=day)
        )
        for day in range(2)
    ]
    transactions_df = transactions(spark, *high_score_txs)
    prices_df = table(spark, schemas.TOKEN_PRICES, [])
    production.publish_alerted_transactions(transactions_df, warehouse)
    stricter_settings = Settings().updated({"scoring": {"threshold": 0.85}})
    production.refresh_production(
        transactions_df,
        prices_df,
        warehouse,
        stricter_settings,
        since=time_at(days=1).date(),
    )
    assert collect_sorted_tuples(
        warehouse.alerted_transactions.read(), "block_timestamp"
    ) == [(BASE_TIME,)]
    assert collect_sorted_tuples(
        warehouse.daily_performance.read(), "date_recorded"
    ) == [(time_at(days=1).date(),)]
    assert collect_sorted_tuples(
        warehouse.wallet_risk.read(), "observed_transactions"
    ) == [(2,)]


def test_enrichment_removes_only_exact_duplicates(spark, warehouse, at_any_size):
    duplicate_tx = make_transaction("0xa", hash="0x1", to_address=None)
    conflicting_tx = make_transaction("0xnew", hash="0x2")
    null_key_tx = make_transaction(
        None, hash=None, block_number=None, block_timestamp=None
    )
    multi_match_tx = make_transaction(
        "0xc", hash="0x3", block_timestamp=time_at(days=400)
    )
    transactions_df = transactions(
        spark,
        duplicate_tx,
        duplicate_tx,
        conflicting_tx,
        conflicting_tx | {"gas_used": 0},
        null_key_tx,
        null_key_tx,
        multi_match_tx,
    )
    tiers = [
        {"from_address": address, "category": "whale"}
        for address in ("0xa", "0xc", "0xc", None)
    ]
    scored_df = scored_wallets(transactions_df)
    features_df = table(spark, schemas.WALLET_FEATURES, tiers)
    for batch_df in (transactions_df, transactions_df, transactions_df.limit(0)):
        production.publish_enriched_transactions(
            batch_df, scored_df, features_df, warehouse
        )
    assert collect_sorted_tuples(
        warehouse.enriched_transactions.read(),
        "transaction_hash",
        "gas_used",
        "wallet_tier",
    ) == [
        (None, 21_000, None),
        ("0x1", 21_000, "whale"),
        ("0x2", 0, None),
        ("0x2", 21_000, None),
        ("0x3", 21_000, "whale"),
        ("0x3", 21_000, "whale"),
    ]


def test_enrichment_splits_only_large_days_across_partitions(spark, at_any_size):
    large_day_txs = [make_transaction() for _ in range(100)]
    transactions_df = transactions(
        spark,
        *large_day_txs,
        *large_day_txs,
        *(make_transaction(block_timestamp=time_at(days=1)) for _ in range(10)),
    )
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}):
        enriched_df = enriched_transactions(
            transactions_df,
            scored_wallets(transactions_df),
            table(spark, schemas.WALLET_FEATURES, []),
            "test",
        )
        partitions = (
            enriched_df.select(dayofmonth("block_date")).rdd.keys().glom().collect()
        )
    assert sorted(day for partition in partitions for day in set(partition)) == [
        1,
        1,
        1,
        1,
        2,
    ]
    assert sum(map(len, partitions)) == 110


def test_recomputed_day_without_alerts_is_cleared(spark, warehouse):
    transactions_df = transactions(
        spark, make_transaction(value=20, gas_price=200 * GWEI)
    )
    production.publish_alerted_transactions(transactions_df, warehouse)
    production.publish_alerted_transactions(
        transactions_df, warehouse, Settings().updated({"scoring": {"threshold": 0.85}})
    )
    assert warehouse.alerted_transactions.read().isEmpty()


def test_confidence_level_lower_bounds_are_inclusive(spark):
    wallets_df = table(
        spark,
        schemas.PUBLISHED_WALLETS,
        [make_published_wallet(str(score), score) for score in (0.69, 0.7, 0.8, 0.9)],
    )
    assert collect_by_key(get_top_wallets(wallets_df), "score", "confidence_level") == {
        0.7: "Medium",
        0.8: "High",
        0.9: "Very High",
    }


def test_external_reader_casts_doubles_and_maps_to_schema(spark, tmp_path):
    transfer = make_transfer("0xa", "0xb", 2**200)
    transfers_as_maps = array(
        create_map(*(lit(part) for pair in transfer.items() for part in pair))
    )
    external_df = transactions(spark, make_transaction()).withColumns(
        {"value": lit(0.1), "token_transfers": transfers_as_maps}
    )
    external_df.drop("transaction_index").write.orc(str(tmp_path / "foreign"))
    (row,) = rows(external.read_transactions(spark, str(tmp_path / "foreign"), "orc"))
    assert (row["value"], row["transaction_index"], row["token_transfers"]) == (
        Decimal("0.1"),
        None,
        [transfer],
    )

    create_literal_df(spark, [("0x1",)], "hash string").write.parquet(
        str(tmp_path / "bare")
    )
    with pytest.raises(SchemaMismatchError, match="block_number"):
        external.read_transactions(spark, str(tmp_path / "bare"))


def test_nested_columns_round_trip_through_csv(spark, tmp_path):
    transactions_df = transactions(
        spark,
        make_transaction(
            value="1.000000000000000001",
            token_transfers=[make_transfer("0xa", None, 2**200)],
        ),
    )
    external.export(
        transactions_df, "csv", {"path": str(tmp_path / "flat"), "header": "true"}
    )
    assert rows(
        external.read_transactions(
            spark, str(tmp_path / "flat"), "csv", {"header": "true"}
        )
    ) == rows(transactions_df)
