"""Tests that physical plans minimize scans and shuffles, parse JSON once and avoid Python UDFs."""

from __future__ import annotations

import math
import re

import pyarrow.parquet as pq
import pytest

from chainsift import schemas
from chainsift.operators.periods import between
from chainsift.operators.scoring import compute_daily_score_history, scored_wallets
from chainsift.operators.skew import BROADCAST_ROWS, HOT_KEY_ROWS
from chainsift.plans.production import publish_enriched_transactions
from chainsift.queries.catalog import get_all_queries
from chainsift.sources.dataset import INPUT_SCHEMAS, Dataset
from tests.builders import time_at, table, make_transaction, transactions
from tests.support import configured


@pytest.fixture(scope="module")
def many_files(spark, data_root, tmp_path_factory):
    """Split each of the smallest sample tables into one file per core to mimic large tables."""
    output_dir = tmp_path_factory.mktemp("many_files")
    num_cores = spark.sparkContext.defaultParallelism
    for name in INPUT_SCHEMAS:
        arrow_table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        (output_dir / f"{name}.parquet").mkdir()
        rows_per_file = math.ceil(len(arrow_table) / num_cores)
        for part in range(num_cores):
            pq.write_table(
                arrow_table.slice(part * rows_per_file, rows_per_file),
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(output_dir)


@pytest.fixture
def plan(spark, many_files, capsys):
    """Return a function that captures a query's physical plan with automatic broadcast joins disabled."""

    def explain(name: str) -> str:
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            get_all_queries()[name](spark, many_files).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(plan_text: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("parse_transaction_feed", 0),
        ("score_transactions", 0),
        ("union_alerts", 0),
        ("candidate_transactions", 0),
        ("flatten_blocks", 1),
        ("decode_token_transfers", 1),
        ("receipt_reconciliation", 1),
        ("sandwich_sequences", 1),
        ("arbitrage_transactions", 1),
        ("approx_gas_price_bands", 1),
        ("token_net_flows", 2),
    ],
)
def test_queries_run_in_jvm_with_expected_shuffle_count(plan, name, shuffles):
    plan_text = plan(name)
    assert count_plan_operators(plan_text, "Exchange") == shuffles
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan_text)


def test_single_file_feed_is_parsed_on_all_cores(spark, data_root):
    parsed_df = get_all_queries()["parse_transaction_feed"](
        spark, str(data_root / "sf0.001")
    )
    assert parsed_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_filters_do_not_duplicate_json_parsing(plan):
    parsed_types = re.findall(
        r"from_json\(StructField\(items\S+?\(hash,(\w+)", plan("score_transactions")
    )
    # The second parse uses string fields and only runs as a fallback when the first one fails.
    assert parsed_types == ["VariantType", "StringType"]


def test_scoring_prunes_calldata_and_transfer_columns(plan):
    read_schemas = re.findall("ReadSchema: (.*)", plan("wallet_scores"))
    assert read_schemas and not any(
        "input_data" in columns or "token_transfers" in columns
        for columns in read_schemas
    )


def test_scoring_scans_transactions_twice_across_all_jobs(
    spark, data_root, at_any_size
):
    transactions_df = Dataset(spark, str(data_root / "sf0.001")).transactions()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    scored_wallets(
        transactions_df.mapInArrow(count_rows, transactions_df.schema)
    ).collect()
    assert rows_read.value == 2 * transactions_df.count()


@pytest.mark.parametrize("oversized", [False, True])
def test_transactions_replicated_per_run_are_not_shuffled(
    spark, data_root, monkeypatch, capsys, oversized
):
    transactions_df = Dataset(spark, str(data_root / "sf0.001")).transactions()
    original_checkpoint = type(transactions_df).checkpoint
    monkeypatch.setattr(
        type(transactions_df),
        "checkpoint",
        lambda df: df.explain() or original_checkpoint(df),
    )
    with configured(
        spark,
        {
            HOT_KEY_ROWS: "5" if oversized else "5000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        compute_daily_score_history(transactions_df)
    run_date_shuffles = re.findall(
        r"Exchange hashpartitioning\(run_date.*", capsys.readouterr().out
    )
    # Only the totals and gas prices of hot-key wallets need to be shuffled by run date.
    assert bool(run_date_shuffles) == oversized
    assert not any("is_created" in keys for keys in run_date_shuffles)


@pytest.mark.parametrize(
    "broadcast_rows, copies, shuffles",
    [(10, 2, 1), (0, 2, 3), (10, 6, 2)],
    ids=[
        "few senders",
        "many senders shuffle both sides of the join",
        "a flood of copies collapses first",
    ],
)
def test_enriched_transactions_are_deduplicated_in_write_shuffle(
    spark, warehouse, monkeypatch, capsys, broadcast_rows, copies, shuffles
):
    transactions_df = transactions(spark, *[make_transaction()] * copies)
    original_write = type(transactions_df).write.fget
    monkeypatch.setattr(
        type(transactions_df),
        "write",
        property(lambda df: df.explain("formatted") or original_write(df)),
    )
    spark_conf = {
        BROADCAST_ROWS: str(broadcast_rows),
        HOT_KEY_ROWS: "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, spark_conf):
        publish_enriched_transactions(
            transactions_df,
            scored_wallets(transactions_df),
            table(spark, schemas.WALLET_FEATURES, []),
            warehouse,
        )
    assert count_plan_operators(capsys.readouterr().out, "Exchange") == shuffles


def test_unselected_profile_features_are_pruned(plan):
    assert "contract_address" not in plan("wallet_mev_features")


def test_top_ten_limit_is_applied_before_shuffle(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan("top_wallet_tokens"))


def test_filters_are_pushed_down_to_file_scan(plan, spark, data_root, capsys):
    assert "GreaterThanOrEqual(transaction_count,10)" in plan("label_wallets")
    between(
        Dataset(spark, str(data_root / "sf0.001")).transactions(), start=time_at(days=3)
    ).explain("formatted")
    assert "GreaterThanOrEqual(block_timestamp" in capsys.readouterr().out
