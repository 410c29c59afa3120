"""Tests that stored tables stay consistent when a write is retried or interrupted."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error

from chainsift.operators.rows import create_literal_df
from chainsift.session import WorkTable
from chainsift.sources.folders import Folder
from chainsift.sources.logs import BatchLog, UpsertLog
from chainsift.sources.tables import DatePartitionedTable, SnapshotTable
from tests.builders import time_at
from tests.support import list_data_files, collect_by_key, collect_sorted_tuples

SCHEMA = "key string, amount int, block_date date"


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "table"))


@pytest.fixture
def dated(spark):
    return lambda *rows: create_literal_df(
        spark,
        [
            (key, amount, time_at(days=day_offset).date())
            for key, amount, day_offset in rows
        ],
        SCHEMA,
    )


def read_amounts_by_key(table):
    return collect_by_key(table.read(), "key", "amount")


def is_larger(incoming, stored):
    return incoming["amount"] > stored["amount"]


@pytest.mark.parametrize("kind", [SnapshotTable, DatePartitionedTable, BatchLog])
def test_unwritten_table_reads_as_empty_with_schema(folder, kind):
    df = kind(folder, SCHEMA).read()
    assert (df.dtypes, df.count()) == (
        [("key", "string"), ("amount", "int"), ("block_date", "date")],
        0,
    )


def test_failed_replace_preserves_previous_version(folder, dated):
    table = SnapshotTable(folder, SCHEMA)
    table.replace(dated(("a", 1, 0), ("b", 2, 0)))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().withColumn("amount", raise_error("stopped").cast("int"))
        )
    assert read_amounts_by_key(table) == {"a": 1, "b": 2}
    table.upsert(dated(("b", 3, 0), ("c", 4, 0)), ["key"])
    assert read_amounts_by_key(table) == {"a": 1, "b": 3, "c": 4}


def test_partition_overwrite_leaves_other_partitions_untouched(folder, dated):
    table = DatePartitionedTable(folder, SCHEMA)
    table.replace_days(dated(("a", 1, 0), ("b", 2, 1)))
    original_files = list_data_files(folder / "block_date=2024-03-01")
    table.replace_days(dated(("c", 3, 1)))
    assert read_amounts_by_key(table) == {"a": 1, "c": 3}
    assert list_data_files(folder / "block_date=2024-03-01") == original_files


def test_insert_missing_skips_existing_keys_in_any_partition(
    folder, dated, at_any_size
):
    table = DatePartitionedTable(folder, SCHEMA)
    table.insert_missing(dated(("a", 1, 0)), ["key"])
    table.insert_missing(dated(("a", 9, 1), ("b", 2, 0)), ["key"])
    assert read_amounts_by_key(table) == {"a": 1, "b": 2}


def test_insert_missing_ignores_uncommitted_files(folder, dated):
    table = DatePartitionedTable(folder, SCHEMA)
    df = dated(("a", 1, 0))
    df.write.partitionBy("block_date").parquet(
        (folder / "_temporary/0/task_0_0000_m_000000").path
    )
    table.insert_missing(df, ["key"])
    assert read_amounts_by_key(table) == {"a": 1}


def test_merge_can_move_the_only_row_out_of_a_partition(folder, dated):
    table = DatePartitionedTable(folder, SCHEMA)
    table.replace_days(dated(("stays", 5, 0), ("moves", 1, 1), ("beside", 1, 2)))
    original_files = list_data_files(folder / "block_date=2024-03-01")
    for _ in range(2):
        table.merge(
            dated(("stays", 4, 0), ("moves", 2, 2), ("new", 1, 3)), ["key"], is_larger
        )
        assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
            dated(("stays", 5, 0), ("moves", 2, 2), ("beside", 1, 2), ("new", 1, 3))
        )
    assert list_data_files(folder / "block_date=2024-03-01") == original_files
    assert list_data_files(folder / "_journal") == set()


def test_merge_interrupted_during_partition_overwrite_loses_no_data(
    folder, dated, monkeypatch, tmp_path
):
    table = DatePartitionedTable(folder, SCHEMA)
    table.replace_days(dated(("a", 1, 0), ("b", 1, 0)))

    def remove_partition_and_fail(df):
        Path(folder.path, "block_date=2024-03-01").rename(tmp_path / "displaced")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "_overwrite", remove_partition_and_fail)
        table.merge(dated(("b", 2, 0)), ["key"], is_larger)

    assert (
        read_amounts_by_key(table)
        == collect_by_key(table.read(table.days()), "key", "amount")
        == {"a": 1, "b": 2}
    )
    table.merge(dated(("b", 2, 0)), ["key"], is_larger)
    assert read_amounts_by_key(table) == {"a": 1, "b": 2}
    table.merge(dated(("a", 3, 0)), ["key"], is_larger)
    table.replace_days(dated(("c", 1, 1)))
    assert read_amounts_by_key(table) == {"a": 3, "b": 2, "c": 1}


def test_batch_log_applies_each_batch_exactly_once(folder, dated):
    log = BatchLog(folder, SCHEMA)
    log.append(dated(("a", 1, 0)), 0)
    log.append(dated(("again", 1, 0)), 0)
    log.append(dated(("partial", 1, 0)), 1)
    Path(folder.path, "batch-0000000001", "_SUCCESS").unlink()
    assert (read_amounts_by_key(log), log.next_batch()) == ({"a": 1}, 1)
    log.append(dated(("b", 2, 0)), 1)
    assert read_amounts_by_key(log) == {"a": 1, "b": 2}


def test_upsert_log_reads_only_batches_since_last_compaction(folder, dated):
    log = UpsertLog(folder, SCHEMA, ["key"], fold_every=3)
    expected = {}
    for batch_id, key in enumerate("abcbd"):
        log.append(dated((key, batch_id, 0)), batch_id)
        assert collect_by_key(log.read(before=batch_id), "key", "amount") == expected
        expected[key] = batch_id
        assert read_amounts_by_key(log) == expected
    assert {Path(uri).parent.name for uri in log.read().inputFiles()} == {
        "batch-0000000003",
        "batch-0000000004",
    }
    assert collect_by_key(
        log.read(matching=dated(("a", 0, 0), ("a", 0, 0), ("z", 0, 0))), "key", "amount"
    ) == {"a": 0}


def test_upsert_log_compacts_older_rows_less_frequently(folder, dated):
    log = UpsertLog(folder, SCHEMA, ["key"], fold_every=2)
    for batch_id in range(9):
        log.append(dated((str(batch_id), batch_id, 0)), batch_id)
    assert [log.read_batches([i]).count() for i in range(9)] == [
        1,
        1,
        3,
        1,
        5,
        1,
        2,
        1,
        9,
    ]
    assert [log.read(before=i).count() for i in range(10)] == list(range(10))


def test_upsert_log_key_lookup_avoids_full_scan(spark, folder, dated):
    log = UpsertLog(folder, SCHEMA, ["key"])
    log.append(
        spark.range(0, 500_000, 1, 1).selectExpr(
            "string(id) key", "int(id) amount", "date(null) block_date"
        ),
        0,
    )
    matched_df = log.read(
        matching=dated(("7", 0, 0), ("499999", 0, 0), ("absent", 0, 0))
    )
    assert sorted(row["amount"] for row in matched_df.collect()) == [7, 499_999]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 2_000


def test_work_table_keeps_only_latest_version(dated):
    table = WorkTable(dated(("a", 1, 0)))
    original_files = [Path(urlparse(uri).path) for uri in table.rows.inputFiles()]
    table.replace(table.rows.withColumn("amount", col("amount") + 1))
    assert collect_by_key(table.rows, "key", "amount") == {"a": 2}
    assert original_files and not any(path.exists() for path in original_files)
