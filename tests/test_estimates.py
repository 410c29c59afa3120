"""Tests that approximate reports stay within their documented error bounds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql.functions import col, lit

from chainsift.operators.reports import (
    estimate_active_wallets,
    compute_gas_price_percentiles,
)
from chainsift.queries import reports
from tests.builders import BASE_TIME, time_at, make_transaction, transactions
from tests.support import (
    assert_approx_percentile,
    collect_by_key,
    rows,
    run_duckdb_query,
    collect_sorted_tuples,
)


def assert_within_tolerance(estimate, exact):
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_active_wallet_estimates_are_within_tolerance_on_sample_data(spark, data_root):
    daily_sql = """SELECT block_timestamp::DATE AS day, list(from_address) AS senders, list(to_address) AS recipients
        FROM blockchain_transactions GROUP BY ALL"""
    daily_rows = run_duckdb_query(data_root / "sf0.1", daily_sql)
    estimates = collect_by_key(
        reports.approx_active_wallets(spark, str(data_root / "sf0.1")), "block_date"
    )
    assert set(estimates) == {row["day"] for row in daily_rows}
    for day, estimate in estimates.items():
        for period, window_days in (("daily", 1), ("weekly", 7)):
            window_rows = [
                row
                for row in daily_rows
                if day - timedelta(window_days) < row["day"] <= day
            ]
            for role in ("senders", "recipients"):
                assert_within_tolerance(
                    estimate[f"{period}_{role}"],
                    len(
                        {
                            address
                            for row in window_rows
                            for address in row[role]
                            if address
                        }
                    ),
                )


def test_weekly_window_spans_seven_calendar_days_including_empty_days(spark):
    recipients = {0: "0xb", 6: "", 7: None}
    txs = [
        make_transaction(
            f"0x{day}", block_timestamp=time_at(days=day), to_address=recipient
        )
        for day, recipient in recipients.items()
    ]
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            estimate_active_wallets(transactions(spark, *txs))
        )
    ] == [
        (1, 1, 1, 1),
        (1, 2, 0, 1),
        (1, 2, 0, 0),
    ]


def test_estimates_are_within_tolerance_beyond_sketch_exact_mode(spark):
    row_count = 300_000
    transactions_df = spark.range(row_count).withColumns(
        {
            "block_timestamp": lit(BASE_TIME),
            "from_address": col("id").cast("string"),
            "to_address": (col("id") % 70_000).cast("string"),
            "gas_price": col("id") * 7_919 % row_count,
        }
    )
    (daily_row,) = rows(estimate_active_wallets(transactions_df))
    assert_within_tolerance(daily_row["daily_senders"], row_count)
    assert_within_tolerance(daily_row["weekly_recipients"], 70_000)
    (hourly_row,) = rows(compute_gas_price_percentiles(transactions_df))
    for percentile in (50, 90, 99):
        assert_approx_percentile(
            hourly_row[f"p{percentile}"], range(row_count), percentile, one_in=1_000
        )


def test_gas_price_percentiles_are_within_tolerance_on_sample_data(spark, data_root):
    hourly_sql = """SELECT date_trunc('hour', block_timestamp) AS hour, list(gas_price) AS paid
        FROM blockchain_transactions GROUP BY ALL"""
    prices_by_hour = {
        row["hour"]: row["paid"]
        for row in run_duckdb_query(data_root / "sf0.1", hourly_sql)
    }
    bands = collect_by_key(
        reports.approx_gas_price_bands(spark, str(data_root / "sf0.1")), "hour_start"
    )
    assert set(bands) == set(prices_by_hour)
    for hour, prices in prices_by_hour.items():
        assert (bands[hour]["transaction_count"], bands[hour]["max_gas_price"]) == (
            len(prices),
            max(prices),
        )
        for percentile in (50, 90, 99):
            assert_approx_percentile(
                bands[hour][f"p{percentile}"], prices, percentile, one_in=1_000
            )
