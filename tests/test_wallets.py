"""Tests for wallet profiles and scores against hand-calculated results."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, spark_partition_id

from chainsift import schemas
from chainsift.operators import periods, profiles, running, scoring
from chainsift.operators.transactions import alerted_transactions, backtest_thresholds
from chainsift.settings import ScoringSettings
from tests.builders import (
    ETH,
    GWEI,
    BASE_TIME,
    time_at,
    make_published_wallet,
    table,
    make_transaction,
    transactions,
)
from tests.support import (
    assert_same_rows,
    configured,
    collect_by_key,
    rows,
    collect_sorted_tuples,
)


def make_high_value_transactions(sender="0xa", count=10, **overrides):
    """Build transactions of 1000 ETH at 200 gwei to one recipient in one hour; ten exactly meet the thresholds."""
    return [
        make_transaction(sender, 1_000, gas_price=200 * GWEI, **overrides)
        for _ in range(count)
    ]


def make_balances_df(spark, *records):
    columns = ("address", "balance_wei", "fetched_at")
    return table(
        spark, schemas.BALANCES, [dict(zip(columns, record)) for record in records]
    )


def test_wallet_has_distinct_profile_transaction_running_and_snapshot_scores(
    spark, at_any_size
):
    transactions_df = transactions(spark, *make_high_value_transactions())
    (profile,) = rows(scoring.scored_wallets(transactions_df))
    assert (
        profile["potential_sandwich_attacks"],
        profile["gas_efficiency"],
        profile["is_qualified"],
    ) == (1, 1.0, True)
    assert (profile["mev_score"], profile["score"]) == pytest.approx((0.64, 0.902))

    assert set(
        collect_sorted_tuples(
            alerted_transactions(transactions_df), "score", "severity"
        )
    ) == {(0.8, "HIGH")}
    score_by_count = collect_by_key(
        running.compute_chain_history(transactions_df), "transaction_count", "score"
    )
    assert (score_by_count[1], score_by_count[10]) == pytest.approx((0.655, 0.673))
    (snapshot,) = rows(
        profiles.build_wallet_snapshots(
            transactions_df, make_balances_df(spark, ("0xA", 500 * ETH, BASE_TIME))
        )
    )
    assert snapshot["snapshot_score"] == pytest.approx(0.367)


def test_profile_for_single_transaction_with_zero_gas_price(spark):
    transactions_df = transactions(
        spark, make_transaction(gas_price=0, to_address=None)
    )
    profile = (
        rows(profiles.build_wallet_profiles(transactions_df))[0]
        | rows(scoring.scored_wallets(transactions_df))[0]
    )
    expected = {
        "value_volatility": None,
        "activity_days": 0,
        "transactions_per_day": 1.0,
        "unique_recipients": 0,
    }
    expected |= {
        "gas_price_90th": 0,
        "gas_efficiency": None,
        "gas_efficiency_score": 1.0,
    }
    assert {name: profile[name] for name in expected} == expected


def test_days_and_hours_use_utc_regardless_of_session_time_zone(spark):
    minutes_by_sender = {
        "five": [0] * 5,
        "six": [0, 10, 20, 30, 40, 59],
        "split": [59] * 3 + [60] * 3,
        "night": [1_439, 1_441],
    }
    records = [
        make_transaction(sender, block_timestamp=time_at(minutes=minute))
        for sender, minutes in minutes_by_sender.items()
        for minute in minutes
    ]
    records += [
        make_transaction("creator", to_address=recipient)
        for recipient in (None, "")
        for _ in range(6)
    ]
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        profiles_df = profiles.build_wallet_profiles(transactions(spark, *records))
        assert collect_sorted_tuples(
            profiles_df,
            "from_address",
            "potential_sandwich_attacks",
            "activity_days",
            "unique_recipients",
        ) == [
            ("creator", 2, 0, 1),
            ("five", 0, 0, 1),
            ("night", 0, 1, 1),
            ("six", 1, 0, 1),
            ("split", 0, 0, 1),
        ]


def test_equal_scores_rank_by_address(spark, at_any_size):
    mixed_status_records = make_high_value_transactions(
        "0xd", 9
    ) + make_high_value_transactions("0xd", 3, status=0)
    transactions_df = transactions(
        spark,
        *make_high_value_transactions("0xc"),
        *make_high_value_transactions("0xb"),
        *make_high_value_transactions("0xfew", 9),
        *mixed_status_records,
    )
    scored_df = scoring.scored_wallets(transactions_df)
    assert collect_by_key(
        scoring.rank_qualified(scored_df), "from_address", "rank"
    ) == {"0xb": 1, "0xc": 2, "0xd": 3}
    assert collect_sorted_tuples(
        scoring.summarize_run(scored_df, {"usual": 0.8, "strict": 0.902})
    ) == [
        ("strict", 0.902, 4, 2, 0.5),
        ("usual", 0.8, 4, 3, 0.75),
    ]


def test_qualification_thresholds_are_configurable(spark):
    transactions_df = transactions(spark, *make_high_value_transactions(count=2))
    lenient_settings = ScoringSettings(
        threshold=0.7, min_volume=2_000, min_transactions=2
    )
    assert (
        scoring.scored_wallets(transactions_df, lenient_settings).first().is_qualified
    )


def test_snapshot_uses_latest_non_null_balance(spark):
    balances_df = make_balances_df(
        spark,
        ("0xA", 9 * ETH, time_at(days=1)),
        ("0xa", 1, time_at(days=2)),
        ("0XA", 2, time_at(days=2)),
        ("0xa", None, time_at(days=3)),
        ("0xrich", 10**38 - 1, BASE_TIME),
        ("0xsilent", ETH, BASE_TIME),
    )
    transactions_df = transactions(
        spark,
        make_transaction("0xa"),
        make_transaction("0xunread"),
        make_transaction("0xRich"),
    )
    assert collect_by_key(
        profiles.build_wallet_snapshots(transactions_df, balances_df),
        "address",
        "balance",
    ) == {
        "0xa": Decimal("2e-18"),
        "0xunread": 0,
        "0xRich": Decimal(f"{10**38 - 1}e-18"),
    }


def test_running_history_sorts_null_transaction_index_last_within_block(
    spark, at_any_size
):
    fields_by_hash = {
        "0x4": (1, 5, "0xb"),
        "0x1": (1, None, ""),
        "0x2": (1, None, "0xc"),
        "0x0": (2, 0, "0xb"),
    }
    records = [
        make_transaction(
            hash=tx_hash,
            block_number=block_number,
            transaction_index=index,
            to_address=recipient,
        )
        for tx_hash, (block_number, index, recipient) in fields_by_hash.items()
    ]
    history_df = running.compute_chain_history(transactions(spark, *records, *records))
    assert collect_sorted_tuples(
        history_df, "transaction_count", "hash", "unique_contracts"
    ) == [
        (1, "0x4", 1),
        (2, "0x1", 1),
        (3, "0x2", 2),
        (4, "0x0", 2),
    ]


def test_period_bounds_are_inclusive(spark):
    timestamps = [
        time_at(days=1, microseconds=-1),
        time_at(days=1),
        time_at(days=8),
        time_at(days=8, microseconds=1),
    ]
    transactions_df = transactions(
        spark, *(make_transaction(block_timestamp=ts) for ts in timestamps)
    )

    def collect_timestamps(df):
        return [ts for (ts,) in collect_sorted_tuples(df, "block_timestamp")]

    assert (
        collect_timestamps(periods.filter_to_scoring_period(transactions_df))
        == timestamps[1:3]
    )
    assert (
        collect_timestamps(
            periods.between(transactions_df, start=time_at(days=1).date())
        )
        == timestamps[1:]
    )
    assert (
        collect_timestamps(
            periods.between(transactions_df, end=time_at(days=8).replace(tzinfo=None))
        )
        == timestamps[:3]
    )


def test_midnight_transaction_is_included_in_eight_daily_runs(spark):
    timestamp_by_sender = {
        "first": time_at(),
        "midnight": time_at(days=2),
        "later": time_at(days=2, microseconds=1),
        "last": time_at(days=20, hours=1),
    }
    transactions_df = transactions(
        spark,
        *(
            make_transaction(sender, block_timestamp=ts)
            for sender, ts in timestamp_by_sender.items()
        ),
    )
    run_counts_df = (
        scoring.compute_daily_score_history(transactions_df)
        .groupBy("from_address")
        .count()
    )
    assert collect_by_key(run_counts_df, "from_address", "count") == {
        "first": 7,
        "midnight": 8,
        "later": 7,
    }


def test_score_history_matches_scoring_each_period_separately(spark, at_any_size):
    midnight = time_at(days=1)
    after_midnight = time_at(days=1, minutes=5)
    duplicate_record = make_transaction("0xsmall", gas_price=90 * GWEI, to_address="")
    transactions_df = transactions(
        spark,
        # These two groups count as a burst only in runs whose window includes both.
        *make_high_value_transactions("0xbusy", 3, block_timestamp=midnight),
        *make_high_value_transactions("0xbusy", 3, block_timestamp=after_midnight),
        *(
            make_transaction(
                "0xbusy", to_address=None, contract_address="0xb", block_timestamp=ts
            )
            for ts in (BASE_TIME, after_midnight)
        ),
        *(make_transaction(None, gas_price=price * GWEI) for price in [1] * 9 + [900]),
        make_transaction("0xsmall", gas_price=None),
        make_transaction("0xbusy", block_timestamp=None),
        duplicate_record,
        duplicate_record,
        make_transaction("0xsmall", block_timestamp=time_at(days=2, hours=1)),
    )
    history_df = scoring.compute_daily_score_history(transactions_df)
    columns = ["from_address", "transaction_count", "total_volume", "score"]
    for run_date in (midnight.date(), time_at(days=2).date()):
        run_df = history_df.filter(col("run_date") == run_date)
        period_df = periods.between(transactions_df, end=run_date)
        assert_same_rows(
            rows(run_df.select(*columns)),
            rows(scoring.scored_wallets(period_df).select(*columns)),
        )


@pytest.mark.parametrize("senders", [10_000, 60_000])
def test_score_history_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, senders
):
    original_scored_wallets = scoring.scored_wallets
    partition_sizes = []

    def record_partition_sizes(exploded_df, *args, **kwargs):
        partition_sizes.extend(
            row["count"]
            for row in exploded_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_scored_wallets(exploded_df.limit(0), *args, **kwargs)

    monkeypatch.setattr(scoring, "scored_wallets", record_partition_sizes)
    addresses_df = spark.range(senders).select(
        col("id").cast("string").alias("from_address")
    )
    first_day_df = addresses_df.crossJoin(
        transactions(spark, make_transaction(block_timestamp=time_at())).drop(
            "from_address"
        )
    )
    transactions_df = first_day_df.unionByName(
        transactions(
            spark, make_transaction(block_timestamp=time_at(days=100, hours=1))
        )
    )
    scoring.compute_daily_score_history(
        transactions_df, ScoringSettings(window_days=100)
    )
    assert sum(partition_sizes) == 100 * senders and max(partition_sizes) < 400_000


def test_classifies_week_over_week_trends(spark):
    previous_week, current_week, today = (
        {"block_timestamp": time_at(days=day)} for day in (0, 7, 14)
    )
    records = [
        *make_high_value_transactions("appeared", **current_week),
        *make_high_value_transactions("vanished", **previous_week),
        *make_high_value_transactions("rising", **current_week),
        make_transaction("rising", **previous_week),
        *make_high_value_transactions("falling", **previous_week),
        make_transaction("falling", **current_week),
        *make_high_value_transactions("steady", **previous_week),
        *make_high_value_transactions("steady", **current_week),
        *make_high_value_transactions("quiet", 9, **current_week),
        *make_high_value_transactions("too new", **today),
        *make_high_value_transactions(
            "too old", block_timestamp=time_at(microseconds=-1)
        ),
    ]
    trends = collect_by_key(
        scoring.compute_behaviour_changes(transactions(spark, *records)),
        "from_address",
        "trend",
    )
    assert trends == {
        name: name for name in ("appeared", "vanished", "rising", "falling", "steady")
    }


def test_detects_new_and_promoted_wallets(spark):
    scored_df = scoring.scored_wallets(
        transactions(
            spark,
            *make_high_value_transactions("0xnew"),
            *make_high_value_transactions("0xup"),
            *make_high_value_transactions("0xknown"),
        )
    )
    published_df = table(
        spark,
        schemas.PUBLISHED_WALLETS,
        [make_published_wallet("0xup", 0.79), make_published_wallet("0xknown", 0.8)],
    )
    assert collect_sorted_tuples(
        scoring.find_new_detections(scored_df, published_df),
        "from_address",
        "reason",
        "previous_score",
    ) == [
        ("0xnew", "new", None),
        ("0xup", "promoted", 0.79),
    ]


def test_backtest_applies_cooldown_across_midnight(spark):
    records = make_high_value_transactions(
        count=2, block_timestamp=time_at(minutes=-10)
    ) + make_high_value_transactions(count=1, block_timestamp=time_at(minutes=10))
    report_df = backtest_thresholds(
        transactions(spark, *records, *records), {"usual": 0.8, "strict": 0.85}
    )
    assert collect_sorted_tuples(report_df) == [
        ("usual", time_at(days=-1).date(), 2, 1, 1),
        ("usual", BASE_TIME.date(), 1, 0, 1),
    ]
