"""Tests that operators which split skewed groups match a single pass over each group."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from decimal import Decimal, localcontext

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from chainsift.errors import InvalidSettingsError
from chainsift.operators import cooldown, ordering, quantiles, skew
from chainsift.operators.rows import create_literal_df
from tests.builders import time_at
from tests.support import configured, collect_by_key, collect_sorted_tuples


@pytest.fixture(scope="module")
def lopsided() -> list[tuple[str | None, int, int]]:
    """Return skewed (key, id, amount) rows, about half of which share one hot key."""
    rng = random.Random(1)
    keys = ["hot"] * 30 + [None, None] + [f"key{i}" for i in range(28)]
    return [(rng.choice(keys), i, rng.randrange(50)) for i in range(300)]


@pytest.fixture
def frame(spark, lopsided):
    return create_literal_df(spark, lopsided, "key string, id bigint, amount bigint")


def test_running_totals_carry_across_segments(frame, lopsided, at_any_size):
    totals, expected = defaultdict(int), {}
    for key, row_id, amount in lopsided:
        totals[key] += amount
        expected[row_id] = totals[key]
    running_totals_df = ordering.with_running_totals(
        frame, ["key"], ["id"], {"total": col("amount")}
    )
    assert collect_by_key(running_totals_df, "id", "total") == expected


def test_running_totals_preserve_decimal_precision(spark, as_if_large):
    amount = Decimal("123456789012345678.000000000000000001")
    df = create_literal_df(
        spark,
        [(row_id, amount) for row_id in range(1, 41)],
        "id bigint, amount decimal(36,18)",
    )
    running_totals_df = ordering.with_running_totals(
        df, [], ["id"], {"total": col("amount")}
    )
    with localcontext(prec=40):
        assert collect_by_key(running_totals_df, "id", "total") == {
            row_id: amount * row_id for row_id in range(1, 41)
        }


def test_row_numbers_follow_descending_order(frame, lopsided, at_any_size):
    sorted_rows = sorted(lopsided, key=lambda row: (-row[2], row[1]))
    numbered_df = ordering.with_row_number(frame, [], [desc("amount"), "id"], "place")
    assert collect_by_key(numbered_df, "id", "place") == {
        row[1]: row_number for row_number, row in enumerate(sorted_rows, start=1)
    }


def test_hot_key_is_split_across_partitions(frame, as_if_large):
    numbered_df = ordering.with_row_number(frame, ["key"], ["id"], "place").withColumn(
        "task", spark_partition_id()
    )
    assert numbered_df.filter("key = 'hot'").select("task").distinct().count() > 1


def test_lag_and_lead_cross_segment_boundaries(frame, lopsided, at_any_size):
    groups = defaultdict(list)
    for key, row_id, _ in lopsided:
        groups[key].append(row_id)
    expected = [
        row
        for ids in groups.values()
        for row in zip(ids, [None, *ids], [*ids[1:], None])
    ]
    actual_df = ordering.with_lag_and_lead(frame, ["key"], ["id"], col("id"))
    assert collect_sorted_tuples(actual_df, "id", "previous", "following") == sorted(
        expected
    )


def test_discrete_quantiles_are_exact(frame, lopsided, at_any_size):
    groups = defaultdict(list)
    for key, _, amount in lopsided:
        groups[key].append(amount + 2**60)
    expected = {
        key: sorted(values)[math.ceil(9 * len(values) / 10) - 1]
        for key, values in groups.items()
        if key
    }
    large_amounts_df = frame.dropna().withColumn("amount", col("amount") + 2**60)
    assert (
        collect_by_key(
            quantiles.compute_discrete_quantiles(
                large_amounts_df, ["key"], "amount", 0.9, "upper"
            ),
            "key",
            "upper",
        )
        == expected
    )


def test_interpolated_quantile(spark, frame, lopsided, at_any_size):
    assert quantiles.compute_interpolated_quantile(frame, "id", 0.9) == pytest.approx(
        np.quantile(range(len(lopsided)), 0.9)
    )
    values_df = create_literal_df(
        spark, [(10.0,), (20.0,), (None,), (30.0,), (40.0,), (50.0,)], "x double"
    )
    assert quantiles.compute_interpolated_quantile(
        values_df, "x", 0.9
    ) == pytest.approx(46)
    assert (
        quantiles.compute_interpolated_quantile(values_df.filter("x is null"), "x", 0.9)
        is None
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, frame, as_if_large, how):
    lookup_df = create_literal_df(
        spark,
        [("hot", 1), ("hot", 2), ("key3", 3), (None, 4), ("unused", 5)],
        "key string, n int",
    )
    joined_df = skew.lookup_join(frame, lookup_df, ["key"], spread_by="id", how=how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        frame.join(lookup_df, "key", how)
    )


def test_lookup_is_broadcast_only_within_row_limit(spark, frame, capsys):
    lookup_df = create_literal_df(spark, [("hot",), ("key3",)], "key string")
    for limit, is_broadcast in (("2", True), ("1", False)):
        with configured(
            spark,
            {skew.BROADCAST_ROWS: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"},
        ):
            skew.lookup_join(
                frame, lookup_df, ["key"], spread_by="id", how="inner"
            ).explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def collect_cooldown_results(spark, events, seconds=3_600):
    events_df = create_literal_df(
        spark, events, "key string, time timestamp, id bigint"
    )
    return collect_sorted_tuples(
        cooldown.with_cooldown_status(events_df, ["key"], ["time", "id"], seconds),
        "id",
        "passed",
        "last_passed_at",
    )


def compute_expected_cooldown_results(events, seconds=3_600):
    last_passed_at, expected = {}, []
    for key, event_time, event_id in sorted(events, key=lambda event: event[1:]):
        passed = (
            key not in last_passed_at
            or (event_time - last_passed_at[key]).total_seconds() >= seconds
        )
        if passed:
            last_passed_at[key] = event_time
        expected.append((event_id, passed, last_passed_at[key]))
    return sorted(expected)


def test_suppressed_events_do_not_restart_cooldown(spark, at_any_size):
    events = [
        ("a", time_at(minutes=minute), minute) for minute in (30, 70, 90, 130, 149, 150)
    ]
    assert [
        event_id
        for event_id, passed, _ in collect_cooldown_results(spark, events)
        if passed
    ] == [30, 90, 150]


@pytest.mark.parametrize("seconds", [1, 7, 3_600])
def test_cooldown_matches_sequential_reference(spark, at_any_size, seconds):
    rng = random.Random(seconds)
    offsets_by_key = {
        "dense": [rng.uniform(0, 12) for _ in range(6_000)],
        "sparse": [rng.uniform(0, 300) for _ in range(200)],
        "ties": [rng.randrange(40) / 4 for _ in range(200)],
        "drifting": [
            step * 1.0005 + jitter / 1_000
            for step in range(100)
            for jitter in range(-2, 3)
        ],
        "before 1970": [rng.uniform(0, 9) - 2e9 / seconds for _ in range(500)],
        "alone": [0.5],
    }
    keyed_times = [
        (key, time_at(seconds=offset * seconds))
        for key, offsets in offsets_by_key.items()
        for offset in offsets
    ]
    keyed_times += [
        ("close", time_at(seconds=step * seconds, microseconds=delta_us))
        for step in range(4)
        for delta_us in (-1, 0, 1)
    ]
    events = [(*event, event_id) for event_id, event in enumerate(keyed_times)]
    assert collect_cooldown_results(
        spark, events, seconds
    ) == compute_expected_cooldown_results(events, seconds)


def test_cooldown_handles_key_with_many_passing_events(spark):
    events = [
        ("bot", time_at(minutes=60 * step + (step % 9 == 0)), step)
        for step in range(45_000)
    ]
    assert collect_cooldown_results(spark, events) == compute_expected_cooldown_results(
        events
    )


def test_finds_all_hot_keys(spark, as_if_large):
    assert (
        skew.find_hot_keys(
            spark.range(360_000).select((col("id") % 60_000).alias("key")), ["key"]
        ).count()
        == 60_000
    )


def test_cooldown_rejects_zero_duration(spark):
    with pytest.raises(InvalidSettingsError):
        collect_cooldown_results(spark, [], seconds=0)
