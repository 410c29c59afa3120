"""Tests that streaming output is independent of batch boundaries, restarts and batch replays."""

from __future__ import annotations

import json
import random
from collections import Counter
from itertools import batched, pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chainsift import schemas
from chainsift.errors import InvalidSettingsError
from chainsift.operators import alerts, live
from chainsift.operators.feed import parse_payloads
from chainsift.operators.rows import create_literal_df
from chainsift.queries.alerts import stream_transactions_to_outbox
from chainsift.queries.catalog import get_all_statements
from chainsift.settings import Settings
from chainsift.sources.dataset import Dataset
from chainsift.sources.inputs import stream_files
from chainsift.sources.topics import (
    FileTopic,
    KafkaTopic,
    messages_from_kafka,
    open_topic,
)
from chainsift.streaming import monitors, scoring
from chainsift.streaming.alerts import start_alert_handling
from chainsift.streaming.blocks import start_block_publisher
from chainsift.streaming.live_path import start_realtime_pipeline
from chainsift.streaming.runner import wait_for
from chainsift.streaming.staging import start_staging_load
from tests.builders import (
    ABSENT,
    BASE_TIME,
    time_at,
    block,
    make_block_transaction,
    message,
    make_messages_df,
    payload,
    table,
    make_transaction,
)
from tests.support import (
    assert_approx_percentile,
    assert_same_rows,
    list_data_files,
    collect_by_key,
    rows,
    run_duckdb_query,
    collect_sorted_tuples,
)

STATEMENTS = get_all_statements()
NUM_SPLITS = 3


class StreamReplayer:
    """Replays sample tables in splits, restarting the job from its checkpoint for each split."""

    def __init__(self, spark, source: Path, landing_dir: Path, warehouse):
        self.source = source
        self.landing = landing_dir
        self.warehouse = warehouse
        self.sample = Dataset(spark, str(source))
        self.landed = Dataset(spark, str(landing_dir))

    def run(self, start_queries, *table_names: str) -> None:
        for index, splits in enumerate(self._parts(table_names)):
            for name, split in zip(table_names, splits):
                (self.landing / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    split, self.landing / f"{name}.parquet" / f"part-{index}.parquet"
                )
            wait_for(*start_queries())
            if index == 1:
                # Simulate a crash after the batch is written but before Spark commits it to the checkpoint.
                commit_files = list(
                    Path(self.warehouse.checkpoints.path).glob("*/commits/*1*")
                )
                assert commit_files
                for commit_file in commit_files:
                    commit_file.unlink()
                wait_for(*start_queries())

    def expected(
        self, query_name: str, columns: str = "*", condition: str = "true"
    ) -> list[dict]:
        return run_duckdb_query(
            self.source,
            f"SELECT {columns} FROM ({STATEMENTS[query_name]}) WHERE {condition}",
        )

    def _parts(self, table_names):
        tables = [
            pq.read_table(self.source / f"{name}.parquet") for name in table_names
        ]
        if "received_at" not in tables[0].column_names:
            # Deliver rows out of order and duplicate the first two in every split.
            return [
                [
                    table.take([0, 1, *range(split_index, len(table), NUM_SPLITS)])
                    for table in tables
                ]
                for split_index in range(NUM_SPLITS)
            ]
        timestamps = sorted(
            ts for table in tables for ts in table["received_at"].to_pylist()
        )
        split_by_timestamp = {
            ts: index * NUM_SPLITS // len(timestamps)
            for index, ts in enumerate(timestamps)
        }
        return [
            [
                table.filter(
                    [
                        split_by_timestamp[ts] == split_index
                        for ts in table["received_at"].to_pylist()
                    ]
                )
                for table in tables
            ]
            for split_index in range(NUM_SPLITS)
        ]


@pytest.fixture
def replay(spark, data_root, tmp_path, warehouse):
    return StreamReplayer(spark, data_root / "sf0.01", tmp_path / "landing", warehouse)


@pytest.fixture
def topic(warehouse):
    return FileTopic(warehouse.root / "topic")


def test_each_block_is_published_once(replay, warehouse, topic):
    def start_queries():
        streams = replay.landed.stream("raw_blocks"), replay.sample.stream(
            "raw_receipts"
        )
        return [start_block_publisher(*streams, topic, warehouse)]

    replay.run(start_queries, "raw_blocks")
    published_df = parse_payloads(topic.read(), schemas.TRANSACTIONS).drop("message_id")
    assert_same_rows(rows(published_df), replay.expected("stream_new_blocks"))
    assert_same_rows(
        rows(warehouse.unpublished_entries.read().drop("entry")),
        replay.expected("rejected_block_entries"),
    )
    arrivals_by_batch = [
        collect_sorted_tuples(
            topic.read_batches([batch_id]), "received_at", "message_id"
        )
        for batch_id in topic.batches()
    ]
    assert all(earlier[-1] < later[0] for earlier, later in pairwise(arrivals_by_batch))


def test_scoring_preserves_wallet_state_across_restarts(replay, warehouse, topic):
    wallet_topic = FileTopic(warehouse.root / "wallets")
    feed_name = "transaction_feed"
    replay.run(
        lambda: scoring.start_scoring(
            replay.landed.stream(feed_name), topic, wallet_topic, warehouse
        ),
        feed_name,
    )

    alerts_df = parse_payloads(topic.read(), schemas.TRANSACTION_ALERT)
    updates_df = parse_payloads(wallet_topic.read(), schemas.WALLET_UPDATE).drop(
        "alert_type"
    )
    for published_df, query_name in (
        (alerts_df, "stream_transaction_alerts"),
        (updates_df, "stream_wallet_updates"),
    ):
        assert_same_rows(
            rows(published_df.withColumnRenamed("timestamp", "alert_time")),
            replay.expected(query_name),
        )
    assert_same_rows(
        rows(warehouse.unscored_messages.read().select("message_id", "reject_reason")),
        replay.expected(
            "parse_transaction_feed",
            "message_id, reject_reason",
            "reject_reason IS NOT NULL",
        ),
    )
    assert (
        max(len(row["recipients"]) for row in rows(warehouse.running_wallets.read()))
        == 50
    )


def test_live_tables_match_reference_queries(replay, warehouse):
    def start_queries():
        feed_df = replay.landed.stream("transaction_feed")
        lookup_loaders = lambda: replay.sample.table(
            "watchlist"
        ), lambda: replay.sample.table("published_wallets")
        return [
            start_staging_load(feed_df, warehouse),
            monitors.start_wallet_state(feed_df, warehouse),
            monitors.start_hourly_bursts(feed_df, warehouse),
            monitors.start_threshold_alerts(feed_df, warehouse),
            monitors.start_daily_stats(feed_df, warehouse),
            monitors.start_feed_delay(feed_df, warehouse),
            monitors.start_known_wallet_monitor(feed_df, *lookup_loaders, warehouse),
        ]

    replay.run(start_queries, "transaction_feed")
    actual_by_query = {
        "load_staging_transactions": warehouse.staged_transactions.read().drop(
            "block_date"
        ),
        "stream_wallet_state": live.aggregate_wallet_state(
            warehouse.counterparty_totals.read()
        ),
        "stream_hourly_bursts": warehouse.hourly_bursts.read(),
        "stream_threshold_alerts": warehouse.threshold_alerts.read(),
        "stream_daily_stats": warehouse.live_daily_stats.read(),
        "stream_known_wallet_moves": warehouse.known_wallet_moves.read(),
    }
    for query_name, actual_df in actual_by_query.items():
        assert_same_rows(rows(actual_df), replay.expected(query_name))

    hourly_delays_sql = f"""SELECT date_trunc('hour', received_at) AS hour,
               list(epoch_ms(received_at) - epoch_ms(block_timestamp)) AS ms
        FROM ({STATEMENTS["parse_transaction_feed"]}) JOIN transaction_feed USING (message_id)
        WHERE block_timestamp IS NOT NULL GROUP BY ALL"""
    delays_by_hour = {
        row["hour"]: row["ms"]
        for row in run_duckdb_query(replay.source, hourly_delays_sql)
    }
    for row in rows(warehouse.feed_delay.read()):
        delays_ms = delays_by_hour.pop(row["hour_start"])
        assert (row["messages"], row["slow_messages"]) == (
            len(delays_ms),
            sum(delay >= 5_000 for delay in delays_ms),
        )
        assert_approx_percentile(row["p50_ms"], delays_ms, percent=50, one_in=200)
        assert_approx_percentile(row["p99_ms"], delays_ms, percent=99, one_in=200)
    assert not delays_by_hour


def test_alert_service_preserves_cooldowns_and_totals_across_restarts(
    replay, warehouse
):
    feed_names = "alert_feed", "wallet_update_feed"

    def start_queries():
        streams = map(replay.landed.stream, feed_names)
        return [
            start_alert_handling(
                *streams, lambda: replay.sample.table("alert_recipients"), warehouse
            )
        ]

    replay.run(start_queries, *feed_names)
    actual_by_query = {
        "route_alerts": warehouse.deliveries.read(),
        "chat_outbox": warehouse.chat_outbox.read().drop("message"),
        "email_outbox": warehouse.email_outbox.read().drop("body"),
        "alert_history": warehouse.alert_history.read().drop(
            "feed", "message_id", "alert_date"
        ),
        "latest_alert_gauges": warehouse.alert_gauges.read().drop(
            "series", "feed", "message_id"
        ),
    }
    for query_name, actual in actual_by_query.items():
        assert_same_rows(rows(actual), replay.expected(query_name))
    expected_passed = replay.expected(
        "stream_alert_handling", "* EXCLUDE (chat_deliveries, email_deliveries)"
    )
    assert_same_rows(
        rows(
            warehouse.handled_alerts.read().filter("passed").select(*expected_passed[0])
        ),
        expected_passed,
    )
    expected_counts = replay.expected(
        "alert_counts", "* EXCLUDE (suppressed_alerts)", "passed_alerts > 0"
    )
    assert_same_rows(rows(warehouse.alert_counts.read()), expected_counts)
    input_count = sum(replay.sample.table(name).count() for name in feed_names)
    assert (
        warehouse.broken_alerts.read().count()
        == input_count - len(replay.expected("union_alerts"))
        > 0
    )

    # Messages that report a latency are bucketed by that value. The service measures it for the rest.
    histogram = collect_by_key(warehouse.alert_latency.read(), "bucket")
    for expected in replay.expected("alert_latency_histogram"):
        actual = histogram[expected["bucket"]]
        unreported_count = input_count - expected["total_count"]
        assert actual["total_count"] == input_count
        assert (
            0
            <= actual["cumulative_count"] - expected["cumulative_count"]
            <= unreported_count
        )

    rows_before_compaction = collect_sorted_tuples(warehouse.alert_history.read())
    assert not list_data_files(warehouse.alert_history.folder / "days")
    warehouse.alert_history.compact()
    assert (
        collect_sorted_tuples(warehouse.alert_history.read()) == rows_before_compaction
    )
    assert all("/days/" in path for path in warehouse.alert_history.read().inputFiles())


def handle_alerts(spark, warehouse, feeds, settings=Settings()):
    empty_recipients_df = table(spark, schemas.RECIPIENTS, [])
    wait_for(
        start_alert_handling(
            *(feed.subscribe() for feed in feeds),
            lambda: empty_recipients_df,
            warehouse,
            settings,
        )
    )
    return collect_sorted_tuples(
        warehouse.handled_alerts.read(), "feed", "message_id", "passed"
    )


def test_cooldown_for_key_in_both_feeds_is_independent_of_batch_boundaries(
    spark, warehouse
):
    rng = random.Random(0)
    throttled_settings = Settings().updated({"streaming": {"max_files_per_trigger": 1}})
    feeds = [
        FileTopic(warehouse.root / "topics" / name, throttled_settings.streaming)
        for name in alerts.FEEDS
    ]
    for feed, boundaries in zip(feeds, [(0, 30, 38, 40), (0, 3, 12, 40)]):
        messages = [
            message("{}", time_at(minutes=10 * step))
            for step in sorted(rng.choices(range(90), k=40))
        ]
        for batch_id, (start, stop) in enumerate(pairwise(boundaries)):
            feed.append(make_messages_df(spark, *messages[start:stop]), batch_id)
    expected_df = alerts.evaluate_cooldowns(
        alerts.decode_alerts(alerts.merge_feeds(*(feed.read() for feed in feeds)))
    )
    assert handle_alerts(
        spark, warehouse, feeds, throttled_settings
    ) == collect_sorted_tuples(expected_df, "feed", "message_id", "passed")


@pytest.mark.parametrize(
    "is_complete, passes", [(True, [True, True, False]), (False, [False, True, True])]
)
def test_late_backlog_alerts_pass_outside_cooldown_of_sent_alerts(
    spark, warehouse, is_complete, passes
):
    feeds = [FileTopic(warehouse.root / "topics" / name) for name in alerts.FEEDS]
    feeds[0].append(make_messages_df(spark, message("{}", time_at(hours=5))), 0)
    handle_alerts(
        spark,
        warehouse,
        feeds,
        Settings().updated({"streaming": {"backlog_is_complete": is_complete}}),
    )
    feeds[1].append(
        make_messages_df(
            spark, message("{}", time_at(hours=1)), message("{}", time_at(hours=4.5))
        ),
        0,
    )
    assert [passed for *_, passed in handle_alerts(spark, warehouse, feeds)] == passes


@pytest.mark.parametrize("batches_at_once", [None, 1, 3])
def test_realtime_pipeline_alerts_are_independent_of_max_files_per_trigger(
    spark, replay, warehouse, batches_at_once
):
    settings = Settings().updated(
        {"streaming": {"max_files_per_trigger": batches_at_once}}
    )
    source, *topics = (
        FileTopic(warehouse.root / "topics" / name, settings.streaming)
        for name in "tab"
    )
    messages = sorted(
        rows(replay.sample.table("transaction_feed")),
        key=itemgetter("received_at", "message_id"),
    )
    for batch_id, batch in enumerate(batched(messages, len(messages) // 4 + 1)):
        source.append(
            make_messages_df(spark, *batch).repartition(3, "message_id"), batch_id
        )
    recipients_df = replay.sample.table("alert_recipients")
    wait_for(
        *start_realtime_pipeline(
            source.subscribe(), *topics, lambda: recipients_df, warehouse, settings
        )
    )

    columns = ("alert_type", "message_id", "score", "passed")
    expected = [
        {name: row[name] for name in columns}
        for row in compute_expected_alert_decisions(replay)
    ]
    assert_same_rows(rows(warehouse.handled_alerts.read().select(*columns)), expected)
    assert set(
        collect_sorted_tuples(warehouse.alert_latency.read(), "total_count")
    ) == {(len(expected),)}


def test_realtime_pipeline_reports_severity_routing_and_latency_for_every_alert(
    spark, replay
):
    actual = rows(stream_transactions_to_outbox(spark, str(replay.source)))
    assert all(0 < row.pop("processing_seconds") < 600 for row in actual)
    assert_same_rows(actual, compute_expected_alert_decisions(replay))


def compute_expected_alert_decisions(replay) -> list[dict]:
    recipients = run_duckdb_query(
        replay.source, "SELECT DISTINCT * FROM alert_recipients WHERE recipient <> ''"
    )
    recipients_per_channel = Counter(row["channel"] for row in recipients)
    last_passed_at = {}
    decisions = []
    value_by_message_id = {
        row["message_id"]: row["value"]
        for row in replay.expected("stream_transaction_alerts")
    }
    for row in sorted(
        replay.expected("stream_transaction_scoring"),
        key=itemgetter("alert_time", "message_id"),
    ):
        key = (row["alert_type"], row["wallet_address"] or None)
        score = round(row["score"], 9)
        passed = (
            key not in last_passed_at
            or (row["alert_time"] - last_passed_at[key]).total_seconds() >= 3_600
        )
        if passed:
            last_passed_at[key] = row["alert_time"]
        if row["alert_type"] == "transaction":
            value = value_by_message_id[row["message_id"]]
            severity_level = (value > 100 or score > 0.8) + (
                value > 1_000 or score > 0.95
            )
        else:
            severity_level = (score > 0.8 and row["total_volume"] > 100) + (
                score > 0.9 and row["total_volume"] > 500
            )
        decisions.append(
            {name: row[name] for name in ("alert_type", "message_id", "alert_time")}
            | {
                "wallet_address": key[1],
                "score": row["score"],
                "severity": ("MEDIUM", "HIGH", "CRITICAL")[severity_level],
            }
            | {
                "passed": passed,
                "chat_deliveries": passed * recipients_per_channel["chat"],
            }
            | {
                "email_deliveries": (passed and severity_level > 0)
                * recipients_per_channel["email"]
            }
        )
    return decisions


def test_batch_rewritten_by_publisher_is_consumed_once(spark, warehouse, topic):
    first_df, second_df = (
        make_messages_df(spark, *(message(payload(value=500)) for _ in range(3)))
        for _ in range(2)
    )
    topic.append(first_df, 0)
    # Simulate a killed publisher: the data files exist, but the _SUCCESS marker is missing.
    second_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet((topic.folder / "batch-0000000001").path)
    for expected_count in (3, 6, 6):
        wait_for(monitors.start_threshold_alerts(topic.subscribe(), warehouse))
        assert warehouse.threshold_alerts.read().count() == expected_count
        topic.append(second_df, 1)


def test_echo_prints_every_published_message(
    spark, data_root, warehouse, topic, capsys
):
    file_source = open_topic(
        spark, str(data_root / "sf0.01" / "transaction_feed.parquet")
    )
    settings = Settings().updated({"streaming": {"echo": True}})
    wait_for(
        scoring.start_transaction_alerts(
            file_source.subscribe(), topic, warehouse, settings
        )
    )
    stdout_lines = sorted(capsys.readouterr().out.splitlines())
    assert len(stdout_lines) > 20 and stdout_lines == [
        text for (text,) in collect_sorted_tuples(topic.read(), "payload")
    ]


def test_new_staging_stream_deduplicates_against_existing_rows(spark, warehouse, topic):
    existing_row = make_transaction(hash="0x1", value=7) | {
        "created_at": BASE_TIME,
        "block_date": BASE_TIME.date(),
    }
    warehouse.staged_transactions.insert(
        table(spark, schemas.STAGED_TRANSACTIONS, [existing_row])
    )
    for batch_id, tx_hash in enumerate(("0x2", "0x1")):
        topic.append(make_messages_df(spark, message(payload(hash=tx_hash))), batch_id)
        wait_for(start_staging_load(topic.subscribe(), warehouse))
    assert collect_sorted_tuples(
        warehouse.staged_transactions.read(), "hash", "value"
    ) == [("0x1", 7), ("0x2", 1)]


def test_blocks_before_the_start_block_are_skipped(spark, warehouse, topic, tmp_path):
    (tmp_path / "blocks.json").write_text(
        "\n".join(
            json.dumps(block(n, [make_block_transaction(f"0x{n}")])) for n in (4, 5, 6)
        )
    )
    blocks_df = stream_files(
        spark, str(tmp_path / "blocks.json"), schemas.BLOCKS, "json"
    )
    settings = Settings().updated({"streaming": {"start_block": 5}})
    (tmp_path / "receipts").mkdir()
    empty_receipts_df = stream_files(
        spark, str(tmp_path / "receipts"), schemas.RECEIPTS
    )
    wait_for(
        start_block_publisher(blocks_df, empty_receipts_df, topic, warehouse, settings)
    )
    assert collect_sorted_tuples(
        parse_payloads(topic.read(), schemas.TRANSACTIONS), "hash"
    ) == [("0x5",), ("0x6",)]


def test_staging_keeps_first_valid_message_per_hash(spark, warehouse, topic):
    payloads = [
        payload(hash="0x1", value=ABSENT),
        payload(hash="0x1", value=2),
        payload(hash="0x1", value=3),
    ]
    for batch_id, batch_payloads in enumerate((payloads, payloads[::-1])):
        topic.append(make_messages_df(spark, *map(message, batch_payloads)), batch_id)
        wait_for(start_staging_load(topic.subscribe(), warehouse))
        assert collect_sorted_tuples(
            warehouse.staged_transactions.read(), "hash", "value"
        ) == [("0x1", 2)]
    assert set(
        collect_sorted_tuples(warehouse.unstaged_messages.read(), "reject_reason")
    ) == {("missing_value",)}


def test_late_message_is_counted_in_its_event_time_hour(spark, warehouse, topic):
    next_day = time_at(hours=30)
    timestamps = "2024-03-02T06:00:00", "2999-01-01T00:00:00"
    on_time_messages = [message(payload()) for _ in range(6)]
    on_time_messages += [
        message(payload(block_timestamp=ts), next_day) for ts in timestamps
    ]
    for batch_id, batch in enumerate(
        (on_time_messages, [message(payload(), next_day)])
    ):
        topic.append(make_messages_df(spark, *batch), batch_id)
        wait_for(monitors.start_hourly_bursts(topic.subscribe(), warehouse))
    assert collect_sorted_tuples(
        warehouse.hourly_bursts.read(), "hour_start", "transaction_count"
    ) == [(BASE_TIME, 7)]


def test_query_failure_stops_all_queries_and_restart_recovers(
    spark, warehouse, topic, monkeypatch
):
    def failing_append(*_):
        raise InterruptedError("the topic is down")

    topic.append(
        make_messages_df(
            spark,
            *(message(payload(value=5_000, to_address=f"0x{n}")) for n in range(60)),
        ),
        0,
    )
    output_topics = FileTopic(warehouse.root / "alert_topic"), FileTopic(
        warehouse.root / "wallet_topic"
    )
    interval_trigger_settings = Settings().updated(
        {"streaming": {"trigger_seconds": 1}}
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the topic is down"
    ):
        patch.setattr(output_topics[1], "append", failing_append)
        wait_for(
            *scoring.start_scoring(
                topic.subscribe(), *output_topics, warehouse, interval_trigger_settings
            )
        )
    assert not spark.streams.active

    wait_for(*scoring.start_scoring(topic.subscribe(), *output_topics, warehouse))
    updates_df = parse_payloads(output_topics[1].read(), schemas.WALLET_UPDATE)
    assert collect_sorted_tuples(updates_df, "transaction_count") == [
        (count,) for count in range(51, 61)
    ]


def test_rejects_existing_output_with_new_checkpoint(spark, warehouse, topic):
    topic.append(make_messages_df(spark, message(payload())), 0)
    with pytest.raises(InvalidSettingsError, match="another checkpoint"):
        scoring.start_transaction_alerts(topic.subscribe(), topic, warehouse)


def test_open_topic_validates_location(spark):
    assert isinstance(
        open_topic(spark, "kafka://broker.invalid:9092/alerts"), KafkaTopic
    )
    for location in ("kafka://broker.invalid:9092", "console"):
        with pytest.raises(InvalidSettingsError):
            open_topic(spark, location)


def test_kafka_records_get_distinct_ids_in_offset_order(spark):
    records = [
        (1, 7, BASE_TIME, b"second"),
        (0, 8, BASE_TIME, b"third"),
        (0, 7, BASE_TIME, "första".encode()),
    ]
    messages_df = messages_from_kafka(
        create_literal_df(
            spark,
            records,
            "partition int, offset bigint, timestamp timestamp, value binary",
        )
    )
    assert [
        text for _, text in collect_sorted_tuples(messages_df, "message_id", "payload")
    ] == ["första", "second", "third"]
    assert messages_df.dtypes == make_messages_df(spark).dtypes
