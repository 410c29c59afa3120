"""Tests for settings, the shared directory, and running the jobs end to end through the CLI."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from chainsift.cli import STREAMS, main
from chainsift.errors import InvalidSettingsError
from chainsift.queries.catalog import get_all_queries
from chainsift.session import get_shared_dir
from chainsift.settings import LocationSettings, Settings
from tests.support import collect_sorted_tuples

SETTINGS_TEMPLATE = """
[locations]
warehouse = "{root}"
blocks = "{data}/raw_blocks.parquet"
receipts = "{data}/raw_receipts.parquet"
balances = "{data}/wallet_balances.parquet"
prices = "{data}/token_prices.parquet"
lending_transactions = "{data}/lending_transactions.parquet"
lending_markets = "{data}/lending_markets.parquet"
watchlist = "{data}/watchlist.parquet"
recipients = "{data}/alert_recipients.parquet"
transaction_topic = "{root}/topics/transactions"
alert_topic = "{root}/topics/alerts"
wallet_topic = "{root}/topics/wallets"

[training]
folds = 2
forest_trees = 5
boosting_iterations = 2
logistic_iterations = 10
"""


def test_example_settings_match_defaults():
    example = Settings.load(Path(__file__).parents[1] / "settings.example.toml")
    assert replace(example, locations=LocationSettings()) == Settings()


def test_documentation_lists_every_query():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name
        for name, query in get_all_queries().items()
        if f"| `{name}` | {query.__doc__} |" not in docs_text
    ] == []


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (
            ["--set", "scoring.treshold=0.9", "score"],
            "unknown settings: scoring.treshold",
        ),
        (
            ["--set", "scoring.threshold='high'", "score"],
            "scoring.threshold cannot be 'high'",
        ),
        (["--set", "scoring.threshold", "score"], "not valid TOML"),
        (["score"], "locations.warehouse"),
    ],
)
def test_invalid_settings_are_reported(spark, caplog, arguments, complaint):
    assert main(arguments) == 1
    assert complaint in caplog.text


def test_cluster_requires_shared_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(InvalidSettingsError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_shared_dir(configured_session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_pipeline_runs_end_to_end(spark, data_root, warehouse, tmp_path, capsys):
    data_dir = data_root / "sf0.01"
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        SETTINGS_TEMPLATE.format(root=warehouse.root.path, data=data_dir)
    )

    def run_cli(*arguments):
        assert main(["--settings", str(settings_path), *map(str, arguments)]) == 0
        return capsys.readouterr().out

    run_cli("import-lake", data_dir / "blockchain_transactions.parquet")
    run_cli("import-wallets", data_dir / "published_wallets.parquet")
    imported_hashes = set(collect_sorted_tuples(warehouse.transactions.read(), "hash"))
    run_cli("ingest", "--last", "2024-04-05")
    run_cli("ingest", "--merge", "--first", "2024-04-06")
    assert imported_hashes < set(
        collect_sorted_tuples(warehouse.transactions.read(), "hash")
    )
    assert "repeated_hash" in run_cli("validate")
    run_cli("wallet-stats")
    assert "qualified_wallets" in run_cli("--set", "scoring.start=2024-03-01", "score")
    run_cli("publish")
    run_cli("earnings")
    assert "random_forest" in run_cli("train")
    run_cli("predict")
    run_cli("stream", *STREAMS)
    run_cli("compact")

    # These tables may be empty: pipeline-generated messages are never malformed, none remain pending after a backlog
    # is processed, and the best model may be the linear one, which has no feature importances.
    may_be_empty = {
        "unscored_messages",
        "unstaged_messages",
        "broken_alerts",
        "waiting_alerts",
        "feature_importances",
    }
    assert {
        name for name, table in warehouse.tables().items() if table.read().isEmpty()
    } <= may_be_empty

    assert "Very High" in run_cli("sql", "SELECT * FROM top_wallets")
    run_cli(
        "query",
        "label_balance",
        data_dir,
        "--format",
        "json",
        "--option",
        f"path={tmp_path / 'balance'}",
    )
    assert spark.read.json(str(tmp_path / "balance")).first().is_too_low is False
