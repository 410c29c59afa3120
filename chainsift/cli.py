"""The command line: one subcommand per job, with locations and limits taken from a settings file."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chainsift import schemas
from chainsift.errors import JobError
from chainsift.plans import lake, models, production
from chainsift.plans.scoring import score_wallets
from chainsift.plans.views import register_views
from chainsift.queries.catalog import get_all_queries
from chainsift.session import build_session
from chainsift.settings import Settings
from chainsift.sources import external
from chainsift.sources.inputs import read_files, stream_files
from chainsift.sources.topics import Topic, open_topic
from chainsift.sources.warehouse import Warehouse
from chainsift.streaming import monitors
from chainsift.streaming.alerts import start_alert_handling
from chainsift.streaming.blocks import start_block_publisher
from chainsift.streaming.live_path import start_realtime_pipeline
from chainsift.streaming.runner import wait_for
from chainsift.streaming.scoring import start_scoring
from chainsift.streaming.staging import start_staging_load

log = logging.getLogger(__name__)

# The streams that need nothing but the transaction topic.
TOPIC_STREAMS = {
    "staging": start_staging_load,
    "wallet-state": monitors.start_wallet_state,
    "bursts": monitors.start_hourly_bursts,
    "thresholds": monitors.start_threshold_alerts,
    "daily-stats": monitors.start_daily_stats,
    "delay": monitors.start_feed_delay,
}
STREAMS = ("blocks", "scoring", "alerts", "live", "known-wallets", *TOPIC_STREAMS)


class Commands:
    """The subcommands. Each method's parameters are its arguments, and its docstring is its help."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self._spark = spark
        self._settings = settings
        self._locations = settings.locations

    def ingest(self, merge: bool, first: date | None, last: date | None) -> None:
        """Land raw blocks and receipts in the lake."""
        blocks = self._landed("blocks", schemas.BLOCKS)
        receipts = self._landed("receipts", schemas.RECEIPTS)
        land = lake.merge_blocks if merge else lake.ingest_blocks
        land(lake.filter_blocks_by_date(blocks, first, last), receipts, self._warehouse)

    def import_lake(
        self, path: str | None, source_format: str, options: list[tuple[str, str]]
    ) -> None:
        """Move an existing transaction table into the lake."""
        transactions = external.read_transactions(
            self._spark, path, source_format, dict(options)
        )
        lake.import_transactions(transactions, self._warehouse)

    def import_wallets(self, path: str) -> None:
        """Start the production wallet table from an existing one."""
        production.import_wallets(
            read_files(self._spark, path, schemas.PUBLISHED_WALLETS), self._warehouse
        )

    def validate(self, path: str | None) -> None:
        """Check the lake, or another transaction table, against the declared schema and limits."""
        lake.validate_transactions(
            path or self._warehouse.transactions.folder.path,
            self._warehouse,
            self._settings,
        )
        self._warehouse.rule_counts.read().show(truncate=False)

    def score(self) -> None:
        """Profile, cluster, score and rank the senders of the scoring period, and replace the staging tables."""
        job = self._warehouse, self._settings
        print(
            score_wallets(
                lake.read_scoring_period(*job),
                *job,
                run_time=lake.get_latest_block_time(self._warehouse),
            )
        )

    def wallet_stats(self, since: date | None) -> None:
        """Add new transactions to the all-time wallet statistics."""
        lake.update_wallet_stats(
            lake.read_period(self._warehouse, since), self._warehouse
        )

    def publish(self, since: date | None) -> None:
        """Bring the production tables up to date."""
        balances = self._input("balances", schemas.BALANCES)
        production.refresh_production(*self._lake_job(), balances=balances, since=since)

    def refresh(self, since: date | None) -> None:
        """Score and publish in one run, and print control totals of the stored tables."""
        balances = (
            self._input("balances", schemas.BALANCES)
            if self._locations.balances
            else None
        )
        production.refresh_warehouse(
            *self._lake_job(), balances=balances, since=since
        ).show(truncate=False)

    def earnings(self) -> None:
        """Work out what wallets earn by arbitrage, sandwich attacks and liquidations."""
        history, prices, warehouse, _ = self._lake_job()
        lending = self._input("lending_transactions", schemas.LENDING_TRANSACTIONS)
        markets = self._input("lending_markets", schemas.LENDING_MARKETS)
        production.publish_mev_earnings(history, lending, markets, prices, warehouse)

    def compact(self) -> None:
        """Merge what the alert service has appended into the alert history's days."""
        self._warehouse.alert_history.compact()

    def train(
        self, path: str | None, source_format: str, options: list[tuple[str, str]]
    ) -> None:
        """Compare three classifiers on the staging profiles, or on another profile table, and save the best."""
        if path or options:
            profiles = external.read_table(
                self._spark, path, source_format, dict(options)
            )
        else:
            profiles = self._warehouse.wallet_features.read()
        models.train_classifier(profiles, self._warehouse, self._settings).show()

    def predict(self, start: datetime | None, end: datetime | None) -> None:
        """Apply the saved classifier to a period's senders and store those predicted positive."""
        period = lake.read_period(self._warehouse, start, end)
        models.predict_wallets(period, self._warehouse, self._settings).groupBy(
            "prediction"
        ).count().show()

    def stream(self, names: list[str]) -> None:
        """Run streams side by side, or, without a trigger interval, drain each one's backlog in turn."""
        if self._settings.streaming.trigger_seconds is None:
            for name in names:
                wait_for(*self._start(name))
        else:
            wait_for(*(query for name in names for query in self._start(name)))

    def sql(self, statement: str, **output) -> None:
        """Run a SQL statement on the warehouse's tables and views."""
        register_views(self._warehouse)
        _export_or_show(self._spark.sql(statement), **output)

    def query(self, name: str, data_dir: str, **output) -> None:
        """Run a ready-made query on a folder of input tables."""
        _export_or_show(get_all_queries()[name](self._spark, data_dir), **output)

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self._spark, self._locations.require("warehouse"))

    def _lake_job(self) -> tuple[DataFrame, DataFrame, Warehouse, Settings]:
        prices = self._input("prices", schemas.TOKEN_PRICES)
        return (
            self._warehouse.transactions.read(),
            prices,
            self._warehouse,
            self._settings,
        )

    def _input(self, name: str, schema: str) -> DataFrame:
        return read_files(self._spark, self._locations.require(name), schema)

    def _landed(self, name: str, schema: str) -> DataFrame:
        return read_files(
            self._spark,
            self._locations.require(name),
            schema,
            self._locations.landing_format,
        )

    def _landing(self, name: str, schema: str) -> DataFrame:
        """Landed files are in no known order, so a micro-batch takes all that are new."""
        return stream_files(
            self._spark,
            self._locations.require(name),
            schema,
            self._locations.landing_format,
        )

    def _topic(self, name: str) -> Topic:
        return open_topic(
            self._spark,
            self._locations.require(f"{name}_topic"),
            self._settings.streaming,
        )

    def _start(self, name: str) -> list[StreamingQuery]:
        job = self._warehouse, self._settings
        recipients = partial(self._input, "recipients", schemas.RECIPIENTS)
        if name == "blocks":
            blocks = self._landing("blocks", schemas.BLOCKS)
            receipts = self._landing("receipts", schemas.RECEIPTS)
            return [
                start_block_publisher(
                    blocks, receipts, self._topic("transaction"), *job
                )
            ]
        if name == "alerts":
            feeds = self._topic("alert").subscribe(), self._topic("wallet").subscribe()
            return [start_alert_handling(*feeds, recipients, *job)]

        messages = self._topic("transaction").subscribe()
        if name == "scoring":
            return start_scoring(
                messages, self._topic("alert"), self._topic("wallet"), *job
            )
        if name == "live":
            return start_realtime_pipeline(
                messages, self._topic("alert"), self._topic("wallet"), recipients, *job
            )
        if name == "known-wallets":
            watchlist = partial(self._input, "watchlist", schemas.WATCHLIST)
            return [
                monitors.start_known_wallet_monitor(
                    messages, watchlist, self._warehouse.wallets.read, *job
                )
            ]
        return [TOPIC_STREAMS[name](messages, *job)]


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    given = vars(_build_parser().parse_args(arguments))
    command = given.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chainsift").setLevel(logging.INFO)
    try:
        settings = Settings.load(given.pop("settings"), given.pop("set"))
        spark = build_session(f"chainsift {command.__name__}", dict(given.pop("conf")))
        command(Commands(spark, settings), **given)
    except JobError as problem:
        log.error("%s", problem)
        return 1
    return 0


def _export_or_show(
    rows: DataFrame,
    target_format: str | None,
    options: list[tuple[str, str]],
    mode: str,
    show: int,
) -> None:
    if target_format:
        external.export(rows, target_format, dict(options), mode)
    else:
        rows.show(show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chainsift", description="Wallet analytics on Apache Spark."
    )
    parser.add_argument("--settings", metavar="FILE", help="TOML settings file")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="LINE",
        help="e.g. scoring.threshold=0.85",
    )
    pairs = {
        "type": _key_and_value,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    parser.add_argument("--conf", help="Spark setting", **pairs)
    subcommands = parser.add_subparsers(required=True, metavar="JOB")

    def add(command: Callable) -> argparse.ArgumentParser:
        job = subcommands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        job.set_defaults(command=command)
        return job

    def add_options(job: argparse.ArgumentParser) -> None:
        job.add_argument(
            "--option",
            dest="options",
            help="option of Spark's reader or writer",
            **pairs,
        )

    def add_source(job: argparse.ArgumentParser) -> None:
        job.add_argument("path", nargs="?")
        job.add_argument(
            "--format",
            dest="source_format",
            default="parquet",
            help="e.g. parquet, delta or jdbc",
        )
        add_options(job)

    ingest = add(Commands.ingest)
    ingest.add_argument(
        "--merge", action="store_true", help="merge, instead of replacing whole days"
    )
    for bound in "--first", "--last":
        ingest.add_argument(
            bound,
            type=date.fromisoformat,
            help="UTC day of the blocks to take, included",
        )
    add_source(add(Commands.import_lake))
    add(Commands.import_wallets).add_argument("path")
    add(Commands.validate).add_argument("path", nargs="?")
    add(Commands.score)
    add(Commands.earnings)
    add(Commands.compact)
    for job in add(Commands.wallet_stats), add(Commands.publish), add(Commands.refresh):
        job.add_argument(
            "--since",
            type=date.fromisoformat,
            help="first date that is new or has changed",
        )
    add_source(add(Commands.train))
    predict = add(Commands.predict)
    for bound in "--start", "--end":
        predict.add_argument(
            bound,
            type=datetime.fromisoformat,
            help="UTC, included; a date is its first instant",
        )
    add(Commands.stream).add_argument("names", nargs="+", choices=STREAMS)

    sql = add(Commands.sql)
    query = add(Commands.query)
    sql.add_argument("statement")
    query.add_argument("name", choices=get_all_queries(), metavar="NAME")
    query.add_argument("data_dir")
    for job in sql, query:
        job.add_argument(
            "--format",
            dest="target_format",
            help="write the result, e.g. as parquet, csv or jdbc",
        )
        job.add_argument(
            "--mode",
            default="errorifexists",
            choices=("errorifexists", "append", "overwrite"),
        )
        job.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print if nothing is written",
        )
        add_options(job)
    return parser


def _key_and_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
