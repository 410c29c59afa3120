"""Jobs that maintain the production tables.

Each step can run independently. When several run together, shared inputs are computed once and passed in:
`payments` is the result of `get_distinct_payments` on a step's transactions, and `calendar` is the result of
`get_daily_max_timestamps`.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, array_min, count, lit, zeroifnull

from chainsift.functions.signals import block_date
from chainsift.operators import exposure, marts, mev
from chainsift.operators.alerts import build_alert_history
from chainsift.operators.periods import (
    between,
    get_daily_max_timestamps,
    filter_to_scoring_period,
    get_max_timestamp,
)
from chainsift.operators.rows import get_distinct_payments
from chainsift.operators.scoring import scored_wallets
from chainsift.operators.transactions import alerted_transactions
from chainsift.plans.scoring import score_wallets
from chainsift.session import checkpoint, run_concurrently
from chainsift.settings import Settings
from chainsift.sources.warehouse import Warehouse


def refresh_warehouse(
    transactions: DataFrame,
    prices: DataFrame,
    warehouse: Warehouse,
    settings: Settings = Settings(),
    *,
    features: DataFrame | None = None,
    balances: DataFrame | None = None,
    since: date | None = None,
) -> DataFrame:
    """Run the scheduled job: score the period into staging, refresh production and return the control totals."""
    calendar = get_daily_max_timestamps(transactions)
    period_transactions = filter_to_scoring_period(
        transactions, settings.scoring, calendar
    )
    score_wallets(period_transactions, warehouse, settings, get_max_timestamp(calendar))
    refresh_production(
        transactions,
        prices,
        warehouse,
        settings,
        features=features,
        balances=balances,
        since=since,
        calendar=calendar,
    )
    return compute_control_totals(warehouse)


def refresh_production(
    transactions: DataFrame,
    prices: DataFrame,
    warehouse: Warehouse,
    settings: Settings = Settings(),
    *,
    features: DataFrame | None = None,
    balances: DataFrame | None = None,
    since: date | None = None,
    calendar: DataFrame | None = None,
) -> None:
    """Refresh the production tables, reusing wallet scores and deduplicated payments across steps.

    Wallets are scored on all `transactions`. Their category comes from `features`, which defaults to the staging
    profiles. Date-partitioned tables are refreshed only from `since` onward. If `balances` is provided, wallet
    insights and enriched transactions are also refreshed.
    """
    calendar = get_daily_max_timestamps(transactions) if calendar is None else calendar
    refresh_transactions = between(transactions, since)
    refresh_calendar = between(calendar, since)
    run_time = get_max_timestamp(calendar)
    features = warehouse.wallet_features.read() if features is None else features
    scores = checkpoint(scored_wallets(transactions, settings.scoring))
    # Risk scoring uses the full history, so it can share payments with the PnL step only on a full refresh.
    payments = (
        checkpoint(get_distinct_payments(transactions)) if since is None else None
    )
    steps = [
        lambda: publish_wallets(
            transactions, scores, features, warehouse, run_time, payments=payments
        ),
        lambda: publish_alerted_transactions(
            refresh_transactions,
            warehouse,
            settings,
            run_time,
            calendar=refresh_calendar,
        ),
        lambda: publish_profits(
            refresh_transactions,
            prices,
            warehouse,
            payments=payments,
            calendar=refresh_calendar,
        ),
    ]
    if balances is not None:
        steps += [
            lambda: publish_insights(scores, features, balances, warehouse, settings),
            lambda: publish_enriched_transactions(
                refresh_transactions, scores, features, warehouse, settings
            ),
        ]
    run_concurrently(warehouse.spark, steps)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, primary metric sum and audit timestamp range of each main warehouse table."""
    table_specs = [
        ("profiles", warehouse.wallet_features, "score", ["created_at", "updated_at"]),
        (
            "ranked",
            warehouse.ranked_wallets,
            "score",
            ["first_detected", "last_updated"],
        ),
        ("transactions", warehouse.alerted_transactions, "score", ["processed_at"]),
        (
            "wallets",
            warehouse.wallets,
            "risk_score",
            ["first_detected", "last_updated"],
        ),
        ("performance", warehouse.daily_performance, "pnl_estimate", []),
    ]
    totals = (
        table.read().agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(metric_col)).alias("control_total"),
            F.min(array_min(array(*timestamp_cols).cast("array<timestamp>"))).alias(
                "earliest_stamp"
            ),
            F.max(array_max(array(*timestamp_cols).cast("array<timestamp>"))).alias(
                "latest_stamp"
            ),
        )
        for name, table, metric_col, timestamp_cols in table_specs
    )
    return reduce(DataFrame.union, totals)


def import_wallets(published_wallets: DataFrame, warehouse: Warehouse) -> None:
    """Seed the production wallet table from an existing table. No-op if it is already initialised."""
    if warehouse.wallets.version() is None:
        seed_wallets = published_wallets.withColumn(
            "risk_score", lit(None).cast("double")
        )
        warehouse.wallets.replace(marts.with_confidence_level(seed_wallets))


def publish_wallets(
    transactions: DataFrame,
    scores: DataFrame,
    features: DataFrame,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    *,
    payments: DataFrame | None = None,
) -> None:
    """Upsert the wallets scored on `transactions` into the production wallet table and recompute all risk scores.

    The risk indicators behind each `risk_score` are stored in a separate table.
    """
    run_time = run_time or get_max_timestamp(transactions)
    merged = checkpoint(
        marts.upsert_wallets(
            warehouse.wallets.read().drop("risk_score"), scores, features, run_time
        )
    )
    warehouse.wallet_risk.replace(
        exposure.compute_risk_scores(transactions, merged, payments)
    )
    risk_scores = warehouse.wallet_risk.read().select("wallet_address", "risk_score")
    warehouse.wallets.replace(merged.join(risk_scores, "wallet_address", "left"))


def publish_insights(
    scores: DataFrame,
    features: DataFrame,
    balances: DataFrame,
    warehouse: Warehouse,
    settings: Settings = Settings(),
) -> None:
    """Upsert insights for the scored wallets, preserving rows for other wallets and chains."""
    insights = marts.wallet_insights(
        scores, features, balances, settings.locations.chain, settings.scoring
    )
    warehouse.wallet_insights.upsert(insights, ["wallet_address", "blockchain"])


def publish_enriched_transactions(
    transactions: DataFrame,
    scores: DataFrame,
    features: DataFrame,
    warehouse: Warehouse,
    settings: Settings = Settings(),
) -> None:
    """Overwrite the enriched transaction partitions for the input dates. `transactions` must cover complete days."""
    enriched = marts.enriched_transactions(
        transactions, scores, features, settings.locations.chain
    )
    warehouse.enriched_transactions.replace_days(enriched, dealt=True)


def publish_alerted_transactions(
    transactions: DataFrame,
    warehouse: Warehouse,
    settings: Settings = Settings(),
    run_time: datetime | None = None,
    *,
    calendar: DataFrame | None = None,
) -> None:
    """Overwrite the alerted transaction partitions for the input dates.

    `transactions` must cover complete days. Previously stored transactions keep their original `processed_at`.
    """
    table = warehouse.alerted_transactions
    date_source = transactions if calendar is None else calendar
    dates = table.days_in(date_source.select(block_date())) if table.days() else []
    alerted = alerted_transactions(transactions, settings.scoring)
    run_time = run_time or get_max_timestamp(transactions)
    table.replace_days(
        marts.with_audit_timestamps(
            alerted, table.read(dates), "transaction_hash", "processed_at", run_time
        ),
        dates,
    )


def publish_daily_performance(
    transactions: DataFrame,
    warehouse: Warehouse,
    *,
    payments: DataFrame | None = None,
    calendar: DataFrame | None = None,
) -> None:
    """Overwrite the daily wallet performance partitions for the input dates, joining stored PnL where available.

    `transactions` must cover complete days.
    """
    pnl_table = warehouse.daily_pnl
    join_keys = ["wallet_address", "date_recorded"]
    date_source = transactions if calendar is None else calendar
    dates = (
        pnl_table.days_in(date_source.select(block_date().alias(pnl_table.day)))
        if pnl_table.days()
        else []
    )
    pnl = pnl_table.read(dates).select(*join_keys, "pnl_estimate")
    warehouse.daily_performance.replace_days(
        marts.daily_performance(transactions, payments).join(pnl, join_keys, "left")
    )


def publish_profits(
    transactions: DataFrame,
    prices: DataFrame,
    warehouse: Warehouse,
    *,
    payments: DataFrame | None = None,
    calendar: DataFrame | None = None,
) -> None:
    """Overwrite the PnL and performance partitions for the input dates and recompute profit consistency.

    `transactions` must cover complete days. Consistency is computed over each wallet's full PnL history.
    """
    payments = (
        checkpoint(get_distinct_payments(transactions))
        if payments is None
        else payments
    )
    warehouse.daily_pnl.replace_days(exposure.daily_pnl(transactions, prices, payments))
    run_concurrently(
        warehouse.spark,
        [
            lambda: publish_daily_performance(
                transactions, warehouse, payments=payments, calendar=calendar
            ),
            lambda: warehouse.profit_consistency.replace(
                exposure.profit_consistency(warehouse.daily_pnl.read())
            ),
        ],
    )


def publish_mev_earnings(
    transactions: DataFrame,
    lending: DataFrame,
    markets: DataFrame,
    prices: DataFrame,
    warehouse: Warehouse,
) -> None:
    """Overwrite the liquidators table and the table of MEV earnings by wallet and strategy."""
    warehouse.liquidators.replace(mev.liquidators(lending, markets, prices))
    warehouse.mev_earnings.replace(
        mev.earnings(transactions, warehouse.liquidators.read(), prices)
    )


def record_alerts(passed_alerts: DataFrame, warehouse: Warehouse) -> None:
    """Upsert passed alerts into the history by ID, keeping the latest by arrival time regardless of write order."""
    warehouse.alert_history.merge(build_alert_history(passed_alerts))
