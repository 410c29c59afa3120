"""The warehouse for SQL users."""

from __future__ import annotations

from pyspark.sql.functions import desc

from chainsift.operators.live import aggregate_wallet_state
from chainsift.operators.marts import get_top_wallets
from chainsift.operators.transactions import compute_daily_alert_stats
from chainsift.sources.warehouse import Warehouse


def register_views(warehouse: Warehouse) -> list[str]:
    """Give the session a view of each table as it stands now, and of the standing reports on them."""
    views = {name: table.read() for name, table in warehouse.tables().items()}
    # The stream remembers only as many recipients as can move the score, which is no list to report from.
    views["running_wallets"] = views["running_wallets"].drop("recipients")
    views["passed_alerts"] = views["handled_alerts"].filter("passed")
    held = views["waiting_alerts"].join(
        views["handled_alerts"], ["feed", "message_id"], "left_anti"
    )
    views["waiting_alerts"] = held.distinct()
    views["top_wallets"] = get_top_wallets(views["wallets"]).orderBy(desc("score"))
    views["daily_alert_stats"] = compute_daily_alert_stats(
        views["alerted_transactions"]
    ).orderBy(desc("block_date"))
    views["wallet_state"] = aggregate_wallet_state(views["counterparty_totals"])
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return sorted(views)
