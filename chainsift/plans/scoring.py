"""Scheduled wallet scoring job."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from chainsift.ml.clustering import with_clusters
from chainsift.operators.marts import with_audit_timestamps
from chainsift.operators.periods import get_max_timestamp
from chainsift.operators.scoring import rank_qualified, summarize_run, scored_wallets
from chainsift.settings import Settings
from chainsift.sources.tables import SnapshotTable
from chainsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringReport:
    """Scored and qualified wallet counts for a scoring run."""

    total_wallets: int = 0
    qualified_wallets: int = 0
    qualified_rate: float = 0.0


def score_wallets(
    transactions: DataFrame,
    warehouse: Warehouse,
    settings: Settings = Settings(),
    run_time: datetime | None = None,
) -> ScoringReport:
    """Profile, cluster, score and rank the senders of a period's transactions, and overwrite both staging tables.

    Audit timestamps use `run_time`, which defaults to the period's latest block timestamp. Wallets already in a
    table keep their first-seen timestamp. Nothing is written if `transactions` is empty.
    """
    scoring = settings.scoring
    if transactions.isEmpty():
        log.warning(
            "no transactions in the period; the staging tables stay as they are"
        )
        return ScoringReport()

    profiles = with_clusters(
        scored_wallets(transactions, scoring),
        scoring.cluster_naming,
        settings.training.seed,
    )
    run_time = run_time or get_max_timestamp(transactions)

    def overwrite_table(
        table: SnapshotTable, df: DataFrame, created_col: str, updated_col: str
    ) -> None:
        table.replace(
            with_audit_timestamps(
                df, table.read(), "from_address", created_col, run_time
            ).withColumn(updated_col, lit(run_time))
        )

    overwrite_table(warehouse.wallet_features, profiles, "created_at", "updated_at")
    staged_profiles = warehouse.wallet_features.read()
    overwrite_table(
        warehouse.ranked_wallets,
        rank_qualified(staged_profiles),
        "first_detected",
        "last_updated",
    )

    summary = summarize_run(staged_profiles, {"run": scoring.threshold}, scoring).drop(
        "setting", "threshold"
    )
    report = ScoringReport(**summary.first().asDict())
    log.info("%s", report)
    return report
