"""The four scores and the confidence and severity levels derived from them. All scores range from 0 to 1.

- The transaction score rates a single transaction on four flags.
- The batch score rates a wallet on its full profile; it determines which wallets qualify.
- The running score rates a wallet on its running totals; it drives live wallet updates.
- The snapshot score rates a wallet on its activity and current balance.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, try_divide, when

from chainsift.functions.amounts import eth_literal
from chainsift.settings import ScoringSettings

# Component weights for each score, in summation order.
TRANSACTION_WEIGHTS = {
    "is_large_transaction": 0.3,
    "is_high_gas": 0.2,
    "has_contract_interaction": 0.3,
    "has_token_transfers": 0.2,
}
BATCH_WEIGHTS = {
    "volume_score": 0.25,
    "success_score": 0.2,
    "activity_score": 0.15,
    "gas_efficiency_score": 0.15,
    "diversification_score": 0.1,
    "mev_score_normalized": 0.15,
}
RUNNING_WEIGHTS = {
    "volume": 0.3,
    "success": 0.25,
    "activity": 0.2,
    "diversity": 0.15,
    "urgency": 0.1,
}
SNAPSHOT_WEIGHTS = {
    "volume": 0.3,
    "success": 0.25,
    "balance": 0.2,
    "activity": 0.15,
    "diversity": 0.1,
}
MEV_WEIGHTS = {"high_gas_transactions": 0.6, "potential_sandwich_attacks": 0.4}

# Counterparty count at which the diversity component saturates; higher counts do not affect any score.
DIVERSITY_CAP = 50
# Minimum score for a published wallet to count as a top wallet.
TOP_WALLET_SCORE = 0.7


def weighted_sum(
    weights: Mapping[str, float], components: Mapping[str, Column] | None = None
) -> Column:
    """Return the weighted sum of `components`, which default to the columns named in `weights`."""
    return reduce(
        add,
        (
            (components[name] if components else col(name)).cast("double") * weight
            for name, weight in weights.items()
        ),
    )


def capped_ratio(value: Column | str, cap: float) -> Column:
    """Return `value / cap`, clipped to a maximum of 1."""
    column = col(value) if isinstance(value, str) else value
    return least(try_divide(column.cast("double"), lit(float(cap))), lit(1.0))


def comparable(score: Column | str) -> Column:
    """Round a score to nine decimal places so floating-point error does not affect threshold checks or ties."""
    return F.round(score, 9)


def batch_components(settings: ScoringSettings) -> dict[str, Column]:
    """Return the six batch score components for a wallet profile."""
    return {
        "volume_score": capped_ratio("total_volume", settings.min_volume),
        "success_score": col("success_rate"),
        "activity_score": capped_ratio("transactions_per_day", 10),
        # `least` skips nulls, so a wallet that pays no gas gets the maximum gas efficiency score.
        "gas_efficiency_score": greatest(
            least(2 - col("gas_efficiency"), lit(1.0)), lit(0.0)
        ),
        "diversification_score": capped_ratio(
            col("unique_recipients") + col("unique_contracts"), DIVERSITY_CAP
        ),
        "mev_score_normalized": least(col("mev_score") * 5, lit(1.0)),
    }


def meets_thresholds(settings: ScoringSettings) -> Column:
    """Return whether a profile meets the score, volume, success rate and transaction count thresholds."""
    return (
        (comparable("score") >= settings.threshold)
        & (col("total_volume") >= eth_literal(settings.min_volume))
        & (col("success_rate") >= settings.min_success_rate)
        & (col("transaction_count") >= settings.min_transactions)
    )


def running_score() -> Column:
    """Score a wallet from its running totals."""
    components = {
        "volume": capped_ratio("total_volume", 1_000),
        "success": col("success_rate"),
        "activity": capped_ratio("transaction_count", 100),
        "diversity": capped_ratio("unique_contracts", DIVERSITY_CAP),
        "urgency": col("high_gas_transactions") / col("transaction_count"),
    }
    return weighted_sum(RUNNING_WEIGHTS, components)


def snapshot_score(settings: ScoringSettings) -> Column:
    """Score a wallet snapshot. Volume, success rate and balance contribute only when above their thresholds."""

    def score_if_above(
        col_name: str, threshold: Column | float, component: Column
    ) -> Column:
        return when(col(col_name) > threshold, component).otherwise(0.0)

    components = {
        "volume": score_if_above(
            "total_volume",
            eth_literal(settings.min_volume),
            capped_ratio("total_volume", 10_000),
        ),
        "success": score_if_above(
            "success_rate", settings.min_success_rate, col("success_rate")
        ),
        "balance": score_if_above(
            "balance", eth_literal(settings.min_balance), capped_ratio("balance", 1_000)
        ),
        "activity": capped_ratio("transaction_count", 100),
        "diversity": capped_ratio("unique_contracts", DIVERSITY_CAP),
    }
    return least(weighted_sum(SNAPSHOT_WEIGHTS, components), lit(1.0))


def confidence_level(score: Column) -> Column:
    """Map a wallet score to a confidence label."""
    return (
        when(score >= 0.9, "Very High")
        .when(score >= 0.8, "High")
        .when(score >= 0.7, "Medium")
        .otherwise("Low")
    )


def transaction_severity() -> Column:
    """Return a transaction alert's severity. Exceeding either the value or the score threshold raises the level."""
    value, score = col("value"), col("score")
    return (
        when((value > 1_000) | (score > 0.95), "CRITICAL")
        .when((value > 100) | (score > 0.8), "HIGH")
        .when((value > 10) | (score > 0.6), "MEDIUM")
        .otherwise("LOW")
    )


def wallet_severity(score: Column) -> Column:
    """Return a wallet update's severity. Both the score and volume thresholds must be exceeded to raise the level."""
    volume = col("total_volume")
    return (
        when((score > 0.9) & (volume > 500), "CRITICAL")
        .when((score > 0.8) & (volume > 100), "HIGH")
        .otherwise("MEDIUM")
    )
