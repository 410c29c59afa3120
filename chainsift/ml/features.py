"""Classifier inputs built from wallet profiles: training set, labels, features and train/test split."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    log1p,
    nanvl,
    try_divide,
    when,
    xxhash64,
)

from chainsift.functions import scores
from chainsift.functions.amounts import WEI_PER_GWEI, eth_literal
from chainsift.functions.signals import null_as_false
from chainsift.ml.clustering import CLUSTER_FEATURES
from chainsift.operators.ordering import with_row_number
from chainsift.operators.quantiles import compute_interpolated_quantile
from chainsift.settings import ScoringSettings, TrainingSettings

STORED_FEATURES = (
    *CLUSTER_FEATURES,
    "high_gas_transactions",
    "potential_sandwich_attacks",
    "score",
)
DERIVED_FEATURES = (
    "gas_efficiency",
    "volume_per_transaction",
    "contracts_per_transaction",
    "high_gas_ratio",
    "sandwich_ratio",
    "activity_intensity",
    "sophistication_score",
    "risk_adjusted_volume",
    "diversification_index",
)
CANDIDATE_FEATURES = (*STORED_FEATURES, *DERIVED_FEATURES)

# Categories that count as a skill signal on their own.
SKILLED_CATEGORIES = ("whale", "mev_bot", "institutional")
# Weight of each component of the sophistication score.
SOPHISTICATION_WEIGHTS = {
    "contract_interaction_rate": 0.4,
    "mev_score": 0.3,
    "high_gas_ratio": 0.3,
}


def build_training_set(
    profiles: DataFrame, scoring: ScoringSettings = ScoringSettings()
) -> DataFrame:
    """Keep profiles that meet the minimum transaction count and add the `label` column."""
    return profiles.filter(
        col("transaction_count") >= scoring.min_transactions
    ).withColumn("label", label(scoring))


def label(
    scoring: ScoringSettings = ScoringSettings(), read: Callable[[str], Column] = col
) -> Column:
    """Return 1 if a wallet meets the volume, success rate and score thresholds and has a skill signal, else 0.

    `read` resolves the two score columns by name. Pass `scores.comparable` for freshly computed scores.
    """
    meets_thresholds = (
        (col("total_volume") >= eth_literal(scoring.min_volume))
        & (col("success_rate") >= scoring.min_success_rate)
        & (read("score") >= scores.TOP_WALLET_SCORE)
    )
    has_skill_signal = (
        col("category").isin(*SKILLED_CATEGORIES)
        | (read("mev_score") > 0.3)
        | (col("avg_gas_price") > 50 * WEI_PER_GWEI)
        | (col("contract_interaction_rate") > 0.5)
    )
    return null_as_false(meets_thresholds & has_skill_signal).cast("int")


def label_balance(labelled: DataFrame, min_positive_rate: float = 0.01) -> DataFrame:
    """Return one row with the positive label rate and whether it is too low to train on."""
    positive_rate = avg("label")
    return labelled.agg(
        count("*").alias("wallets"),
        count_if(col("label") == 1).alias("positives"),
        positive_rate.alias("positive_rate"),
        null_as_false(positive_rate < min_positive_rate).alias("is_too_low"),
    )


def gas_quantile(profiles: DataFrame) -> float | None:
    """Return the 0.9 quantile of `avg_gas_price`. Each model stores the value it was trained with."""
    return compute_interpolated_quantile(profiles, "avg_gas_price", 0.9)


def with_derived_features(
    profiles: DataFrame, gas_price_p90: float | None
) -> DataFrame:
    """Add the nine derived features. A feature is null if an input is null or the result is undefined."""
    tx_count = col("transaction_count").cast("double")
    volume = col("total_volume").cast("double")
    counterparties = col("unique_recipients").cast("double") + col("unique_contracts")
    high_gas_ratio = try_divide("high_gas_transactions", tx_count)
    components = {name: col(name) for name in SOPHISTICATION_WEIGHTS} | {
        "high_gas_ratio": high_gas_ratio
    }
    derived = {
        "gas_efficiency": try_divide("avg_gas_price", lit(gas_price_p90) + 1e-6),
        "volume_per_transaction": try_divide(volume, tx_count),
        "contracts_per_transaction": try_divide("unique_contracts", tx_count),
        "high_gas_ratio": high_gas_ratio,
        "sandwich_ratio": try_divide("potential_sandwich_attacks", tx_count),
        "activity_intensity": log1p("transactions_per_day") * col("success_rate"),
        "sophistication_score": scores.weighted_sum(SOPHISTICATION_WEIGHTS, components),
        "risk_adjusted_volume": volume * col("success_rate"),
        "diversification_index": try_divide(counterparties, tx_count + 1),
    }
    return profiles.withColumns(
        {name: nanvl(value, lit(None)) for name, value in derived.items()}
    )


def model_input(feature: str) -> Column:
    """Cast a feature to double, replacing null and non-finite values with 0."""
    value = col(feature).cast("double")
    return when(F.abs(value) < float("inf"), value).otherwise(0.0)


def with_split(
    labelled: DataFrame, training: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Add `split` and `fold`: a stratified 80/20 train/test split, with training folds assigned round-robin.

    Each class is ordered by a seeded hash of the address, so the result is independent of row order
    and file layout. Taking the third of every five rows rounds the 20% test size to the nearest integer.
    """
    hash_order = [xxhash64(lit(training.seed), "from_address"), "from_address"]
    row_number = col("_place")
    is_test = row_number % 5 == 3
    train_row_number = row_number - floor((row_number + 2) / 5)
    return (
        with_row_number(labelled, ["label"], hash_order, "_place")
        .withColumn("split", when(is_test, "test").otherwise("train"))
        .withColumn(
            "fold", when(~is_test, (train_row_number - 1) % training.folds).cast("int")
        )
        .drop("_place")
    )
