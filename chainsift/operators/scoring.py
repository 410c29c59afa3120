"""Batch wallet scoring: qualification, ranking and score changes over time."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from chainsift.functions import scores
from chainsift.functions.clock import is_utc_midnight, utc_date
from chainsift.operators.ordering import with_row_number
from chainsift.operators.periods import between, get_date_range
from chainsift.operators.profiles import OverlappingPeriods, build_full_profiles
from chainsift.operators.skew import split_hot_keys
from chainsift.session import checkpoint
from chainsift.settings import ScoringSettings

# A week-over-week score change larger than this counts as a behaviour change.
_SCORE_CHANGE_THRESHOLD = 0.1

# A task's aggregation state takes about 1 KB for each transaction replicated into a run.
_REPLICATED_ROWS_PER_TASK = 300_000


def scored_wallets(
    transactions: DataFrame,
    scoring: ScoringSettings = ScoringSettings(),
    per: Sequence[str] = (),
    *,
    gathered: bool = False,
    overlap: OverlappingPeriods | None = None,
) -> DataFrame:
    """Return the rows of `build_full_profiles` with the six score components, `score` and `is_qualified`."""
    return (
        build_full_profiles(transactions, per, gathered=gathered, overlap=overlap)
        .withColumns(scores.batch_components(scoring))
        .withColumn("score", scores.weighted_sum(scores.BATCH_WEIGHTS))
        .withColumn("is_qualified", scores.meets_thresholds(scoring))
    )


def rank_qualified(scored: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return qualified wallets with a 1-based `rank` by descending score, breaking ties by address."""
    order_by = [scores.comparable("score").desc(), "from_address"]
    return with_row_number(scored.filter("is_qualified"), per, order_by, "rank")


def summarize_run(
    scored: DataFrame,
    thresholds: Mapping[str, float],
    scoring: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """Return the total and qualified wallet counts, with one row per named threshold."""
    summary_structs = [
        struct(
            lit(name).alias("setting"),
            lit(float(threshold)).alias("threshold"),
            count("*").alias("total_wallets"),
            count_if(
                scores.meets_thresholds(replace(scoring, threshold=threshold))
            ).alias("qualified_wallets"),
        )
        for name, threshold in thresholds.items()
    ]
    rate = coalesce(try_divide("qualified_wallets", "total_wallets"), lit(0.0))
    return (
        scored.agg(array(*summary_structs).alias("rows"))
        .select(inline("rows"))
        .withColumn("qualified_rate", rate)
    )


def compute_daily_score_history(
    transactions: DataFrame, scoring: ScoringSettings = ScoringSettings()
) -> DataFrame:
    """Backfill the batch scores and ranks for all past run dates at once.

    Each transaction falls in the scoring window of a week of runs. Transactions of non-hot wallets are
    repartitioned by wallet before being exploded into runs, so the replicated rows aggregate without a shuffle.
    Those of hot wallets are pre-aggregated by hour and partitioned by counterparty.
    Spark would size these partitions by the small shuffle volume, so the replicated row count is used instead.
    """
    min_date, max_date = get_date_range(transactions)
    replicated_count = transactions.count() * scoring.window_days
    num_partitions = max(
        math.ceil(replicated_count / _REPLICATED_ROWS_PER_TASK),
        transactions.sparkSession.sparkContext.defaultParallelism,
    )
    output_columns = [
        "run_date",
        "from_address",
        "transaction_count",
        "total_volume",
        "score",
    ]
    date_columns = {
        "_date": utc_date("block_timestamp"),
        "_at_midnight": is_utc_midnight("block_timestamp"),
    }

    def explode_run_dates(df: DataFrame) -> DataFrame:
        # A run's window ends at 00:00 on its run date, so only rows at exactly midnight are in their own date's run.
        days_ahead = sequence(
            (~col("_at_midnight")).cast("int"), lit(scoring.window_days)
        )
        return (
            df.withColumn("_days_ahead", explode(days_ahead))
            .withColumn("run_date", date_add("_date", "_days_ahead"))
            .filter(
                (col("run_date") > lit(min_date)) & (col("run_date") <= lit(max_date))
            )
        )

    non_hot_rows, hot_rows = split_hot_keys(transactions, ["from_address"])
    exploded = explode_run_dates(
        non_hot_rows.repartition(num_partitions, "from_address").withColumns(
            date_columns
        )
    )
    scored = scored_wallets(exploded, scoring, ["run_date"], gathered=True)
    if hot_rows is not None:
        run_periods = OverlappingPeriods(
            explode_run_dates, list(date_columns), num_partitions
        )
        scored = scored.unionByName(
            scored_wallets(
                hot_rows.withColumns(date_columns),
                scoring,
                ["run_date"],
                overlap=run_periods,
            )
        )
    scored = checkpoint(scored.select(*output_columns, "is_qualified"))
    unqualified = scored.filter(~col("is_qualified"))
    return (
        rank_qualified(scored, ["run_date"])
        .unionByName(unqualified, allowMissingColumns=True)
        .select(*output_columns, "rank")
    )


def compute_behaviour_changes(
    transactions: DataFrame, scoring: ScoringSettings = ScoringSettings()
) -> DataFrame:
    """Compare each active wallet's score in the last full week with the previous week and classify the trend."""
    window_days = scoring.window_days
    _, max_date = get_date_range(transactions)
    if max_date is not None:
        transactions = between(
            transactions, max_date - timedelta(days=2 * window_days), max_date
        )
    age_days = datediff(lit(max_date), utc_date("block_timestamp"))
    recent_transactions = transactions.filter(age_days > 0).withColumn(
        "is_current", age_days <= window_days
    )

    def get_period_value(column: str, is_current: bool) -> Column:
        return F.max(when(col("is_current") == is_current, col(column)))

    score_delta = scores.comparable(col("current_score") - col("previous_score"))
    trend = (
        when(col("previous_count") == 0, "appeared")
        .when(col("current_count") == 0, "vanished")
        .when(score_delta > _SCORE_CHANGE_THRESHOLD, "rising")
        .when(score_delta < -_SCORE_CHANGE_THRESHOLD, "falling")
        .otherwise("steady")
    )
    return (
        scored_wallets(recent_transactions, scoring, per=["is_current"])
        .groupBy("from_address")
        .agg(
            zeroifnull(get_period_value("transaction_count", False)).alias(
                "previous_count"
            ),
            zeroifnull(get_period_value("transaction_count", True)).alias(
                "current_count"
            ),
            get_period_value("score", False).alias("previous_score"),
            get_period_value("score", True).alias("current_score"),
        )
        .filter(greatest("previous_count", "current_count") >= scoring.min_transactions)
        .withColumn("trend", trend)
    )


def find_new_detections(
    scored: DataFrame,
    published: DataFrame,
    scoring: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """Return qualified wallets that are unpublished ('new') or were published below the threshold ('promoted')."""
    published_scores = published.select(
        col("wallet_address").alias("from_address"),
        col("score").alias("previous_score"),
    )
    previous_score = col("previous_score")
    reason = when(previous_score.isNull(), "new").when(
        previous_score < scoring.threshold, "promoted"
    )
    return (
        scored.filter("is_qualified")
        .join(published_scores, "from_address", "left")
        .select(
            "from_address",
            reason.alias("reason"),
            "score",
            "previous_score",
            "total_volume",
            "transaction_count",
        )
        .filter(col("reason").isNotNull())
    )
