"""Time range resolution and filtering for batch runs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from chainsift.functions.clock import to_aware_datetime, utc_date
from chainsift.functions.signals import block_date
from chainsift.session import checkpoint
from chainsift.settings import ScoringSettings


def between(
    transactions: DataFrame,
    start: date | datetime | None = None,
    end: date | datetime | None = None,
) -> DataFrame:
    """Filter transactions to the range from `start` to `end`. Both bounds are inclusive and optional.

    A date is treated as midnight at the start of that day, so an end date includes only that day's first instant.
    If the lake's `block_date` column is present, the bounds are also applied to it for partition pruning.
    """
    has_block_date = "block_date" in transactions.columns
    if start is not None:
        transactions = transactions.filter(
            col("block_timestamp") >= to_aware_datetime(start)
        )
        if has_block_date:
            transactions = transactions.filter(
                col("block_date") >= to_aware_datetime(start).date()
            )
    if end is not None:
        transactions = transactions.filter(
            col("block_timestamp") <= to_aware_datetime(end)
        )
        if has_block_date:
            transactions = transactions.filter(
                col("block_date") <= to_aware_datetime(end).date()
            )
    return transactions


def get_daily_max_timestamps(transactions: DataFrame) -> DataFrame:
    """Return the latest `block_timestamp` per `block_date`, checkpointed to avoid recomputation.

    The result has one row per day and can replace the transactions when only their dates or latest timestamp are needed.
    """
    daily_max = transactions.groupBy(block_date()).agg(
        F.max("block_timestamp").alias("block_timestamp")
    )
    return checkpoint(daily_max).coalesce(1)


def get_date_range(transactions: DataFrame) -> tuple[date | None, date | None]:
    """Return the first and last UTC dates with transactions, or (None, None) if there are none."""
    date_column = (
        col("block_date")
        if "block_date" in transactions.columns
        else utc_date("block_timestamp")
    )
    min_date, max_date = transactions.agg(
        F.min(date_column), F.max(date_column)
    ).first()
    return min_date, max_date


def get_max_timestamp(transactions: DataFrame) -> datetime | None:
    """Return the latest block timestamp. Jobs use it instead of wall-clock time so that reruns are deterministic."""
    micros = transactions.agg(unix_micros(F.max("block_timestamp"))).first()[0]
    return (
        None
        if micros is None
        else datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)
    )


def resolve_scoring_period(
    settings: ScoringSettings, get_max_date: Callable[[], date | None]
) -> tuple[date | None, date | None]:
    """Return the start and end of a scoring run, defaulting to the window that ends on the latest date in the data."""
    end = settings.end or get_max_date()
    return settings.start or (end and end - timedelta(days=settings.window_days)), end


def filter_to_scoring_period(
    transactions: DataFrame,
    settings: ScoringSettings = ScoringSettings(),
    daily_max_timestamps: DataFrame | None = None,
) -> DataFrame:
    """Filter transactions to the scoring period. Pass the result of `get_daily_max_timestamps` to avoid a scan."""
    date_source = transactions if daily_max_timestamps is None else daily_max_timestamps
    return between(
        transactions,
        *resolve_scoring_period(settings, lambda: get_date_range(date_source)[1]),
    )
