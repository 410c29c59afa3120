"""Exact quantiles computed without collecting a large group into a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_list,
    element_at,
    explode,
    lit,
    size,
    sort_array,
    when,
)

from chainsift.operators.ordering import with_running_totals
from chainsift.operators.skew import filter_hot_keys
from chainsift.session import checkpoint


def compute_discrete_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantile: float,
    output_column: str,
    key_counts: DataFrame | None = None,
    *,
    all_ordinary: bool = False,
) -> DataFrame:
    """Return the value at rank ceil(quantile * n) of each key's n sorted values. Keys and values must not be null.

    Values of non-hot keys are collected and sorted in an array. Values of hot keys are counted and
    sorted across the cluster instead. If `key_counts` provides each key's `count`, `df` is scanned only once.
    Set `all_ordinary` to skip hot key detection when the hot keys have already been filtered out.
    """

    def get_target_rank(count: Column) -> Column:
        return ceil(count * lit(Decimal(str(quantile))))

    def compute_with_array_sort(rows: DataFrame) -> DataFrame:
        sorted_values = rows.groupBy(*keys).agg(
            sort_array(collect_list(column)).alias("values")
        )
        return sorted_values.select(
            *keys,
            element_at("values", get_target_rank(size("values")).cast("int")).alias(
                output_column
            ),
        )

    values = df.select(*keys, column)
    hot_keys = (
        None
        if all_ordinary
        else filter_hot_keys(
            values.groupBy(*keys).count() if key_counts is None else key_counts
        )
    )
    if hot_keys is None:
        return compute_with_array_sort(values)

    frequencies = checkpoint(
        values.groupBy(*keys, column).agg(F.count("*").alias("repeats"))
    )
    hot_key_quantiles = (
        with_running_totals(
            frequencies.join(hot_keys, list(keys)),
            keys,
            [column],
            {"reached": col("repeats")},
        )
        .filter(col("reached") >= get_target_rank(col("count")))
        .groupBy(*keys)
        .agg(F.min(column).alias(output_column))
    )
    exploded_values = explode(array_repeat(column, col("repeats").cast("int"))).alias(
        column
    )
    return compute_with_array_sort(
        frequencies.join(hot_keys, list(keys), "left_anti").select(
            *keys, exploded_values
        )
    ).unionByName(hot_key_quantiles)


def compute_interpolated_quantile(
    df: DataFrame, column: str, quantile: float
) -> float | None:
    """Return the linearly interpolated quantile of a column's non-null values, or None if there are none."""
    values = df.select(column).filter(col(column).isNotNull())
    count = values.count()
    if count == 0:
        return None
    position = quantile * (count - 1)
    cumulative_counts = with_running_totals(
        values.groupBy(column).count(), [], [column], {"reached": col("count")}
    )
    lower, upper = cumulative_counts.agg(
        *(
            F.min(when(col("reached") > index, col(column)))
            for index in (math.floor(position), math.ceil(position))
        )
    ).first()
    return (
        lower
        if lower == upper
        else lower + (upper - lower) * (position - math.floor(position))
    )
