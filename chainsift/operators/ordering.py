"""Skew-resistant running totals, row numbers and lag/lead for groups of any size.

A window function processes a whole group in one task. These operators first range-partition the rows
into contiguous segments of roughly equal size, so a large group, or the whole table, is distributed
across many tasks. The window then runs within each segment. Only groups that span a segment boundary
need values from other segments, and at most one group spans each boundary. The state carried between
segments is therefore at most two rows per shuffle partition, regardless of the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from chainsift.session import checkpoint

_SEGMENT_COLUMN = "_segment"


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry in `totals` with its cumulative sum per group, including the current row.

    `order_by` must uniquely order the rows of each group, and the values must not be null.
    """
    segments = _range_partition(df.withColumns(totals), keys, order_by)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_SEGMENT_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        segments.groupBy(_SEGMENT_COLUMN, *keys)
        .agg(*(F.sum(name).alias(name) for name in totals))
        .withColumns({name: F.sum(name).over(preceding_window) for name in totals})
        .dropna(subset=list(totals))
    )

    # Prepend the total of the preceding segments as an offset row.
    running_window = (
        Window.partitionBy(_SEGMENT_COLUMN, *keys)
        .orderBy("_is_own", *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        segments.withColumn("_is_own", lit(True))
        .unionByName(offsets, allowMissingColumns=True)
        .transform(_repartition_by_segment, segments)
        .withColumns({name: F.sum(name).over(running_window) for name in totals})
        .filter("_is_own")
        .drop(_SEGMENT_COLUMN, "_is_own")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add a 1-based row number per group. `order_by` must uniquely order the rows of each group."""
    return with_running_totals(df, keys, order_by, {output_column: lit(1)})


def with_lag_and_lead(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add the lag (`previous`) and lead (`following`) of a non-null `value`, sorted ascending by `order_by`."""
    segments = _range_partition(df, keys, order_by)
    endpoints = segments.groupBy(_SEGMENT_COLUMN, *keys).agg(
        min_by(value, struct(*order_by)).alias("head"),
        max_by(value, struct(*order_by)).alias("tail"),
    )
    cross_segment_window = Window.partitionBy(*keys).orderBy(_SEGMENT_COLUMN)
    join_key = struct(_SEGMENT_COLUMN, *keys)
    boundary_values = endpoints.select(
        join_key.alias("_part"),
        lag("tail").over(cross_segment_window).alias("_before"),
        lead("head").over(cross_segment_window).alias("_after"),
    ).dropna(how="all", subset=["_before", "_after"])

    segment_window = Window.partitionBy(_SEGMENT_COLUMN, *keys).orderBy(*order_by)
    joined = segments.join(broadcast(boundary_values), join_key == col("_part"), "left")
    return _repartition_by_segment(joined, segments).select(
        *df.columns,
        coalesce(lag(value).over(segment_window), "_before").alias("previous"),
        coalesce(lead(value).over(segment_window), "_after").alias("following"),
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # Range bounds are resampled for every job, so checkpoint the result to keep them stable across reads.
    return checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _SEGMENT_COLUMN, spark_partition_id()
        )
    )


def _repartition_by_segment(rows: DataFrame, segments: DataFrame) -> DataFrame:
    # The window's default hash partitioning would assign several segments to the same task.
    return rows.repartitionById(
        max(segments.rdd.getNumPartitions(), 1), _SEGMENT_COLUMN
    )
