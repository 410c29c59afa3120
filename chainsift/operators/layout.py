"""Repartition transactions for a date-partitioned table, using a shuffle that downstream operations can reuse.

Spark's built-in rebalancing splits a large day at arbitrary rows, so any later grouping needs another shuffle.
This module buckets each day by hash instead, which keeps duplicates of a transaction in the same partition.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

from chainsift.functions.literals import literal_map
from chainsift.functions.signals import block_date
from chainsift.session import get_advisory_partition_bytes

# By default, a task buffers its shuffle output in memory only if it writes to more partitions than this.
_UNBUFFERED_PARTITIONS = 200


@dataclass(frozen=True)
class DayLayout:
    """Transaction row counts per day, and the row count of the largest block."""

    rows_by_day: dict[date | None, int]
    largest_block: int

    @classmethod
    def of(cls, transactions: DataFrame) -> DayLayout:
        """Compute the row counts in a single scan of two columns."""
        block_counts = transactions.groupBy(block_date(), "block_number").count()
        daily_stats = (
            block_counts.groupBy("block_date")
            .agg(F.sum("count").alias("rows"), F.max("count").alias("most"))
            .collect()
        )
        return cls(
            {day.block_date: day.rows for day in daily_stats},
            max((day.most for day in daily_stats), default=0),
        )

    def deal(self, df: DataFrame, row_bytes: int) -> DataFrame:
        """Add `block_date` and the bucket ID `_slice`, then repartition by `_slice`.

        Each day is split into buckets of the advisory partition size, and rows with a null timestamp form one bucket.
        Buckets share a partition only when there are more buckets than shuffle partitions.
        """
        spark = df.sparkSession
        target_bytes = get_advisory_partition_bytes(spark)
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        bucket_counts = {
            day: math.ceil(count * row_bytes / target_bytes)
            for day, count in self.rows_by_day.items()
            if day
        }
        ranges = {
            day: [offset, bucket_counts[day]]
            for day, offset in zip(
                bucket_counts, accumulate(bucket_counts.values(), initial=0)
            )
        }
        bucket_range = literal_map(ranges).cast("map<date, array<int>>")[block_date()]
        bucket_id = bucket_range[0] + pmod(xxhash64("hash"), bucket_range[1]).cast(
            "int"
        )
        n_partitions = min(
            sum(bucket_counts.values()) or 1,
            max(shuffle_partitions, _UNBUFFERED_PARTITIONS),
        )
        return df.select("*", block_date(), bucket_id.alias("_slice")).repartitionById(
            n_partitions, "_slice"
        )
