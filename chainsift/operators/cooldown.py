"""Per-key rate limiting: an event passes only if a full cooldown has elapsed since the last passed event.

Each decision depends on the previous one, so window functions and fixed time windows cannot reproduce it.
Regular keys use a sequential scan of their sorted timestamps. Hot keys are split, with identical results:

1. The cooldown is divided into `_NUM_BUCKETS` time slots. Slots a whole number of cooldowns apart form a
   bucket (the `lane` column).
2. After a pass, the cooldown expires in the same bucket. The next pass is either an event in that slot
   or the first event of some later slot.
3. Each bucket therefore independently computes, for the first event of every slot, the run of passes that
   would follow within the bucket, and emits only the run's start and end.
4. These runs are scanned sequentially per key. Their number is bounded by the time range, not the event count.
5. Each bucket expands the selected runs into individual passes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)

from chainsift.errors import InvalidSettingsError
from chainsift.functions.clock import MICROS_PER_SECOND
from chainsift.operators.rows import first_per_key
from chainsift.operators.skew import lookup_join, split_hot_keys

_NUM_BUCKETS = 100

# Pickle this module by value so executors can run its Arrow UDFs without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_pass_times(
    events: DataFrame, keys: Sequence[str], time_col: str, cooldown_seconds: int
) -> DataFrame:
    """Return the keys and timestamp of each passed event. Keys must not be null, and `events` is read more than once."""
    if cooldown_seconds < 1:
        raise InvalidSettingsError("the cooldown must be at least one second")
    cooldown_us = cooldown_seconds * MICROS_PER_SECOND
    regular_events, hot_events = split_hot_keys(
        events.select(*keys, unix_micros(time_col).alias("start")), keys
    )
    passes = _walk(regular_events.withColumn("end", col("start")), keys, cooldown_us)
    if hot_events is not None:
        passes = passes.unionByName(
            _compute_passes_by_bucket(hot_events.distinct(), keys, cooldown_us)
        )
    return passes.select(*keys, timestamp_micros("start").alias(time_col))


def rate_limit_events(
    events: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    cooldown_seconds: int,
) -> DataFrame:
    """Return the events that pass the rate limit. `order_cols` is the timestamp column followed by tie-breakers."""
    join_keys = [*keys, order_cols[0]]
    passes = compute_pass_times(events, keys, order_cols[0], cooldown_seconds)
    return first_per_key(events, join_keys, order_cols[1:]).join(
        passes, join_keys, "left_semi"
    )


def filter_outside_cooldown(
    events: DataFrame,
    passes: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    cooldown_seconds: int,
) -> DataFrame:
    """Keep events at least one cooldown before or after every `passed_at` for their key in `passes`."""
    cooldown_us = cooldown_seconds * MICROS_PER_SECOND
    event_us = unix_micros(order_cols[0])
    passed_at_us = unix_micros("passed_at")
    period = floor(passed_at_us / cooldown_us)
    passes_by_period = (
        passes.withColumn("_period", explode(sequence(period - 1, period + 1)))
        .groupBy(*keys, "_period")
        .agg(collect_set(passed_at_us).alias("_passes"))
    )
    in_cooldown = exists(
        "_passes", lambda pass_us: F.abs(event_us - pass_us) < cooldown_us
    )
    joined = lookup_join(
        events.withColumn("_period", floor(event_us / cooldown_us)),
        passes_by_period,
        [*keys, "_period"],
        order_cols[-1],
    )
    return joined.filter(~in_cooldown.eqNullSafe(True)).select(*events.columns)


def with_cooldown_status(
    events: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    cooldown_seconds: int,
) -> DataFrame:
    """Add `passed` and `last_passed_at`, the time of the key's latest pass at or before each event."""
    cooldown_us = cooldown_seconds * MICROS_PER_SECOND
    event_us = unix_micros(order_cols[0])
    period_start = event_us - pmod(event_us, lit(cooldown_us))

    # A cooldown spans the rest of its own period and part of the next, so each period collects at most two passes.
    passes_by_period = (
        rate_limit_events(
            events.select(*keys, *order_cols), keys, order_cols, cooldown_seconds
        )
        .withColumn("_period", explode(array(period_start, period_start + cooldown_us)))
        .groupBy(*keys, "_period")
        .agg(collect_list(struct(*order_cols)).alias("_passes"))
    )
    latest_pass = array_max(
        F.filter("_passes", lambda passed: passed[order_cols[0]] <= col(order_cols[0]))
    )
    return (
        lookup_join(
            events.withColumn("_period", period_start),
            passes_by_period,
            [*keys, "_period"],
            spread_by=order_cols[-1],
        )
        .withColumns(
            {
                "passed": latest_pass == struct(*order_cols),
                "last_passed_at": latest_pass[order_cols[0]],
            }
        )
        .drop("_period", "_passes")
    )


def _walk(runs: DataFrame, keys: Sequence[str], cooldown_us: int) -> DataFrame:
    """Scan runs in order per key, selecting each `start` at least one cooldown after the last selected run's `end`."""

    def select_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cooldown_end = 0
        for batch in batches:
            selected_indices = []
            rows = zip(
                *(
                    batch[name].to_numpy().tolist()
                    for name in ("_place", "start", "end")
                )
            )
            for index, (row_number, start, end) in enumerate(rows):
                if row_number == 1 or start >= cooldown_end:
                    selected_indices.append(index)
                    cooldown_end = end + cooldown_us
            yield batch.select([*keys, "start"]).take(
                np.array(selected_indices, np.int64)
            )

    numbered_runs = runs.withColumn(
        "_place", F.row_number().over(Window.partitionBy(*keys).orderBy("start"))
    )
    return numbered_runs.sortWithinPartitions(*keys, "start").mapInArrow(
        select_runs, runs.select(*keys, "start").schema
    )


def _compute_passes_by_bucket(
    event_times: DataFrame, keys: Sequence[str], cooldown_us: int
) -> DataFrame:
    slot_us = cooldown_us // _NUM_BUCKETS
    bucket = floor(pmod("start", lit(cooldown_us)) / slot_us)
    bucketed = event_times.withColumn("lane", bucket)

    def build_keyed_table(group: pa.Table, **columns: np.ndarray) -> pa.Table:
        repeated_keys = group.select(keys).take(
            np.zeros(len(columns["start"]), dtype=np.int64)
        )
        return pa.table({**dict(zip(keys, repeated_keys.columns)), **columns})

    def find_runs(group: pa.Table) -> pa.Table:
        timestamps = np.sort(group["start"].to_numpy())
        end_indices = _find_next_pass_indices(timestamps, cooldown_us, slot_us)
        while not np.array_equal(
            next_end_indices := end_indices[end_indices], end_indices
        ):
            end_indices = next_end_indices
        start_indices = np.unique(timestamps // slot_us, return_index=True)[1]
        return build_keyed_table(
            group,
            start=timestamps[start_indices],
            end=timestamps[end_indices[start_indices]],
        )

    def expand_runs(group: pa.Table, selected_runs: pa.Table) -> pa.Table:
        timestamps = np.sort(group["start"].to_numpy())
        next_indices = _find_next_pass_indices(timestamps, cooldown_us, slot_us)
        passed_mask = np.zeros(len(timestamps), dtype=bool)
        indices = np.searchsorted(timestamps, selected_runs["start"].to_numpy())
        while (indices := indices[~passed_mask[indices]]).size:
            passed_mask[indices] = True
            indices = next_indices[indices]
        return build_keyed_table(group, start=timestamps[passed_mask])

    run_schema = event_times.withColumn("end", col("start")).schema
    selected_runs = _walk(
        bucketed.groupBy(*keys, "lane").applyInArrow(find_runs, run_schema),
        keys,
        cooldown_us,
    )
    selected_runs = selected_runs.withColumn("lane", bucket).toDF(*bucketed.columns)
    return (
        bucketed.groupBy(*keys, "lane")
        .cogroup(selected_runs.groupBy(*keys, "lane"))
        .applyInArrow(expand_runs, event_times.schema)
    )


def _find_next_pass_indices(
    timestamps: np.ndarray, cooldown_us: int, slot_us: int
) -> np.ndarray:
    """Return the index of the next pass for each of a bucket's sorted timestamps.

    A timestamp maps to its own index if there is no next pass in the slot where its cooldown expires.
    """
    cooldown_ends = timestamps + cooldown_us
    next_indices = np.minimum(
        np.searchsorted(timestamps, cooldown_ends), len(timestamps) - 1
    )
    in_expiry_slot = (timestamps[next_indices] >= cooldown_ends) & (
        timestamps[next_indices] // slot_us == cooldown_ends // slot_us
    )
    return np.where(in_expiry_slot, next_indices, np.arange(len(timestamps)))
