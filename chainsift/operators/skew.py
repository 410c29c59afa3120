"""Hot key detection and skew-aware joins.

An exchange wallet or a popular contract can account for a third of all rows. Two Spark settings control
how such keys are handled. They affect query plans, never results:

- `spark.chainsift.hotKeyRows`: a key with more rows than this is split across multiple tasks.
- `spark.chainsift.broadcastRows`: a lookup table with at most this many rows is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from chainsift.session import checkpoint

HOT_KEY_ROWS = "spark.chainsift.hotKeyRows"
BROADCAST_ROWS = "spark.chainsift.broadcastRows"
_DEFAULTS = {HOT_KEY_ROWS: 50_000, BROADCAST_ROWS: 200_000}

_MAX_SALTS = 4_096


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys and their row `count`, ready to join, or None if there are none."""
    return filter_hot_keys(df.groupBy(*keys).count())


def filter_hot_keys(key_counts: DataFrame) -> DataFrame | None:
    """Return the hot keys as in `find_hot_keys`, using a precomputed `count` per key."""
    hot_keys = checkpoint(
        key_counts.filter(col("count") > _get_row_threshold(key_counts, HOT_KEY_ROWS))
    )
    hot_key_count = hot_keys.count()
    return broadcast_if_small(hot_keys, hot_key_count) if hot_key_count else None


def is_hot(df: DataFrame, row_count: int) -> bool:
    """Return whether `row_count` exceeds the hot key threshold of the DataFrame's session."""
    return row_count > _get_row_threshold(df, HOT_KEY_ROWS)


def can_broadcast(df: DataFrame, row_count: int) -> bool:
    """Return whether `row_count` is within the broadcast threshold of the DataFrame's session."""
    return row_count <= _get_row_threshold(df, BROADCAST_ROWS)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count`, an upper bound on the size of `df`, is within the broadcast threshold."""
    return broadcast(df) if can_broadcast(df, row_count) else df


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into non-hot rows and hot rows (None if no key is hot). Keys must not be null."""
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df, None
    return df.join(hot_keys, list(keys), "left_anti"), df.join(
        hot_keys, list(keys), "left_semi"
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    *,
    lookup_rows: int | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table with possibly skewed keys to a lookup table with few rows per key.

    The lookup is checkpointed and counted, unless `lookup_rows` gives an upper bound on its size. A small
    lookup is broadcast. Otherwise, fact rows with hot keys are salted by a hash of the `spread_by`
    column, and the matching lookup rows are replicated for each salt. Pass `key_counts` if the `count` of
    fact rows per key is available more cheaply than by aggregating `facts`. `how` can be any join type that
    drops unmatched lookup rows.
    """
    if lookup_rows is None:
        lookup = checkpoint(lookup)
        lookup_rows = lookup.count()
    if can_broadcast(facts, lookup_rows):
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, spread_by, how, key_counts=key_counts)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    *,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join as in `lookup_join` but with no broadcast hint, for lookups whose row count does not bound their size."""
    hot_keys = (
        find_hot_keys(facts, keys)
        if key_counts is None
        else filter_hot_keys(key_counts)
    )
    if hot_keys is None:
        return facts.join(lookup, list(keys), how)

    salt_count = least(
        ceil(col("count") / _get_row_threshold(facts, HOT_KEY_ROWS)), lit(_MAX_SALTS)
    )
    hot_keys = hot_keys.select(
        struct(*keys).alias("_hot_key"), salt_count.alias("_salts")
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        # Struct comparison treats null fields as equal, so a hot null key is salted like any other key.
        return (
            df.join(hot_keys, struct(*keys) == col("_hot_key"), "left")
            .fillna({"_salts": 1})
            .drop("_hot_key")
        )

    salted_facts = with_salt_count(facts).withColumn(
        "_salt", pmod(xxhash64(spread_by), col("_salts"))
    )
    replicated_lookup = with_salt_count(lookup).withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    )
    return (
        salted_facts.drop("_salts")
        .join(replicated_lookup.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def semi_join_stored(
    stored: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large stored table whose key appears in `keys_df`.

    A small key set, such as a micro-batch, is broadcast so that the table is scanned without a shuffle.
    """
    keys_df = checkpoint(keys_df.select(*keys).distinct())
    return stored.join(
        broadcast_if_small(keys_df, keys_df.count()), list(keys), "left_semi"
    )


def anti_join_stored(
    df: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is missing from a large stored table. Expects `df` to be unique by key."""
    df = checkpoint(df)
    return df.join(
        semi_join_stored(stored.select(*keys), df, keys), list(keys), "left_anti"
    )


def _get_row_threshold(df: DataFrame, config_key: str) -> int:
    return int(df.sparkSession.conf.get(config_key, str(_DEFAULTS[config_key])))
