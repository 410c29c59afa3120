"""Deduplication helpers. They use aggregation by default, so duplicates are combined map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import max_by, min_by, rank, row_number, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the `order_by` columns."""
    return _select_row_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by the `order_by` columns."""
    return _select_row_per_key(df, keys, order_by, max_by)


def deduplicate_by_hash(
    transactions: DataFrame, *columns: Column | str, sorted_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per transaction, with its hash and the given columns.

    Rows with the same hash are exact duplicates, so only the required columns have to be shuffled. If the output
    must be sorted and the input is already partitioned by one of the sort columns, pass them as `sorted_by` to
    deduplicate during that sort instead.
    """
    projected = transactions.select("hash", *columns)
    if not sorted_by:
        return projected.distinct()
    # Duplicates tie in this ordering, so row_number equals rank only for the first of them.
    window = Window.partitionBy(*sorted_by).orderBy(*projected.drop(*sorted_by).columns)
    is_first = row_number().over(window) == rank().over(window)
    return (
        projected.withColumn("_is_first", is_first).where("_is_first").drop("_is_first")
    )


def get_distinct_payments(transactions: DataFrame) -> DataFrame:
    """Return the timestamp, addresses, value, status and gas of each distinct transaction.

    The hash is dropped after deduplication, so identical output rows represent different transactions.
    """
    required_columns = [
        "block_timestamp",
        "from_address",
        "to_address",
        "value",
        "status",
        "gas_price",
        "gas_used",
    ]
    return deduplicate_by_hash(transactions, *required_columns).drop("hash")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    selected = df.groupBy(*keys).agg(
        agg_func(struct(*value_columns), struct(*order_by)).alias("_row")
    )
    return selected.select(*keys, "_row.*").select(*df.columns)
