"""Test helpers for comparing Spark results with DuckDB results or expected rows."""

from __future__ import annotations

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from chainsift.operators.skew import BROADCAST_ROWS, HOT_KEY_ROWS
from chainsift.sources.dataset import INPUT_SCHEMAS
from chainsift.sources.folders import Folder

# Force small test tables to use the query plans chosen for large, skewed data.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS: "5",
    BROADCAST_ROWS: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_duckdb_query(data_dir: Path, query: str) -> list[dict]:
    """Run a SQL query in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return [
            _normalize_value(row)
            for row in connection.sql(query).to_arrow_table().to_pylist()
        ]


def rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps converted to UTC."""
    return [_normalize_value(row) for row in df.toArrow().to_pylist()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    records = [
        tuple(row.values()) for row in rows(df.select(*columns) if columns else df)
    ]
    return sorted(records, key=_sort_key)


def collect_by_key(
    df: DataFrame, key_column: str, value_column: str | None = None
) -> dict:
    """Collect a dict mapping each key to its row, or to `value_column` if given. Keys must be unique."""
    records = rows(df)
    by_key = {
        row[key_column]: row[value_column] if value_column else row for row in records
    }
    assert len(by_key) == len(records), f"{key_column} repeats"
    return by_key


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order. Only floats are compared with a tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def assert_approx_percentile(estimate: int, values, percent: int, one_in: int) -> None:
    """Assert that `estimate` is in `values` and within `len(values) / one_in` ranks of the exact percentile."""
    sorted_values = sorted(values)
    rank = math.ceil(percent * len(sorted_values) / 100)
    rank_tolerance = math.ceil(len(sorted_values) / one_in)
    assert (
        estimate
        in sorted_values[max(rank - rank_tolerance - 1, 0) : rank + rank_tolerance]
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting the rows read from it across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def list_data_files(folder: Folder) -> set[tuple[Path, int]]:
    """Return the path and modification time of every Parquet file under `folder`."""
    return {
        (path, path.stat().st_mtime_ns) for path in Path(folder.path).rglob("*.parquet")
    }


def _normalize_value(value):
    if isinstance(value, dict):
        return {name: _normalize_value(item) for name, item in value.items()}
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def _sort_key(values) -> list:
    sortable_types = (bool, int, float, Decimal, str)
    return [
        (value is not None, value if isinstance(value, sortable_types) else str(value))
        for value in values
    ]


def _row_sort_key(row: dict) -> list:
    # Exclude floats from the sort key, since rounding differences could misalign the rows being compared.
    return _sort_key(
        None if isinstance(value, float) else value for value in row.values()
    )
