"""Look up built-in queries and their equivalent SQL by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable, Iterator
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from chainsift.queries import (
    alerts,
    feed,
    ingestion,
    models,
    patterns,
    reports,
    wallets,
)

QUERY_MODULES = (ingestion, wallets, feed, alerts, models, reports, patterns)

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in queries, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_statements() -> dict[str, str]:
    """Return the DuckDB statement for each query that has a SQL file, keyed by query name."""
    return {
        name: build_statement(name)
        for name in get_all_queries()
        if name in _read_sql_files()
    }


def build_statement(name: str) -> str:
    """Build a query's equivalent DuckDB statement. It expects a UTC session with views named after the input tables.

    Each `.sql` file declares its dependencies in a `-- uses:` line; these are included as CTEs.
    """
    ctes = (
        f"{cte_name} AS (\n{_read_sql_files()[cte_name]})"
        for cte_name in dict.fromkeys(_parts(name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _parts(name: str) -> Iterator[str]:
    for line in _USES_PATTERN.findall(_read_sql_files()[name]):
        for dependency in line.split(", "):
            yield from _parts(dependency)
    yield name


@cache
def _read_sql_files() -> dict[str, str]:
    entries = (
        entry for module in QUERY_MODULES for entry in resources.files(module).iterdir()
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text()
        for entry in entries
        if entry.name.endswith(".sql")
    }
