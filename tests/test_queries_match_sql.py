"""Tests that each query with a reference SQL statement returns the same rows in Spark and DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from chainsift.queries.catalog import get_all_queries, get_all_statements
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    configured,
    rows,
    run_duckdb_query,
)

QUERIES = get_all_queries()
STATEMENTS = get_all_statements()


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def results(request, spark, data_root, tmp_path_factory):
    """Yield futures for the Spark and DuckDB results of each selected query on one dataset.

    Queries run concurrently because small jobs spend most of their time waiting.
    """
    spark_conf = {}
    if request.param == "sample":
        data_dir = data_root / "sf0.01"
    elif request.param == "empty":
        data_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    else:
        data_dir = write_tables(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
        )
        spark_conf = LARGE_DATA_CONF | {"spark.sql.session.timeZone": "Asia/Kathmandu"}

    def run_on_both_engines(name):
        return rows(QUERIES[name](spark, str(data_dir))), run_duckdb_query(
            data_dir, STATEMENTS[name]
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with configured(spark, spark_conf), ThreadPoolExecutor(4) as pool:
        yield {
            case["name"]: pool.submit(run_on_both_engines, case["name"])
            for case in cases
            if case["results"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, name):
    assert_same_rows(*results[name].result())


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(STATEMENTS)))
def test_queries_without_reference_sql_return_no_rows_for_empty_tables(
    spark, tmp_path, name
):
    assert QUERIES[name](spark, str(write_tables(tmp_path, {}))).count() == 0
