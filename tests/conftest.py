"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from chainsift.session import build_session
from chainsift.sources.warehouse import Warehouse
from tests.support import LARGE_DATA_CONF, configured


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    }
    session = build_session("chainsift-tests", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def at_any_size(request, spark):
    """Run the test twice: with the query plans for small tables, and with those for large, skewed tables."""
    with configured(spark, LARGE_DATA_CONF if request.param == "as_if_large" else {}):
        yield
