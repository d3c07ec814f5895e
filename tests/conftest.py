"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from slicehouse.scratch import scratch_scope
from slicehouse.session import build_session
from slicehouse.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_INPUT_SETTINGS, settings, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local SparkSession that retries a failed task once to mimic cluster retries.

    The session time zone observes daylight saving time to expose time-zone-dependent results.
    """
    test_settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("slicehouse-tests", "local[*,2]", test_settings)
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope(session):
        yield session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Simulate large inputs by disabling broadcast joins and partition coalescing."""
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return an empty warehouse in a temporary directory."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a dataset large enough to evaluate models and random sampling."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with nulls, duplicates, hot keys and extreme values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing an empty version of every table."""
    return write_tables(tmp_path_factory.mktemp("empty"))
