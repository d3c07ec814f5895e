"""Tests comparing each built-in query with its reference SQL on typical, edge-case and empty tables.

The edge-case tables run with large-input settings to exercise the query plans used on a cluster.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from slicehouse.queries import QUERIES
from slicehouse.statements import get_statement_path, read_statement
from tests.support import LARGE_INPUT_SETTINGS, assert_same_rows

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_statement_path(query).exists()
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
MAX_CONCURRENT_QUERIES = 6
DOCUMENTED_QUERIES = {
    name: (summary, columns)
    for name, summary, columns in re.findall(
        r"^\| `(\w+)` \| (.+) \| (.+) \|$",
        (Path(__file__).parents[1] / "docs" / "queries.md").read_text(),
        re.MULTILINE,
    )
}


def assert_documented_columns(name: str, result) -> None:
    schema = from_arrow_schema(result.schema, prefer_timestamp_ntz=True)
    actual_columns = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
    assert actual_columns == DOCUMENTED_QUERIES[name][1]


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' queries concurrently and yield futures keyed by query and dataset name."""
    large_input_spark = spark.newSession()
    for setting, value in LARGE_INPUT_SETTINGS.items():
        large_input_spark.conf.set(setting, value)

    def run_query(name: str, data_dir: str):
        return QUERIES[name](
            large_input_spark if data_dir == awkward_dir else spark, data_dir
        ).toArrow()

    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in request.session.items
        if test.module is request.module and "results" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        (name, tables): pool.submit(
            copy_context().run, run_query, name, request.getfixturevalue(tables)
        )
        for name, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, tables):
    result = results[name, tables].result()
    assert_documented_columns(name, result)
    assert_same_rows(
        result, read_statement(QUERIES[name]), request.getfixturevalue(tables)
    )
