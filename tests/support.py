"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from slicehouse.sources import schemas

SALES_TABLES = (
    "customers",
    "products",
    "currencies",
    "orders",
    "order_items",
    "payments",
)
TABLES = {
    **{f"src_{name}": schemas.SOURCE[name] for name in SALES_TABLES},
    **{
        f"stg_{name}": schemas.STAGED[name]
        for name in ("products", "customers", "orders")
    },
    "catalogue_records": schemas.CATALOGUE_RECORDS,
    "model_scores": schemas.MODEL_SCORES,
    "dds_products": schemas.PRODUCT_VERSION,
}
RUN_TIME = datetime(2022, 6, 1, 2)
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def march(day: int) -> date:
    """Return a date in March 2022, the month most tests use."""
    return date(2022, 3, day)


def march_at(day: int, *time_of_day: int) -> datetime:
    """Return a timestamp in March 2022, at midnight unless a time is given."""
    return datetime(2022, 3, day, *time_of_day)


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    spark_schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(spark_schema, rows), spark_schema)


def write_tables(data_dir: Path, **tables: Iterable) -> str:
    """Write every table to `data_dir` as Parquet, leaving unspecified tables empty."""
    for name, schema in TABLES.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(schema, tables.pop(name, [])), table_dir / "rows.parquet"
        )
    assert not tables, f"Unknown tables: {list(tables)}"
    return str(data_dir)


def _to_arrow_table(schema: StructType, rows: Iterable) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def to_multiset(rows: DataFrame | Iterable, *columns: str) -> Counter:
    """Return a multiset of row tuples, ignoring order but counting duplicates."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or "*").collect()
    return Counter(map(tuple, rows))


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values into a sorted list."""
    return sorted(value for (value,) in df.select(column).collect())


def sql(data_dir: str, query: str, **arrow_tables: pa.Table) -> list[tuple]:
    """Run `query` in DuckDB against the tables in `data_dir` and the named Arrow tables."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    for name, table in arrow_tables.items():
        connection.register(name, table)
    return connection.execute(query).fetchall()


def assert_same_rows(actual: pa.Table, query: str, data_dir: str) -> None:
    """Assert that `actual` has the same columns and rows as `query`, including duplicates."""
    expected_schema = sql(data_dir, f"DESCRIBE {query}")
    assert sorted(actual.column_names) == sorted(
        column[0] for column in expected_schema
    )
    columns = ", ".join(f'"{name}"' for name in actual.column_names)
    diff_query = f"""
        WITH expected AS MATERIALIZED (SELECT {columns} FROM ({query}))
        SELECT 'unexpected', CAST(r AS TEXT) FROM (FROM result EXCEPT ALL FROM expected) AS r
        UNION ALL
        SELECT 'missing', CAST(r AS TEXT) FROM (FROM expected EXCEPT ALL FROM result) AS r
    """
    diffs = sql(data_dir, diff_query, result=actual)
    assert not diffs, f"{len(diffs)} rows differ, such as {diffs[:3] + diffs[-3:]}"


def list_data_files(folder: str) -> set[str]:
    """List the Parquet files under `folder`. Spark's file names are unique, so rewrites change them."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


@contextmanager
def recorded_writes() -> Iterator[list[tuple[str, DataFrame]]]:
    """Record the path and DataFrame of each Parquet write in the block."""
    writes = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, *args, **kwargs):
        writes.append((path, writer._df))
        original_write(writer, path, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield writes


@contextmanager
def counted_shuffles(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that, on exit, holds the number of rows shuffled by the block's jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    total = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield total
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Long sessions evict skipped stages from the status store, but those shuffle no rows.
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    total.append(
        sum(store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages)
    )


@contextmanager
def counted_reads(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that, on exit, holds the block's input row count, including streaming reads."""
    jvm_sc, total = spark.sparkContext._jsc.sc(), []
    first_job = jvm_sc.dagScheduler().numTotalJobs()
    yield total
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    store = jvm_sc.statusStore()
    jobs = map(
        tracker.getJobInfo, range(first_job, jvm_sc.dagScheduler().numTotalJobs())
    )
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    total.append(sum(store.lastStageAttempt(stage).inputRecords() for stage in stages))


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Simulate a crash just before the block's `call`-th call to the function `name` of `owner`."""
    original, calls = getattr(owner, name), []

    def maybe_crash(*args, **kwargs):
        calls.append(args)
        if len(calls) == call:
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, maybe_crash), pytest.raises(
        Exception, match="by the test"
    ):
        yield
