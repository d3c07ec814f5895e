"""Tests for table storage, the journal and scratch space, focusing on job and task failures."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from slicehouse.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    scratch_scope,
    get_shared_folder,
)
from slicehouse.sources import files
from slicehouse.sources.journal import TableChange, append, upsert
from slicehouse.sources.schemas import BIGINT, DATE, STRING, schema
from slicehouse.sources.tables import (
    PartitionedTable,
    Table,
    partition_by_day,
    partition_by_month,
)
from tests.support import (
    to_multiset,
    counted_reads,
    list_data_files,
    create_df,
    march,
    stopped_at,
    values,
)

NOTES_SCHEMA = schema(id=BIGINT, day=DATE, text=STRING)
OLD_ROWS = [(1, march(1), "old"), (2, march(2), "old"), (3, march(3), "old")]
NEW_ROWS = [(4, march(1), "new")]


@pytest.fixture
def daily(spark, warehouse) -> PartitionedTable:
    table = warehouse.partitioned_table(
        "test.daily", NOTES_SCHEMA, partition_by_day("day"), ["id"]
    )
    table.append(create_df(spark, NOTES_SCHEMA, OLD_ROWS))
    return table


def fail_first_attempt(df):
    """Wrap `df` so that each task's first attempt fails after emitting all of its rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("task lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_overwrite_removes_all_existing_partitions(spark, daily):
    daily.overwrite(create_df(spark, NOTES_SCHEMA, NEW_ROWS))
    assert to_multiset(daily.read()) == to_multiset(NEW_ROWS)


def test_dropped_partition_is_not_listed_until_repopulated(spark, daily):
    daily.clear([march(1), march(2)])
    assert (
        daily.partitions() == ["2022-03-03"] and len(list_data_files(daily.path)) == 1
    )

    daily.append(create_df(spark, NOTES_SCHEMA, NEW_ROWS))
    assert daily.partitions() == ["2022-03-01", "2022-03-03"]
    daily.truncate()
    assert daily.partitions() == [] and daily.read().isEmpty()


def test_skewed_partition_of_identical_rows_is_written_by_multiple_tasks(
    spark, daily, as_if_large
):
    day_expr = "date_add(DATE '2022-01-01', int(if(id % 3 = 0, 0, id % 100))) AS day"
    daily.overwrite(
        spark.range(0, 300_000, 1, 16).selectExpr("1 AS id", day_expr, "'same' AS text")
    )

    rows_per_file = daily.read().groupBy("day", F.input_file_name()).count().collect()
    assert max(file["count"] for file in rows_per_file) < 50_000
    assert sum(file.day > date(2022, 1, 1) for file in rows_per_file) == 99


def test_append_with_known_sizes_scans_once_and_splits_large_partitions(
    spark, daily, as_if_large
):
    day_expr = "date_add(DATE '2021-01-01', int(if(id % 3 = 0, 0, id % 100))) AS day"
    df = spark.range(0, 300_000, 1, 16).selectExpr(
        "1 AS id", day_expr, "'same' AS text"
    )
    partition_sizes = daily.partitions_of(df.groupBy("day").count(), weight="count")
    assert partition_sizes == daily.partitions_of(df)

    with counted_reads(spark) as rows_read:
        daily.append(df, partition_sizes)
    rows_per_file = values(daily.read().groupBy(F.input_file_name()).count(), "count")
    assert (
        rows_read == [300_000]
        and sum(rows_per_file) == 300_000 + len(OLD_ROWS)
        and max(rows_per_file) < 50_000
    )


def test_failed_replace_preserves_existing_rows(spark, daily):
    failing_df = spark.range(1).select(
        "id", F.lit(march(1)), F.raise_error("unreadable")
    )
    with pytest.raises(Exception, match="unreadable"):
        daily.replace(failing_df.toDF(*NOTES_SCHEMA.names), [march(1), march(2)])
    assert to_multiset(daily.read()) == to_multiset(OLD_ROWS)


def test_task_retries_do_not_duplicate_rows_or_inflate_metrics(spark, warehouse):
    monthly = warehouse.partitioned_table(
        "test.monthly", NOTES_SCHEMA, partition_by_month("month", "day")
    )
    df = fail_first_attempt(create_df(spark, NOTES_SCHEMA, OLD_ROWS))

    assert monthly.replace(df, []) == len(OLD_ROWS)
    assert to_multiset(monthly.read()) == to_multiset(OLD_ROWS)
    materialized_df, metrics = materialize_with_metrics(df, count=F.count("*"))
    assert (to_multiset(materialized_df), metrics) == (
        to_multiset(OLD_ROWS),
        {"count": len(OLD_ROWS)},
    )


def test_upsert_moves_replaces_and_deletes_within_its_partitions(
    spark, warehouse, daily
):
    untouched_files = {
        name for name in list_data_files(daily.path) if "2022-03-03" in name
    }
    updates_df = create_df(spark, NOTES_SCHEMA, [(1, march(4), "moved")])
    partitions = ["2022-03-01", "2022-03-02", "2022-03-04"]

    warehouse.journal("test", daily).commit(
        upsert(daily, updates_df, partitions, F.col("id") == 2)
    )

    assert to_multiset(daily.read()) == to_multiset(
        [(1, march(4), "moved"), OLD_ROWS[2]]
    )
    assert untouched_files < list_data_files(daily.path)


@pytest.mark.parametrize(
    "owner, step, call, takes_effect",
    [
        (Table, "write_aside", 1, False),
        (files, "write_text", 1, False),
        (PartitionedTable, "clear", 1, True),
        (files, "write_text", 2, True),
        (files, "move_data_files", 1, True),
        (files, "move_data_files", 2, True),
        (files, "write_text", 3, True),
    ],
)
def test_interrupted_commit_is_atomic(
    spark, warehouse, daily, owner, step, call, takes_effect
):
    unpartitioned = warehouse.table("test.plain", NOTES_SCHEMA, ["id"])
    new_df = create_df(spark, NOTES_SCHEMA, NEW_ROWS)
    changes = TableChange(daily, new_df, ["2022-03-01", "2022-03-02"]), append(
        unpartitioned, new_df
    )
    with stopped_at(owner, step, call):
        warehouse.journal("test", daily, unpartitioned).commit(*changes, done=True)

    metadata = warehouse.journal("test", daily, unpartitioned).notes
    expected = (
        ([*NEW_ROWS, OLD_ROWS[2]], NEW_ROWS, {"done": True})
        if takes_effect
        else (OLD_ROWS, [], {})
    )
    assert (to_multiset(daily.read()), to_multiset(unpartitioned.read()), metadata) == (
        to_multiset(expected[0]),
        to_multiset(expected[1]),
        expected[2],
    )


@pytest.mark.parametrize("entry", ["prepared", "emptied", "applied"])
def test_journal_recovers_from_truncated_entry(spark, warehouse, daily, entry):
    warehouse.journal("test", daily).commit(
        TableChange(daily, create_df(spark, NOTES_SCHEMA, NEW_ROWS)), done=True
    )
    Path(warehouse.path("journal.test")).joinpath(f"{entry}.json").write_text('{"numb')

    assert warehouse.journal("test", daily).notes == {"done": True}
    assert to_multiset(daily.read()) == to_multiset(NEW_ROWS)


@pytest.mark.parametrize("name", ["products", "a.b.c", "stg./etc", "stg.", "../x.y"])
def test_warehouse_rejects_malformed_table_names_and_path_traversal(warehouse, name):
    with pytest.raises(ValueError, match="layer.table"):
        warehouse.path(name)


def test_scratch_scope_removes_only_files_created_in_scope(spark):
    def create_scratch_file():
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    unscoped_file = create_scratch_file()
    with scratch_scope(spark):
        scoped_file = create_scratch_file()

    assert scoped_file.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert unscoped_file.exists() and not scoped_file.exists()


def test_release_removes_only_materialized_data(spark, daily):
    materialized_df = materialize(daily.read())
    path = Path(urlparse(materialized_df.inputFiles()[0]).path)
    release(materialized_df)
    with pytest.raises(KeyError):
        release(daily.read())
    assert not path.exists() and to_multiset(daily.read()) == to_multiset(OLD_ROWS)


def test_cluster_without_checkpoint_dir_raises():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
