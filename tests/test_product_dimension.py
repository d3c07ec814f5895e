"""Tests for the SCD Type 2 product dimension: daily loads, reruns, late-arriving data and crash recovery."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from slicehouse.dimensions import migration, products
from slicehouse.dimensions.products import ProductDimension
from slicehouse.dimensions.publishing import FolderReplica, publish
from slicehouse.dimensions.versions import compute_daily_growth
from slicehouse.sources.schemas import PRODUCT_VERSION, STAGED
from slicehouse.sources.tables import PartitionedTable
from slicehouse.sources.warehouse import Warehouse
from tests.support import (
    RUN_TIME,
    march_at,
    to_multiset,
    list_data_files,
    create_df,
    march,
    recorded_writes,
    stopped_at,
    values,
)

VERSION_COLUMNS = ("sk", "id", "name", "valid_from", "valid_to", "execution_date")


def row(product_id, name, day, updated=None, hour=1):
    """Build a staging row in the partition for `day`, last updated on `updated` (default: `day`)."""
    return {
        "id": product_id,
        "name": name,
        "last_update": march_at(updated or day, 12),
        "processed_dttm": march_at(day + 1, hour),
        "execution_date": march(day),
    }


HISTORY = [
    row(20, "desk", 1),
    row(10, "lamp", 1),
    row(10, "lamp", 2),
    row(5, "first copy", 2),
    row(5, "second copy", 2, hour=9),
    row(5, "second copy", 2, hour=9),
    row(10, None, 4, updated=2),
    row(20, "table", 4),
]
VERSIONS = [
    (1, 10, "lamp", march(1), march(1), march(1)),
    (1, 10, "lamp", march(2), march(1), march(2)),
    (1, 10, None, march(2), None, march(4)),
    (2, 20, "desk", march(1), march(3), march(1)),
    (2, 20, "table", march(4), None, march(4)),
    (3, 5, "second copy", march(2), None, march(2)),
]


@pytest.fixture
def staged(spark):
    return lambda *rows: create_df(spark, STAGED["products"], rows)


@pytest.fixture
def dimension(warehouse) -> ProductDimension:
    return ProductDimension(warehouse)


def stored(dimension, *columns):
    return to_multiset(dimension.table.read(), *columns or VERSION_COLUMNS)


def test_daily_loads_close_versions_and_preserve_surrogate_keys(dimension, staged):
    loads = [
        dimension.load_day(staged(*HISTORY), march(day), RUN_TIME)
        for day in (1, 2, 3, 4)
    ]

    assert stored(dimension) == to_multiset(VERSIONS)
    assert set(stored(dimension, "processed_dttm")) == {(RUN_TIME,)}
    assert [(load.inserted, load.closed) for load in loads] == [
        (2, 0),
        (2, 1),
        (0, 0),
        (2, 2),
    ]
    assert to_multiset(loads[1].repeated_ids) == to_multiset([(5, 3)])


def test_rebuild_matches_daily_loads_and_overwrites_existing_rows(dimension, staged):
    dimension.rebuild(staged(row(99, "gone", 9)), RUN_TIME)
    dimension.rebuild(staged(*HISTORY), RUN_TIME)
    assert stored(dimension) == to_multiset(VERSIONS)
    assert (dimension.last_key, dimension.last_day) == (3, march(4))


def test_rerun_does_not_reopen_versions_or_reuse_surrogate_keys(dimension, staged):
    initial_df = staged(
        row(1, "a", 1), row(2, "b", 1), *(row(i, "x", 5) for i in (1, 2, 3))
    )
    dimension.rebuild(initial_df, RUN_TIME)

    load = dimension.load_day(
        staged(row(1, "y", 5, updated=7), row(3, "y", 5)), march(5), RUN_TIME
    )

    assert (load.deleted, load.inserted, load.closed) == (3, 2, 0)
    assert stored(dimension) == to_multiset(
        [
            (1, 1, "a", march(1), march(4), march(1)),
            (1, 1, "y", march(7), None, march(5)),
            (2, 2, "b", march(1), march(4), march(1)),
            (4, 3, "y", march(5), None, march(5)),
        ]
    )


def test_rerun_of_past_day_closes_later_version(dimension, staged):
    history_df = staged(row(1, "a", 2), row(1, "b", 3))
    dimension.rebuild(history_df, RUN_TIME)
    dimension.load_day(history_df, march(2), RUN_TIME)
    assert stored(dimension, "sk", "name", "valid_to") == to_multiset(
        [(1, "a", None), (1, "b", march(1))]
    )
    assert dimension.last_day == march(3)


def test_matching_all_versions_doubles_product_row_count(dimension, staged):
    history_df = staged(*(row(1, "a", day) for day in (1, 2, 3, 4)))
    row_counts = []
    for day in (1, 2, 3, 4):
        dimension.load_day_matching_all_versions(history_df, march(day), RUN_TIME)
        row_counts.append(dimension.table.read().count())
    assert row_counts == [1, 2, 4, 8]
    assert stored(dimension, "sk", "valid_to")[1, None] == 4


def test_migration_preserves_surrogate_keys_and_drops_duplicates(
    spark, warehouse, staged
):
    def make_version(sk, day, valid_to):
        dates = {
            "valid_from": march(day),
            "valid_to": valid_to,
            "execution_date": march(day),
        }
        return {"sk": sk, "id": 1, "name": "a", **dates}

    legacy_rows = [
        make_version(sk, *period)
        for sk in (40, 41)
        for period in [(1, None), (2, march(9))]
    ]
    result = migration.migrate_legacy_dimension(
        create_df(spark, PRODUCT_VERSION, legacy_rows * 2), warehouse
    )
    assert (result.rows_dropped, to_multiset(result.retired_keys)) == (
        6,
        {(1, 41, 40): 1},
    )

    dimension = ProductDimension(warehouse)
    dimension.load_day(staged(row(1, "b", 5), row(2, "new", 5)), march(5), RUN_TIME)

    assert stored(dimension, "sk", "name", "valid_to") == to_multiset(
        [(40, "a", march(1)), (40, "a", march(4)), (40, "b", None), (42, "new", None)]
    )


def test_state_is_recovered_from_table_when_journal_is_missing(
    spark, dimension, staged
):
    dimension.rebuild(staged(*HISTORY), RUN_TIME)
    scratch_warehouse = Warehouse.scratch(spark)
    products.dimension_table(scratch_warehouse).append(dimension.table.read())

    recovered = ProductDimension(scratch_warehouse)
    assert (recovered.last_key, recovered.last_day) == (3, march(4))


def test_merge_is_idempotent_and_handles_out_of_order_rows(
    dimension, staged, as_if_large
):
    keys = set()
    for batch_indices in ([6, 3], [1, 7, 4], [2, 0, 5, 3, 6]):
        dimension.merge(staged(*(HISTORY[n] for n in batch_indices)), RUN_TIME)
        keys |= set(stored(dimension, "id", "sk"))

    assert stored(dimension, *VERSION_COLUMNS[1:]) == to_multiset(
        version[1:] for version in VERSIONS
    )
    assert keys == {(5, 1), (10, 2), (20, 3)}
    assert dimension.merge(staged(*HISTORY), RUN_TIME).isEmpty()


def test_merge_moves_version_between_partitions_when_end_month_changes(
    dimension, staged
):
    may_row = {**row(1, "c", 9), "last_update": datetime(2022, 5, 9)}
    dimension.rebuild(staged(row(1, "a", 1), may_row), RUN_TIME)
    dimension.merge(staged(row(1, "b", 5)), RUN_TIME)
    assert stored(dimension, "name", "valid_to") == to_multiset(
        [("a", march(4)), ("b", date(2022, 5, 8)), ("c", None)]
    )


def test_advance_resumes_after_crash_without_reloading_days(
    warehouse, dimension, staged
):
    with stopped_at(ProductDimension, "merge", call=2):
        dimension.advance(staged(*HISTORY), RUN_TIME, days_per_commit=1)

    restarted = ProductDimension(warehouse)
    assert restarted.advance(staged(*HISTORY), RUN_TIME) == [march(2), march(4)]
    assert restarted.advance(staged(*HISTORY), RUN_TIME) == []
    assert stored(restarted) == to_multiset(VERSIONS)


def test_restart_completes_interrupted_load_and_restores_lost_partition(
    warehouse, dimension, staged
):
    history_df = staged(*HISTORY)
    dimension.rebuild(history_df.filter(F.col("execution_date") < march(4)), RUN_TIME)
    with stopped_at(PartitionedTable, "clear"):
        dimension.load_day(history_df, march(4), RUN_TIME)
    dimension.table.clear(["open"])

    restarted = ProductDimension(warehouse)
    assert stored(restarted) == to_multiset(VERSIONS)
    assert restarted.last_day == march(4)


def test_interrupted_rebuild_blocks_daily_loads(warehouse, dimension, staged):
    with stopped_at(PartitionedTable, "overwrite"):
        dimension.rebuild(staged(*HISTORY), RUN_TIME)
    with pytest.raises(RuntimeError, match="rebuild"):
        ProductDimension(warehouse).load_day(staged(*HISTORY), march(4), RUN_TIME)


def test_deleted_product_is_closed_once_and_keeps_surrogate_key_when_relisted(
    spark, dimension, staged
):
    dimension.rebuild(staged(*HISTORY), RUN_TIME)
    source_df = create_df(spark, "id bigint", [(5,), (10,), (77,)])

    assert to_multiset(
        dimension.close_deleted(source_df, march(9)), "id", "valid_to"
    ) == to_multiset([(20, march(8))])
    assert dimension.close_deleted(source_df, march(10)).isEmpty()
    assert to_multiset(VERSIONS) - stored(dimension) == to_multiset([VERSIONS[4]])

    relisted = dimension.load_day(staged(row(20, "table", 12)), march(12), RUN_TIME)
    assert values(relisted.changes, "sk") == [2]


def test_daily_load_does_not_rewrite_earlier_month_partitions(dimension, staged):
    january_rows = [
        {**row(1, "a", day), "last_update": datetime(2022, 1, day)} for day in (2, 3)
    ]
    dimension.rebuild(staged(*january_rows), RUN_TIME)
    january_files = {
        name for name in list_data_files(dimension.table.path) if "2022-01" in name
    }

    dimension.load_day(staged(row(1, "b", 9)), march(9), RUN_TIME)

    assert january_files and january_files < list_data_files(dimension.table.path)


@pytest.mark.parametrize("how", ["load_day", "merge"])
def test_incremental_load_reads_only_open_partition_and_writes_each_version_once(
    warehouse, staged, how
):
    dimension = ProductDimension(warehouse)
    dimension.rebuild(staged(*HISTORY), RUN_TIME)
    batch_df = staged(row(10, "lamp", 9), row(11, "new", 9))

    with recorded_writes() as writes:
        if how == "merge":
            dimension.merge(batch_df, RUN_TIME)
        else:
            dimension.load_day(batch_df, march(9), RUN_TIME)

    scanned_files = {
        path for _, df in writes for path in df.inputFiles() if "ended_in=" in path
    }
    assert scanned_files and all("ended_in=open" in path for path in scanned_files)
    warehouse_writes = [df for path, df in writes if path.startswith(warehouse.root)]
    assert sum("valid_from" in df.columns for df in warehouse_writes) == 1
    assert stored(dimension, "sk", "valid_to")[1, march(8)] == 1


def test_product_keeps_surrogate_key_after_rerun_removes_open_version(
    dimension, staged
):
    dimension.rebuild(staged(row(7, "a", 1), row(7, "b", 2), row(8, "c", 2)), RUN_TIME)
    dimension.load_day(staged(), march(2), RUN_TIME)
    next_load = dimension.load_day(
        staged(row(7, "d", 3), row(8, "e", 3)), march(3), RUN_TIME
    )
    assert to_multiset(next_load.changes, "id", "sk") == to_multiset([(7, 1), (8, 3)])


def test_daily_growth_counts_versions_as_closed_only_when_valid_to_is_set(
    dimension, staged
):
    dimension.rebuild(staged(*HISTORY), RUN_TIME)
    versions_df = dimension.table.read()
    assert to_multiset(compute_daily_growth(versions_df)) == to_multiset(
        [
            (march(1), 2, 0, 2, 2, 2),
            (march(2), 2, 1, 1, 4, 3),
            (march(4), 2, 2, 0, 6, 3),
        ]
    )
    all_open_growth_df = compute_daily_growth(
        versions_df.withColumn("valid_to", F.lit(None).cast("date"))
    )
    assert to_multiset(all_open_growth_df, "closed", "open_rows") == to_multiset(
        [(0, 2), (0, 4), (0, 6)]
    )


def test_rollback_recovers_from_crash_and_reload_preserves_surrogate_keys(
    warehouse, staged
):
    ProductDimension(warehouse).rebuild(staged(*HISTORY), RUN_TIME)
    with stopped_at(PartitionedTable, "move_in"):
        ProductDimension(warehouse).roll_back(march(1))

    dimension = ProductDimension(warehouse)
    assert stored(dimension, "name", "valid_to") == to_multiset(
        [("lamp", None), ("desk", None)]
    )
    assert dimension.roll_back(march(1)).isEmpty()
    assert dimension.advance(staged(*HISTORY, row(1, "new", 2)), RUN_TIME) == [
        march(2),
        march(4),
    ]
    assert stored(dimension) == to_multiset(
        [*VERSIONS, (4, 1, "new", march(2), None, march(2))]
    )


def test_replica_matches_dimension_after_interrupted_publish(
    warehouse, dimension, staged
):
    dimension.rebuild(staged(*HISTORY), RUN_TIME)
    publish(dimension.table.read(), FolderReplica(warehouse))
    dimension.roll_back(march(2))
    with stopped_at(PartitionedTable, "move_in"):
        publish(dimension.table.read(), FolderReplica(warehouse))

    replica = FolderReplica(warehouse)
    assert to_multiset(replica.read()) == stored(dimension, *PRODUCT_VERSION.names)
    assert publish(dimension.table.read(), replica).isEmpty()


def test_migration_check_reports_first_mismatch_per_product(spark, staged):
    def make_row(product_id, name="a", valid_to=None, sk=1):
        return sk, product_id, name, None, None, march(1), valid_to, RUN_TIME, march(1)

    rows = [
        make_row(1),
        make_row(2),
        make_row(2, sk=2),
        make_row(3),
        make_row(3, valid_to=march(1)),
        make_row(4),
        make_row(6),
    ]
    legacy_df = create_df(spark, PRODUCT_VERSION, [*rows, make_row(4, None, march(1))])
    comparison_df = migration.compare_with_staging(
        legacy_df, staged(*(row(i, "a", 1) for i in range(1, 6)))
    )
    assert sorted(
        to_multiset(comparison_df, "id", "status", "old_rows", "old_keys")
    ) == [
        (1, "match", 1, 1),
        (2, "multiplied", 2, 2),
        (3, "dates_differ", 2, 1),
        (4, "values_differ", 2, 1),
        (5, "missing", 0, 0),
        (6, "extra", 1, 1),
    ]
