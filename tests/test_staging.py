"""Tests for the staging feeds: interval filtering, lineage columns and slice reruns."""

from __future__ import annotations

import logging
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException

from slicehouse.sources.folder import DataFolder
from slicehouse.sources.schemas import STAGED
from slicehouse.sources.warehouse import Warehouse
from slicehouse.staging.feeds import CUSTOMERS, FEEDS, ORDER_ITEMS, PRODUCTS
from slicehouse.staging.loads import (
    load_days,
    load_slice,
    load_slices,
    compact_slices_before,
)
from slicehouse.staging.repairs import add_midnight_rows, backfill_missing_days
from tests.support import (
    RUN_TIME,
    march_at,
    to_multiset,
    list_data_files,
    create_df,
    march,
    values,
    write_tables,
)

ONE_MICROSECOND = timedelta(microseconds=1)
UPDATES = {
    1: march_at(10) - ONE_MICROSECOND,
    2: march_at(10),
    3: march_at(10) + ONE_MICROSECOND,
    4: march_at(11) - ONE_MICROSECOND,
    5: march_at(11),
    6: None,
}


@pytest.fixture
def sales(spark, tmp_path) -> DataFolder:
    """Create source tables with rows around both boundaries of 10 March and one null timestamp each."""
    rows = [
        {"id": i, "order_id": i, "last_update": timestamp}
        for i, timestamp in UPDATES.items()
    ]
    tables = {f"src_{name}": rows for name in FEEDS}
    return DataFolder(spark, write_tables(tmp_path / "sales", **tables))


def create_staged_customers(spark, *rows):
    """Create a staged customers DataFrame from (id, name, day, processing hour) tuples."""
    staged_rows = [
        (i, name, "SLS", march_at(day, hour), march(day)) for i, name, day, hour in rows
    ]
    return create_df(spark, STAGED["customers"], staged_rows)


@pytest.mark.parametrize(
    "name, id_column, taken, hours_ahead",
    [
        ("products", "id", [2, 3, 4], 3),
        ("currencies", "id", [2, 3, 4], 0),
        ("customers", "source_id", [3, 4], 0),
        ("orders", "source_id", [3, 4], 0),
        ("order_items", "order_id", [3, 4], 0),
    ],
)
def test_feed_loads_one_day_with_lineage_columns(
    sales, warehouse, name, id_column, taken, hours_ahead
):
    load_result = load_slice(sales, warehouse, FEEDS[name], march(10), RUN_TIME)

    staged_df = warehouse.staging(name).read()
    lineage = ("SLS", RUN_TIME + timedelta(hours=hours_ahead), march(10))
    assert load_result.rows == len(taken)
    assert to_multiset(
        staged_df, id_column, "source_db", "processed_dttm", "execution_date"
    ) == to_multiset((i, *lineage) for i in taken)


def test_rerun_overwrites_only_its_own_slice(sales, warehouse):
    table = warehouse.staging("products")
    load_slice(sales, warehouse, PRODUCTS, march(9), RUN_TIME)
    other_slice_files = list_data_files(table.path)

    load_slice(sales, warehouse, PRODUCTS, march(10), RUN_TIME)
    rows_before_rerun = to_multiset(table.read())
    load_slice(sales, warehouse, PRODUCTS, march(10), RUN_TIME)

    assert to_multiset(table.read()) == rows_before_rerun
    assert other_slice_files < list_data_files(table.path)


def test_empty_load_clears_slice_and_logs_no_data(sales, warehouse, caplog):
    load_slice(sales, warehouse, PRODUCTS, march(10), RUN_TIME)
    with caplog.at_level(logging.INFO, "slicehouse"):
        load_result = load_slice(
            sales, warehouse, PRODUCTS, march(10), RUN_TIME, end=march_at(10)
        )

    assert load_result.rows == 0
    assert "no data" in caplog.text
    assert warehouse.staging("products").read().isEmpty()


def test_multi_day_interval_loads_one_slice_including_interior_midnights(
    sales, warehouse
):
    load_slices(sales, warehouse, [ORDER_ITEMS], march(10), RUN_TIME, end=march_at(12))
    staged_df = warehouse.staging("order_items").read()
    assert to_multiset(staged_df, "order_id", "execution_date") == to_multiset(
        (i, march(10)) for i in (3, 4, 5)
    )


@pytest.mark.parametrize("feed", [PRODUCTS, CUSTOMERS], ids=lambda feed: feed.name)
def test_date_range_load_matches_daily_loads(spark, sales, warehouse, feed):
    daily_warehouse = Warehouse.scratch(spark)
    expected = [
        load_slice(sales, daily_warehouse, feed, march(day), RUN_TIME)
        for day in range(9, 13)
    ]

    assert load_days(sales, warehouse, feed, march(9), march(12), RUN_TIME) == expected
    assert to_multiset(warehouse.staging(feed.name).read()) == to_multiset(
        daily_warehouse.staging(feed.name).read()
    )


def test_date_range_load_clears_empty_days_only_within_range(spark, sales, warehouse):
    table = warehouse.staging("customers")
    table.append(
        create_staged_customers(spark, (70, "inside", 12, 1), (80, "outside", 13, 1))
    )
    load_days(sales, warehouse, CUSTOMERS, march(10), march(12), RUN_TIME)
    assert values(table.read(), "source_id") == [3, 4, 80]


def test_backfill_loads_only_missing_days(spark, sales, warehouse):
    table = warehouse.staging("customers")
    table.append(create_staged_customers(spark, (70, "changed since", 10, 1)))
    missing_days = backfill_missing_days(
        sales, warehouse, CUSTOMERS, march(9), march(11), RUN_TIME
    )
    assert (missing_days, values(table.read(), "source_id")) == (
        [march(9), march(11)],
        [1, 70],
    )


def test_add_midnight_rows_appends_only_missing_copies(spark, warehouse, tmp_path):
    line = {
        "order_id": 1,
        "last_update": march_at(10),
        "source_db": "SLS",
        "execution_date": march(10),
    }
    sales = DataFolder(
        spark, write_tables(tmp_path / "sales", src_order_items=[line] * 3)
    )
    table = warehouse.staging("order_items")
    table.append(create_df(spark, table.schema, [line]))

    args = sales, warehouse, ORDER_ITEMS, march(9), march(11), RUN_TIME
    assert [add_midnight_rows(*args), add_midnight_rows(*args)] == [2, 0]
    assert to_multiset(table.read(), "processed_dttm") == {(None,): 1, (RUN_TIME,): 2}


def test_missing_source_raises_and_preserves_slice(spark, sales, warehouse, tmp_path):
    load_slice(sales, warehouse, PRODUCTS, march(10), RUN_TIME)
    missing_source = DataFolder(spark, str(tmp_path / "nowhere"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_slice(missing_source, warehouse, PRODUCTS, march(10), RUN_TIME)
    assert values(warehouse.staging("products").read(), "id") == [2, 3, 4]


def test_missing_source_column_raises(spark, warehouse, tmp_path):
    renamed_df = create_df(
        spark,
        "id bigint, name string, updated timestamp_ntz",
        [(1, "a", march_at(10, 9))],
    )
    renamed_df.write.parquet(str(tmp_path / "src_customers.parquet"))
    with pytest.raises(ValueError, match="lacks the columns last_update"):
        load_slice(
            DataFolder(spark, str(tmp_path)), warehouse, CUSTOMERS, march(10), RUN_TIME
        )


def test_run_time_in_session_dst_gap_is_stored_unchanged(sales, warehouse):
    dst_gap_time = march_at(13, 2, 30)
    load_slice(sales, warehouse, CUSTOMERS, march(10), dst_gap_time)
    assert (
        values(warehouse.staging("customers").read(), "processed_dttm")
        == [dst_gap_time] * 2
    )


def test_clear_is_idempotent_and_ignores_missing_slices(spark, warehouse):
    table = warehouse.staging("customers")
    table.clear([march(1)])
    table.append(
        create_staged_customers(spark, (1, "a", 1, 1), (1, "a", 1, 1), (2, "b", 2, 1))
    )
    for day in (1, 1, 3):
        table.clear([march(day)])
    assert values(table.read(), "source_id") == [2]


def test_compaction_keeps_latest_row_per_id_before_cutoff_and_all_recent_rows(
    spark, warehouse
):
    retained_rows = [
        (1, "newest", 2, 9),
        (2, "only", 2, 1),
        (1, "recent", 3, 1),
        (1, "recent", 3, 1),
    ]
    table = warehouse.staging("customers")
    table.append(
        create_staged_customers(
            spark, (1, "oldest", 1, 23), (1, "older", 2, 1), *retained_rows
        )
    )
    recent_files = {
        name for name in list_data_files(table.path) if "2022-03-03" in name
    }

    for _ in range(2):
        compact_slices_before(warehouse, CUSTOMERS, march(3))
        assert to_multiset(table.read()) == to_multiset(
            create_staged_customers(spark, *retained_rows)
        )
    assert recent_files < list_data_files(table.path)


def test_compaction_rejects_table_without_id_column(warehouse):
    with pytest.raises(ValueError, match="no id"):
        compact_slices_before(warehouse, ORDER_ITEMS, march(3))
