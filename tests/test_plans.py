"""Tests for the daily run, backfill and multi-day simulation."""

from __future__ import annotations

from datetime import timedelta
from unittest import mock

import pytest

from slicehouse.dimensions.products import dimension_table
from slicehouse.generators import orders
from slicehouse.plans.backfill import backfill, get_backfill_state
from slicehouse.plans.daily import get_run_audit_table, run_day
from slicehouse.plans.queries import simulate_sales_days
from slicehouse.plans.simulation import copy_with_sequence, simulate_day
from slicehouse.sources.folder import DataFolder
from slicehouse.sources.tables import Table
from slicehouse.staging.feeds import FEEDS
from tests.support import (
    RUN_TIME,
    SimulatedCrash,
    march_at,
    to_multiset,
    list_data_files,
    march,
    write_tables,
)

LATER_RUN_TIME = RUN_TIME + timedelta(hours=6)


@pytest.fixture
def sales(spark, tmp_path) -> DataFolder:
    """Create source tables, each with one row updated on 1 March, two on the 3rd and one on the 4th."""
    rows = [
        {"id": i, "last_update": march_at(day, 9)} for i, day in enumerate([1, 3, 3, 4])
    ]
    tables = {f"src_{name}": rows for name in FEEDS}
    return DataFolder(spark, write_tables(tmp_path / "sales", **tables))


def test_daily_rerun_preserves_row_counts_and_is_audited(sales, warehouse):
    targets = ["dds.products", *(f"stg.{name}" for name in FEEDS)]
    assert to_multiset(run_day(sales, warehouse, march(3), RUN_TIME)) == to_multiset(
        (target, 0, 2, 0, 2) for target in targets
    )
    assert to_multiset(
        run_day(sales, warehouse, march(3), LATER_RUN_TIME)
    ) == to_multiset((target, 2, 2, 0, 2) for target in targets)
    assert to_multiset(get_run_audit_table(warehouse).read(), "run_time") == {
        (RUN_TIME,): 6,
        (LATER_RUN_TIME,): 6,
    }


def test_daily_run_rejects_earlier_days_and_backfill_skips_loaded_days(
    sales, warehouse
):
    run_day(sales, warehouse, march(3), RUN_TIME)
    with pytest.raises(ValueError, match="loaded through 2022-03-03"):
        run_day(sales, warehouse, march(1), LATER_RUN_TIME)
    assert warehouse.staging("orders").partitions() == ["2022-03-03"]
    assert {
        t.day for t in backfill(sales, warehouse, march(3), march(4), LATER_RUN_TIME)
    } == {march(4)}


def test_product_feed_failure_blocks_dimension_but_not_other_feeds(sales, warehouse):
    class FailingProductSource(DataFolder):
        def source(self, name):
            if name == "products":
                raise SimulatedCrash
            return super().source(name)

    with pytest.raises(SimulatedCrash):
        run_day(
            FailingProductSource(sales.spark, sales.path), warehouse, march(3), RUN_TIME
        )

    assert warehouse.staging("orders").read().count() == 2
    assert dimension_table(warehouse).partitions() == []
    assert get_run_audit_table(warehouse).read().isEmpty()


def test_restarted_backfill_reprocesses_only_unrecorded_days(sales, warehouse):
    backfill(sales, warehouse, march(1), march(2), RUN_TIME)
    initial_files = list_data_files(warehouse.path("stg.order_items"))
    with (
        mock.patch.object(Table, "append", side_effect=SimulatedCrash),
        pytest.raises(SimulatedCrash),
    ):
        backfill(sales, warehouse, march(1), march(4), RUN_TIME, days_per_job=1)
    assert warehouse.staging("order_items").read([march(3)]).count() == 2

    transfers = backfill(sales, warehouse, march(1), march(4), LATER_RUN_TIME)

    assert {transfer.day for transfer in transfers} == {march(3), march(4)}
    assert initial_files < list_data_files(warehouse.path("stg.order_items"))
    assert to_multiset(
        get_backfill_state(warehouse).filter("feed = 'order_items'").drop("feed")
    ) == to_multiset(
        [
            (march(1), 1, RUN_TIME),
            (march(2), 0, None),
            (march(3), 2, LATER_RUN_TIME),
            (march(4), 1, LATER_RUN_TIME),
        ]
    )


def test_backfill_skips_completed_days_and_excluded_feeds(sales, warehouse):
    backfill(sales, warehouse, march(3), march(3), RUN_TIME)
    transfers = backfill(sales, warehouse, march(1), march(4), LATER_RUN_TIME)

    assert {transfer.feed for transfer in transfers} == {
        "products",
        "currencies",
        "order_items",
    }
    assert to_multiset(
        warehouse.staging("currencies").read(), "execution_date", "processed_dttm"
    ) == to_multiset(
        [
            (march(1), LATER_RUN_TIME),
            (march(3), RUN_TIME),
            (march(3), RUN_TIME),
            (march(4), LATER_RUN_TIME),
        ]
    )
    assert backfill(sales, warehouse, march(1), march(4), LATER_RUN_TIME) == []


def test_simulation_skips_ids_allocated_by_another_writer(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        src_customers=[{"id": 4}, {"id": 5}],
        src_products=[{"id": product_id} for product_id in range(20)],
        src_orders=[{"id": 7, "customer_id": 4}],
        src_order_items=[{"order_id": 9, "product_id": 1}],
    )
    rows = sorted(simulate_sales_days(spark, data_dir, march(1), march(2)).collect())

    expected = [(10, march(1)), (11, march(1)), (13, march(2)), (14, march(2))]
    assert [(row.order_id, row.execution_date) for row in rows] == expected
    assert all(
        row.customer_id in (4, 5) and row.order_date == row.execution_date
        for row in rows
    )
    assert all(1 <= row.staged_lines == row.source_lines <= 11 for row in rows)


def test_simulation_indexes_candidates_and_scans_for_next_id_only_once(spark, sales):
    with (
        mock.patch.object(
            orders, "number_rows", wraps=orders.number_rows
        ) as number_rows_spy,
        mock.patch.object(orders, "next_id", wraps=orders.next_id) as next_id_spy,
    ):
        assert simulate_sales_days(spark, sales, march(10), march(11)).count() == 8

    assert number_rows_spy.call_count == 2
    scanned_files = [
        path
        for call in next_id_spy.call_args_list
        for df in call.args
        for path in df.inputFiles()
    ]
    assert len(scanned_files) == len(set(scanned_files)) == 2


@pytest.mark.parametrize(
    "customers, products", [([4, 4, None, 5], [1, 1, None]), ([4], []), ([], [1])]
)
def test_simulation_matches_single_day_runs_with_null_duplicate_and_missing_ids(
    spark, warehouse, tmp_path, customers, products
):
    data_dir = write_tables(
        tmp_path / "sales",
        src_customers=zip(customers),
        src_products=zip(products),
        src_orders=zip([7, 7, None]),
        src_order_items=zip([-3, None]),
    )
    source_copy = copy_with_sequence(
        DataFolder(spark, data_dir), str(tmp_path / "copy")
    )
    for day in (march(1), march(2)):
        simulate_day(source_copy, warehouse, day, count=5, seed=3)
    line_counts = to_multiset(warehouse.staging("order_items").read(), "order_id")
    staged_orders = to_multiset(
        warehouse.staging("orders").read(), "source_id", "customer_id", "order_date"
    )

    simulated_df = simulate_sales_days(
        spark, data_dir, march(1), march(2), count=5, seed=3
    )
    assert len(staged_orders) == (10 if customers else 0)
    assert to_multiset(simulated_df) == to_multiset(
        (
            order_id,
            customer_id or 0,
            day,
            day,
            line_counts[(order_id,)],
            line_counts[(order_id,)],
        )
        for order_id, customer_id, day in staged_orders
    )
