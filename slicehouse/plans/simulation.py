"""Simulate daily activity on a copy of the sales tables: generate orders, then run the feeds."""

from __future__ import annotations

from datetime import date, datetime, time

from slicehouse.functions.dates import ONE_DAY
from slicehouse.generators.orders import (
    SamplingPool,
    OrderRequest,
    ShortBaskets,
    append_random_orders,
)
from slicehouse.session import run_concurrently
from slicehouse.sources.folder import DataFolder
from slicehouse.sources.protocols import SalesSource, StagingLayer
from slicehouse.staging.feeds import ORDER_ITEMS, ORDERS
from slicehouse.staging.loads import load_slices

COPIED_TABLES = ("customers", "products", "orders", "order_items")
ORDERS_ARE_PLACED, FEEDS_RUN = time(12), time(2)


def copy_with_sequence(sales: SalesSource, target_path: str) -> DataFolder:
    """Copy the sales tables to a new data folder and initialize its order id sequence."""
    target = DataFolder(sales.spark, target_path)

    def copy_table(name: str) -> None:
        sales.source(name).write.parquet(target.source_path(name))

    run_concurrently(sales.spark, copy_table, COPIED_TABLES)
    target.start_sequence("orders", first=1)
    return target


def simulate_day(
    sales: SalesSource,
    staging: StagingLayer,
    day: date,
    count: int,
    seed: int,
    id_gap: int = 1,
    choices: SamplingPool | None = None,
    first_free: int | None = None,
) -> range:
    """Add `count` orders at noon, skip `id_gap` ids to mimic other writers, and stage overnight.

    Returns the new order ids. `choices` and `first_free` are passed to `append_random_orders`.
    """
    request = OrderRequest(
        ShortBaskets(), count, seed, datetime.combine(day, ORDERS_ARE_PLACED)
    )
    order_ids = append_random_orders(sales, sales, request, choices, first_free)
    sales.take_ids("orders", id_gap, first_free=order_ids.stop)
    run_time = datetime.combine(day + ONE_DAY, FEEDS_RUN)
    load_slices(sales, staging, (ORDERS, ORDER_ITEMS), day, run_time)
    return order_ids
