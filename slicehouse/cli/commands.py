"""CLI commands. Each is a thin wrapper around the library, and its docstring is its help text."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime
from fractions import Fraction

from pyspark.sql import DataFrame

from slicehouse.catalogue import csv_files, records
from slicehouse.dimensions import migration
from slicehouse.cli.options import get_query_arguments, make_choice_parser
from slicehouse.dimensions.current import merge_into_current
from slicehouse.dimensions.customers import build_customer_history
from slicehouse.dimensions.products import ProductDimension, dimension_table
from slicehouse.dimensions.publishing import DatabaseReplica, publish
from slicehouse.generators import orders, products, subset
from slicehouse.generators.cycle import CatalogueCycle
from slicehouse.marts import facts
from slicehouse.plans import backfill as backfills
from slicehouse.plans.daily import run_day
from slicehouse.queries import QUERIES, Query
from slicehouse.scratch import materialize
from slicehouse.sources.database import WarehouseDatabase
from slicehouse.sources.folder import DataFolder, LiveData
from slicehouse.sources.protocols import SalesSource, StagingLayer
from slicehouse.sources.schemas import PRODUCT_VERSION
from slicehouse.sources.warehouse import Warehouse
from slicehouse.staging import loads, repairs
from slicehouse.staging.feeds import FEEDS, Feed
from slicehouse.streaming.arrivals import drain, keep_running
from slicehouse.streaming.jobs import StreamJob

ALL_FEEDS = tuple(FEEDS.values())

COMMANDS: list[Callable[..., None]] = []


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register `function` as a CLI subcommand under its kebab-case name."""
    COMMANDS.append(function)
    return function


@command
def daily_run(
    sales: SalesSource,
    warehouse: Warehouse,
    day: date,
    run_time: datetime,
    database: WarehouseDatabase | None = None,
) -> None:
    """Load a day's five feeds and the product dimension, optionally syncing it to a database."""
    for report in run_day(sales, warehouse, day, run_time):
        print(report)
    if database is not None:
        export_products(warehouse, database)


@command
def backfill(
    sales: SalesSource,
    warehouse: Warehouse,
    first: date,
    last: date,
    run_time: datetime,
) -> None:
    """Backfill days not completed by an earlier run, for feeds with catch-up enabled."""
    backfills.backfill(sales, warehouse, first, last, run_time)


@command
def transfer(
    sales: SalesSource,
    staging: StagingLayer,
    day: date,
    run_time: datetime,
    feeds: Sequence[Feed] = ALL_FEEDS,
    until: datetime | None = None,
    take_midnight: bool = False,
) -> None:
    """Overwrite one day's staging slices with the source rows that changed that day."""
    loads.load_slices(
        sales,
        staging,
        _apply_midnight_override(feeds, take_midnight),
        day,
        run_time,
        until,
    )


@command
def reload_days(
    sales: SalesSource,
    staging: StagingLayer,
    feeds: Sequence[Feed],
    first: date,
    last: date,
    run_time: datetime,
    take_midnight: bool = False,
) -> None:
    """Reload the staging slices for a date range from the current state of the source."""
    for feed in _apply_midnight_override(feeds, take_midnight):
        loads.load_days(sales, staging, feed, first, last, run_time)


@command
def repair_staging(
    sales: SalesSource,
    warehouse: Warehouse,
    first: date,
    last: date,
    run_time: datetime,
    feeds: Sequence[Feed] = ALL_FEEDS,
) -> None:
    """Backfill missing days and skipped midnight rows without changing existing staging rows."""
    for feed in feeds:
        repairs.backfill_missing_days(sales, warehouse, feed, first, last, run_time)
        if not feed.takes_midnight:
            repairs.add_midnight_rows(sales, warehouse, feed, first, last, run_time)


@command
def delete_slice(staging: StagingLayer, feeds: Sequence[Feed], day: date) -> None:
    """Delete one day's rows from staging tables."""
    for feed in feeds:
        staging.staging(feed.name).clear([day])


@command
def trim_staging(warehouse: Warehouse, feeds: Sequence[Feed], cutoff: date) -> None:
    """Compact the staging slices before the cutoff date, keeping only the latest row per id."""
    for feed in feeds:
        loads.compact_slices_before(warehouse, feed, cutoff)


@command
def import_staging(
    database: WarehouseDatabase, warehouse: Warehouse, feeds: Sequence[Feed] = ALL_FEEDS
) -> None:
    """Import staging slices from a warehouse database, overwriting slices for the same days."""
    for feed in feeds:
        row_count = warehouse.staging(feed.name).replace(
            database.staging(feed.name).read(), []
        )
        print(f"{feed.name}: {row_count} rows imported")


@command
def load_products(
    warehouse: Warehouse,
    day: date,
    run_time: datetime,
    staging: StagingLayer | None = None,
    match_all_versions: bool = False,
) -> None:
    """Apply one staged slice to the product dimension."""
    dimension = ProductDimension(warehouse)
    load_fn = (
        dimension.load_day_matching_all_versions
        if match_all_versions
        else dimension.load_day
    )
    load_fn((staging or warehouse).staging("products").read([day]), day, run_time)


@command
def rebuild_products(warehouse: Warehouse, run_time: datetime) -> None:
    """Rebuild the product dimension from all staged slices."""
    ProductDimension(warehouse).rebuild(warehouse.staging("products").read(), run_time)


@command
def advance_products(
    warehouse: Warehouse, run_time: datetime, last: date = date.max
) -> None:
    """Incrementally load the staged slices after the product dimension's last loaded day."""
    ProductDimension(warehouse).advance(
        warehouse.staging("products").read(), run_time, last
    )


@command
def merge_late_products(warehouse: Warehouse, day: date, run_time: datetime) -> None:
    """Merge a late-arriving slice into the existing product history."""
    ProductDimension(warehouse).merge(
        warehouse.staging("products").read([day]), run_time
    )


@command
def roll_back_products(warehouse: Warehouse, day: date) -> None:
    """Roll back the product dimension loads for all days after the given day."""
    print(
        f"{ProductDimension(warehouse).roll_back(day).count()} versions removed or reopened"
    )


@command
def close_deleted_products(
    sales: SalesSource, warehouse: Warehouse, run_time: datetime
) -> None:
    """Close the open versions of products that were deleted from the source."""
    ProductDimension(warehouse).close_deleted(sales.source("products"), run_time.date())


@command
def count_products(warehouse: Warehouse) -> None:
    """Print the number of versions in the product dimension."""
    print(dimension_table(warehouse).read().count())


@command
def import_products(database: WarehouseDatabase, warehouse: Warehouse) -> None:
    """Replace the product dimension by a database's table dds.products, keeping its keys."""
    legacy_df = materialize(database.read("dds.products", PRODUCT_VERSION))
    print(
        f"{migration.migrate_legacy_dimension(legacy_df, warehouse).rows_dropped} multiplied rows dropped"
    )


@command
def export_products(warehouse: Warehouse, database: WarehouseDatabase) -> None:
    """Send a database's table dds.products, created if absent, the versions in which it differs."""
    dimension = ProductDimension(warehouse)
    if dimension.last_day is None:
        raise ValueError(f"No product dimension has been loaded in {warehouse.root}")
    print(
        f"{publish(dimension.table.read(), DatabaseReplica(database)).count()} versions sent"
    )


@command
def rebuild_customers(warehouse: Warehouse) -> None:
    """Rebuild the customer dimension from all staged slices."""
    warehouse.publish(
        "dds.customers", build_customer_history(warehouse.staging("customers").read())
    )


@command
def merge_orders(warehouse: Warehouse, day: date) -> None:
    """Upsert one staged slice into the current-state orders table."""
    merge_into_current(warehouse, "orders", warehouse.staging("orders").read([day]))


@command
def build_facts(sales: SalesSource, warehouse: Warehouse) -> None:
    """Build the order-line fact table from the sales tables and the product dimension."""
    source_dfs = map(sales.source, ("order_items", "orders", "currencies"))
    facts_df = facts.build_order_line_facts(
        *source_dfs, dimension_table(warehouse).read()
    )
    facts.fact_table(warehouse).overwrite(facts_df)


@command
def refresh_daily_sales(
    sales: SalesSource, warehouse: Warehouse, since: datetime | None = None
) -> None:
    """Refresh the daily sales summary, in full or only for dates changed since a given time."""
    table = facts.daily_sales_table(warehouse)
    order_items_df = sales.source("order_items")
    orders_df = sales.source("orders")
    if since is None:
        table.overwrite(facts.aggregate_daily_sales(order_items_df, orders_df))
    else:
        refreshed_dates = facts.refresh_daily_sales(
            table, order_items_df, orders_df, since
        )
        print(f"{len(refreshed_dates)} dates refreshed")


@command
def stream(
    job: StreamJob,
    inbox: str,
    warehouse: Warehouse,
    sales: SalesSource | None = None,
    once: bool = False,
) -> None:
    """Run a streaming job on incoming files, resuming from its last checkpoint."""
    (drain if once else keep_running)(job.writers(warehouse, inbox, sales))


@command
def generate_orders(
    sales: SalesSource,
    seed: int,
    run_time: datetime,
    count: int = 1,
    profile: orders.OrderProfile = orders.PROFILES["short"],
) -> None:
    """Append random orders and their line items to the sales tables."""
    order_ids = orders.append_random_orders(
        sales, sales, orders.OrderRequest(profile, count, seed, run_time)
    )
    print(f"{len(order_ids)} orders added, from id {order_ids.start} on")


@command
def release_products(
    catalogue: DataFrame,
    sales: SalesSource,
    seed: int,
    run_time: datetime,
    size: int | Fraction = 1,
) -> None:
    """Add a random sample of unused catalogue records as new products."""
    request = products.ReleaseRequest(size, seed, run_time)
    released_df = products.release_products(catalogue, sales, sales, request)
    print(f"{released_df.count()} products added")


@command
def ingest_catalogue(catalogue: DataFrame, warehouse: Warehouse) -> None:
    """Load valid catalogue records into a table and quarantine the rest."""
    valid_df, rejected_df = records.ingest(catalogue, warehouse)
    print(f"{valid_df.count()} valid records, {rejected_df.count()} rejected")


@command
def export_catalogue(catalogue: DataFrame, sales: SalesSource, output: str) -> None:
    """Export the full catalogue as well-formed CSV, with released records flagged as downloaded."""
    csv_files.write_csv(products.current_catalogue(catalogue, sales), output)


@command
def cycle_catalogue(
    editions: str,
    sales: SalesSource,
    seed: int,
    run_time: datetime,
    size: int | Fraction = 1,
    catalogue: DataFrame | None = None,
) -> None:
    """Release products from the latest catalogue edition and write a new one with them flagged."""
    cycle = CatalogueCycle(editions, sales, sales)
    if catalogue is not None:
        cycle.start(catalogue)
    print(
        f"{cycle.release(products.ReleaseRequest(size, seed, run_time)).count()} products added"
    )


@command
def copy_customers(
    sales: SalesSource, output: str, seed: int, share: float = 0.1
) -> None:
    """Create a test subset of the sales tables: randomly sampled customers and all their orders."""
    subset.copy_customer_sample(sales, DataFolder(sales.spark, output), share, seed)


@command
def query(
    name: Query,
    data: DataFolder | None = None,
    sales: SalesSource | None = None,
    staging: StagingLayer | None = None,
    arguments: Mapping[str, str] | None = None,
    output: str | None = None,
) -> None:
    """Run a predefined query on a data folder or live tables, and write or show the result."""
    source = data or sales or staging
    if source is None:
        raise SystemExit("Say where the tables are, with --data, --sales or --staging")
    get_parser = make_choice_parser(get_query_arguments(name))
    query_kwargs = {
        key: get_parser(key)(raw_value) for key, raw_value in (arguments or {}).items()
    }
    tables = LiveData(source.spark, data.path if data else ".", sales, staging)
    result_df = name(source.spark, tables, **query_kwargs)
    if output is None:
        result_df.show(truncate=40)
    else:
        result_df.write.parquet(output)


@command
def list_queries() -> None:
    """List the predefined queries with their arguments and descriptions."""
    for name, function in QUERIES.items():
        print(
            f"{name}({', '.join(get_query_arguments(function))}): {inspect.getdoc(function)}"
        )


def _apply_midnight_override(feeds: Sequence[Feed], take_midnight: bool) -> list[Feed]:
    return [
        replace(feed, takes_midnight=feed.takes_midnight or take_midnight)
        for feed in feeds
    ]
