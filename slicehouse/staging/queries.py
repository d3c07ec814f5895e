"""Queries that run each staging job on a data folder's tables, writing to a scratch warehouse."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicehouse.functions.dates import ONE_DAY, build_calendar, start_of_day
from slicehouse.period import FEED_RUN_TIME, FIRST_DAY, LAST_DAY, LAST_MONTH
from slicehouse.session import run_concurrently
from slicehouse.sources.folder import Data, DataFolder, as_data_folder
from slicehouse.sources.warehouse import Warehouse
from slicehouse.staging import loads, repairs
from slicehouse.staging.feeds import (
    CURRENCIES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Feed,
)

PRESTAGED_FEEDS = (PRODUCTS, CUSTOMERS, ORDERS)


def warehouse_with_staging(folder: DataFolder, *feeds: Feed) -> Warehouse:
    """Create a scratch warehouse seeded with the folder's existing staging tables for `feeds`."""
    warehouse = Warehouse.scratch(folder.spark)

    def seed_staging(feed: Feed) -> None:
        warehouse.staging(feed.name).overwrite(folder.staged(feed.name))

    run_concurrently(folder.spark, seed_staging, feeds)
    return warehouse


def transfer_products(
    spark: SparkSession,
    data: Data,
    day: date = LAST_DAY,
    run_time: datetime = FEED_RUN_TIME,
) -> DataFrame:
    """Overwrite one day's slice with the products changed that day and return product staging."""
    return _run_transfer(as_data_folder(spark, data), PRODUCTS, day, run_time)


def transfer_customers(
    spark: SparkSession,
    data: Data,
    day: date = LAST_DAY,
    run_time: datetime = FEED_RUN_TIME,
) -> DataFrame:
    """Overwrite one day's slice with the customers changed that day and return customer staging."""
    return _run_transfer(as_data_folder(spark, data), CUSTOMERS, day, run_time)


def transfer_orders(
    spark: SparkSession,
    data: Data,
    day: date = LAST_DAY,
    run_time: datetime = FEED_RUN_TIME,
) -> DataFrame:
    """Overwrite one day's slice with the orders changed that day and return order staging."""
    return _run_transfer(as_data_folder(spark, data), ORDERS, day, run_time)


def transfer_order_items(
    spark: SparkSession,
    data: Data,
    day: date = LAST_DAY,
    run_time: datetime = FEED_RUN_TIME,
) -> DataFrame:
    """Load the order lines changed on one day into an empty staging table and return it."""
    return _run_transfer(as_data_folder(spark, data), ORDER_ITEMS, day, run_time)


def transfer_currencies(
    spark: SparkSession,
    data: Data,
    day: date = LAST_DAY,
    run_time: datetime = FEED_RUN_TIME,
) -> DataFrame:
    """Load the currencies changed on one day into an empty staging table and return it."""
    return _run_transfer(as_data_folder(spark, data), CURRENCIES, day, run_time)


def transfer_manual_interval(
    spark: SparkSession,
    data: Data,
    day: date = date(2022, 3, 17),
    end: datetime = datetime(2022, 3, 20, 12),
    run_time: datetime = FEED_RUN_TIME,
) -> DataFrame:
    """Load a manual run's interval, of any length, into one slice and return order-line staging."""
    return _run_transfer(as_data_folder(spark, data), ORDER_ITEMS, day, run_time, end)


def catchup_products(
    spark: SparkSession, data: Data, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Backfill an empty product staging table over a date range and return it."""
    return _run_catch_up(
        as_data_folder(spark, data), Warehouse.scratch(spark), PRODUCTS, first, last
    )


def catchup_order_items(
    spark: SparkSession, data: Data, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Backfill an empty order-line staging table over a date range and return it."""
    folder = as_data_folder(spark, data)
    return _run_catch_up(folder, Warehouse.scratch(spark), ORDER_ITEMS, first, last)


def catchup_currencies(
    spark: SparkSession, data: Data, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Backfill an empty currency staging table over a date range and return it."""
    return _run_catch_up(
        as_data_folder(spark, data), Warehouse.scratch(spark), CURRENCIES, first, last
    )


def reload_day_range(
    spark: SparkSession,
    data: Data,
    first: date = date(2022, 2, 1),
    last: date = date(2022, 3, 31),
) -> DataFrame:
    """Reload a past date range from the current source data and return order staging."""
    folder = as_data_folder(spark, data)
    return _run_catch_up(
        folder, warehouse_with_staging(folder, ORDERS), ORDERS, first, last
    )


def fill_missed_slices(
    spark: SparkSession, data: Data, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Backfill only the days on which the feed didn't run and return customer staging."""
    folder = as_data_folder(spark, data)
    warehouse = warehouse_with_staging(folder, CUSTOMERS)
    repairs.backfill_missing_days(
        folder, warehouse, CUSTOMERS, first, last, FEED_RUN_TIME
    )
    return warehouse.staging(CUSTOMERS.name).read()


def restage_midnight_rows(
    spark: SparkSession, data: Data, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Append the midnight changes that the feed skipped to their slices and return order staging."""
    folder = as_data_folder(spark, data)
    warehouse = warehouse_with_staging(folder, ORDERS)
    repairs.add_midnight_rows(folder, warehouse, ORDERS, first, last, FEED_RUN_TIME)
    return warehouse.staging(ORDERS.name).read()


def reload_empty_slice(
    spark: SparkSession, data: Data, day: date = LAST_DAY
) -> DataFrame:
    """Return row counts per product slice before and after loading an interval with no changes."""
    folder = as_data_folder(spark, data)
    before = loads.count_rows_per_slice(folder.staged(PRODUCTS.name))
    after = loads.count_rows_per_slice(
        _run_transfer(folder, PRODUCTS, day, FEED_RUN_TIME, end=start_of_day(day))
    )
    return (
        build_calendar(spark, day, day, "execution_date")
        .join(
            before.withColumnRenamed("row_count", "rows_before"),
            "execution_date",
            "full",
        )
        .join(
            after.withColumnRenamed("row_count", "rows_after"), "execution_date", "left"
        )
        .fillna(0)
    )


def delete_slice(
    spark: SparkSession, data: Data, day: date = date(2022, 3, 17)
) -> DataFrame:
    """Delete one day from three staging tables and return the row counts of the remaining slices."""
    warehouse = warehouse_with_staging(as_data_folder(spark, data), *PRESTAGED_FEEDS)

    def delete_and_count(feed: Feed) -> DataFrame:
        table = warehouse.staging(feed.name)
        table.clear([day])
        table_name = F.lit(f"stg_{feed.name}").alias("table_name")
        return loads.count_rows_per_slice(table.read()).select(table_name, "*")

    row_counts = run_concurrently(spark, delete_and_count, PRESTAGED_FEEDS)
    return reduce(DataFrame.unionByName, row_counts)


def staging_retention(
    spark: SparkSession, data: Data, cutoff: date = LAST_MONTH
) -> DataFrame:
    """Compact the slices before `cutoff` to the latest row per order and return order staging."""
    warehouse = warehouse_with_staging(as_data_folder(spark, data), ORDERS)
    loads.compact_slices_before(warehouse, ORDERS, cutoff)
    return warehouse.staging(ORDERS.name).read()


def stg_products_window(
    spark: SparkSession, data: Data, day: date = LAST_DAY
) -> DataFrame:
    """Return the staged products processed on `day`, across all slices."""
    staged = as_data_folder(spark, data).staged(PRODUCTS.name)
    in_window = loads.filter_processed_between(
        staged, start_of_day(day), start_of_day(day + ONE_DAY)
    )
    return in_window.select("id", "name", "category", "sub_category")


def load_audit(
    spark: SparkSession, data: Data, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Publish an audit table of expected row counts per feed and day, including days with no data."""
    audit = loads.count_expected_transfers(as_data_folder(spark, data), first, last)
    return Warehouse.scratch(spark).publish("audit.expected_transfers", audit)


def _run_transfer(
    folder: DataFolder,
    feed: Feed,
    day: date,
    run_time: datetime,
    end: datetime | None = None,
) -> DataFrame:
    prestaged_feeds = [feed] if feed in PRESTAGED_FEEDS else []
    warehouse = warehouse_with_staging(folder, *prestaged_feeds)
    loads.load_slice(folder, warehouse, feed, day, run_time, end)
    return warehouse.staging(feed.name).read()


def _run_catch_up(
    folder: DataFolder, warehouse: Warehouse, feed: Feed, first: date, last: date
) -> DataFrame:
    loads.load_days(folder, warehouse, feed, first, last, FEED_RUN_TIME)
    return warehouse.staging(feed.name).read()
