"""Queries that replay a data folder through each streaming job, restarting between deliveries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slicehouse.dimensions.current import current_table
from slicehouse.dimensions.products import dimension_table
from slicehouse.sources.folder import Data, as_data_folder
from slicehouse.sources.warehouse import Warehouse
from slicehouse.streaming import dimensions, landing, sales
from slicehouse.streaming.arrivals import replay


def stream_stage_order_items(spark: SparkSession, data: Data) -> DataFrame:
    """Stream all order lines into their daily slices and return order-line staging."""
    folder = as_data_folder(spark, data)
    warehouse = Warehouse.scratch(spark)
    replay(landing.stage_lines, warehouse, folder.source("order_items"))
    return warehouse.staging("order_items").read()


def stream_order_items_dedupe(spark: SparkSession, data: Data) -> DataFrame:
    """Stream all order lines and return them with duplicates removed."""
    folder = as_data_folder(spark, data)
    warehouse = Warehouse.scratch(spark)
    replay(landing.drop_resent_lines, warehouse, folder.source("order_items"))
    return landing.get_deduplicated_lines_table(warehouse).read()


def stream_dds_products(spark: SparkSession, data: Data) -> DataFrame:
    """Stream all staged products out of order and return the SCD2 product dimension."""
    folder = as_data_folder(spark, data)
    warehouse = Warehouse.scratch(spark)
    replay(dimensions.maintain_products, warehouse, folder.staged("products"))
    return dimension_table(warehouse).read().drop("processed_dttm", "staged_dttm")


def stream_customers_upsert(spark: SparkSession, data: Data) -> DataFrame:
    """Stream all staged customers out of order and return each customer's latest name."""
    folder = as_data_folder(spark, data)
    warehouse = Warehouse.scratch(spark)
    replay(dimensions.maintain_customers, warehouse, folder.staged("customers"))
    current = current_table(warehouse, "customers").read()
    return current.select(
        "source_id", "name", "execution_date", "processed_dttm", "first_staged"
    )


def stream_hourly_revenue(spark: SparkSession, data: Data) -> DataFrame:
    """Stream all order lines and return revenue per hour and currency, including late arrivals."""
    folder = as_data_folder(spark, data)
    warehouse = Warehouse.scratch(spark)
    job = partial(sales.maintain_hourly_revenue, currencies=folder.source("currencies"))
    replay(job, warehouse, folder.source("order_items"))
    return sales.hourly_revenue(warehouse).read()


def stream_orders_with_items(spark: SparkSession, data: Data) -> DataFrame:
    """Stream orders and lines out of order and return each order's timely and other line counts."""
    folder = as_data_folder(spark, data)
    warehouse = Warehouse.scratch(spark)
    streams = folder.source("orders"), folder.source("order_items")
    replay(sales.match_orders_with_lines, warehouse, *streams)
    return sales.get_matched_orders_table(warehouse).read()
