"""Entry points that compute each mart and report from the tables in a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slicehouse.dimensions.versions import deduplicate_staged_versions
from slicehouse.functions.dates import start_of_day
from slicehouse.marts import baskets, customers, facts, payments, revenue, shipping
from slicehouse.period import FIRST_DAY, LAST_DAY, TODAY
from slicehouse.sources.folder import Data, as_data_folder
from slicehouse.sources.warehouse import Warehouse


def fact_order_lines(spark: SparkSession, data: Data) -> DataFrame:
    """Write and return the order-line fact table, with product versions as of each order date."""
    tables = _read_sources(spark, data, "order_items", "orders", "currencies")
    table = facts.fact_table(Warehouse.scratch(spark))
    table.overwrite(
        facts.build_order_line_facts(*tables, _read_product_versions(spark, data))
    )
    return table.read()


def fact_daily_refresh(
    spark: SparkSession, data: Data, day: date = LAST_DAY
) -> DataFrame:
    """Build daily sales as of the start of `day`, refresh them and return the refreshed rows."""
    lines, orders = _read_sources(spark, data, "order_items", "orders")
    table = facts.daily_sales_table(Warehouse.scratch(spark))
    is_unchanged = ~facts.changed_since(start_of_day(day))
    table.overwrite(
        facts.aggregate_daily_sales(
            lines.filter(is_unchanged), orders.filter(is_unchanged)
        )
    )
    return table.read(
        facts.refresh_daily_sales(table, lines, orders, start_of_day(day))
    )


def revenue_category_rollup(spark: SparkSession, data: Data) -> DataFrame:
    """Return revenue per currency by month, category and sub-category, with subtotals."""
    return revenue.category_rollup(
        *_read_sources(spark, data, "order_items", "orders", "products")
    )


def revenue_restatement(spark: SparkSession, data: Data) -> DataFrame:
    """Return revenue by product category at the time of sale and by current category."""
    lines, orders = _read_sources(spark, data, "order_items", "orders")
    return revenue.compute_category_restatement(
        lines, orders, _read_product_versions(spark, data)
    )


def top_products_by_category(
    spark: SparkSession, data: Data, count: int = 10
) -> DataFrame:
    """Return the top `count` products by units sold for each category and month."""
    tables = _read_sources(spark, data, "order_items", "orders", "products")
    return revenue.rank_best_sellers(*tables, count)


def customer_order_summary(
    spark: SparkSession, data: Data, today: date = TODAY
) -> DataFrame:
    """Return each customer's order frequency, recency and product variety."""
    tables = _read_sources(spark, data, "customers", "orders", "order_items")
    return customers.summarize_customer_orders(*tables, today)


def customer_cohort_retention(spark: SparkSession, data: Data) -> DataFrame:
    """Return the share of each week's first-time buyers who order again in each later week."""
    return customers.cohort_retention(*_read_sources(spark, data, "orders"))


def shipping_lead_times(spark: SparkSession, data: Data) -> DataFrame:
    """Return order-to-ship lead times in days, by month and ship mode."""
    return shipping.compute_lead_times(*_read_sources(spark, data, "orders"))


def open_order_backlog(
    spark: SparkSession, data: Data, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Return the daily count of orders placed but not yet shipped, and their units."""
    return shipping.compute_daily_backlog(
        *_read_sources(spark, data, "orders", "order_items"), first, last
    )


def ship_date_revisions(spark: SparkSession, data: Data) -> DataFrame:
    """Return orders whose ship date changed, with the revision count and slip in days."""
    return shipping.find_ship_date_revisions(
        as_data_folder(spark, data).staged("orders")
    )


def order_payment_status(spark: SparkSession, data: Data) -> DataFrame:
    """Return each order's balance and payment status: settled, overpaid, unpaid or partial."""
    tables = _read_sources(spark, data, "orders", "order_items", "payments")
    return payments.compute_order_balances(*tables).drop("order_date")


def customer_running_balance(spark: SparkSession, data: Data) -> DataFrame:
    """Return each customer's daily charges, payments and running balance."""
    tables = _read_sources(spark, data, "orders", "order_items", "payments")
    return payments.compute_running_balances(*tables)


def payment_allocation(spark: SparkSession, data: Data) -> DataFrame:
    """Allocate payments with no order id to the customer's outstanding orders, oldest first."""
    return payments.allocate_payments_fifo(
        *_read_sources(spark, data, "orders", "order_items", "payments")
    )


def products_bought_together(
    spark: SparkSession, data: Data, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs that are frequently ordered together, with their lift."""
    return baskets.find_frequent_pairs(
        *_read_sources(spark, data, "order_items"), min_baskets
    )


def frequent_product_sets(
    spark: SparkSession, data: Data, min_baskets: int = 10, one_in: int = 500
) -> DataFrame:
    """Return all frequent itemsets of two or more products."""
    return baskets.find_frequent_bundles(
        *_read_sources(spark, data, "order_items"), min_baskets, one_in
    )


def _read_sources(spark: SparkSession, data: Data, *names: str) -> list[DataFrame]:
    return [as_data_folder(spark, data).source(name) for name in names]


def _read_product_versions(spark: SparkSession, data: Data) -> DataFrame:
    return deduplicate_staged_versions(as_data_folder(spark, data).staged("products"))
