"""Revenue and best sellers by category. Amounts are never summed across currencies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicehouse.dimensions.versions import in_force_on, get_effective_periods
from slicehouse.functions.money import total_net
from slicehouse.functions.text import normalize_label
from slicehouse.marts.facts import join_order_dates
from slicehouse.operators.latest import get_top_n_per_key
from slicehouse.operators.lookup import select_with_key_alias, lookup_join
from slicehouse.operators.salting import HotKeys
from slicehouse.session import repartition_if_large

ROLLUP_LEVELS = ("currency_id", "order_month", "category", "sub_category")


def category_rollup(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up order count, line count and net value by currency, month, category and sub-category.

    `depth` (0 to 3) distinguishes a subtotal row from a group whose category is actually null.
    """
    grouping_sets = [ROLLUP_LEVELS[: depth + 1] for depth in range(len(ROLLUP_LEVELS))]
    depth = sum(1 - F.grouping(level) for level in ROLLUP_LEVELS[1:])
    order_count = (
        F.when(F.grouping("category") == 1, F.sum("orders_in_currency"))
        .when(F.grouping("sub_category") == 1, F.sum("orders_in_category"))
        .otherwise(F.sum("orders_in_sub_category"))
    )
    totals = (
        _aggregate_finest_grain(lines, orders, products)
        .groupingSets(grouping_sets, *ROLLUP_LEVELS)
        .agg(
            depth.cast("int").alias("depth"),
            order_count.alias("order_count"),
            F.sum("line_count").alias("line_count"),
            F.sum("net").alias("net"),
        )
    )
    return totals.select("depth", *ROLLUP_LEVELS, "order_count", "line_count", "net")


def _aggregate_finest_grain(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate to the finest grain of the rollup, with additive order counts.

    Within a subtotal, an order is counted only in its first group. Lines are thus aggregated once
    instead of once per level, and even the largest order has one row per group in the window.
    Unless `order_id` is skewed, the aggregation, join and window share one shuffle on that key.
    """
    categories = select_with_key_alias(
        products, "product_id", "category", "sub_category"
    )
    order_months = select_with_key_alias(
        orders, "order_id", F.trunc("order_date", "month").alias("order_month")
    )
    hot_orders = HotKeys.of(lines, "order_id")

    def repartition_by_order(df: DataFrame) -> DataFrame:
        return repartition_if_large(df, hot_orders.row_count, "order_id")

    categorized_lines = lookup_join(lines, categories, "product_id", "left")
    order_subtotals = (
        (
            categorized_lines
            if hot_orders.salts
            else repartition_by_order(categorized_lines)
        )
        .groupBy("order_id", "currency_id", "category", "sub_category")
        .agg(F.count("*").alias("line_count"), total_net().alias("net"))
        .transform(repartition_by_order)
        .join(repartition_by_order(order_months.dropna()), "order_id")
    )
    order_window = Window.partitionBy("order_id").orderBy("currency_id", "category")

    def is_first_in_group(*levels: str) -> Column:
        return ~F.struct(*levels).eqNullSafe(
            F.lag(F.struct(*levels)).over(order_window)
        )

    first_row_flags = {
        "first_in_currency": is_first_in_group("currency_id"),
        "first_in_category": is_first_in_group("currency_id", "category"),
    }
    return (
        order_subtotals.withColumns(first_row_flags)
        .groupBy(*ROLLUP_LEVELS)
        .agg(
            F.count_if("first_in_currency").alias("orders_in_currency"),
            F.count_if("first_in_category").alias("orders_in_category"),
            F.count("*").alias("orders_in_sub_category"),
            F.sum("line_count").alias("line_count"),
            F.sum("net").alias("net"),
        )
    )


def compute_category_restatement(
    lines: DataFrame, orders: DataFrame, product_versions: DataFrame
) -> DataFrame:
    """Aggregate line count and net value by category at the time of sale and current category."""
    latest_first_window = Window.partitionBy("id").orderBy(F.desc("execution_date"))
    periods = select_with_key_alias(
        get_effective_periods(product_versions),
        "product_id",
        F.col("category").alias("category_then"),
        F.first("category").over(latest_first_window).alias("category_now"),
        "valid_from",
        "replaced_on",
    )
    # Pre-aggregate by day to limit join fan-out for high-volume products with many versions.
    daily_totals = (
        join_order_dates(lines, orders)
        .groupBy("product_id", "order_date", "currency_id")
        .agg(F.count("*").alias("line_count"), total_net().alias("net"))
    )
    return (
        daily_totals.join(periods, "product_id")
        .filter(in_force_on(F.col("order_date")))
        .groupBy("currency_id", "category_then", "category_now")
        .agg(F.sum("line_count").alias("line_count"), F.sum("net").alias("net"))
    )


def rank_best_sellers(
    lines: DataFrame, orders: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` products by units sold per month and category; ties go to the lower id."""
    units = (
        join_order_dates(lines.filter(F.col("quantity") > 0), orders)
        .groupBy(F.trunc("order_date", "month").alias("order_month"), "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    product_details = select_with_key_alias(
        products, "product_id", "name", normalize_label("category").alias("category")
    )
    group_keys = ["order_month", "category"]
    top_products = get_top_n_per_key(
        units.join(product_details, "product_id"),
        group_keys,
        [F.desc("units"), "product_id"],
        top_n,
    )
    return top_products.select(*group_keys, "place", "product_id", "name", "units")
