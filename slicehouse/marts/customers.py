"""Per-customer order summaries and weekly cohort retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicehouse.operators.lookup import select_with_key_alias, lookup_join


def summarize_order_activity(orders: DataFrame) -> DataFrame:
    """Return `order_count`, `first_order` and `last_order` for each customer with orders."""
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def summarize_customer_orders(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, today: date
) -> DataFrame:
    """Summarize order frequency, recency and product variety per customer, including non-buyers."""
    activity = summarize_order_activity(orders).withColumn(
        "days_since_last", F.datediff(F.lit(today), "last_order")
    )
    purchase_totals = (
        lookup_join(
            lines, select_with_key_alias(orders, "order_id", "customer_id"), "order_id"
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("product_id").alias("product_count"),
            F.sum("quantity").alias("units"),
        )
    )
    return (
        select_with_key_alias(customers, "customer_id")
        .join(activity, "customer_id", "left")
        .join(purchase_totals, "customer_id", "left")
        .fillna(0, ["order_count", "line_count", "product_count", "units"])
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly active customers and retention for cohorts defined by first order week."""
    order_weeks = orders.select(
        "customer_id", F.trunc("order_date", "week").alias("week")
    )
    active_weeks = order_weeks.dropna().distinct()
    first_week = F.min("week").over(Window.partitionBy("customer_id"))
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        active_weeks.withColumn("cohort_week", first_week)
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )
