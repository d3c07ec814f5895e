"""Detect rows that pass database constraints but are likely wrong and would distort the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicehouse.functions.money import cents_to_price, price_to_cents
from slicehouse.operators.lookup import select_with_key_alias, lookup_join
from slicehouse.operators.quantiles import describe_distribution
from slicehouse.scratch import materialize


def find_overpriced_lines(lines: DataFrame, multiplier: int) -> DataFrame:
    """Return lines priced at least `multiplier` times the median for their product and currency.

    Only positive prices are considered. For an even count, `median_price` is the lower middle
    value, so an outlier is detected even when there are only two prices.
    """
    priced_lines = lines.filter((F.col("price") > 0) & F.isnotnull("currency_id"))
    price_stats = describe_distribution(
        priced_lines,
        ["product_id", "currency_id"],
        price_to_cents("price"),
        {"median": 50},
    )
    outlier_groups = price_stats.filter(
        F.col("largest") >= multiplier * F.col("median")
    ).select(
        "product_id",
        F.col("currency_id").alias("median_currency"),
        cents_to_price(F.col("median")).alias("median_price"),
    )
    same_currency = F.col("currency_id") == F.col("median_currency")
    with_median = lookup_join(
        priced_lines, materialize(outlier_groups), "product_id", where=same_currency
    )
    return with_median.filter(
        F.col("price") >= multiplier * F.col("median_price")
    ).drop("median_currency")


def find_suspicious_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return likely duplicate charges and payments whose payer is not the order's customer.

    Duplicates share a customer, order, date and positive amount. `repeats` holds the group's lowest
    payment id, and is null for that payment itself. `ordered_by` holds the order's customer when it
    differs from the payer.
    """
    is_charge = (F.col("amount") > 0) & F.isnotnull("pay_date")
    charge_key = F.when(
        is_charge, F.concat_ws(" ", "customer_id", "pay_date", "amount", "order_id")
    )
    charges = payments.withColumn("charge", charge_key)
    charge_stats = charges.groupBy("charge").agg(
        F.min("id").alias("first_id"), F.count("*").alias("ids")
    )
    duplicates = materialize(charge_stats.filter(F.col("ids") > 1))
    buyers = select_with_key_alias(
        orders, "order_id", F.col("customer_id").alias("buyer_id")
    )

    enriched = lookup_join(charges, duplicates, "charge", "left")
    enriched = lookup_join(
        enriched, buyers, "order_id", "left", keys_like=payments
    ).select(
        *payments.columns,
        F.nullif("first_id", "id").alias("repeats"),
        F.nullif("buyer_id", "customer_id").alias("ordered_by"),
    )
    return enriched.dropna(how="all", subset=["repeats", "ordered_by"])
