"""Create a subset of the sales database that keeps all related rows for each sampled customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicehouse.functions.draws import KeyedRandom
from slicehouse.operators.lookup import select_with_key_alias, lookup_join
from slicehouse.sources.folder import DataFolder
from slicehouse.sources.protocols import SalesSource


def copy_customer_sample(
    sales: SalesSource, target: DataFolder, fraction: float, seed: int
) -> None:
    """Copy a random `fraction` of customers and their orders, lines and products to a new folder.

    Sampling depends only on the seed and the customer id, so adding customers does not change
    which existing ones are selected.
    """

    def materialize(table_name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(target.source_path(table_name))
        return target.source(table_name)

    def get_child_rows(parents: DataFrame, table_name: str, key: str) -> DataFrame:
        return lookup_join(
            sales.source(table_name),
            select_with_key_alias(parents, key),
            key,
            "left_semi",
        )

    is_sampled = KeyedRandom(seed, ["id"]).chance("copied", fraction)
    customers = materialize("customers", sales.source("customers").filter(is_sampled))
    orders = materialize("orders", get_child_rows(customers, "orders", "customer_id"))
    lines = materialize(
        "order_items", get_child_rows(orders, "order_items", "order_id")
    )
    product_ids = lines.select(F.col("product_id").alias("id")).distinct()
    materialize(
        "products", sales.source("products").join(product_ids, "id", "left_semi")
    )


def summarize_by_customer(folder: DataFolder) -> DataFrame:
    """Count the orders, lines and distinct existing products for each customer in `folder`."""
    orders = folder.source("orders")
    lines = folder.source("order_items")
    products = select_with_key_alias(
        folder.source("products"), "product_id", F.col("id").alias("existing")
    )
    customer_lines = lookup_join(
        lines, select_with_key_alias(orders, "order_id", "customer_id"), "order_id"
    )
    line_stats = (
        lookup_join(customer_lines, products, "product_id", "left", keys_like=lines)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("existing").alias("product_count"),
        )
    )
    order_counts = orders.groupBy("customer_id").agg(F.count("*").alias("order_count"))
    return (
        select_with_key_alias(folder.source("customers"), "customer_id")
        .join(order_counts, "customer_id", "left")
        .join(line_stats, "customer_id", "left")
        .fillna(0)
    )
