"""Streaming jobs that maintain the product dimension and each customer's latest name.

Both merges are idempotent and independent of row arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from slicehouse.dimensions.current import merge_into_current
from slicehouse.dimensions.products import ProductDimension
from slicehouse.functions.dates import utc_now
from slicehouse.sources.warehouse import Warehouse
from slicehouse.streaming.arrivals import for_each_batch


def maintain_products(
    warehouse: Warehouse, staged: DataFrame
) -> list[DataStreamWriter]:
    """Merge staged products into the SCD2 dimension, correcting versions that precede late rows."""

    def merge_batch(batch: DataFrame, _: int) -> None:
        ProductDimension(warehouse).merge(batch, utc_now())

    return [for_each_batch(staged, warehouse, "dds_products", merge_batch)]


def maintain_customers(
    warehouse: Warehouse, staged: DataFrame
) -> list[DataStreamWriter]:
    """Upsert staged customers into the current-state table. Older rows never overwrite newer ones."""

    def merge_batch(batch: DataFrame, _: int) -> None:
        merge_into_current(warehouse, "customers", batch)

    return [for_each_batch(staged, warehouse, "customers_current", merge_batch)]
