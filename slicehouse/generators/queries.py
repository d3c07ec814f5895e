"""Run each generator against the tables in a data folder, writing output to a scratch folder."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicehouse.catalogue.records import DOWNLOADED, REJECTED, parse
from slicehouse.generators import orders, products, subset
from slicehouse.generators.cycle import CatalogueCycle
from slicehouse.period import FEED_RUN_TIME
from slicehouse.scratch import new_scratch_path
from slicehouse.sources.folder import Data, DataFolder, as_data_folder
from slicehouse.sources.schemas import PRODUCT_ATTRIBUTES

DEFAULT_SEED = 1


def generate_orders_short_baskets(
    spark: SparkSession,
    data: Data,
    count: int | None = None,
    seed: int = DEFAULT_SEED,
    placed_at: datetime = FEED_RUN_TIME,
) -> DataFrame:
    """Generate random orders of 1 to 11 lines. `count` defaults to the number of customers."""
    sales = as_data_folder(spark, data)
    target = _create_temp_folder(spark)
    count = sales.source("customers").count() if count is None else count
    request = orders.OrderRequest(orders.ShortBaskets(), count, seed, placed_at)
    orders.append_random_orders(sales, target, request)
    return orders.orders_with_lines(target)


def generate_orders_wide_baskets(
    spark: SparkSession,
    data: Data,
    count: int = 20,
    seed: int = DEFAULT_SEED,
    placed_at: datetime = FEED_RUN_TIME,
) -> DataFrame:
    """Generate random orders that may be empty or contain most of the products."""
    sales = as_data_folder(spark, data)
    target = _create_temp_folder(spark)
    request = orders.OrderRequest(orders.WideBaskets(), count, seed, placed_at)
    orders.append_random_orders(sales, target, request)
    return orders.orders_with_lines(target)


def catalogue_release_products(
    spark: SparkSession,
    data: Data,
    size: int | Fraction = Fraction(1, 10),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample available catalogue records and insert them as products with new ids."""
    sales = as_data_folder(spark, data)
    target = _create_temp_folder(spark)
    request = products.ReleaseRequest(size, seed, FEED_RUN_TIME)
    return products.release_products(sales.catalogue_records(), sales, target, request)


def catalogue_cycle(
    spark: SparkSession,
    data: Data,
    first_size: int | Fraction = Fraction(1, 2),
    second_size: int | Fraction = Fraction(1),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run two CSV release rounds and return every catalogue record with its product id, if any."""
    sales = as_data_folder(spark, data)
    target = _create_temp_folder(spark)
    cycle = CatalogueCycle(new_scratch_path(spark, "catalogue"), sales, target)
    cycle.start(sales.catalogue_records())

    def run_round(round_no: int, size: int | Fraction) -> DataFrame:
        released = cycle.release(products.ReleaseRequest(size, seed, FEED_RUN_TIME))
        return released.withColumn("release_round", F.lit(round_no))

    released = run_round(1, first_size).union(run_round(2, second_size))
    inserted = released.join(
        target.stored("products").selectExpr("id AS product_id"), "product_id"
    )
    is_released = (F.col("status") == DOWNLOADED) & F.isnotnull("product_id")
    return (
        parse(cycle.read())
        .join(inserted, "record_no", "left")
        .select(
            "record_no",
            F.when(is_released, "released").otherwise(F.col("status")).alias("status"),
            *PRODUCT_ATTRIBUTES.names,
            F.when(F.col("status") == REJECTED, F.col("csv_text")).alias(
                "rejected_text"
            ),
            "release_round",
            "product_id",
        )
    )


def sample_customer_subset(
    spark: SparkSession, data: Data, share: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Copy a random fraction of the customers to a test dataset and summarize it per customer."""
    target = _create_temp_folder(spark)
    subset.copy_customer_sample(as_data_folder(spark, data), target, share, seed)
    return subset.summarize_by_customer(target)


def _create_temp_folder(spark: SparkSession) -> DataFolder:
    return DataFolder(spark, new_scratch_path(spark, "sales"))
