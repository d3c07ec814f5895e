"""Entry points for the daily run and a multi-day simulation on the tables of a data folder."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicehouse.dimensions.products import ProductDimension
from slicehouse.functions.dates import inclusive_date_range
from slicehouse.generators.orders import build_sampling_pool
from slicehouse.operators.narrowing import prefilter_by_id_ranges
from slicehouse.period import FEED_RUN_TIME, LAST_DAY
from slicehouse.plans.daily import AuditRecord, get_run_audit_table, run_day
from slicehouse.plans.simulation import copy_with_sequence, simulate_day
from slicehouse.scratch import new_scratch_path
from slicehouse.sources.folder import Data, as_data_folder
from slicehouse.sources.warehouse import Warehouse
from slicehouse.staging.queries import PRESTAGED_FEEDS, warehouse_with_staging


def warehouse_daily_run(
    spark: SparkSession,
    data: Data,
    day: date = LAST_DAY,
    run_time: datetime = FEED_RUN_TIME,
) -> DataFrame:
    """Run the daily load and return the audit row counts for each of the six warehouse tables."""
    folder = as_data_folder(spark, data)
    warehouse = warehouse_with_staging(folder, *PRESTAGED_FEEDS)
    products = folder.staged("products")
    ProductDimension(warehouse).rebuild(
        products.filter(products.execution_date < day), run_time
    )

    run_day(folder, warehouse, day, run_time)
    return get_run_audit_table(warehouse).read().select(*AuditRecord._fields)


def simulate_sales_days(
    spark: SparkSession,
    data: Data,
    first: date = date(2022, 5, 2),
    last: date = date(2022, 5, 4),
    count: int | None = None,
    seed: int = 1,
) -> DataFrame:
    """Simulate days of sales and return the staged orders with staged and source line counts."""
    sales = copy_with_sequence(
        as_data_folder(spark, data), new_scratch_path(spark, "sales")
    )
    warehouse = Warehouse.scratch(spark)
    count = sales.source("customers").count() if count is None else count
    # Customers and products don't change during the simulation, so the pool is built once.
    # Every id after the first comes from the sequence.
    sampling_pool = build_sampling_pool(
        sales.source("customers"), sales.source("products")
    )
    next_id = None
    for day in inclusive_date_range(first, last):
        next_id = simulate_day(
            sales,
            warehouse,
            day,
            count,
            seed,
            choices=sampling_pool,
            first_free=next_id,
        ).stop

    orders = (
        warehouse.staging("orders").read().withColumnRenamed("source_id", "order_id")
    )
    staged_lines = (
        warehouse.staging("order_items")
        .read()
        .selectExpr("order_id", "true AS is_staged")
    )
    source_lines = prefilter_by_id_ranges(
        sales.source("order_items"), orders, "order_id"
    ).selectExpr("order_id", "false")
    line_counts = (
        staged_lines.union(source_lines)
        .groupBy("order_id")
        .agg(
            F.count_if("is_staged").alias("staged_lines"),
            F.count_if(~F.col("is_staged")).alias("source_lines"),
        )
    )
    headers = orders.select("order_id", "customer_id", "order_date", "execution_date")
    return headers.join(line_counts, "order_id", "left").fillna(0)
