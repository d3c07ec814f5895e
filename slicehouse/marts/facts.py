"""The order-line fact table and the daily sales summary."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicehouse.dimensions.versions import get_effective_periods
from slicehouse.functions.dates import is_in_dates, timestamp_ntz_literal
from slicehouse.functions.money import NET, line_net, total_net
from slicehouse.operators.as_of import lookup_as_of
from slicehouse.operators.lookup import select_with_key_alias, lookup_join
from slicehouse.operators.narrowing import semi_join_ids, prefilter_by_id_ranges
from slicehouse.scratch import materialize
from slicehouse.session import repartition_if_small
from slicehouse.sources.schemas import (
    BIGINT,
    DATE,
    FRACTION,
    INT,
    PRICE,
    STRING,
    conform_to_schema,
    schema,
)
from slicehouse.sources.tables import (
    PartitionedTable,
    partition_by_day,
    partition_by_month,
)
from slicehouse.sources.warehouse import Warehouse

ORDER_LINE_FACTS_SCHEMA = schema(
    order_id=BIGINT,
    product_id=BIGINT,
    customer_id=BIGINT,
    order_date=DATE,
    version_date=DATE,
    category=STRING,
    sub_category=STRING,
    currency_code=STRING,
    quantity=INT,
    price=PRICE,
    discount=FRACTION,
    net=NET,
)
DAILY_SALES_SCHEMA = schema(
    order_date=DATE, currency_id=BIGINT, order_count=BIGINT, line_count=BIGINT, net=NET
)


def join_order_dates(
    lines: DataFrame, orders: DataFrame, *order_columns: str
) -> DataFrame:
    """Inner-join lines to orders with a non-null date, adding `order_date` and `order_columns`."""
    dated_orders = orders.filter(F.isnotnull("order_date"))
    return lookup_join(
        lines,
        select_with_key_alias(dated_orders, "order_id", "order_date", *order_columns),
        "order_id",
    )


def fact_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the `mart.order_lines` table, partitioned by order month."""
    partitioning = partition_by_month("order_month", "order_date")
    return warehouse.partitioned_table(
        "mart.order_lines", ORDER_LINE_FACTS_SCHEMA, partitioning
    )


def build_order_line_facts(
    lines: DataFrame,
    orders: DataFrame,
    currencies: DataFrame,
    product_versions: DataFrame,
) -> DataFrame:
    """Enrich each line with its order, currency and the product version as of the order date.

    The joins never drop or duplicate lines: unmatched lookups yield nulls, and effective periods
    never overlap.
    """
    order_headers = select_with_key_alias(
        orders, "order_id", "customer_id", "order_date"
    )
    currency_codes = select_with_key_alias(
        currencies, "currency_id", F.col("code").alias("currency_code")
    )
    periods = select_with_key_alias(
        get_effective_periods(product_versions),
        "product_id",
        F.col("execution_date").alias("version_date"),
        "category",
        "sub_category",
        "valid_from",
    )

    facts = lookup_join(
        repartition_if_small(lines), order_headers, "order_id", "left", keys_like=lines
    )
    facts = lookup_as_of(
        facts, periods, "product_id", "order_date", "valid_from", keys_like=lines
    )
    facts = lookup_join(facts, currency_codes, "currency_id", "left", keys_like=lines)
    return conform_to_schema(
        facts.withColumn("net", line_net()), ORDER_LINE_FACTS_SCHEMA
    )


def daily_sales_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the `mart.daily_sales` table, partitioned by order date."""
    return warehouse.partitioned_table(
        "mart.daily_sales", DAILY_SALES_SCHEMA, partition_by_day("order_date")
    )


def aggregate_daily_sales(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate order count, line count and net value by order date and currency."""
    order_totals = lines.groupBy("order_id", "currency_id").agg(
        F.count("*").alias("line_count"), total_net().alias("net")
    )
    return materialize(
        order_totals.join(
            select_with_key_alias(orders, "order_id", "order_date").dropna(), "order_id"
        )
        .groupBy("order_date", "currency_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("line_count").alias("line_count"),
            F.sum("net").alias("net"),
        )
    )


def changed_since(since: datetime) -> Column:
    """Return whether a source row's `last_update` is at or after `since`; false if it is null."""
    return F.isnotnull("last_update") & (
        F.col("last_update") >= timestamp_ntz_literal(since)
    )


def refresh_daily_sales(
    table: PartitionedTable, lines: DataFrame, orders: DataFrame, since: datetime
) -> list[date]:
    """Recompute partitions with orders or lines updated at or after `since`; return their dates.

    Lines for other dates are filtered out during the scan, before any shuffle.

    The source does not track deletes or an order's previous date. Those changes reach the summary
    when the partition is next recomputed, or on a full rebuild with `aggregate_daily_sales`.
    """
    changed_line_order_ids = lines.filter(changed_since(since)).select(
        F.col("order_id").alias("id")
    )
    affected_orders = orders.filter(changed_since(since)).union(
        semi_join_ids(orders, changed_line_order_ids, "id")
    )
    affected_dates = sorted(
        day
        for (day,) in affected_orders.select("order_date").dropna().distinct().collect()
    )
    orders_to_refresh = orders.filter(is_in_dates("order_date", affected_dates))
    lines_to_refresh = prefilter_by_id_ranges(
        lines, select_with_key_alias(orders_to_refresh, "order_id"), "order_id"
    )
    table.replace(
        aggregate_daily_sales(lines_to_refresh, orders_to_refresh), affected_dates
    )
    return affected_dates
