"""Streaming jobs that maintain sales aggregates: hourly revenue and line counts per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType

from slicehouse.functions.dates import day_of
from slicehouse.functions.money import NET, null_to_zero, total_net
from slicehouse.operators.lookup import select_with_key_alias
from slicehouse.operators.narrowing import (
    IdRanges,
    semi_join_ids,
    prefilter_by_id_ranges,
)
from slicehouse.scratch import materialize, materialize_with_metrics
from slicehouse.sources.journal import TableChange, upsert
from slicehouse.sources.schemas import BIGINT, DATE, STRING, TIMESTAMP, schema
from slicehouse.sources.tables import (
    PartitionedTable,
    partition_by_month,
    partition_by_week,
)
from slicehouse.sources.warehouse import Warehouse
from slicehouse.streaming.arrivals import apply_batches_exactly_once

# A line is timely if it is created within this many days after the start of the order date.
TIMELY_WINDOW_DAYS = 2

HOURLY_REVENUE_SCHEMA = schema(
    hour_start=TIMESTAMP,
    currency_id=BIGINT,
    currency_code=STRING,
    line_count=BIGINT,
    net=NET,
)
MATCHED_ORDERS_SCHEMA = schema(
    order_id=BIGINT,
    customer_id=BIGINT,
    order_date=DATE,
    timely_lines=BIGINT,
    other_lines=BIGINT,
    flagged=BooleanType(),
)
LINE_COUNTS_SCHEMA = schema(order_id=BIGINT, created_on=DATE, lines=BIGINT)


def hourly_revenue(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of line counts and net revenue per hour and currency, partitioned by month."""
    partitioning = partition_by_month("month", "hour_start")
    return warehouse.partitioned_table(
        "mart.hourly_revenue", HOURLY_REVENUE_SCHEMA, partitioning
    )


def maintain_hourly_revenue(
    warehouse: Warehouse, lines: DataFrame, currencies: DataFrame
) -> list[DataStreamWriter]:
    """Add each batch to the hourly totals, using each line's creation time as its event time."""
    table = hourly_revenue(warehouse)
    currency_codes = select_with_key_alias(
        currencies, "currency_id", F.col("code").alias("currency_code")
    )

    def build_changes(batch: DataFrame) -> list[TableChange]:
        batch_totals, months = _materialize_with_partitions(
            table, _aggregate_by_hour(batch)
        )
        totals = (
            table.read(months)
            .unionByName(batch_totals, allowMissingColumns=True)
            .groupBy("hour_start", "currency_id")
            .agg(F.sum("line_count").alias("line_count"), F.sum("net").alias("net"))
        )
        return [
            TableChange(
                table, totals.join(currency_codes, "currency_id", "left"), months
            )
        ]

    return [apply_batches_exactly_once(lines, warehouse, [table], build_changes)]


def get_matched_orders_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of timely and other line counts per order, partitioned by order month."""
    partitioning = partition_by_month("order_month", "order_date")
    return warehouse.partitioned_table(
        "mart.matched_orders", MATCHED_ORDERS_SCHEMA, partitioning, ["order_id"]
    )


def get_pending_lines_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of line counts, by creation date, for orders that haven't arrived yet.

    It is partitioned by week to avoid rewriting old orphaned lines whose order never arrives.
    """
    partitioning = partition_by_week("created_in", "created_on")
    return warehouse.partitioned_table(
        "mart.waiting_lines", LINE_COUNTS_SCHEMA, partitioning, ["order_id"]
    )


def match_orders_with_lines(
    warehouse: Warehouse, orders: DataFrame, lines: DataFrame
) -> list[DataStreamWriter]:
    """Maintain line counts per order from both streams, and flag orders with no timely lines.

    A line may arrive long before or after its order, but each order must arrive only once. Each
    batch is joined only with the stored rows for its own order ids.
    """
    matched_table = get_matched_orders_table(warehouse)
    pending_table = get_pending_lines_table(warehouse)
    order_events = select_with_key_alias(
        orders, "order_id", "customer_id", "order_date"
    )
    line_events = lines.select("order_id", day_of("created").alias("created_on"))
    events = order_events.unionByName(
        line_events.withColumn("lines", F.lit(1)), allowMissingColumns=True
    )

    def build_changes(batch: DataFrame) -> list[TableChange]:
        id_ranges = IdRanges.covering(batch, "order_id")
        pending, weeks = _materialize_with_partitions(
            pending_table, semi_join_ids(pending_table.read(), id_ranges, "order_id")
        )
        unmatched = materialize(_count_unmatched_lines(batch, pending))
        updated, metrics = materialize_with_metrics(
            _update_order_counts(
                batch,
                prefilter_by_id_ranges(matched_table.read(), id_ranges, "order_id"),
                unmatched,
            ),
            months=F.collect_set(
                F.when(~F.col("is_new"), matched_table.partitioning.value)
            ),
        )
        still_pending = unmatched.join(updated, "order_id", "left_anti")
        # `updated` includes every stored order that the batch references.
        return [
            upsert(matched_table, updated, metrics["months"], keys=id_ranges),
            upsert(pending_table, still_pending, weeks, keys=id_ranges),
        ]

    return [
        apply_batches_exactly_once(
            events, warehouse, [matched_table, pending_table], build_changes
        )
    ]


def _materialize_with_partitions(
    table: PartitionedTable, df: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Materialize `df` and return it with the partitions of `table` that its rows belong to."""
    materialized, metrics = materialize_with_metrics(
        df, partitions=F.collect_set(table.partitioning.value)
    )
    return materialized, metrics["partitions"]


def _aggregate_by_hour(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy(F.window("created", "1 hour"), "currency_id")
        .agg(F.count("*").alias("line_count"), total_net().alias("net"))
        .withColumn("hour_start", F.col("window.start"))
        .drop("window")
    )


def _count_unmatched_lines(events: DataFrame, pending: DataFrame) -> DataFrame:
    """Count new and pending lines by order and creation date, to limit skew from large orders."""
    new_lines = events.filter(F.isnotnull("lines")).select(*LINE_COUNTS_SCHEMA.names)
    by_order_and_day = new_lines.union(pending).groupBy("order_id", "created_on")
    return by_order_and_day.agg(F.sum("lines").alias("lines"))


def _update_order_counts(
    events: DataFrame, existing_orders: DataFrame, unmatched: DataFrame
) -> DataFrame:
    """Return updated line counts for the orders that are new or gain lines in this batch."""
    new_orders = events.filter(F.isnull("lines")).select(
        "order_id", "customer_id", "order_date"
    )
    zero_counts = {"timely_lines": F.lit(0), "other_lines": F.lit(0)}
    orders = (
        existing_orders.withColumn("is_new", F.lit(False))
        .drop("flagged")
        .unionByName(new_orders.withColumns({**zero_counts, "is_new": F.lit(True)}))
    )
    is_timely = F.datediff("created_on", "order_date").between(
        0, TIMELY_WINDOW_DAYS - 1
    )
    timely_delta = null_to_zero(F.sum(F.when(is_timely, F.col("lines"))))
    total_delta = null_to_zero(F.sum("lines"))
    return (
        orders.join(unmatched, "order_id", "left")
        .filter(F.col("is_new") | F.isnotnull("lines"))
        .groupBy("order_id", "customer_id", "order_date", "is_new")
        .agg(
            (F.max("timely_lines") + timely_delta).alias("timely_lines"),
            (F.max("other_lines") + total_delta - timely_delta).alias("other_lines"),
        )
        .withColumn("flagged", F.col("timely_lines") == 0)
    )
