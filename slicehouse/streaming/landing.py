"""Append-only streaming jobs that stage and deduplicate order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from slicehouse.functions.dates import day_of, utc_now
from slicehouse.operators.narrowing import prefilter_by_id_ranges
from slicehouse.scratch import materialize
from slicehouse.sources.journal import TableChange, append
from slicehouse.sources.schemas import SOURCE
from slicehouse.sources.tables import PartitionedTable, Table, partition_by_date
from slicehouse.sources.warehouse import Warehouse
from slicehouse.staging.feeds import ORDER_ITEMS
from slicehouse.streaming.arrivals import for_each_batch, apply_batches_exactly_once


def get_quarantine_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table for lines that have no slice because `last_update` is null."""
    return warehouse.table("quarantine.undated_order_items", SOURCE["order_items"])


def stage_lines(warehouse: Warehouse, lines: DataFrame) -> list[DataStreamWriter]:
    """Append each line exactly once to the staging slice for its `last_update`, even if it is late.

    Use this instead of the daily order-line feed, which would overwrite those slices.
    """
    staging = warehouse.staging(ORDER_ITEMS.name)
    quarantine = get_quarantine_table(warehouse)

    def build_changes(batch: DataFrame) -> list[TableChange]:
        has_last_update = F.isnotnull("last_update")
        valid_lines = batch.filter(has_last_update).withColumn(
            "execution_date", day_of("last_update")
        )
        return [
            append(staging, ORDER_ITEMS.stamp(valid_lines, utc_now())),
            append(quarantine, batch.filter(~has_last_update)),
        ]

    return [
        apply_batches_exactly_once(
            lines, warehouse, [staging, quarantine], build_changes
        )
    ]


def get_deduplicated_lines_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of distinct lines, partitioned by the `last_update` date duplicates share."""
    partitioning = partition_by_date("updated_on", "last_update")
    return warehouse.partitioned_table(
        "clean.distinct_order_items", SOURCE["order_items"], partitioning
    )


def drop_resent_lines(warehouse: Warehouse, lines: DataFrame) -> list[DataStreamWriter]:
    """Deduplicate incoming lines against the full history and append only the new ones.

    Each batch is compared only with stored lines for the same dates and orders. Reprocessing a
    batch after a restart appends only the rows that are still missing.
    """
    table = get_deduplicated_lines_table(warehouse)

    def append_new_lines(batch: DataFrame, _: int) -> None:
        # Every scan of a batch reads all its columns, so collect dates and order ids in one pass.
        by_order_and_day = batch.groupBy(
            "order_id", day_of("last_update").alias("last_update")
        )
        batch_counts = materialize(by_order_and_day.count())
        partition_sizes = table.partitions_of(batch_counts, weight="count")
        existing = table.read(partition_sizes)
        if partition_sizes.keys() & table.partitions():
            existing = prefilter_by_id_ranges(existing, batch_counts, "order_id")
        combined = batch.withColumn("new", F.lit(True)).union(
            existing.withColumn("new", F.lit(False))
        )
        new_lines = (
            combined.groupBy(*batch.columns)
            .agg(F.every("new").alias("new"))
            .filter("new")
        )
        table.append(new_lines.drop("new"), sizes=partition_sizes)

    return [for_each_batch(lines, warehouse, table.name, append_new_lines)]
