"""Current-state tables that hold the latest staged row for each order or customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicehouse.operators.latest import get_latest_per_key
from slicehouse.operators.narrowing import semi_join_ids
from slicehouse.scratch import materialize_with_metrics
from slicehouse.sources.journal import upsert
from slicehouse.sources.schemas import DATE, STAGED, schema
from slicehouse.sources.tables import PartitionedTable, partition_by_month
from slicehouse.sources.warehouse import Warehouse
from slicehouse.staging.loads import STAGING_ORDER


def current_table(warehouse: Warehouse, feed_name: str) -> PartitionedTable:
    """Return `dds.<feed_name>_current`: the latest row and `first_staged` date per `source_id`.

    The table is partitioned by arrival month because most updates affect recent orders.
    """
    table_schema = schema(STAGED[feed_name], first_staged=DATE)
    partitioning = partition_by_month("arrived_in", "first_staged")
    return warehouse.partitioned_table(
        f"dds.{feed_name}_current", table_schema, partitioning, ["source_id"]
    )


def merge_into_current(
    warehouse: Warehouse, feed_name: str, staged_df: DataFrame
) -> None:
    """Upsert staged rows by `source_id`. The merge is idempotent and handles out-of-order rows.

    Only existing rows with a staged id are shuffled, and only the affected monthly partitions are
    rewritten.
    """
    table = current_table(warehouse, feed_name)
    journal = warehouse.journal(table.name, table)
    existing_df = semi_join_ids(table.read(), staged_df, "source_id")
    existing_df = existing_df.withColumn("month", table.partitioning.value)
    incoming_df = staged_df.withColumn("first_staged", F.col("execution_date"))
    latest_df = get_latest_per_key(
        existing_df.unionByName(incoming_df, allowMissingColumns=True),
        table.key,
        STAGING_ORDER,
        first_staged=F.min("first_staged"),
        month=F.max("month"),
    )
    upserts_df, metrics = materialize_with_metrics(
        latest_df, months=F.collect_set("month")
    )
    journal.commit(upsert(table, upserts_df, metrics["months"]))
