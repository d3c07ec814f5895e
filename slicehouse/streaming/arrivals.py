"""Helpers for reading file streams and replaying stored tables through a streaming job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from slicehouse.scratch import new_scratch_path, scratch_scope
from slicehouse.sources import files
from slicehouse.sources.journal import TableChange
from slicehouse.sources.tables import Table
from slicehouse.sources.warehouse import Warehouse


def read_parquet_stream(
    spark: SparkSession, inbox: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files under `inbox`, recursively, using an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(inbox)
    )


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    batch_fn: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Pass each micro-batch and its id to `batch_fn`. A restart may reprocess the last batch.

    The checkpoint is stored in the warehouse, alongside the target tables.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch_fn(batch, batch_id)

    writer = stream.writeStream.option(
        "checkpointLocation", warehouse.path(f"progress.{job_name}")
    )
    return writer.foreachBatch(process_batch)


def apply_batches_exactly_once(
    stream: DataFrame,
    warehouse: Warehouse,
    tables: Sequence[Table],
    build_changes: Callable[[DataFrame], Sequence[TableChange]],
) -> DataStreamWriter:
    """Apply each batch's changes to `tables` exactly once by committing the batch id with them."""
    job_name = tables[0].name

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        journal = warehouse.journal(job_name, *tables)
        last_committed = journal.notes.get("batch_no", -1)
        if batch_id == last_committed + 1:
            journal.commit(*build_changes(batch), batch_no=batch_id)
        elif batch_id != last_committed:
            raise RuntimeError(
                f"{job_name} holds batch {last_committed}, so {batch_id} can't be next"
            )

    return for_each_batch(stream, warehouse, job_name, commit_batch)


def keep_running(writers: Sequence[DataStreamWriter]) -> None:
    """Start a job's streaming queries and wait for all to terminate. If one fails, stop the rest."""
    with ExitStack() as stack:
        active_queries = []
        for writer in writers:
            active_queries.append(writer.start())
            stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]


def drain(writers: Sequence[DataStreamWriter]) -> None:
    """Run a job's writers until all currently available files are processed, then stop."""
    keep_running([writer.trigger(availableNow=True) for writer in writers])


def replay(
    job: Callable[..., Sequence[DataStreamWriter]],
    warehouse: Warehouse,
    *tables: DataFrame,
    num_deliveries: int = 3,
) -> None:
    """Run `job(warehouse, *streams)` over stored tables, split into simulated file deliveries.

    Rows are hash-partitioned across deliveries, so they arrive out of order. The job stops after
    each delivery and resumes from its checkpoint for the next.
    """
    spark = warehouse.spark
    folders = [_split_into_deliveries(table, num_deliveries) for table in tables]
    streams = [
        read_parquet_stream(spark, f"{f}/inbox", t.schema)
        for f, t in zip(folders, tables)
    ]
    for delivery_id in range(num_deliveries):
        for folder in folders:
            delivery_path = f"{folder}/waiting/delivery={delivery_id}"
            if files.exists(spark, delivery_path):
                files.move(spark, delivery_path, f"{folder}/inbox/{delivery_id}")
        drain(job(warehouse, *streams))


def _split_into_deliveries(df: DataFrame, num_deliveries: int) -> str:
    """Return a new folder with all rows in `waiting`, partitioned by delivery, and an empty `inbox`."""
    folder = new_scratch_path(df.sparkSession, "replay")
    delivery_id = F.pmod(
        F.xxhash64(*df.columns, F.spark_partition_id()), F.lit(num_deliveries)
    )
    with_delivery = df.withColumn("delivery", delivery_id)
    with_delivery.write.partitionBy("delivery").parquet(f"{folder}/waiting")
    files.make_folder(df.sparkSession, f"{folder}/inbox")
    return folder
