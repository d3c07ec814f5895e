"""Distributed row numbering, running totals and forward fill.

A window function sends each window partition, or the whole table if unpartitioned, through one
task. These operators range-partition the rows instead, process each partition independently, and
then apply the carryover from preceding partitions. The partitioned data is materialized, so a
retried task sees the same boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicehouse.scratch import materialize, materialize_with_metrics

# monotonically_increasing_id() stores the row index in this many low bits, below the partition id.
ROW_BITS = 33


class NumberedRows(NamedTuple):
    """Numbered rows and their total count."""

    rows: DataFrame
    count: int


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str, start: int = 1
) -> NumberedRows:
    """Number `rows` in `order`, from `start` and without gaps, in a new bigint column `name`."""
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    partition_id = F.shiftright(name, ROW_BITS).cast("int")
    row_index = F.col(name).bitwiseAND(2**ROW_BITS - 1)
    with_ids, metrics = materialize_with_metrics(
        partitioned.withColumn(name, F.monotonically_increasing_id()),
        count=F.count("*"),
        last_range=F.coalesce(F.max(partition_id), F.lit(0)),
    )

    sizes = (
        dict(with_ids.groupBy(partition_id).count().collect())
        if metrics["last_range"]
        else {}
    )
    preceding_sizes = (sizes.get(i, 0) for i in range(metrics["last_range"]))
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=start)
    )
    numbered = with_ids.withColumn(
        name, F.expr(f"array({offsets_sql})")[partition_id] + row_index
    )
    return NumberedRows(numbered, metrics["count"])


def add_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    name: str,
) -> DataFrame:
    """Add a column `name` with the cumulative sum of `value` per key, including the current row.

    The keys and the value must not be null.
    """
    partitioned = _range_partition(rows, keys, order)
    range_totals = partitioned.groupBy(*keys, "_range").agg(
        F.sum(value).alias("_total")
    )
    carryover = range_totals.select(
        *keys,
        "_range",
        F.sum("_total").over(_preceding_ranges_window(keys)).alias("_carried"),
    )
    local_total = F.sum(value).over(_cumulative_window(keys, order))
    total = local_total + F.coalesce("_carried", F.lit(0))
    return _join_carryover(partitioned, carryover, keys).select(
        *rows.columns, total.alias(name)
    )


def forward_fill(
    rows: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls in `columns` with the last preceding non-null value for the same key.

    The keys must not be null, and `order` must be unique within a key.
    """
    partitioned = _range_partition(rows, keys, [order])
    last_values = partitioned.groupBy(*keys, "_range").agg(
        *(
            F.max_by(name, F.when(F.isnotnull(name), F.col(order))).alias(name)
            for name in columns
        )
    )
    carryover = last_values.select(
        *keys,
        "_range",
        *(
            F.last(name, True).over(_preceding_ranges_window(keys)).alias(f"_{name}")
            for name in columns
        ),
    )
    window = _cumulative_window(keys, [order])
    filled = {
        name: F.coalesce(F.last(name, True).over(window), f"_{name}")
        for name in columns
    }
    return (
        _join_carryover(partitioned, carryover, keys)
        .withColumns(filled)
        .select(*rows.columns)
    )


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    partitioned = rows.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn("_range", F.spark_partition_id()))


def _cumulative_window(keys: Sequence[str], order: Sequence[Column | str]) -> Window:
    window = Window.partitionBy(*keys, "_range").orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_ranges_window(keys: Sequence[str]) -> Window:
    return (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_carryover(
    partitioned: DataFrame, carryover: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast-join the carryover, which is small: only a partition's first key can have any."""
    join_keys = [*keys, "_range"]
    non_null = carryover.dropna(
        how="all", subset=[c for c in carryover.columns if c not in join_keys]
    )
    return partitioned.join(F.broadcast(non_null), join_keys, "left")
