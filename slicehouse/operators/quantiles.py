"""Exact integer quantiles without sorting all rows of a group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BAND_BITS = 12


def describe_distribution(
    df: DataFrame, keys: Sequence[str], value: Column, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute summary statistics of the integer `value` per group, including null-key groups.

    Returns `row_count`, then `value_count`, `mean` and `largest` over the non-null values, and one
    column per entry of `percentiles`: the value at rank ceil(percentile * n / 100).

    Values are pre-aggregated into counts before the shuffle. A histogram with bands of 4,096
    consecutive values locates each rank, and only those bands need per-value cumulative counts.
    """
    counts = (
        df.groupBy(*keys, value.cast("bigint").alias("value"))
        .agg(F.count("*").alias("rows"))
        .select(
            F.struct(*keys).alias("group"),
            F.shiftright("value", BAND_BITS).alias("band"),
            "value",
            "rows",
        )
    )
    ranks = {
        name: F.expr(f"(value_count * {percentile} + 99) div 100")
        for name, percentile in percentiles.items()
    }
    contains_rank = reduce(
        or_,
        (
            rank.between(F.col("before") + 1, F.col("through"))
            for rank in ranks.values()
        ),
        F.col("value_count") == 0,
    )
    bands = _summarize_bands(counts).filter(contains_rank)

    same_band = F.col("band").eqNullSafe(F.col("chosen_band"))
    cumulative_counts = counts.join(
        bands, (F.col("group") == F.col("chosen_group")) & same_band
    ).withColumn(
        "reached",
        F.col("before")
        + F.sum("rows").over(Window.partitionBy("group", "band").orderBy("value")),
    )
    stat_columns = ["row_count", "value_count", "mean", "largest"]
    summary = cumulative_counts.groupBy("group").agg(
        *(F.max(name).alias(name) for name in stat_columns),
        *(
            F.min(F.when(F.col("reached") >= rank, F.col("value"))).alias(name)
            for name, rank in ranks.items()
        ),
    )
    return summary.select("group.*", *stat_columns, *percentiles)


def _summarize_bands(counts: DataFrame) -> DataFrame:
    """Return each band's exclusive and inclusive cumulative counts, with its group's statistics."""
    bands = counts.groupBy("group", "band").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.isnotnull("value"), F.col("rows")).otherwise(0)).alias("values"),
        F.sum(F.col("value").cast("decimal(19,0)") * F.col("rows")).alias("total"),
        F.max("value").alias("largest"),
    )
    group_window = Window.partitionBy("group")
    cumulative_count = F.sum("values").over(group_window.orderBy("band"))
    value_count = F.sum("values").over(group_window)
    return bands.select(
        F.col("group").alias("chosen_group"),
        F.col("band").alias("chosen_band"),
        (cumulative_count - F.col("values")).alias("before"),
        cumulative_count.alias("through"),
        F.sum("rows").over(group_window).alias("row_count"),
        value_count.alias("value_count"),
        F.try_divide(
            F.sum("total").over(group_window).cast("double"), value_count
        ).alias("mean"),
        F.max("largest").over(group_window).alias("largest"),
    )
