"""Select the latest row or the top N rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key by `order_by`, plus named aggregates over the key's rows.

    An aggregate replaces any column of the same name. This uses `groupBy` rather than a window, so
    partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    sort_key = order_by[0] if len(order_by) == 1 else F.struct(*order_by)
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), sort_key).alias("_latest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return latest.select(*keys, "_latest.*", *aggregates)


def get_top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, with their 1-based rank as `place`.

    Spark also applies the rank limit in each task before the shuffle, so hot keys don't cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)
