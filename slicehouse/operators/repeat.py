"""Row replication that scales to any number of copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicehouse.session import get_shuffle_partitions

COPIES_PER_CHUNK = 2048


def repeat_rows(df: DataFrame, times: Column, index_col: str) -> DataFrame:
    """Repeat each row `times` times, adding a zero-based bigint copy index in `index_col`.

    Chunks are shuffled before they are exploded, so millions of copies of one row are generated
    across many tasks rather than from a single array.
    """
    last_index = F.greatest(times.cast("bigint") - 1, F.lit(0))
    chunk_start = F.explode(
        F.sequence(F.lit(0).cast("bigint"), last_index, F.lit(COPIES_PER_CHUNK))
    )
    chunks = df.filter(times > 0).withColumn(index_col, chunk_start)
    # An explicit partition count stops AQE from coalescing the chunks while they are still small.
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    copy_indices = F.sequence(
        index_col, F.least(F.col(index_col) + (COPIES_PER_CHUNK - 1), last_index)
    )
    return repartitioned.withColumn(index_col, F.explode(copy_indices))
