"""Aggregate over every word of a corpus while shuffling only a few bytes per word.

One row per word would shuffle many times the corpus size. Instead, documents are stored in
*blocks*, and each block sends its distinct keys to *shards* as one row of arrays per shard, called
a *message*. Shards reply in the same format. Blocks are bucketed, so the replies are shuffled to
them and the text never is. A shard receives a key at most once per block, however frequent it is.

A task needs about thirty times the block size in memory. Larger blocks produce fewer, larger
messages, so block size grows with the square root of the corpus size, capped for typical executors.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from slicehouse.llm.batches import encode_text_column
from slicehouse.scratch import new_scratch_path
from slicehouse.session import estimate_size_bytes, get_shuffle_partitions
from slicehouse.sources.schemas import BIGINT, schema

SMALLEST_BLOCK = 4 * 2**20
LARGEST_BLOCK = 32 * 2**20
# Target number of input text bytes covered by each message.
MESSAGE_BYTES = 1000


@dataclass(frozen=True)
class TextBlocks:
    """Materialized `rows` with a `block` id and binary `text`, and a suitable `shards` count."""

    rows: DataFrame
    shards: int

    @classmethod
    def of(cls, texts: DataFrame, block_bytes: int | None = None) -> TextBlocks:
        """Write `texts` to the shared folder in blocks of at most `block_bytes` plus one text."""
        if block_bytes is None:
            target_bytes = isqrt(MESSAGE_BYTES * estimate_size_bytes(texts))
            block_bytes = min(max(target_bytes, SMALLEST_BLOCK), LARGEST_BLOCK)
        spark = texts.sparkSession
        encoded = encode_text_column(texts)
        with_block_ids = encoded.mapInArrow(
            partial(_assign_block_ids, block_bytes),
            schema(encoded.schema, block=BIGINT),
        )
        num_partitions = get_shuffle_partitions(spark)
        num_buckets = min(
            num_partitions,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )

        # Bucketing requires a catalog table. The DataFrame stays bucketed after it is dropped.
        table_name = f"blocks_{uuid.uuid4().hex}"
        with_block_ids.write.bucketBy(num_buckets, "block").saveAsTable(
            table_name,
            format="parquet",
            path=new_scratch_path(spark, "blocks"),
            compression="zstd",
        )
        bucketed = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")
        return cls(
            bucketed, max(num_partitions, bucketed.select("block").distinct().count())
        )

    def apply(
        self, func: Callable[[pa.Table], pa.Table], output_schema: str
    ) -> DataFrame:
        """Apply `func` to the rows of each block."""
        return apply_per_group(self.rows, ["block"], func, output_schema)

    def apply_with(
        self,
        replies: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        output_schema: str,
    ) -> DataFrame:
        """Cogroup the rows of each block with its `replies` and apply `func` to both."""
        cogrouped = self.rows.groupBy("block").cogroup(replies.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda left, right: func(left, right), output_schema
        )


def apply_per_group(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Group `df` by `keys` and apply `func`, which may be any callable, to each group."""
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), output_schema)


def pack_messages(
    destination_col: str, destinations: np.ndarray, **payload: np.ndarray | int
) -> pa.Table:
    """Pack `payload` into one row per distinct destination, keyed by `destination_col`.

    Arrays are grouped into lists, preserving their order. Scalars are repeated in every row.
    """
    order = np.argsort(destinations, kind="stable")
    unique_destinations, starts = np.unique(destinations[order], return_index=True)
    offsets = np.append(starts, len(order)).astype(np.int32)
    columns = {
        name: (
            pa.ListArray.from_arrays(offsets, value[order])
            if np.ndim(value)
            else np.full(len(unique_destinations), value, np.int64)
        )
        for name, value in payload.items()
    }
    return pa.table({destination_col: unique_destinations.astype(np.int64), **columns})


def flatten_list_column(messages: pa.Table, column: str) -> np.ndarray:
    """Flatten a list column into a single array, in message order."""
    return pc.list_flatten(messages[column]).to_numpy()


def get_source_blocks(messages: pa.Table) -> np.ndarray:
    """Return the source block id for each element of the flattened `keys` column."""
    sizes = pc.list_value_length(messages["keys"]).to_numpy()
    return np.repeat(messages["block"].to_numpy(), sizes)


def get_group_key(group: pa.Table, column: str) -> int:
    """Return the group's value for a grouping column."""
    return group[column][0].as_py()


def _assign_block_ids(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 32
    bytes_read = 0
    for batch in batches:
        # Add 8 bytes per row for the id, which bounds the rows per block even for empty texts.
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 8
        offsets = bytes_read + np.cumsum(sizes) - sizes
        bytes_read += sizes.sum()
        yield batch.append_column(
            "block", pa.array(first_block_id + offsets // block_bytes)
        )
