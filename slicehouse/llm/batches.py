"""Apply Python functions to texts in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Python objects and numpy temporaries use a few dozen times as much memory as the input text.
SLICE_BYTES = 2**20


def encode_text_column(df: DataFrame) -> DataFrame:
    """Cast the `text` column to UTF-8 bytes, so Python can read it even if it is malformed."""
    return df.withColumn("text", F.col("text").cast("binary"))


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into slices of at most `slice_bytes` bytes of `text` plus one more row."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = (np.cumsum(lengths) - lengths) // slice_bytes
        offsets = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        yield from (batch.slice(start, end - start) for start, end in pairwise(offsets))


def map_texts(
    df: DataFrame, func: Callable[[list[bytes]], Sequence[Sequence]], columns_ddl: str
) -> DataFrame:
    """Replace the `text` column, which must not contain nulls, with the columns in `columns_ddl`.

    `func` takes a list of texts and returns one sequence of values for each new column.
    """
    new_fields = StructType.fromDDL(columns_ddl)
    arrow_types = to_arrow_schema(new_fields).types
    output_schema = StructType([*df.drop("text").schema, *new_fields])

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            new_columns = map(pa.array, func(batch["text"].to_pylist()), arrow_types)
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *new_columns], output_schema.names
            )

    return encode_text_column(df).mapInArrow(map_batches, output_schema)
