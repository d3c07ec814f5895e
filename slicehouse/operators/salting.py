"""Hot key detection and salting to mitigate data skew."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicehouse.session import get_shuffle_partitions
from slicehouse.sources.schemas import INT, schema, create_small_df

# Sampling only determines which keys are salted. It never drops rows from the output.
KEY_SAMPLE_FRACTION = 0.01
# Keys beyond this limit each hold under 0.1% of the rows and are left to AQE.
MAX_HOT_KEYS = 1000
# By default, splits are sized so that this many fit in one task.
SPLITS_PER_TASK = 8


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of the column `key`, with the number of `salts` for each.

    `row_count` is the estimated total row count, set when the keys are detected from a DataFrame.
    """

    key: str
    salts: dict[object, int]
    row_count: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        num_splits: int | None = None,
        sample: float = KEY_SAMPLE_FRACTION,
    ) -> HotKeys:
        """Sample `df` to detect keys that hold more than 1 / `num_splits` of its rows."""
        num_splits = num_splits or SPLITS_PER_TASK * get_shuffle_partitions(
            df.sparkSession
        )
        top_counts = (
            df.select(key)
            .sample(sample, seed=0)
            .rollup(key)
            .agg(F.count("*").alias("_rows"), F.grouping(key).alias("_is_total"))
            .orderBy(F.desc("_rows"), F.desc("_is_total"))
            .take(MAX_HOT_KEYS + 1)
        )
        counts = {row[key]: row["_rows"] for row in top_counts[1:]}
        sample_size = top_counts[0]["_rows"] if top_counts else 0
        return replace(
            cls.among(key, counts, sample_size / num_splits),
            row_count=round(sample_size / sample),
        )

    @classmethod
    def among(
        cls, key: str, counts: Mapping[object, int], rows_per_split: float
    ) -> HotKeys:
        """Select the keys whose precomputed row `counts` exceed `rows_per_split`."""
        salts = {
            value: math.ceil(count / max(rows_per_split, 1))
            for value, count in counts.items()
        }
        return cls(key, {value: count for value, count in salts.items() if count > 1})

    def with_one_salt(
        self, df: DataFrame, salt_col: str, hash_col: str | None = None
    ) -> DataFrame:
        """Assign each row one of its key's salts in `salt_col`.

        The salt is derived from `hash_col` if given, so equal values stay together. Otherwise it
        comes from the partition id, which spreads even exact duplicates and, unlike rand(), is
        stable across task retries.
        """
        salt_source = f"hash(`{hash_col}`)" if hash_col else "spark_partition_id()"
        return self._salted(df, salt_col, f"pmod({salt_source}, _salts)")

    def with_every_salt(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once for each of its key's salts."""
        return self._salted(df, salt_col, "explode(sequence(0, _salts - 1))")

    def _salted(self, df: DataFrame, salt_col: str, salt_expr: str) -> DataFrame:
        if not self.salts:
            return df.withColumn(salt_col, F.lit(0))
        salts_schema = schema(_hot=df.schema[self.key].dataType, _salts=INT)
        salts_df = F.broadcast(
            create_small_df(df.sparkSession, self.salts.items(), salts_schema)
        )
        joined = df.join(salts_df, F.col(self.key).eqNullSafe(F.col("_hot")), "left")
        return (
            joined.fillna({"_salts": 1})
            .withColumn(salt_col, F.expr(salt_expr))
            .drop(*salts_schema.names)
        )
