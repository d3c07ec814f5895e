"""Durable keys: one surrogate key (`sk`) per source id, shared by all its versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicehouse.operators.ordered import NumberedRows, number_rows


def assign_durable_keys(
    staged_df: DataFrame, key_col: str, after: int = 0
) -> NumberedRows:
    """Assign sequential keys starting at `after` + 1, ordered by `first_staged` date and then id.

    The ordering is deterministic and ids from later days always sort last, so keys are stable
    across rebuilds.
    """
    first_staged_df = staged_df.groupBy(key_col).agg(
        F.min("execution_date").alias("first_staged")
    )
    return number_rows(
        first_staged_df, ["first_staged", key_col], "sk", start=after + 1
    )
