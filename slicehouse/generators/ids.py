"""Compute the next id for a table, emulating a database sequence."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def next_id(*tables: DataFrame) -> int:
    """Return the maximum `id` across `tables` plus one, or 1 if they are all empty."""
    ids = reduce(DataFrame.union, (table.select("id") for table in tables))
    return (ids.agg(F.max("id")).first()[0] or 0) + 1
