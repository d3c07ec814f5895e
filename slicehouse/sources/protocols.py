"""Source and sink interfaces implemented by the Parquet and database backends."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


class SalesSource(Protocol):
    """Interface to the sales tables, implemented by `DataFolder` and `SalesDatabase`."""

    spark: SparkSession

    def source(self, name: str) -> DataFrame:
        """Read the current snapshot of a sales table, which must exist."""

    def changed_between(self, name: str, start: datetime, end: datetime) -> DataFrame:
        """Read the rows of a sales table where `start <= last_update < end`."""

    def stored(self, name: str) -> DataFrame:
        """Read a writable table as of the latest `insert`."""

    def insert(self, **dfs: DataFrame) -> None:
        """Atomically append rows to the named sales tables."""

    def take_ids(self, name: str, count: int, first_free: int) -> range:
        """Allocate consecutive ids for new rows of a table.

        If the table has a sequence, the ids stay reserved even if they are never used. Otherwise
        they start at `first_free`, which the caller must ensure is greater than all existing ids.
        """


class StagingTable(Protocol):
    """A staging table, with one slice (partition) per `execution_date`."""

    def read(self, partitions: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""

    def replace(self, df: DataFrame, partitions: Iterable[date]) -> int:
        """Overwrite the given partitions with `df` and return the number of rows written."""

    def clear(self, partitions: Iterable[date]) -> None:
        """Delete all rows in the given partitions."""


class StagingLayer(Protocol):
    """Interface to the staging layer, implemented by `Warehouse` and `WarehouseDatabase`."""

    spark: SparkSession

    def staging(self, feed: str) -> StagingTable:
        """Return a feed's staging table."""
