"""The warehouse: a root folder with a subfolder for each layer, such as `stg` and `dds`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slicehouse.scratch import new_scratch_path
from slicehouse.sources.journal import Journal
from slicehouse.sources.schemas import STAGED
from slicehouse.sources.tables import (
    PartitionedTable,
    Partitioning,
    Table,
    partition_by_day,
)


@dataclass(frozen=True)
class Warehouse:
    """Resolves names such as `dds.products` to stored tables below `root`."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty scratch warehouse for running a job without affecting a real one."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the folder path for a `layer.table` name."""
        parts = name.split(".")
        if len(parts) != 2 or not all(part.isidentifier() for part in parts):
            raise ValueError(f"Expected a name of the form layer.table, not {name!r}")
        return "/".join([self.root, *parts])

    def table(self, name: str, schema: StructType, key: Sequence[str] = ()) -> Table:
        """Return an unpartitioned table."""
        return Table(self.spark, self.path(name), schema, key)

    def partitioned_table(
        self,
        name: str,
        schema: StructType,
        partitioning: Partitioning,
        key: Sequence[str] = (),
    ) -> PartitionedTable:
        """Return a table partitioned by day, week or month."""
        return PartitionedTable(
            self.spark, self.path(name), schema, key, partitioning=partitioning
        )

    def staging(self, feed: str) -> PartitionedTable:
        """Return a feed's staging table, partitioned by `execution_date`."""
        return self.partitioned_table(
            f"stg.{feed}", STAGED[feed], partition_by_day("execution_date")
        )

    def journal(self, job_name: str, *tables: Table) -> Journal:
        """Open the journal that the named job uses to update `tables`."""
        return Journal(self.path(f"journal.{job_name}"), *tables)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite table `name` with `df` and read it back."""
        table = self.table(name, df.schema)
        table.overwrite(df)
        return table.read()
