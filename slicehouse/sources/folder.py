"""A folder of exported tables, each a Parquet file or folder called `NAME.parquet`."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slicehouse.functions.dates import timestamp_ntz_literal
from slicehouse.sources import files, schemas
from slicehouse.sources.journal import Journal, append
from slicehouse.sources.protocols import SalesSource, StagingLayer
from slicehouse.sources.tables import Table

# The sales tables that support inserts.
WRITABLE_TABLES = ("orders", "order_items", "products", "catalogue_downloads")


@dataclass(frozen=True)
class DataFolder:
    """Access to sales tables (`src_*`), staging history (`stg_*`), the catalogue and model scores.

    Reading a missing table raises an error, so a wrong path isn't mistaken for a day without data.
    """

    spark: SparkSession
    path: str

    def source(self, name: str) -> DataFrame:
        """Read the current snapshot of a sales table, such as `orders`."""
        return self._read(f"src_{name}", schemas.SOURCE[name])

    def changed_between(self, name: str, start: datetime, end: datetime) -> DataFrame:
        """Read the rows of a sales table where `start <= last_update < end`.

        Columns are validated first: Spark reads a missing one as nulls, which could hide changes.
        """
        path = self.source_path(name)
        actual_cols = {
            column.lower() for column in self.spark.read.parquet(path).columns
        }
        if missing_cols := [
            column for column in schemas.SOURCE[name].names if column not in actual_cols
        ]:
            raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")
        updated_at = F.col("last_update")
        return self.source(name).filter(
            (updated_at >= timestamp_ntz_literal(start))
            & (updated_at < timestamp_ntz_literal(end))
        )

    def staged(self, name: str) -> DataFrame:
        """Read the rows staged by previous runs of a feed."""
        return self._read(f"stg_{name}", schemas.STAGED[name])

    def catalogue_records(self) -> DataFrame:
        """Read the raw product catalogue records."""
        return self._read("catalogue_records", schemas.CATALOGUE_RECORDS)

    def model_scores(self) -> DataFrame:
        """Read the candidate model scores for each training run."""
        return self._read("model_scores", schemas.MODEL_SCORES)

    def old_products(self) -> DataFrame:
        """Read the product dimension exported from the legacy warehouse."""
        return self._read("dds_products", schemas.PRODUCT_VERSION)

    def source_path(self, name: str) -> str:
        """Return the path of a sales table."""
        return f"{self.path}/src_{name}.parquet"

    def stored(self, name: str) -> DataFrame:
        """Read a writable table after recovering any interrupted insert. A new table is empty."""
        self._journal()
        return self._table(name).read()

    def insert(self, **dfs: DataFrame) -> None:
        """Atomically append rows with new keys to the named sales tables."""
        for path in map(self.source_path, dfs):
            if files.is_file(self.spark, path):
                raise ValueError(
                    f"Rows can only be added to a folder, and {path} is a single file"
                )
        self._journal().commit(
            *(append(self._table(name), df) for name, df in dfs.items())
        )

    def start_sequence(self, name: str, first: int) -> None:
        """Create a persistent id sequence shared by a table's writers, if none exists."""
        journal = self._journal()
        if f"next_{name}_id" not in journal.notes:
            journal.commit(**{f"next_{name}_id": first})

    def take_ids(self, name: str, count: int, first_free: int) -> range:
        """Allocate consecutive ids for new rows, using the table's sequence if it has one."""
        journal = self._journal()
        sequence_key = f"next_{name}_id"
        first = max(journal.notes.get(sequence_key, first_free), first_free)
        if sequence_key in journal.notes:
            journal.commit(**{sequence_key: first + count})
        return range(first, first + count)

    def _journal(self) -> Journal:
        return Journal(f"{self.path}/journal", *map(self._table, WRITABLE_TABLES))

    def _table(self, name: str) -> Table:
        return Table(self.spark, self.source_path(name), schemas.SOURCE[name])

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}.parquet")


@dataclass(frozen=True)
class LiveData(DataFolder):
    """A `DataFolder` that delegates reads to `sales` and `staging` when they are provided."""

    sales: SalesSource | None = None
    staging: StagingLayer | None = None

    def source(self, name: str) -> DataFrame:
        """Read the current snapshot of a sales table, such as `orders`."""
        return self.sales.source(name) if self.sales else super().source(name)

    def changed_between(self, name: str, start: datetime, end: datetime) -> DataFrame:
        """Read the rows of a sales table where `start <= last_update < end`."""
        return (self.sales or super()).changed_between(name, start, end)

    def staged(self, name: str) -> DataFrame:
        """Read the rows staged by previous runs of a feed."""
        return (
            self.staging.staging(name).read() if self.staging else super().staged(name)
        )


Data = str | DataFolder


def as_data_folder(spark: SparkSession, data: Data) -> DataFolder:
    """Return a query's `data` argument as a `DataFolder`, wrapping it if it is a path."""
    return data if isinstance(data, DataFolder) else DataFolder(spark, str(data))
