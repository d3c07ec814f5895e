"""Tables stored as plain Parquet folders. Data is written and deleted only by Spark's writers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slicehouse.functions.dates import day_of, period_label
from slicehouse.operators.salting import HotKeys
from slicehouse.session import is_small, run_concurrently, repartition_if_small
from slicehouse.sources import files
from slicehouse.sources.schemas import conform_to_schema, create_small_df

Partition = date | str

# A daily partition is salted if it holds more than 1/SPLITS_PER_WRITE of the rows being written.
SPLITS_PER_WRITE = 32
# Marker file that Spark creates in the root output folder of a write.
SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True, eq=False)
class Table:
    """A folder of Parquet files with an explicit schema. It reads as empty until first written."""

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()

    @property
    def name(self) -> str:
        """The name of the table's folder."""
        return self.path.rpartition("/")[2]

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        if not files.exists(self.spark, self.path):
            return self.no_rows()
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .selectExpr(*self.schema.names)
        )

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_small_df(self.spark, [], self.schema)

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        conform_to_schema(df, self.schema).write.parquet(self.path, "append")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with `df`. Use a `Journal` if `df` is derived from this table."""
        conform_to_schema(df, self.schema).write.parquet(self.path, "overwrite")

    def write_aside(self, df: DataFrame, folder: str) -> None:
        """Overwrite a temporary `folder` with `df`, using the table's layout."""
        conform_to_schema(df, self.schema).write.parquet(folder, "overwrite")

    def move_in(self, folder: str) -> None:
        """Move the files from `write_aside` into the table. Safe to retry after a crash."""
        files.move_data_files(self.spark, folder, self.path)

    def truncate(self) -> None:
        """Delete all rows from the table."""
        if files.exists(self.spark, self.path):
            self.overwrite(self.no_rows())


@dataclass(frozen=True, eq=False)
class Partitioning:
    """A Hive-style partitioning scheme, with subfolders called `name=value`.

    `daily` partitions are shuffled by partition value before writing, or every task would write a
    small file to each of many folders. Weekly and monthly partitions are few enough to skip this.
    """

    name: str
    value: Column
    daily: bool = False


def partition_by_day(column: str) -> Partitioning:
    """Partition by an existing non-null date column."""
    return Partitioning(column, F.col(column), daily=True)


def partition_by_date(name: str, column: str) -> Partitioning:
    """Partition by the day of a date or timestamp column, with a separate partition for nulls."""
    return Partitioning(
        name, F.coalesce(day_of(column).cast("string"), F.lit("undated")), True
    )


def partition_by_week(name: str, column: str) -> Partitioning:
    """Partition by the week of a date or timestamp column, with a separate partition for nulls."""
    return Partitioning(name, period_label(column, "week"))


def partition_by_month(
    name: str, column: str, missing: str = "undated"
) -> Partitioning:
    """Partition by the month of a date or timestamp column, using `missing` for nulls."""
    return Partitioning(name, period_label(column, "month", missing))


@dataclass(frozen=True, eq=False, kw_only=True)
class PartitionedTable(Table):
    """A table partitioned by day, week or month, so that jobs access only the partitions they need.

    Partition lists are handled on the driver, as they grow with the date range, not the row count.
    """

    partitioning: Partitioning

    def partitions(self) -> list[str]:
        """List partition values in ascending order, ignoring empty folders of dropped partitions."""
        prefix = f"{self.partitioning.name}="
        names = set(files.list_folder(self.spark, self.path))
        for cleared_folder in files.list_subfolders_with_file(
            self.spark, self.path, SUCCESS_MARKER
        ):
            if not files.data_files_in(self.spark, f"{self.path}/{cleared_folder}"):
                names.discard(cleared_folder)
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def partitions_of(self, df: DataFrame, weight: str | None = None) -> dict[str, int]:
        """Return the row count of `df` for each target partition.

        For pre-aggregated input, `weight` names the column that holds each row's count.
        """
        row_count = F.sum(weight) if weight else F.count("*")
        return dict(
            df.groupBy(self.partitioning.value.cast("string")).agg(row_count).collect()
        )

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others' files."""
        if partitions is None:
            return super().read()
        folders = self._folders(partitions)
        if not folders:
            return self.no_rows()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).selectExpr(*self.schema.names)

    def append(self, df: DataFrame, sizes: Mapping[str, int] | None = None) -> None:
        """Append the rows of `df` to their partitions.

        Pass `sizes`, from `partitions_of` on this or similar data, to skip the skew detection pass.
        """
        self._laid_out(df, sizes=sizes).write.parquet(
            self.path, "append", self.partitioning.name
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with `df`. Use a `Journal` if `df` is derived from this table."""
        if existing_partitions := self.partitions():
            self._put_in_place_of(set(existing_partitions), self._laid_out(df))
        else:
            self._overwrite_partitions(self._laid_out(df))

    def replace(self, df: DataFrame, partitions: Iterable[Partition]) -> int:
        """Overwrite `partitions` and any others present in `df`. Return the number of rows written.

        Existing rows stay in place until the new ones are fully written.
        """
        target_partitions = set(map(str, partitions))
        return self._put_in_place_of(
            target_partitions, self._laid_out(df, one_day=len(target_partitions) == 1)
        )

    def clear(self, partitions: Iterable[Partition]) -> None:
        """Drop `partitions` by overwriting each with an empty result that writes no data files."""
        list_data_files = partial(files.data_files_in, self.spark)
        if folders := list(filter(list_data_files, self._folders(partitions))):
            empty_df = self.spark.range(0).select(
                "id", F.lit("").alias(self.partitioning.name)
            )
            run_concurrently(
                self.spark, partial(self._overwrite_folder, empty_df), folders
            )

    def write_aside(self, df: DataFrame, folder: str) -> None:
        """Overwrite a temporary `folder` with `df`, using the table's layout."""
        self._overwrite_folder(self._laid_out(df), folder)

    def move_in(self, folder: str) -> None:
        """Move the files from `write_aside` into the table. Safe to retry after a crash."""
        for partition in files.data_files_in(self.spark, folder):
            files.move_data_files(
                self.spark, f"{folder}/{partition}", f"{self.path}/{partition}"
            )

    def truncate(self) -> None:
        """Drop all partitions."""
        self.clear(self.partitions())

    def _overwrite_folder(self, partitioned_df: DataFrame, folder: str) -> None:
        writer = partitioned_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(folder, "overwrite", self.partitioning.name)

    def _put_in_place_of(self, partitions: set[str], partitioned_df: DataFrame) -> int:
        """Run a dynamic overwrite, then drop any of `partitions` it skipped for having no rows."""
        observation = Observation()
        written_partitions = F.collect_set(self.partitioning.name).cast("array<string>")
        self._overwrite_partitions(
            partitioned_df.observe(
                observation,
                F.count("*").alias("rows"),
                written_partitions.alias("partitions"),
            )
        )
        metrics = observation.get
        self.clear(partitions - set(metrics["partitions"]))
        return metrics["rows"]

    def _overwrite_partitions(self, partitioned_df: DataFrame) -> None:
        writer = partitioned_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite", self.partitioning.name)

    def _laid_out(
        self,
        df: DataFrame,
        one_day: bool = False,
        sizes: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Add the partition column and distribute rows to balance file count and parallelism."""
        partition_col = self.partitioning.name
        output_df = conform_to_schema(df, self.schema).withColumn(
            partition_col, self.partitioning.value
        )
        if not self.partitioning.daily:
            return output_df
        if is_small(output_df):
            # Opening files dominates small writes, and a rebalance would do it all in one task.
            return (
                output_df if one_day else repartition_if_small(output_df, partition_col)
            )
        # A rebalance coalesces and splits partitions by compressed size, which hides skew from
        # duplicate rows. Salt the days that hold a large share of the rows first.
        if one_day:
            salted_df = output_df.withColumn("_salt", F.spark_partition_id())
        elif sizes is not None:
            hot_keys = HotKeys.among(
                partition_col, sizes, sum(sizes.values()) / SPLITS_PER_WRITE
            )
            salted_df = hot_keys.with_one_salt(
                output_df.withColumn(
                    partition_col, F.col(partition_col).cast("string")
                ),
                "_salt",
            )
        else:
            salted_df = HotKeys.of(
                output_df, partition_col, SPLITS_PER_WRITE
            ).with_one_salt(output_df, "_salt")
        return salted_df.hint("rebalance", partition_col, "_salt").drop("_salt")

    def _folders(self, partitions: Iterable[Partition]) -> list[str]:
        requested = {
            f"{self.partitioning.name}={partition}" for partition in partitions
        }
        existing = (
            requested.intersection(files.list_folder(self.spark, self.path))
            if requested
            else ()
        )
        return [f"{self.path}/{name}" for name in sorted(existing)]
