"""Catalogue release cycle: read the CSV files, release products, and write back the new statuses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from slicehouse.catalogue.csv_files import read_csv, write_csv
from slicehouse.catalogue.records import AVAILABLE, parse, record_status
from slicehouse.generators.products import (
    ReleaseRequest,
    current_catalogue,
    release_products,
)
from slicehouse.sources import files
from slicehouse.sources.protocols import SalesSource
from slicehouse.sources.tables import SUCCESS_MARKER


@dataclass(frozen=True)
class CatalogueCycle:
    """A versioned catalogue in `folder`, from which products are released into `target`.

    Each write creates a new numbered version, and reads use the latest complete one.
    New product ids also continue after those in `sales`, which may be `target` itself.
    """

    folder: str
    sales: SalesSource
    target: SalesSource

    def start(self, records: DataFrame) -> None:
        """Write raw `records` as the first version, unless a complete version already exists."""
        if not self._complete_editions():
            self._write(parse(records))

    def read(self) -> DataFrame:
        """Read the raw records of the latest complete version."""
        if not (versions := self._complete_editions()):
            raise ValueError(f"{self.folder} holds no catalogue yet")
        return read_csv(self.sales.spark, f"{self.folder}/{max(versions)}")

    def release(self, request: ReleaseRequest) -> DataFrame:
        """Run one release round and return the `record_no` and `product_id` of released records.

        If the previous round failed after inserting its products but before updating the CSV files,
        this call only completes that round. A retry therefore matches a single successful call.
        """
        records = self.read()
        downloads = self.target.stored("catalogue_downloads")
        released = downloads.join(
            records.filter(record_status() == AVAILABLE), "record_no", "left_semi"
        )
        if released.isEmpty():
            released = release_products(records, self.sales, self.target, request)
        self._write(current_catalogue(records, self.target))
        return released.select("record_no", "product_id")

    def _complete_editions(self) -> list[str]:
        return files.list_subfolders_with_file(
            self.sales.spark, self.folder, SUCCESS_MARKER
        )

    def _write(self, entries: DataFrame) -> None:
        all_versions = filter(
            str.isdecimal, files.list_folder(self.sales.spark, self.folder)
        )
        write_csv(
            entries, f"{self.folder}/{max(map(int, all_versions), default=0) + 1:08}"
        )
