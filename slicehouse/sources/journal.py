"""Crash-safe table updates using a write-ahead journal.

Plain Parquet has no transactions. A job that rewrites a table from its own data, or that updates
multiple tables together, therefore writes to a temporary folder and records a prepared entry. Only
then are the replaced partitions cleared and the new files moved in, so each row is written once. A
crash before the entry is recorded leaves the tables unchanged; after that, the next job to open the
journal completes the commit. Only one job may use a journal at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame

from slicehouse.operators.narrowing import IdRanges, anti_join_keys
from slicehouse.sources import files
from slicehouse.sources.tables import PartitionedTable, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class TableChange:
    """Rows to write to a table and the `partitions` to overwrite (None for the whole table).

    Rows that belong to other partitions are appended.
    """

    table: Table
    rows: DataFrame
    partitions: Sequence[str] | None = None


def append(table: Table, df: DataFrame) -> TableChange:
    """Build a change that appends `df` to a table."""
    return TableChange(table, df, [])


def upsert(
    table: PartitionedTable,
    df: DataFrame,
    partitions: Iterable[str],
    delete: Column | None = None,
    keys: DataFrame | IdRanges | None = None,
) -> TableChange:
    """Build a change that upserts `df` on the table's key, like SQL MERGE.

    Existing rows matching `delete` are also removed. Only `partitions` are read and rewritten, so
    they must contain every row to be replaced or deleted. `keys` may be a materialized DataFrame
    (so Spark knows its size) with the keys of `df` and any others to delete. For a single id key,
    it may also be the precomputed `IdRanges` for those keys.
    """
    partitions = sorted(set(partitions))
    if not partitions:
        return append(table, df)
    if not isinstance(keys, IdRanges):
        keys = (df if keys is None else keys).select(*table.key)
    retained_df = anti_join_keys(table.read(partitions), keys)
    if delete is not None:
        retained_df = retained_df.filter(~delete.eqNullSafe(True))
    return TableChange(
        table, retained_df.unionByName(df.selectExpr(*table.schema.names)), partitions
    )


class Journal:
    """Atomically commits changes to `tables`, along with metadata such as the last loaded date."""

    def __init__(self, folder: str, *tables: Table) -> None:
        self._spark = tables[0].spark
        self._folder = folder
        self._tables = {table.name: table for table in tables}
        applied = self._read_entry("applied")
        prepared = self._read_entry("prepared")
        self._last = applied or {"number": 0, "notes": {}}
        if prepared and prepared["number"] > self._last["number"]:
            log.warning("Finishing the interrupted update recorded in %s", folder)
            self._apply(prepared)

    @property
    def notes(self) -> dict[str, Any]:
        """The latest committed value of each metadata key."""
        return self._last["notes"]

    def commit(self, *changes: TableChange, **notes: Any) -> None:
        """Apply `changes` (at most one per table) and record JSON-serializable `notes`."""
        for change in changes:
            change.table.write_aside(change.rows, f"{self._folder}/{change.table.name}")
        entry = {
            "number": self._last["number"] + 1,
            "notes": {**self.notes, **notes},
            "replaced": {change.table.name: change.partitions for change in changes},
        }
        self._write_entry("prepared", entry)
        self._apply(entry)

    def _apply(self, entry: dict[str, Any]) -> None:
        # Don't clear partitions again on recovery: new files may already have been moved in.
        if self._read_entry("emptied") != entry:
            for name, partitions in entry["replaced"].items():
                if partitions is None:
                    self._tables[name].truncate()
                elif partitions:
                    self._tables[name].clear(partitions)
            self._write_entry("emptied", entry)
        for name in entry["replaced"]:
            self._tables[name].move_in(f"{self._folder}/{name}")
        self._write_entry("applied", entry)
        self._last = entry

    def _write_entry(self, state: str, entry: dict[str, Any]) -> None:
        files.write_text(self._spark, f"{self._folder}/{state}.json", json.dumps(entry))

    def _read_entry(self, state: str) -> dict[str, Any] | None:
        """Return the entry, or None if missing or truncated. A crash can truncate only one entry."""
        try:
            return json.loads(
                files.read_text(self._spark, f"{self._folder}/{state}.json")
            )
        except json.JSONDecodeError:
            return None
