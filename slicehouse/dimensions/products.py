"""The stored type-2 product dimension, `dds.products`, and every way of loading it.

The table is partitioned by the month in which a version ended, and the open versions have a
partition of their own. Loading a new day reads and rewrites only that one, and appends what it
closes to its month. An open version carries its product's key. The keys of products without one,
such as deleted products, are kept in `dds.dormant_product_keys`.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicehouse.dimensions.keys import assign_durable_keys
from slicehouse.dimensions.versions import (
    to_versions,
    derive_valid_to,
    version_window,
    deduplicate_staged_versions,
    with_valid_to,
)
from slicehouse.functions.dates import ONE_DAY, timestamp_ntz_literal
from slicehouse.operators.latest import get_latest_per_key
from slicehouse.operators.lookup import lookup_join
from slicehouse.operators.narrowing import semi_join_ids, prefilter_by_id_ranges
from slicehouse.operators.ordered import number_rows
from slicehouse.operators.repeat import repeat_rows
from slicehouse.scratch import materialize, materialize_with_metrics
from slicehouse.sources.journal import TableChange, append, upsert
from slicehouse.sources.schemas import BIGINT, PRODUCT_VERSION, TIMESTAMP, schema
from slicehouse.sources.tables import PartitionedTable, Partitioning, partition_by_month
from slicehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

OPEN_PARTITION = "open"

# staged_dttm is when a version was staged. It determines whether a late-arriving row replaces it.
DIMENSION_SCHEMA = schema(PRODUCT_VERSION, staged_dttm=TIMESTAMP)
KEY_MAP_SCHEMA = schema(id=BIGINT, sk=BIGINT)


def dimension_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the `dds.products` table for read access."""
    key = ("id", "execution_date")
    return warehouse.partitioned_table(
        "dds.products", DIMENSION_SCHEMA, _end_month_partitioning("valid_to"), key
    )


@dataclass(frozen=True)
class DailyLoadResult:
    """The result of loading one daily slice.

    `changes` holds the versions written, with `action` set to inserted or closed. `repeated_ids`
    holds the ids duplicated in the slice, with their row count in `staged_rows`.
    """

    changes: DataFrame
    repeated_ids: DataFrame
    deleted: int
    inserted: int
    closed: int


class ProductDimension:
    """Loader for the product dimension. Completes any interrupted commit on initialization.

    The table is created on the first load. The journal tracks the highest key ever assigned, so
    keys are never reused, even after their versions are deleted.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = dimension_table(warehouse)
        self._dormant = warehouse.table("dds.dormant_product_keys", KEY_MAP_SCHEMA)
        self._journal = warehouse.journal("dds_products", self.table, self._dormant)
        if "has_dormant_keys" not in self._journal.notes and self.table.partitions():
            log.warning(
                "dds.products has no record of its keys; going on from those that it holds"
            )
            existing = self.table.read()
            metadata = {
                **get_high_water_marks(existing),
                **self._journal.notes,
                "has_dormant_keys": True,
            }
            self._journal.commit(
                TableChange(self._dormant, _get_inactive_keys(existing)), **metadata
            )

    @property
    def last_day(self) -> date | None:
        """The date of the latest slice loaded so far."""
        iso_date = self._journal.notes.get("last_day")
        return date.fromisoformat(iso_date) if iso_date else None

    @property
    def last_key(self) -> int:
        """The highest durable key assigned so far."""
        return self._journal.notes.get("last_key", 0)

    def rebuild(self, staged: DataFrame, run_time: datetime) -> None:
        """Rebuild the dimension from the full history in `staged`, in a single job."""
        keys = assign_durable_keys(staged, "id")
        versions = with_valid_to(deduplicate_staged_versions(staged)).join(
            keys.rows, "id", "left"
        )
        last_day = staged.agg(F.max("execution_date").cast("string")).first()[0]
        timestamped = versions.withColumn(
            "processed_dttm", timestamp_ntz_literal(run_time)
        )
        self.start_anew(timestamped, last_key=keys.count, last_day=last_day)

    def start_anew(
        self, versions: DataFrame, last_key: int, last_day: str | None
    ) -> None:
        """Overwrite the dimension with prebuilt `versions`, which must have one open row per id."""
        self._journal.commit(rebuilding=True, has_dormant_keys=True)
        self.table.overwrite(versions)
        self._dormant.truncate()
        self._journal.commit(rebuilding=False, last_key=last_key, last_day=last_day)
        log.info(
            "dds.products rebuilt through %s, with keys up to %d", last_day, last_key
        )

    def load_day(
        self, staged: DataFrame, day: date, run_time: datetime
    ) -> DailyLoadResult:
        """Insert a version for each id in the slice for `day` and close its previous version.

        Versions from an earlier load of `day` are deleted first; those they closed stay closed.
        Dates aren't compared, so slices must arrive in order. Use `merge` for out-of-order slices.
        """
        versions = self._versions_of_slice(staged, day)
        inserted, new_key_count = self._with_new_keys(versions)
        return self._close_and_insert(versions, inserted, new_key_count, day, run_time)

    def load_day_matching_all_versions(
        self, staged: DataFrame, day: date, run_time: datetime
    ) -> DailyLoadResult:
        """Load like `load_day`, but insert each staged row once per existing version of its id.

        This reproduces the fan-out of a naive join between the slice and the dimension. It doubles
        a product's rows on every load, and exists only to compare with a warehouse loaded that way.
        """
        versions = self._versions_of_slice(staged, day)
        existing = self._stored_versions_of(versions).filter(~_has_execution_date(day))
        match_counts = existing.groupBy("id", "sk").agg(F.count("*").alias("matches"))
        joined = lookup_join(
            to_versions(staged.filter(_has_execution_date(day))),
            match_counts,
            "id",
            "left",
        )
        # Exact duplicates differ only in `task`, which lets multiple tasks number them in parallel.
        joined = materialize(joined.withColumn("task", F.spark_partition_id()))
        fanned_out = repeat_rows(joined, F.col("matches"), "copy").drop("copy")
        new_products = number_rows(
            joined.filter(F.isnull("sk")),
            ["id", "staged_dttm", "task"],
            "sk",
            self.last_key + 1,
        )
        inserted = fanned_out.unionByName(new_products.rows)
        return self._close_and_insert(
            versions, inserted, new_products.count, day, run_time
        )

    def merge(self, staged: DataFrame, run_time: datetime) -> DataFrame:
        """Merge staged rows from any dates into the history as if they had arrived in order.

        The merge is idempotent and affects only the new versions and their immediate predecessors.
        Returns those versions with `action` (inserted or adjusted) and `old_valid_to`.
        """
        incoming = _mark_inserted(
            to_versions(staged).withColumn("sk", F.lit(None)), run_time
        )
        existing = _with_action(self._versions_around(staged), "adjusted")
        is_existing = F.col("action") == "adjusted"
        versions = get_latest_per_key(
            incoming.unionByName(existing),
            self.table.key,
            ["staged_dttm", is_existing],
            sk=F.max("sk"),
            old_valid_to=F.max("valid_to"),
        )
        window_columns = {
            "sk": F.max("sk").over(Window.partitionBy("id")),
            "valid_to": derive_valid_to(),
            "changes": ~is_existing | ~F.lead(is_existing).over(version_window()),
        }
        changes, metrics = materialize_with_metrics(
            self._with_dormant_keys(
                versions.withColumns(window_columns).filter("changes")
            ),
            left=_partition_values("old_valid_to"),
            last_day=F.max("execution_date"),
        )
        keyed, new_key_count = self._with_new_keys(changes)
        table_change = upsert(self.table, keyed, metrics["left"], keys=changes)
        self._commit([table_change], new_key_count, self._later_of(metrics["last_day"]))
        return keyed.selectExpr("action", *DIMENSION_SCHEMA.names, "old_valid_to")

    def advance(
        self,
        staged: DataFrame,
        run_time: datetime,
        through: date = date.max,
        days_per_commit: int = 64,
    ) -> list[date]:
        """Incrementally load the staged dates after `last_day` up to `through`, and return them.

        Dates are loaded in batches. Each batch commits its last date as a checkpoint, so the next
        call resumes from there after an interruption.
        """
        date_col = F.col("execution_date")
        unloaded = staged.filter(date_col > self.last_day) if self.last_day else staged
        pending = unloaded.filter(date_col <= through).select(date_col).distinct()
        days = sorted(row.execution_date for row in pending.collect())
        for start in range(0, len(days), days_per_commit):
            batch = days[start : start + days_per_commit]
            self.merge(staged.filter(date_col.between(batch[0], batch[-1])), run_time)
            log.info("dds.products advanced through %s", batch[-1])
        return days

    def close_deleted(self, source_products: DataFrame, checked_on: date) -> DataFrame:
        """Close open versions of ids missing from the source, as of the day before `checked_on`.

        Feeds only see existing rows, so hard deletes never reach staging. Returns the closed rows.
        """
        deleted = self.table.read([OPEN_PARTITION]).join(
            source_products, "id", "left_anti"
        )
        closed, metrics = materialize_with_metrics(
            deleted.withColumn("valid_to", F.lit(checked_on - ONE_DAY)),
            versions=F.count("*"),
        )
        if metrics["versions"]:
            table_changes = [
                upsert(self.table, closed, [OPEN_PARTITION]),
                append(self._dormant, closed),
            ]
            self._commit(table_changes, 0, self.last_day)
        log.info(
            "dds.products: %d versions of deleted products closed", metrics["versions"]
        )
        return closed

    def roll_back(self, day: date) -> DataFrame:
        """Roll back all loads after `day` so that the following day can be reloaded.

        Deletes their versions and reopens each affected product's latest remaining version. A
        product with no remaining versions gets the same key if it is loaded again. Returns the
        affected versions with `action` (removed or reopened) and `old_valid_to`.
        """
        is_after_cutoff = F.col("execution_date") > day
        affected = self._stored_versions_of(self.table.read().filter(is_after_cutoff))
        last_retained_date = F.max(
            F.when(~is_after_cutoff, F.col("execution_date"))
        ).over(Window.partitionBy("id"))
        flagged = affected.withColumns(
            {
                "action": F.when(is_after_cutoff, "removed").otherwise("reopened"),
                "last_kept": last_retained_date,
                "old_valid_to": F.col("valid_to"),
                "valid_to": F.lit(None).cast("date"),
            }
        )
        rolled_back, metrics = materialize_with_metrics(
            flagged.filter(
                is_after_cutoff | (F.col("execution_date") == F.col("last_kept"))
            ),
            left=_partition_values("old_valid_to"),
        )
        table_changes = [
            upsert(
                self.table,
                rolled_back.filter(~is_after_cutoff),
                metrics["left"],
                delete=is_after_cutoff,
            ),
            append(self._dormant, rolled_back.filter(F.isnull("last_kept"))),
        ]
        self._commit(table_changes, 0, self.last_day and min(self.last_day, day))
        log.info("dds.products rolled back to %s", day)
        return rolled_back.select(
            "action", *self.table.key, "sk", "valid_from", "old_valid_to"
        )

    def _is_new(self, day: date) -> bool:
        return self.last_day is None or day > self.last_day

    def _later_of(self, day: date | None) -> date | None:
        return max(filter(None, [day, self.last_day]), default=None)

    def _stored_versions_of(self, products: DataFrame) -> DataFrame:
        """Return all existing versions of the ids in `products`."""
        return semi_join_ids(self.table.read(), products, "id")

    def _versions_around(self, staged: DataFrame) -> DataFrame:
        """Return the existing versions that `staged` rows may follow, precede or replace.

        Rows newer than their product's open version need only that version. Closed partitions are
        read only when there are late-arriving rows, and only for the affected products.
        """
        earliest_dates = staged.groupBy("id").agg(
            F.min("execution_date").alias("earliest")
        )
        existing = self.table.read([OPEN_PARTITION]).unionByName(
            self._dormant.read(), allowMissingColumns=True
        )
        is_late = ~(F.col("execution_date") < F.col("earliest")).eqNullSafe(True)
        matched, metrics = materialize_with_metrics(
            prefilter_by_id_ranges(existing, staged, "id").join(earliest_dates, "id"),
            late=F.count_if(is_late),
        )
        if not metrics["late"]:
            return matched
        late_ids = matched.filter(is_late).select("id")
        in_order = matched.join(late_ids, "id", "left_anti").drop("earliest")
        return in_order.unionByName(self._stored_versions_of(late_ids))

    def _with_dormant_keys(self, versions: DataFrame) -> DataFrame:
        dormant_keys = (
            self._dormant.read().groupBy("id").agg(F.min("sk").alias("dormant"))
        )
        keyed = versions.join(dormant_keys, "id", "left").withColumn(
            "sk", F.coalesce("sk", "dormant")
        )
        return keyed.drop("dormant")

    def _versions_of_slice(self, staged: DataFrame, day: date) -> DataFrame:
        """Return the deduplicated versions for `day`, with any `sk` assigned on other dates."""
        slice_rows = staged.filter(_has_execution_date(day))
        if self._is_new(day):
            assigned_keys = (
                self.table.read([OPEN_PARTITION])
                .select(*KEY_MAP_SCHEMA.names)
                .union(self._dormant.read())
            )
        else:
            assigned_keys = self.table.read().filter(~_has_execution_date(day))
        key_map = (
            prefilter_by_id_ranges(assigned_keys, slice_rows, "id")
            .groupBy("id")
            .agg(F.min("sk").alias("sk"))
        )
        duplicate_id = F.when(F.col("staged_rows") > 1, F.col("id"))
        versions, duplicate_metrics = materialize_with_metrics(
            deduplicate_staged_versions(slice_rows).join(key_map, "id", "left"),
            ids=F.count(duplicate_id),
            example=F.min(duplicate_id),
        )
        if duplicate_metrics["ids"]:
            message = (
                "%d ids, such as %d, come more than once in the product slice of %s"
            )
            log.warning(
                message, duplicate_metrics["ids"], duplicate_metrics["example"], day
            )
        return versions

    def _with_new_keys(self, versions: DataFrame) -> tuple[DataFrame, int]:
        """Return materialized `versions` with missing keys assigned, and the number of new keys."""
        new_keys = assign_durable_keys(
            versions.filter(F.isnull("sk")), "id", after=self.last_key
        )
        keyed = versions.join(
            new_keys.rows.selectExpr("id", "sk AS new_sk"), "id", "left"
        )
        return keyed.withColumn("sk", F.coalesce("sk", "new_sk")), new_keys.count

    def _close_and_insert(
        self,
        versions: DataFrame,
        inserted: DataFrame,
        new_key_count: int,
        day: date,
        run_time: datetime,
    ) -> DailyLoadResult:
        open_versions = self.table.read([OPEN_PARTITION]).filter(
            ~_has_execution_date(day)
        )
        end_dates = versions.select("id", F.date_sub("valid_from", 1).alias("valid_to"))
        closed = _with_action(
            open_versions.drop("valid_to").join(end_dates, "id"), "closed"
        )
        changes, metrics = materialize_with_metrics(
            closed.unionByName(_mark_inserted(inserted, run_time)),
            inserted=F.count_if(F.isnull("valid_to")),
            closed=F.count("valid_to"),
        )
        stale_counts = self._left_by_earlier_load(day)
        table_changes = [
            upsert(
                self.table,
                changes,
                [OPEN_PARTITION, *stale_counts],
                delete=_has_execution_date(day),
            )
        ]
        if stale_counts:
            remaining = (
                self.table.read()
                .filter(~_has_execution_date(day))
                .union(changes.drop("action"))
            )
            table_changes.append(
                TableChange(self._dormant, _get_inactive_keys(remaining))
            )
        self._commit(table_changes, new_key_count, self._later_of(day))

        counts = sum(stale_counts.values()), metrics["inserted"], metrics["closed"]
        log.info("dds.products, %s: %d deleted, %d inserted, %d closed", day, *counts)
        duplicate_ids = versions.filter(F.col("staged_rows") > 1).select(
            "id", "staged_rows"
        )
        return DailyLoadResult(changes, duplicate_ids, *counts)

    def _left_by_earlier_load(self, day: date) -> dict[str, int]:
        """Count the existing versions for `day` per partition. Only reruns need this scan."""
        if self._is_new(day):
            return {}
        if day < self.last_day:
            log.warning(
                "Loading %s after %s closes versions of later days", day, self.last_day
            )
        return self.table.partitions_of(
            self.table.read().filter(_has_execution_date(day))
        )

    def _commit(
        self,
        table_changes: list[TableChange],
        new_key_count: int,
        last_day: date | None,
    ) -> None:
        if self._journal.notes.get("rebuilding"):
            raise RuntimeError(
                "A rebuild of dds.products was interrupted; run it again first"
            )
        self._journal.commit(
            *table_changes,
            last_key=self.last_key + new_key_count,
            last_day=last_day and last_day.isoformat(),
            has_dormant_keys=True,
        )


def get_high_water_marks(versions: DataFrame) -> dict[str, Any]:
    """Return the `last_key` and `last_day` of `versions` in the journal's metadata format."""
    high_water_marks = versions.selectExpr(
        "coalesce(max(sk), 0) AS last_key", "string(max(execution_date)) AS last_day"
    )
    return high_water_marks.first().asDict()


def _get_inactive_keys(versions: DataFrame) -> DataFrame:
    """Return the `sk` of each `id` with no open version in `versions`."""
    has_open = F.bool_or(F.isnull("valid_to")).alias("has_open")
    return (
        versions.groupBy("id")
        .agg(F.min("sk").alias("sk"), has_open)
        .filter("NOT has_open")
    )


def _end_month_partitioning(valid_to_col: str) -> Partitioning:
    return partition_by_month("ended_in", valid_to_col, missing=OPEN_PARTITION)


def _partition_values(valid_to_col: str) -> Column:
    """Collect the distinct partition values derived from `valid_to_col`."""
    return F.collect_set(_end_month_partitioning(valid_to_col).value)


def _has_execution_date(day: date) -> Column:
    return F.col("execution_date") == day


def _with_action(versions: DataFrame, action: str) -> DataFrame:
    return versions.selectExpr(f"'{action}' AS action", *DIMENSION_SCHEMA.names)


def _mark_inserted(versions: DataFrame, run_time: datetime) -> DataFrame:
    insert_columns = {
        "valid_to": F.lit(None).cast("date"),
        "processed_dttm": timestamp_ntz_literal(run_time),
    }
    return _with_action(versions.withColumns(insert_columns), "inserted")
