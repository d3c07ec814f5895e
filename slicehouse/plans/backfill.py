"""Resumable backfill of the catch-up feeds, safe to interrupt at any point."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import date, datetime
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicehouse.functions.dates import ONE_DAY, inclusive_date_range
from slicehouse.plans.daily import get_run_audit_table
from slicehouse.session import run_concurrently
from slicehouse.sources.protocols import SalesSource
from slicehouse.sources.schemas import BIGINT, DATE, TIMESTAMP, schema, create_small_df
from slicehouse.sources.tables import Table
from slicehouse.sources.warehouse import Warehouse
from slicehouse.staging.feeds import FEEDS, Feed
from slicehouse.staging.loads import TransferResult, load_days

CATCH_UP_FEEDS = tuple(feed for feed in FEEDS.values() if feed.catches_up)
COMPLETED_DAYS_SCHEMA = schema(
    execution_date=DATE, rows_transferred=BIGINT, run_time=TIMESTAMP
)


def get_completed_days_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the checkpoint table of days backfilled for `feed`, including empty days."""
    return warehouse.table(f"audit.backfilled_{feed.name}", COMPLETED_DAYS_SCHEMA)


def backfill(
    source: SalesSource,
    warehouse: Warehouse,
    first: date,
    last: date,
    run_time: datetime,
    days_per_job: int = 64,
) -> list[TransferResult]:
    """Load the days from `first` through `last` that no backfill or daily run has completed.

    Days are checkpointed only after their slices are written. Partial output from an interrupted
    run is overwritten on retry. A larger `days_per_job` means fewer source scans, while a smaller
    one loses less work on interruption.
    """
    daily_run_days = _read_execution_dates(get_run_audit_table(warehouse))

    def backfill_feed(feed: Feed) -> list[TransferResult]:
        checkpoint_table = get_completed_days_table(warehouse, feed)
        completed_days = daily_run_days | _read_execution_dates(checkpoint_table)
        missing_days = (
            day
            for day in inclusive_date_range(first, last)
            if day not in completed_days
        )
        transfers = []
        for start, end in _group_consecutive_days(missing_days, days_per_job):
            batch_transfers = load_days(source, warehouse, feed, start, end, run_time)
            entries = [
                (transfer.day, transfer.rows, run_time) for transfer in batch_transfers
            ]
            checkpoint_table.append(
                create_small_df(
                    warehouse.spark, entries, COMPLETED_DAYS_SCHEMA
                ).coalesce(1)
            )
            transfers += batch_transfers
        return transfers

    return list(
        chain(*run_concurrently(warehouse.spark, backfill_feed, CATCH_UP_FEEDS))
    )


def get_backfill_state(warehouse: Warehouse) -> DataFrame:
    """Return the staged row count and load timestamp for each feed and completed day."""

    def get_feed_state(feed: Feed) -> DataFrame:
        staged = warehouse.staging(feed.name).read()
        slice_stats = staged.groupBy("execution_date").agg(
            F.count("*").alias("row_count"),
            F.max("processed_dttm").alias("processed_dttm"),
        )
        completed_days = (
            get_completed_days_table(warehouse, feed).read().select("execution_date")
        )
        state = completed_days.join(slice_stats, "execution_date", "left").fillna(
            {"row_count": 0}
        )
        return state.select(F.lit(feed.name).alias("feed"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(warehouse.spark, get_feed_state, CATCH_UP_FEEDS),
    )


def _read_execution_dates(table: Table) -> set[date]:
    return {day for (day,) in table.read().select("execution_date").collect()}


def _group_consecutive_days(
    days: Iterable[date], max_days: int
) -> Iterator[tuple[date, date]]:
    """Yield the first and last day of each batch of at most `max_days` consecutive days."""
    batch: list[date] = []
    for day in days:
        if batch and (day != batch[-1] + ONE_DAY or len(batch) == max_days):
            yield batch[0], batch[-1]
            batch = []
        batch.append(day)
    if batch:
        yield batch[0], batch[-1]
