"""Jobs that load, delete and compact staging slices. All of them are idempotent."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicehouse.functions.dates import (
    ONE_DAY,
    build_calendar,
    inclusive_date_range,
    start_of_day,
    timestamp_ntz_literal,
)
from slicehouse.operators.latest import get_latest_per_key
from slicehouse.session import run_concurrently
from slicehouse.sources.journal import TableChange
from slicehouse.sources.protocols import SalesSource, StagingLayer
from slicehouse.sources.warehouse import Warehouse
from slicehouse.staging.feeds import FEEDS, Feed

log = logging.getLogger(__name__)

# Sort columns that order an id's staged rows from oldest to latest.
STAGING_ORDER = ("execution_date", "processed_dttm")


@dataclass(frozen=True)
class TransferResult:
    """The result of loading one staging slice for a feed."""

    feed: str
    day: date
    end: datetime
    rows: int

    def __str__(self) -> str:
        outcome = f"{self.rows} rows staged" if self.rows else "no data"
        return f"{self.feed}, {self.day} until {self.end}: {outcome}"


def load_slice(
    source: SalesSource,
    target: StagingLayer,
    feed: Feed,
    day: date,
    run_time: datetime,
    end: datetime | None = None,
) -> TransferResult:
    """Overwrite the slice for `day` with the rows changed from the start of that day until `end`.

    `end` defaults to the next midnight and can be overridden for manual runs. The existing slice
    is cleared even if no rows match.
    """
    end = end or start_of_day(day + ONE_DAY)
    rows = feed.stamp(feed.rows_of_interval(source, day, end), run_time)
    transfer = TransferResult(
        feed.name, day, end, target.staging(feed.name).replace(rows, [day])
    )
    log.info("%s", transfer)
    return transfer


def load_slices(
    source: SalesSource,
    target: StagingLayer,
    feeds: Iterable[Feed],
    day: date,
    run_time: datetime,
    end: datetime | None = None,
) -> list[TransferResult]:
    """Run several feeds concurrently for the same interval."""
    return run_concurrently(
        source.spark,
        lambda feed: load_slice(source, target, feed, day, run_time, end),
        feeds,
    )


def load_days(
    source: SalesSource,
    target: StagingLayer,
    feed: Feed,
    first: date,
    last: date,
    run_time: datetime,
) -> list[TransferResult]:
    """Load the slices from `first` through `last` in a single job, equivalent to one run per day."""
    days = inclusive_date_range(first, last)
    table = target.staging(feed.name)
    table.replace(feed.stamp(feed.rows_of_days(source, first, last), run_time), days)

    row_counts = dict(count_rows_per_slice(table.read(days)).collect())
    transfers = [
        TransferResult(
            feed.name, day, start_of_day(day + ONE_DAY), row_counts.get(day, 0)
        )
        for day in days
    ]
    for transfer in transfers:
        log.info("%s", transfer)
    return transfers


def count_rows_per_slice(staged: DataFrame) -> DataFrame:
    """Return the `row_count` per `execution_date`. For stored slices, only file footers are read."""
    return staged.groupBy("execution_date").agg(F.count("*").alias("row_count"))


def count_expected_transfers(source: SalesSource, first: date, last: date) -> DataFrame:
    """Count the rows each feed would extract per day from the current source data."""
    feed_dfs = []
    for feed in FEEDS.values():
        extracted = feed.rows_of_days(source, first, last).select(
            "execution_date", F.lit(1)
        )
        calendar = build_calendar(
            extracted.sparkSession, first, last, "execution_date"
        ).select("*", F.lit(0))
        feed_dfs.append(extracted.union(calendar).select(F.lit(feed.name), "*"))

    rows = reduce(DataFrame.union, feed_dfs).toDF("feed", "execution_date", "rows")
    row_counts = rows.groupBy("feed", "execution_date").agg(
        F.sum("rows").alias("row_count")
    )
    status = F.when(F.col("row_count") > 0, "transferred").otherwise("no_data")
    return row_counts.withColumn("status", status)


def filter_processed_between(
    staged: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the staged rows whose stored `processed_dttm` is in the interval [`start`, `end`)."""
    processed_at = F.col("processed_dttm")
    return staged.filter(
        (processed_at >= timestamp_ntz_literal(start))
        & (processed_at < timestamp_ntz_literal(end))
    )


def compact_slices_before(warehouse: Warehouse, feed: Feed, cutoff: date) -> None:
    """Keep only the latest row per id across slices before `cutoff`. Other slices are unchanged."""
    if feed.key is None:
        raise ValueError(
            f"Staged {feed.name} have no id by which to tell their newest rows"
        )
    table = warehouse.staging(feed.name)
    journal = warehouse.journal(f"trim_{feed.name}", table)
    old_slices = [day for day in table.partitions() if date.fromisoformat(day) < cutoff]
    latest = get_latest_per_key(table.read(old_slices), [feed.key], STAGING_ORDER)
    journal.commit(TableChange(table, latest, old_slices))
