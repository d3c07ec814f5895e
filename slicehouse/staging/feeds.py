"""Feed definitions: which rows each feed extracts from the sales database, and their lineage."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicehouse.functions.dates import (
    ONE_DAY,
    day_of,
    is_midnight,
    start_of_day,
    timestamp_ntz_literal,
)
from slicehouse.sources.protocols import SalesSource
from slicehouse.sources.schemas import STAGED

SOURCE_DB = "SLS"


@dataclass(frozen=True)
class Feed:
    """An incremental extract from the sales table `name` to the staging table of the same name.

    `key` is the staging name of the source's `id` column, if it has one. If `takes_midnight` is
    false, rows updated exactly at the start of the interval are excluded. The previous interval
    excludes them too, so they are missing until `repairs` adds them. `clock_shift` is the offset
    added to the run time to get `processed_dttm`. Only feeds with `catches_up` set are backfilled.
    """

    name: str
    key: str | None
    takes_midnight: bool
    catches_up: bool
    clock_shift: timedelta = timedelta(0)

    def rows_of_interval(
        self, source: SalesSource, day: date, end: datetime
    ) -> DataFrame:
        """Extract rows changed from the start of `day` until `end`, all for the slice of `day`."""
        changed = source.changed_between(self.name, start_of_day(day), end)
        if not self.takes_midnight:
            changed = changed.filter(
                F.col("last_update") > timestamp_ntz_literal(start_of_day(day))
            )
        return changed.withColumn("execution_date", F.lit(day))

    def changes_by_day(self, source: SalesSource, first: date, last: date) -> DataFrame:
        """Return rows last updated from `first` through `last`, with that day as `execution_date`."""
        changed = source.changed_between(
            self.name, start_of_day(first), start_of_day(last + ONE_DAY)
        )
        return changed.withColumn("execution_date", day_of("last_update"))

    def rows_of_days(self, source: SalesSource, first: date, last: date) -> DataFrame:
        """Extract the rows for all daily runs from `first` through `last` in a single scan."""
        changed = self.changes_by_day(source, first, last)
        return (
            changed
            if self.takes_midnight
            else changed.filter(~is_midnight("last_update"))
        )

    def rows_at_midnight(
        self, source: SalesSource, first: date, last: date
    ) -> DataFrame:
        """Return rows updated exactly at midnight, which daily runs skip unless `takes_midnight`."""
        return self.changes_by_day(source, first, last).filter(
            is_midnight("last_update")
        )

    def stamp(self, df: DataFrame, run_time: datetime) -> DataFrame:
        """Add lineage columns and project to the staging schema. `df` must have `execution_date`."""
        if self.key:
            df = df.withColumnRenamed("id", self.key)
        lineage = {
            "source_db": F.lit(SOURCE_DB),
            "processed_dttm": timestamp_ntz_literal(run_time + self.clock_shift),
        }
        return df.withColumns(lineage).selectExpr(*STAGED[self.name].names)


# Settings differ between feeds to match the existing staging tables and keep the data comparable.
PRODUCTS = Feed(
    "products",
    key="id",
    takes_midnight=True,
    catches_up=True,
    clock_shift=timedelta(hours=3),
)
CURRENCIES = Feed("currencies", key="id", takes_midnight=True, catches_up=True)
CUSTOMERS = Feed("customers", key="source_id", takes_midnight=False, catches_up=False)
ORDERS = Feed("orders", key="source_id", takes_midnight=False, catches_up=False)
ORDER_ITEMS = Feed("order_items", key=None, takes_midnight=False, catches_up=True)

FEEDS = {
    feed.name: feed for feed in (PRODUCTS, CURRENCIES, CUSTOMERS, ORDERS, ORDER_ITEMS)
}
