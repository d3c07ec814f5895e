"""Jobs that backfill rows missed by the daily runs, without modifying existing staging history.

Reloading a past slice would lose every row that has since changed in the source. These jobs are
append-only and idempotent.
"""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import functions as F

from slicehouse.functions.dates import inclusive_date_range, is_in_dates, is_midnight
from slicehouse.operators.lookup import lookup_join
from slicehouse.operators.repeat import repeat_rows
from slicehouse.scratch import materialize, materialize_with_metrics
from slicehouse.sources.protocols import SalesSource, StagingLayer
from slicehouse.sources.warehouse import Warehouse
from slicehouse.staging.feeds import Feed
from slicehouse.staging.loads import count_rows_per_slice

log = logging.getLogger(__name__)


def backfill_missing_days(
    source: SalesSource,
    target: StagingLayer,
    feed: Feed,
    first: date,
    last: date,
    run_time: datetime,
) -> list[date]:
    """Run the feed for each day from `first` through `last` that has no rows. Return those days."""
    table = target.staging(feed.name)
    days = inclusive_date_range(first, last)
    row_counts = dict(count_rows_per_slice(table.read(days)).collect())
    missing_days = [day for day in days if day not in row_counts]
    if missing_days:
        extracted = feed.rows_of_days(source, missing_days[0], missing_days[-1])
        rows = feed.stamp(
            extracted.filter(is_in_dates("execution_date", missing_days)), run_time
        )
        added_count = table.replace(rows, missing_days)
        log.info(
            "%s: %d rows staged for %d missed days",
            feed.name,
            added_count,
            len(missing_days),
        )
    return missing_days


def add_midnight_rows(
    source: SalesSource,
    warehouse: Warehouse,
    feed: Feed,
    first: date,
    last: date,
    run_time: datetime,
) -> int:
    """Append missing rows updated exactly at midnight to their slices. Return the number added."""
    table = warehouse.staging(feed.name)
    midnight_rows = materialize(
        feed.stamp(feed.rows_at_midnight(source, first, last), run_time)
    )
    staged = table.read(inclusive_date_range(first, last))
    if "last_update" in staged.columns:
        candidates = staged.filter(is_midnight("last_update"))
    else:
        candidates = lookup_join(
            staged, midnight_rows.select(feed.key), feed.key, "left_semi"
        )

    compare_cols = midnight_rows.drop("processed_dttm").columns
    deltas = midnight_rows.withColumn("copies", F.lit(1)).union(
        candidates.withColumn("copies", F.lit(-1))
    )
    missing_counts = deltas.groupBy(*compare_cols).agg(F.sum("copies").alias("copies"))
    missing_rows = repeat_rows(missing_counts, F.col("copies"), "copy")
    rows, metrics = materialize_with_metrics(
        feed.stamp(missing_rows, run_time), rows=F.count("*")
    )
    table.append(rows)
    log.info("%s: %d rows recovered at midnight", feed.name, metrics["rows"])
    return metrics["rows"]
