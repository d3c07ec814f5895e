"""Helpers for dates and timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of `day`."""
    return datetime.combine(day, time.min)


def inclusive_date_range(start_date: date, end_date: date) -> list[date]:
    """Return every date from `start_date` through `end_date`."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def build_calendar(
    spark: SparkSession, start_date: date, end_date: date, col_name: str
) -> DataFrame:
    """Return one row per date from `start_date` through `end_date`, in column `col_name`."""
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(col_name)
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal. Plain `lit` would apply the system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def day_of(col_name: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(col_name).cast("date")


def is_in_dates(col_name: str, days: Iterable[date]) -> Column:
    """Return whether a date column is in `days`. Unlike `isin`, supports dates in any century."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return (
        F.expr(f"`{col_name}` IN ({date_literals})") if date_literals else F.lit(False)
    )


def is_midnight(col_name: str) -> Column:
    """Return whether a timestamp column is exactly midnight, to the microsecond."""
    return F.col(col_name) == day_of(col_name).cast("timestamp_ntz")


def period_label(col_name: str, unit: str, null_label: str = "undated") -> Column:
    """Return the first day of a column's week or month as a string usable as a directory name."""
    return F.coalesce(F.trunc(day_of(col_name), unit).cast("string"), F.lit(null_label))
