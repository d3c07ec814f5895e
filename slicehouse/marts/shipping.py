"""Shipping reports: lead times, open order backlog and ship date revisions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicehouse.dimensions.versions import version_window
from slicehouse.functions.dates import build_calendar
from slicehouse.functions.text import normalize_label
from slicehouse.operators.latest import get_latest_per_key
from slicehouse.operators.quantiles import describe_distribution


def compute_lead_times(orders: DataFrame) -> DataFrame:
    """Summarize order-to-ship days by month and ship mode, ignoring null and negative values."""
    dated_orders = orders.filter(F.isnotnull("order_date")).withColumns(
        {
            "order_month": F.trunc("order_date", "month"),
            "ship_mode": normalize_label("ship_mode"),
        }
    )
    lead_days = F.datediff("ship_date", "order_date")
    group_keys = ["order_month", "ship_mode"]
    percentiles = {"median_days": 50, "p90_days": 90}
    return describe_distribution(
        dated_orders, group_keys, F.when(lead_days >= 0, lead_days), percentiles
    ).select(
        *group_keys,
        F.col("row_count").alias("order_count"),
        F.col("value_count").alias("usable_count"),
        F.col("mean").alias("mean_days"),
        *(F.col(name).cast("int") for name in percentiles),
    )


def compute_daily_backlog(
    orders: DataFrame, lines: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the backlog of unshipped orders for each day from `start_date` through `end_date`.

    Orders with the same open interval are pre-aggregated before exploding to one row per day, so
    the size of that step is bounded by the date range rather than the number of orders.
    """
    open_intervals = orders.filter(F.isnotnull("order_date")).select(
        F.col("id").alias("order_id"),
        "order_date",
        F.greatest("order_date", F.lit(start_date)).alias("open_from"),
        F.least(F.date_sub("ship_date", 1), F.lit(end_date)).alias("open_through"),
    )
    units = lines.groupBy("order_id").agg(F.sum("quantity").alias("units"))
    interval_totals = (
        open_intervals.filter(F.col("open_from") <= F.col("open_through"))
        .join(units, "order_id", "left")
        .groupBy("open_from", "open_through")
        .agg(
            F.count("*").alias("orders"),
            F.sum("units").alias("units"),
            F.min("order_date").alias("oldest"),
        )
    )
    daily_backlog = (
        interval_totals.withColumn(
            "report_date", F.explode(F.sequence("open_from", "open_through"))
        )
        .groupBy("report_date")
        .agg(
            F.sum("orders").alias("open_orders"),
            F.sum("units").alias("open_units"),
            F.min("oldest").alias("oldest_order_date"),
        )
    )
    calendar = build_calendar(orders.sparkSession, start_date, end_date, "report_date")
    return calendar.join(daily_backlog, "report_date", "left").fillna(0)


def find_ship_date_revisions(staged_orders: DataFrame) -> DataFrame:
    """Find orders rescheduled between slices, with revision count and first and last ship date."""
    ship_dates = staged_orders.select(
        "source_id", "execution_date", "processed_dttm", "ship_date"
    )
    latest_per_day = get_latest_per_key(
        ship_dates, ["source_id", "execution_date"], ["processed_dttm"]
    )
    is_revised = F.col("ship_date") != F.lag("ship_date").over(
        version_window("source_id")
    )
    first_ship_date = F.min_by("ship_date", "execution_date")
    last_ship_date = F.max_by("ship_date", "execution_date")
    return (
        latest_per_day.filter(F.isnotnull("ship_date"))
        .withColumn("revised_on", F.when(is_revised, F.col("execution_date")))
        .groupBy("source_id")
        .agg(
            F.count("revised_on").alias("revisions"),
            first_ship_date.alias("first_ship_date"),
            last_ship_date.alias("last_ship_date"),
            F.datediff(last_ship_date, first_ship_date).alias("slip_days"),
            F.max("revised_on").alias("last_revised"),
        )
        .filter(F.col("revisions") > 0)
    )
