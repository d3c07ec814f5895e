"""Data quality checks for staging: missed rows, slice health, latency and stale rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicehouse.functions.dates import build_calendar, is_midnight
from slicehouse.operators.latest import get_latest_per_key
from slicehouse.operators.quantiles import describe_distribution
from slicehouse.staging.loads import STAGING_ORDER


def count_missed_midnight_rows(changes_df: DataFrame) -> DataFrame:
    """Count missed and total rows for each day on which a feed misses changes made at midnight."""
    daily_counts = changes_df.groupBy("execution_date").agg(
        F.count_if(is_midnight("last_update")).alias("lost_rows"),
        F.count("*").alias("day_rows"),
    )
    return daily_counts.filter(F.col("lost_rows") > 0)


def slice_health(
    staged_df: DataFrame, key: str, start_date: date, end_date: date
) -> DataFrame:
    """Classify each slice, and each day in the inclusive date range, as ok, missing or repeated."""
    key_counts = staged_df.groupBy("execution_date", key).count()
    id_stats = key_counts.groupBy("execution_date").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("id_count"),
        F.count_if(F.col("count") > 1).alias("repeated_ids"),
    )
    run_counts = staged_df.groupBy("execution_date").agg(
        F.count_distinct("processed_dttm").alias("run_count")
    )
    expected_dates = build_calendar(
        staged_df.sparkSession, start_date, end_date, "execution_date"
    )
    slice_stats = (
        id_stats.join(run_counts, "execution_date")
        .join(expected_dates, "execution_date", "full")
        .fillna(0)
    )
    status = (
        F.when(F.col("row_count") == 0, "missing")
        .when(F.col("repeated_ids") > 0, "repeated")
        .otherwise("ok")
    )
    count_cols = ("row_count", "id_count", "run_count", "repeated_ids")
    return slice_stats.select("execution_date", *count_cols, status.alias("status"))


def measure_latency(staged_df: DataFrame, clock_offset: timedelta) -> DataFrame:
    """Summarize the latency from source update to staging for each slice, in whole seconds."""
    staged_at = F.col("processed_dttm") - F.lit(clock_offset)
    lag = F.floor((staged_at - F.col("last_update")).cast("decimal(18,6)"))
    lag_stats = describe_distribution(
        staged_df, ["execution_date"], lag, {"median_lag": 50, "p95_lag": 95}
    )
    return lag_stats.select(
        "execution_date",
        "row_count",
        "median_lag",
        "p95_lag",
        F.col("largest").alias("max_lag"),
    )


def reconcile(
    source_df: DataFrame, staged_df: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Compare each source row with its latest staged row, joining source `id` to staged `key`.

    `status` is match, stale (any of `compare_cols` differs), missing or deleted.
    """
    source_values = source_df.select(
        "id", F.struct(*compare_cols).alias("source"), "last_update"
    )
    staged_versions = staged_df.select(
        F.col(key).alias("id"), *compare_cols, *STAGING_ORDER
    )
    latest_staged = get_latest_per_key(staged_versions, ["id"], STAGING_ORDER).select(
        "id",
        F.struct(*compare_cols).alias("staged"),
        F.col("execution_date").alias("last_staged"),
    )
    mismatched_cols = F.concat_ws(
        ",",
        *(
            F.when(~F.col("source")[c].eqNullSafe(F.col("staged")[c]), c)
            for c in compare_cols
        ),
    )
    status = (
        F.when(F.isnull("staged"), "missing")
        .when(F.isnull("source"), "deleted")
        .when(mismatched_cols != "", "stale")
        .otherwise("match")
    )
    return source_values.join(latest_staged, "id", "full").select(
        "id",
        status.alias("status"),
        F.when(status == "stale", mismatched_cols).alias("differing"),
        "last_update",
        "last_staged",
    )


def find_late_arriving_customers(
    staged_orders: DataFrame, staged_customers: DataFrame
) -> DataFrame:
    """Return customers that were staged later than their first order, or never staged at all."""
    earliest_slice_order = [-F.unix_date("execution_date"), "processed_dttm"]
    orders = staged_orders.select("source_id", "customer_id", *STAGING_ORDER)
    order_arrivals = (
        get_latest_per_key(orders, ["source_id"], earliest_slice_order)
        .groupBy("customer_id", "execution_date")
        .count()
    )
    customer_arrivals = staged_customers.groupBy(
        F.col("source_id").alias("customer_id")
    ).agg(F.min("execution_date").alias("customer_arrival"))
    is_early = F.isnull("customer_arrival") | (
        F.col("execution_date") < F.col("customer_arrival")
    )
    return (
        order_arrivals.join(customer_arrivals, "customer_id", "left")
        .filter(is_early)
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("early_orders"),
            F.min("execution_date").alias("first_order_arrival"),
            F.min("customer_arrival").alias("customer_arrival"),
        )
        .withColumn("wait_days", F.datediff("customer_arrival", "first_order_arrival"))
    )


def customer_placeholders(late_customers: DataFrame) -> DataFrame:
    """Build a placeholder with a null name for each never-staged customer, so their orders join."""
    return late_customers.filter(F.isnull("customer_arrival")).select(
        F.col("customer_id").alias("source_id"),
        F.lit(None).cast("string").alias("name"),
        F.col("first_order_arrival").alias("valid_from"),
    )
