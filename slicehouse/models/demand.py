"""Forecast daily order lines per category from a recent baseline and weekly seasonality."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from statistics import fmean, median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicehouse.functions.dates import ONE_DAY, inclusive_date_range
from slicehouse.functions.money import null_to_zero
from slicehouse.functions.text import normalize_label
from slicehouse.marts.facts import join_order_dates
from slicehouse.operators.lookup import select_with_key_alias, lookup_join
from slicehouse.scratch import materialize

BASELINE_DAYS = 28
# A day is a spike if its demand exceeds this multiple of the median for its weekday.
SPIKE_FACTOR = 3


def aggregate_daily_demand(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Count order `lines` per category and order date, excluding lines that lack either."""
    categories = select_with_key_alias(
        products, "product_id", normalize_label("category").alias("category")
    ).dropna()
    sales = lookup_join(
        join_order_dates(lines, orders), categories, "product_id", keys_like=lines
    )
    return sales.groupBy("category", "order_date").agg(F.count("*").alias("lines"))


def forecast(
    demand: DataFrame, start_date: date, end_date: date, days_ahead: int
) -> DataFrame:
    """Train on `start_date` through `end_date` and return forecasts and actuals for the next days.

    `baseline` is a category's mean over the last four weeks, and `forecast` scales it by a
    day-of-week factor. The factors are pooled across categories to stabilize low-volume ones.
    """
    demand = materialize(demand)
    order_date = F.col("order_date")
    history = demand.filter(order_date.between(start_date, end_date))
    recent_lines = F.sum(
        F.when(order_date > end_date - timedelta(days=BASELINE_DAYS), F.col("lines"))
    )
    baselines = history.groupBy("category").agg(
        (null_to_zero(recent_lines) / BASELINE_DAYS).alias("baseline")
    )

    daily_totals = dict(history.groupBy(order_date).sum("lines").collect())
    factors = _compute_weekday_factors(
        {
            day: daily_totals.get(day, 0)
            for day in inclusive_date_range(start_date, end_date)
        }
    )
    forecast_dates = F.sequence(
        F.lit(end_date + ONE_DAY), F.lit(end_date + timedelta(days=days_ahead))
    )
    return (
        baselines.withColumn("order_date", F.explode(forecast_dates))
        .join(demand, ["category", "order_date"], "left")
        .select(
            "category",
            order_date.alias("forecast_date"),
            null_to_zero("lines").alias("actual_lines"),
            "baseline",
            (F.col("baseline") * F.lit(factors)[F.weekday(order_date)]).alias(
                "forecast"
            ),
        )
    )


def _compute_weekday_factors(daily_totals: Mapping[date, int]) -> list[float]:
    """Return each weekday's expected demand relative to the recent mean, starting with Monday.

    Spikes, such as those from a promotion or a bulk import, are replaced with the weekday's median
    because they are poor predictors of future demand.
    """
    by_weekday = [
        [day for day in daily_totals if day.weekday() == weekday]
        for weekday in range(7)
    ]
    smoothed = dict(daily_totals)
    for days in filter(None, by_weekday):
        weekday_median = median(daily_totals[day] for day in days)
        smoothed |= {
            day: weekday_median
            for day in days
            if daily_totals[day] > SPIKE_FACTOR * max(weekday_median, 1)
        }

    recent_days = sorted(daily_totals)[-BASELINE_DAYS:]
    if not all(by_weekday) or not any(smoothed[day] for day in recent_days):
        return [1.0] * 7
    means = [fmean(smoothed[day] for day in days) for days in by_weekday]
    spike_correction = sum(smoothed[day] for day in recent_days) / sum(
        daily_totals[day] for day in recent_days
    )
    return [spike_correction * mean / fmean(means) for mean in means]
