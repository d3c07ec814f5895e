"""Queries that train models on a data folder's tables and compare them with held-out outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicehouse.marts.facts import join_order_dates
from slicehouse.models import customers, demand, names, recommendations, selection
from slicehouse.period import FIRST_DAY, LAST_MONTH, TODAY
from slicehouse.sources.folder import Data, as_data_folder

TEST_PRODUCTS_FROM = date(2022, 3, 1)


def choose_best_model(spark: SparkSession, data: Data) -> DataFrame:
    """Return each training run's best score and whether it exceeds the accuracy threshold."""
    return selection.get_best_scores(as_data_folder(spark, data).model_scores())


def train_and_choose_model(
    spark: SparkSession, data: Data, test_from: date = TEST_PRODUCTS_FROM
) -> DataFrame:
    """Return three models' sub-category predictions on the test set, with scores and a verdict."""
    products = as_data_folder(spark, data).source("products")
    return names.compare_sub_category_models(products, test_from)


def product_category_model(
    spark: SparkSession, data: Data, test_from: date = TEST_PRODUCTS_FROM
) -> DataFrame:
    """Predict each product's category from its name, to impute or validate the stored value."""
    return names.predict_categories(
        as_data_folder(spark, data).source("products"), test_from
    )


def category_demand_forecast(
    spark: SparkSession,
    data: Data,
    first: date = FIRST_DAY,
    last: date = date(2022, 4, 16),
    days_ahead: int = 14,
) -> DataFrame:
    """Forecast daily order lines per category, alongside a flat baseline and the actuals."""
    tables = map(
        as_data_folder(spark, data).source, ("order_items", "orders", "products")
    )
    return demand.forecast(
        demand.aggregate_daily_demand(*tables), first, last, days_ahead
    )


def repeat_purchase_model(
    spark: SparkSession, data: Data, cutoff: date = LAST_MONTH, days_ahead: int = 30
) -> DataFrame:
    """Return each customer's repeat purchase probability after `cutoff`, and the actual outcome."""
    orders = as_data_folder(spark, data).source("orders")
    return customers.predict_repeat_purchases(orders, cutoff, days_ahead)


def customer_segments(
    spark: SparkSession, data: Data, today: date = TODAY, count: int = 5
) -> DataFrame:
    """Segment customers by order recency, frequency and tenure."""
    return customers.segment_customers(
        as_data_folder(spark, data).source("orders"), today, count
    )


def product_recommendations(
    spark: SparkSession, data: Data, cutoff: date = LAST_MONTH, count: int = 10
) -> DataFrame:
    """Recommend products each customer hasn't bought yet, based on purchases before `cutoff`."""
    folder = as_data_folder(spark, data)
    past_orders = folder.source("orders").filter(F.col("order_date") < cutoff)
    purchases = join_order_dates(
        folder.source("order_items"), past_orders, "customer_id"
    )
    return recommendations.recommend(purchases, count)
