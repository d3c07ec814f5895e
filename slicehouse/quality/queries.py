"""Entry points that run the data quality checks on the tables of a data folder."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicehouse.period import FIRST_DAY, LAST_DAY
from slicehouse.quality import anomalies, source, staging
from slicehouse.session import run_concurrently
from slicehouse.sources.folder import Data, DataFolder, as_data_folder
from slicehouse.sources.schemas import ORDER_ATTRIBUTES, PRODUCT_ATTRIBUTES
from slicehouse.sources.warehouse import Warehouse
from slicehouse.staging.feeds import FEEDS, ORDERS, PRODUCTS, Feed
from slicehouse.staging.queries import PRESTAGED_FEEDS


def source_column_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Return row, null and distinct counts and max string length for each column the feeds read."""
    folder = as_data_folder(spark, data)
    return _union_reports(
        _add_labels(
            source.profile_columns(folder.source(name)), table_name=f"src_{name}"
        )
        for name in FEEDS
    )


def source_rule_violations(spark: SparkSession, data: Data) -> DataFrame:
    """Count source rows that violate not-null or maximum length constraints."""
    folder = as_data_folder(spark, data)
    return _union_reports(
        _add_labels(
            source.count_rule_violations(
                folder.source(name), columns, source.LENGTH_LIMITS.get(name, ())
            ),
            table_name=f"src_{name}",
        )
        for name, columns in source.REQUIRED_COLUMNS.items()
    )


def orphan_references(spark: SparkSession, data: Data) -> DataFrame:
    """Return orphaned foreign keys in orders, order lines and payments."""
    folder = as_data_folder(spark, data)
    return _union_reports(
        _add_labels(
            source.find_orphan_keys(
                folder.source(table), column, folder.source(target)
            ),
            table_name=f"src_{table}",
            column_name=column,
        )
        for table, column, target in source.FOREIGN_KEYS
    )


def order_items_quarantine(spark: SparkSession, data: Data) -> DataFrame:
    """Publish order lines to the clean and quarantine tables, and return all with their status."""
    folder = as_data_folder(spark, data)
    warehouse = Warehouse.scratch(spark)
    tables = ("order_items", "orders", "products", "currencies")
    result = source.validate_order_lines(*map(folder.source, tables))
    accepted = warehouse.publish("clean.order_items", result.accepted)
    rejected = warehouse.publish("quarantine.order_items", result.rejected)
    return accepted.withColumn("status", F.lit("accepted")).unionByName(rejected)


def midnight_rows_lost(
    spark: SparkSession, data: Data, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Count rows missed at the midnight boundary per feed and day, and save them for restaging."""
    folder = as_data_folder(spark, data)
    warehouse = Warehouse.scratch(spark)

    def recover_midnight_rows(feed: Feed) -> DataFrame:
        warehouse.publish(
            f"recovered.{feed.name}", feed.rows_at_midnight(folder, first, last)
        )
        missed_counts = staging.count_missed_midnight_rows(
            feed.changes_by_day(folder, first, last)
        )
        return _add_labels(missed_counts, feed=feed.name)

    affected_feeds = [feed for feed in FEEDS.values() if not feed.takes_midnight]
    return _union_reports(
        run_concurrently(spark, recover_midnight_rows, affected_feeds)
    )


def slice_health(
    spark: SparkSession, data: Data, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Check staging slices for missing days, duplicate loads and duplicate ids."""
    folder = as_data_folder(spark, data)
    return _union_reports(
        _add_labels(
            staging.slice_health(folder.staged(feed.name), feed.key, first, last),
            table_name=f"stg_{feed.name}",
        )
        for feed in PRESTAGED_FEEDS
    )


def staging_latency(spark: SparkSession, data: Data) -> DataFrame:
    """Return the source-to-staging latency of product changes per slice, in seconds."""
    return staging.measure_latency(
        as_data_folder(spark, data).staged(PRODUCTS.name), PRODUCTS.clock_shift
    )


def orders_reconcile(spark: SparkSession, data: Data) -> DataFrame:
    """Reconcile each order's latest staged version with the source and report any differences."""
    folder = as_data_folder(spark, data)
    return _reconcile_feed(folder, ORDERS, ORDER_ATTRIBUTES.names).withColumnRenamed(
        "id", "order_id"
    )


def products_reconcile(spark: SparkSession, data: Data) -> DataFrame:
    """Reconcile each product's latest staged version with the source and report any differences."""
    report = _reconcile_feed(
        as_data_folder(spark, data), PRODUCTS, PRODUCT_ATTRIBUTES.names
    )
    return report.withColumnRenamed("id", "product_id")


def late_arriving_customers(spark: SparkSession, data: Data) -> DataFrame:
    """Return customers whose orders were staged first; publish placeholders for missing ones."""
    folder = as_data_folder(spark, data)
    warehouse = Warehouse.scratch(spark)
    late_customers = staging.find_late_arriving_customers(
        folder.staged("orders"), folder.staged("customers")
    )
    published = warehouse.publish("audit.late_customers", late_customers)
    warehouse.publish(
        "dds.customer_placeholders", staging.customer_placeholders(published)
    )
    return published


def price_outliers(spark: SparkSession, data: Data, times: int = 100) -> DataFrame:
    """Return order lines priced at least `times` the median, e.g. from a misplaced decimal."""
    return anomalies.find_overpriced_lines(
        as_data_folder(spark, data).source("order_items"), times
    )


def payment_anomalies(spark: SparkSession, data: Data) -> DataFrame:
    """Return likely duplicate charges and payments whose payer is not the order's customer."""
    folder = as_data_folder(spark, data)
    return anomalies.find_suspicious_payments(
        folder.source("payments"), folder.source("orders")
    )


def _reconcile_feed(
    folder: DataFolder, feed: Feed, columns: Sequence[str]
) -> DataFrame:
    return staging.reconcile(
        folder.source(feed.name), folder.staged(feed.name), feed.key, columns
    )


def _add_labels(rows: DataFrame, **labels: str) -> DataFrame:
    return rows.select(
        *(F.lit(value).alias(name) for name, value in labels.items()), "*"
    )


def _union_reports(reports: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, reports)
