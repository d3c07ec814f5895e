"""Dimension jobs and reports that run against the tables in a data folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicehouse.dimensions import migration, versions
from slicehouse.dimensions.current import current_table, merge_into_current
from slicehouse.dimensions.customers import build_customer_history
from slicehouse.dimensions.keys import assign_durable_keys
from slicehouse.dimensions.products import (
    OPEN_PARTITION,
    ProductDimension,
    dimension_table,
)
from slicehouse.dimensions.publishing import FolderReplica, publish
from slicehouse.dimensions.versions import ATTRIBUTES
from slicehouse.functions.dates import ONE_DAY
from slicehouse.period import (
    DIMENSION_RUN_TIME,
    FEED_RUN_TIME,
    FIRST_DAY,
    LAST_DAY,
    LAST_MONTH,
    TODAY,
)
from slicehouse.sources.folder import Data, as_data_folder
from slicehouse.sources.schemas import ORDER_ATTRIBUTES, PRODUCT_VERSION
from slicehouse.sources.warehouse import Warehouse
from slicehouse.staging.feeds import PRODUCTS
from slicehouse.staging.loads import load_slice

VERSION_COLUMNS = ("sk", "id", *ATTRIBUTES, "valid_from", "valid_to", "execution_date")
MONTH_ENDS = (
    date(2022, 1, 31),
    date(2022, 2, 28),
    date(2022, 3, 31),
    date(2022, 4, 30),
)


def dds_products_history(spark: SparkSession, data: Data) -> DataFrame:
    """Build the full product dimension from all staged slices in one batch."""
    dimension = _build_dimension(_read_staged_products(spark, data))
    return dimension.table.read().select(*PRODUCT_VERSION.names)


def dds_products_load(
    spark: SparkSession, data: Data, day: date = LAST_DAY
) -> DataFrame:
    """Load `day` on top of all earlier days and return the inserted and closed versions."""
    staged = _read_staged_products(spark, data)
    dimension = _build_dimension(staged.filter(F.col("execution_date") < day))
    result = dimension.load_day(staged, day, DIMENSION_RUN_TIME)
    return result.changes.select("action", *VERSION_COLUMNS)


def dds_products_load_all_versions(
    spark: SparkSession, data: Data, day: date = LAST_DAY
) -> DataFrame:
    """Return the rows inserted when a load joins the slice to every existing version of an id."""
    staged = _read_staged_products(spark, data)
    dimension = _build_dimension(staged.filter(F.col("execution_date") < day))
    result = dimension.load_day_matching_all_versions(staged, day, DIMENSION_RUN_TIME)
    return result.changes.filter(F.col("action") == "inserted").select(*VERSION_COLUMNS)


def dds_products_rerun(
    spark: SparkSession, data: Data, day: date = LAST_DAY
) -> DataFrame:
    """Return the dimension after restaging and reloading a previously loaded day."""
    folder = as_data_folder(spark, data)
    warehouse = Warehouse.scratch(spark)
    dimension = ProductDimension(warehouse)
    initial_slices = folder.staged(PRODUCTS.name).filter(F.col("execution_date") <= day)
    dimension.rebuild(initial_slices, DIMENSION_RUN_TIME)

    load_slice(folder, warehouse, PRODUCTS, day, FEED_RUN_TIME)
    dimension.load_day(
        warehouse.staging(PRODUCTS.name).read([day]), day, DIMENSION_RUN_TIME
    )
    return dimension.table.read().select(*VERSION_COLUMNS)


def dds_products_replay(
    spark: SparkSession, data: Data, pause_after: date = date(2022, 2, 28)
) -> DataFrame:
    """Return the dimension's daily row counts after pausing and resuming an incremental load."""
    staged = _read_staged_products(spark, data)
    warehouse = Warehouse.scratch(spark)
    ProductDimension(warehouse).advance(staged, DIMENSION_RUN_TIME, through=pause_after)
    ProductDimension(warehouse).advance(staged, DIMENSION_RUN_TIME)
    return versions.compute_daily_growth(dimension_table(warehouse).read())


def dds_products_late_slice(
    spark: SparkSession, data: Data, late_day: date = date(2022, 3, 17)
) -> DataFrame:
    """Merge a late-arriving slice and return the inserted and adjusted versions."""
    staged = _read_staged_products(spark, data)
    is_late = F.col("execution_date") == late_day
    changes = _build_dimension(staged.filter(~is_late)).merge(
        staged.filter(is_late), DIMENSION_RUN_TIME
    )
    return changes.select(
        "id", "execution_date", "action", "valid_from", "old_valid_to", "valid_to"
    )


def dds_products_close_deleted(
    spark: SparkSession, data: Data, checked_on: date = TODAY
) -> DataFrame:
    """Return each product's latest version after closing products deleted from the source."""
    dimension = _build_dimension(_read_staged_products(spark, data))
    closed = dimension.close_deleted(
        as_data_folder(spark, data).source("products"), checked_on
    )
    latest = dimension.table.read([OPEN_PARTITION]).unionByName(closed)
    is_deleted = F.isnotnull("valid_to").alias("is_deleted")
    return latest.select("id", *ATTRIBUTES, "valid_from", "valid_to", is_deleted)


def dds_products_rollback(
    spark: SparkSession, data: Data, day: date = date(2022, 4, 20)
) -> DataFrame:
    """Roll back all loads after `day` and return the removed and reopened versions."""
    rolled_back = _build_dimension(_read_staged_products(spark, data)).roll_back(day)
    return rolled_back.select(
        "id", "execution_date", "action", "valid_from", "old_valid_to"
    )


def dds_products_publish(
    spark: SparkSession, data: Data, day: date = LAST_DAY
) -> DataFrame:
    """Return the changes published to a replica initially, after a load and after a reload."""
    folder = as_data_folder(spark, data)
    warehouse = Warehouse.scratch(spark)
    staged = folder.staged(PRODUCTS.name)
    replica = FolderReplica(warehouse)
    dimension = _build_dimension(staged.filter(F.col("execution_date") < day))
    changesets = [publish(dimension.table.read(), replica)]

    dimension.load_day(staged, day, DIMENSION_RUN_TIME)
    changesets.append(publish(dimension.table.read(), replica))

    dimension.roll_back(day - ONE_DAY)
    load_slice(folder, warehouse, PRODUCTS, day, FEED_RUN_TIME)
    dimension.load_day(
        warehouse.staging(PRODUCTS.name).read([day]), day, DIMENSION_RUN_TIME
    )
    changesets.append(publish(dimension.table.read(), replica))

    columns = ("action", "id", "execution_date", *ATTRIBUTES, "valid_from", "valid_to")
    numbered = (
        changes.withColumn("publication", F.lit(n))
        for n, changes in enumerate(changesets, 1)
    )
    return reduce(DataFrame.union, numbered).select("publication", *columns)


def dds_products_takeover(spark: SparkSession, data: Data) -> DataFrame:
    """Migrate the legacy product dimension, preserving its keys and removing duplicate rows."""
    migrated = migration.migrate_legacy_dimension(
        as_data_folder(spark, data).old_products(), Warehouse.scratch(spark)
    )
    return migrated.versions.select(*PRODUCT_VERSION.names, "old_rows")


def dds_products_migration_check(spark: SparkSession, data: Data) -> DataFrame:
    """Reconcile each version in the legacy dimension against the version derived from staging."""
    return migration.compare_with_staging(
        as_data_folder(spark, data).old_products(), _read_staged_products(spark, data)
    )


def dds_products_count(spark: SparkSession, data: Data) -> DataFrame:
    """Count the versions the product dimension has once all staged slices are loaded."""
    return _read_product_versions(spark, data).agg(F.count("*").alias("row_count"))


def dds_durable_keys(spark: SparkSession, data: Data) -> DataFrame:
    """Write and return the mapping from each staged product id to its gap-free durable key."""
    keys = assign_durable_keys(_read_staged_products(spark, data), "id")
    return Warehouse.scratch(spark).publish("dds.product_keys", keys.rows)


def dds_products_as_of(
    spark: SparkSession, data: Data, days: Sequence[date] = MONTH_ENDS
) -> DataFrame:
    """Return the product versions in effect on each of `days` (month ends by default)."""
    return versions.as_of(_read_product_versions(spark, data), days)


def dds_products_compact(spark: SparkSession, data: Data) -> DataFrame:
    """Write and return the product history with unchanged versions removed."""
    compacted = versions.compact_versions(_read_product_versions(spark, data))
    return Warehouse.scratch(spark).publish("dds.products_compact", compacted)


def dds_version_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Return the product versions with inverted or overlapping validity periods."""
    return versions.find_invalid_periods(
        versions.with_valid_to(_read_product_versions(spark, data))
    )


def product_attribute_changes(spark: SparkSession, data: Data) -> DataFrame:
    """Return a timestamped change log of product attributes, with old and new values."""
    return versions.get_attribute_changes(_read_product_versions(spark, data))


def category_assortment_daily(
    spark: SparkSession, data: Data, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Return the daily product count per category."""
    return versions.compute_daily_assortment(
        _read_product_versions(spark, data), first, last
    )


def dds_customers_history(spark: SparkSession, data: Data) -> DataFrame:
    """Write and return the SCD Type 2 customer dimension, with a version per name change."""
    history = build_customer_history(as_data_folder(spark, data).staged("customers"))
    return Warehouse.scratch(spark).publish("dds.customers", history)


def orders_current_upsert(
    spark: SparkSession, data: Data, merge_from: date = LAST_MONTH
) -> DataFrame:
    """Return each order's latest state after upserting later slices on top of earlier ones."""
    staged = as_data_folder(spark, data).staged("orders")
    warehouse = Warehouse.scratch(spark)
    merge_into_current(
        warehouse, "orders", staged.filter(F.col("execution_date") < merge_from)
    )
    merge_into_current(
        warehouse, "orders", staged.filter(F.col("execution_date") >= merge_from)
    )
    current = current_table(warehouse, "orders").read()
    last_staged = F.col("execution_date").alias("last_staged")
    return current.select(
        "source_id", *ORDER_ATTRIBUTES.names, "first_staged", last_staged
    )


def _read_staged_products(spark: SparkSession, data: Data) -> DataFrame:
    return as_data_folder(spark, data).staged(PRODUCTS.name)


def _read_product_versions(spark: SparkSession, data: Data) -> DataFrame:
    return versions.deduplicate_staged_versions(_read_staged_products(spark, data))


def _build_dimension(staged: DataFrame) -> ProductDimension:
    dimension = ProductDimension(Warehouse.scratch(staged.sparkSession))
    dimension.rebuild(staged, DIMENSION_RUN_TIME)
    return dimension
