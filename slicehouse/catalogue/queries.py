"""Catalogue jobs and name-matching checks that run on the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicehouse.catalogue import csv_files, matching, records
from slicehouse.scratch import new_scratch_path
from slicehouse.sources.folder import Data, as_data_folder
from slicehouse.sources.warehouse import Warehouse


def catalogue_ingest(spark: SparkSession, data: Data) -> DataFrame:
    """Ingest the catalogue and return each stored record as available, downloaded or rejected."""
    raw_df = as_data_folder(spark, data).catalogue_records()
    valid_df, rejected_df = records.ingest(raw_df, Warehouse.scratch(spark))
    return valid_df.unionByName(rejected_df.drop("csv_text"), allowMissingColumns=True)


def catalogue_export(spark: SparkSession, data: Data) -> DataFrame:
    """Return the catalogue after a lossless round trip through well-formed CSV files."""
    export_dir = new_scratch_path(spark, "catalogue")
    csv_files.write_csv(
        records.parse(as_data_folder(spark, data).catalogue_records()), export_dir
    )
    catalogue_df = records.parse(csv_files.read_csv(spark, export_dir))
    rejected_text = F.when(F.col("status") == records.REJECTED, F.col("csv_text"))
    return catalogue_df.withColumn("rejected_text", rejected_text).drop("csv_text")


def catalogue_reconcile(spark: SparkSession, data: Data) -> DataFrame:
    """Return downloaded records with no product, and available records that would duplicate one."""
    folder = as_data_folder(spark, data)
    return matching.reconcile(
        records.parse(folder.catalogue_records()), folder.source("products")
    )


def catalogue_near_matches(
    spark: SparkSession, data: Data, max_edits: int = 2
) -> DataFrame:
    """Return available records whose name is likely a typo of an existing product name."""
    folder = as_data_folder(spark, data)
    catalogue_df = records.parse(folder.catalogue_records())
    return matching.find_likely_typos(
        catalogue_df, folder.source("products"), max_edits
    )


def product_relisting_groups(spark: SparkSession, data: Data) -> DataFrame:
    """Group ids that are relistings of the same product, based on shared current or past names."""
    return matching.group_relisted_products(
        as_data_folder(spark, data).staged("products")
    )
