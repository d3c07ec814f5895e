"""The SCD Type 2 customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicehouse.dimensions.keys import assign_durable_keys
from slicehouse.dimensions.versions import derive_valid_to, is_new_or_changed
from slicehouse.operators.latest import get_latest_per_key


def build_customer_history(staged_df: DataFrame) -> DataFrame:
    """Build the customer history, with a durable key per customer and a new version per rename.

    Customer staging has no update timestamp, so `valid_from` is the date of the first slice that
    contains the version.
    """
    customers_df = staged_df.select(
        "source_id", "execution_date", "name", "processed_dttm"
    )
    daily_latest_df = get_latest_per_key(
        customers_df, ["source_id", "execution_date"], ["processed_dttm"]
    )
    versions_df = (
        daily_latest_df.withColumn("renamed", is_new_or_changed(["name"], "source_id"))
        .filter("renamed")
        .withColumn("valid_from", F.col("execution_date"))
        .withColumn("valid_to", derive_valid_to("source_id"))
    )
    keyed_df = versions_df.join(
        assign_durable_keys(staged_df, "source_id").rows, "source_id"
    )
    return keyed_df.select("sk", "source_id", "name", "valid_from", "valid_to")
