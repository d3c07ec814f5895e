"""Migrate the product dimension from a legacy warehouse whose loads created duplicate rows."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicehouse.dimensions.products import ProductDimension, get_high_water_marks
from slicehouse.dimensions.versions import (
    ATTRIBUTES,
    derive_valid_to,
    deduplicate_staged_versions,
    with_valid_to,
)
from slicehouse.operators.latest import get_latest_per_key
from slicehouse.operators.lookup import lookup_join
from slicehouse.scratch import materialize_with_metrics
from slicehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

VERSION_KEY = ["id", "execution_date"]
VALIDITY_COLUMNS = ("valid_from", "valid_to")


class MigrationResult(NamedTuple):
    """Migrated `versions` with their `old_rows` counts, retired keys and the dropped row count."""

    versions: DataFrame
    retired_keys: DataFrame
    rows_dropped: int


def migrate_legacy_dimension(
    legacy_df: DataFrame, warehouse: Warehouse
) -> MigrationResult:
    """Replace the product dimension with `legacy_df`, keeping its key and date high-water marks.

    Rows are deduplicated by id and day, keeping the last one loaded, and `valid_to` is recomputed.
    Each id keeps its smallest surrogate key. `dds.retired_product_keys` maps its other keys to that
    one for facts that still reference them, and retired keys are never reused. `legacy_df` is
    scanned several times.
    """
    order_cols = ["processed_dttm", "valid_from", *ATTRIBUTES]
    deduped_df = get_latest_per_key(
        legacy_df, VERSION_KEY, order_cols, sk=F.min("sk"), old_rows=F.count("*")
    )
    corrected_cols = {
        "sk": F.min("sk").over(Window.partitionBy("id")),
        "valid_to": derive_valid_to(),
    }
    versions_df, metrics = materialize_with_metrics(
        deduped_df.withColumns(corrected_cols),
        dropped=F.coalesce(F.sum(F.col("old_rows") - 1), F.lit(0)),
    )

    active_keys_df = versions_df.filter(F.isnull("valid_to")).select("id", "sk")
    legacy_keys_df = legacy_df.select("id", F.col("sk").alias("retired_sk")).distinct()
    retired_keys_df = lookup_join(
        legacy_keys_df, active_keys_df, "id", keys_like=legacy_df
    ).filter("retired_sk <> sk")
    retired_keys_df = warehouse.publish("dds.retired_product_keys", retired_keys_df)

    dimension_df = versions_df.withColumn("staged_dttm", F.lit(None))
    ProductDimension(warehouse).start_anew(
        dimension_df, **get_high_water_marks(legacy_df)
    )
    log.info("dds.products taken over; %d multiplied rows dropped", metrics["dropped"])
    return MigrationResult(versions_df, retired_keys_df, metrics["dropped"])


def compare_with_staging(legacy_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Reconcile the legacy dimension against staged versions, returning a status per id and day.

    Legacy rows are first aggregated to their min and max, since all rows equal a value exactly when
    both of those do. This keeps the join one-to-one, however many duplicates a version has.
    """
    comparison_cols = {
        "values": F.struct(*ATTRIBUTES),
        "dates": F.struct(*VALIDITY_COLUMNS),
    }
    legacy_stats_df = legacy_df.groupBy(*VERSION_KEY).agg(
        F.count("*").alias("old_rows"),
        F.count_distinct("sk").alias("old_keys"),
        *(
            F.array(F.min(col), F.max(col)).alias(f"old_{name}")
            for name, col in comparison_cols.items()
        ),
    )
    expected_df = with_valid_to(deduplicate_staged_versions(staged_df)).select(
        *VERSION_KEY, *(col.alias(name) for name, col in comparison_cols.items())
    )
    status = (
        F.when(F.isnull("old_rows"), "missing")
        .when(F.isnull("dates"), "extra")
        .when(F.col("old_values") != F.array("values", "values"), "values_differ")
        .when(F.col("old_dates") != F.array("dates", "dates"), "dates_differ")
        .when(F.col("old_rows") > 1, "multiplied")
        .otherwise("match")
    )
    joined_df = legacy_stats_df.join(expected_df, VERSION_KEY, "full")
    return joined_df.select(
        *VERSION_KEY, status.alias("status"), "old_rows", "old_keys"
    ).fillna(0)
