"""Release randomly sampled catalogue records as new products."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicehouse.catalogue.records import AVAILABLE, DOWNLOADED, parse, record_status
from slicehouse.functions.dates import timestamp_ntz_literal
from slicehouse.functions.draws import KeyedRandom
from slicehouse.generators.ids import next_id
from slicehouse.operators.ordered import number_rows
from slicehouse.sources.protocols import SalesSource
from slicehouse.sources.schemas import PRODUCT_ATTRIBUTES

# Samples up to this size use a per-partition top-k instead of a full sort.
SMALL_SAMPLE_THRESHOLD = 10_000


@dataclass(frozen=True)
class ReleaseRequest:
    """The sample size (a count or a fraction of available records), seed and release time."""

    size: int | Fraction
    seed: int
    released_at: datetime

    def count_of(self, num_available: int) -> int:
        """Return the requested number of records, rounding up for a fractional size."""
        return (
            math.ceil(self.size * num_available)
            if isinstance(self.size, Fraction)
            else self.size
        )


def release_products(
    records: DataFrame, sales: SalesSource, target: SalesSource, request: ReleaseRequest
) -> DataFrame:
    """Sample available `records`, append them to `target` as products, and mark them downloaded.

    Products and download records are inserted atomically, so a failure cannot lose or duplicate a
    product. `target` may be `sales` itself. Returns the sampled records with their `product_id`.
    """
    first_free = next_id(sales.source("products"), target.stored("products"))
    unreleased = records.join(
        target.stored("catalogue_downloads"), "record_no", "left_anti"
    )
    available = unreleased.filter(record_status() == AVAILABLE)
    random_order = [
        KeyedRandom(request.seed, ["record_no"]).bits("release"),
        "record_no",
    ]
    if isinstance(request.size, int) and request.size <= SMALL_SAMPLE_THRESHOLD:
        available = available.orderBy(*random_order).limit(request.size)
    ranked = number_rows(available, random_order, "place", start=0)
    ids = target.take_ids(
        "products", min(request.count_of(ranked.count), ranked.count), first_free
    )
    sampled = parse(ranked.rows.filter(F.col("place") < len(ids)))
    sampled = sampled.withColumn("product_id", F.col("place") + ids.start)

    now = timestamp_ntz_literal(request.released_at)
    products = sampled.withColumns(
        {"id": F.col("product_id"), "created_dt": now, "last_update": now}
    )
    target.insert(products=products, catalogue_downloads=sampled)
    return sampled.select("record_no", "product_id", *PRODUCT_ATTRIBUTES.names)


def current_catalogue(records: DataFrame, target: SalesSource) -> DataFrame:
    """Return the parsed catalogue, with records released into `target` marked as downloaded."""
    entries = parse(records)
    joined = entries.join(target.stored("catalogue_downloads"), "record_no", "left")
    status = F.when(F.isnotnull("product_id"), DOWNLOADED).otherwise(F.col("status"))
    return joined.withColumn("status", status).select(*entries.columns)
