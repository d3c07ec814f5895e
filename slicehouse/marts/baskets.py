"""Market basket analysis. A basket is the set of distinct products in one order."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicehouse.operators.cooccurrence import Baskets, frequent_pairs
from slicehouse.operators.itemsets import find_frequent_itemsets
from slicehouse.operators.lookup import lookup_join
from slicehouse.scratch import materialize


def find_frequent_pairs(lines: DataFrame, min_baskets: int) -> DataFrame:
    """Return the product pairs that occur in at least `min_baskets` baskets, with their `lift`."""
    baskets = Baskets.of(_to_basket_items(lines))
    item_counts = materialize(baskets.items().groupBy("item").count())
    pair_counts = frequent_pairs(baskets, min_baskets).toDF(
        "product_a", "product_b", "pair_baskets"
    )
    pairs = materialized_pairs = materialize(pair_counts)
    for side in ("a", "b"):
        side_counts = item_counts.toDF(f"product_{side}", f"baskets_{side}")
        pairs = lookup_join(
            pairs, side_counts, f"product_{side}", "left", keys_like=materialized_pairs
        )
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.withColumn(
        "lift", F.col("pair_baskets") * float(baskets.count) / lift_denominator
    )


def find_frequent_bundles(lines: DataFrame, min_baskets: int, one_in: int) -> DataFrame:
    """Return itemsets of 2+ products with count >= `min_baskets` and support >= 1 / `one_in`."""
    order_count = lines.select("order_id").distinct().count()
    itemsets = find_frequent_itemsets(
        _to_basket_items(lines), max(min_baskets, math.ceil(order_count / one_in))
    )
    return itemsets.filter(F.col("size") > 1).toDF(
        "product_ids", "set_size", "basket_count"
    )


def _to_basket_items(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("order_id AS basket", "product_id AS item")
