"""Exact co-occurrence counts for item pairs that meet a minimum support, for any basket size.

Pair generation is quadratic in basket size, and one wholesale order may contain most of the
catalog. Two optimizations limit the cost without losing any pairs:

* A pair in n baskets occurs in one that isn't among either item's n - 1 largest. Each item is
  therefore held out of that many wide baskets during pair generation, which empties the largest
  baskets. The held-out baskets are then probed only for pairs found elsewhere.
* The rest of each wide basket is split into tiles of bounded size, distributed across tasks.
  A narrow basket is no larger than one tile.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicehouse.operators.latest import get_top_n_per_key
from slicehouse.operators.lookup import lookup_join
from slicehouse.scratch import materialize, materialize_with_metrics
from slicehouse.session import get_shuffle_partitions

WIDE_BASKET_THRESHOLD = 64


@dataclass(frozen=True)
class Baskets:
    """`count` materialized baskets of distinct items, split by size.

    A `narrow` basket is one row with up to `width` sorted `items`. A `wide` basket is never
    collected into an array: it has one row per `item`, with its `basket` and `size`.
    """

    narrow: DataFrame
    wide: DataFrame
    count: int
    width: int

    @classmethod
    def of(cls, basket_items: DataFrame, width: int = WIDE_BASKET_THRESHOLD) -> Baskets:
        """Materialize baskets from bigint (`basket`, `item`) rows, which may contain duplicates."""
        sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
        wide_sizes, wide_metrics = materialize_with_metrics(
            sizes.filter(F.col("size") > width), count=F.count("*")
        )
        grouped = (
            lookup_join(basket_items, wide_sizes, "basket", "left_anti")
            .groupBy("basket")
            .agg(F.sort_array(F.collect_set("item")).alias("items"))
        )
        narrow_df, narrow_metrics = materialize_with_metrics(
            grouped.select("items"), count=F.count("*")
        )
        wide_df = materialize(
            lookup_join(basket_items, wide_sizes, "basket").distinct()
        )
        return cls(
            narrow_df, wide_df, narrow_metrics["count"] + wide_metrics["count"], width
        )

    def items(self) -> DataFrame:
        """Return each `item` once per basket that contains it."""
        return self.narrow.select(F.explode("items").alias("item")).union(
            self.wide.select("item")
        )


def frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return pairs `a` < `b` found in at least `min_baskets` baskets, with a `baskets` count."""
    largest_baskets = get_top_n_per_key(
        baskets.wide, ["item"], [F.desc("size"), "basket"], min_baskets - 1
    )
    held_out = materialize(
        largest_baskets.groupBy("item").agg(F.collect_list("basket").alias("held_out"))
    )
    remaining_items = lookup_join(baskets.wide, held_out, "item", "left").filter(
        ~F.array_contains("held_out", F.col("basket")).eqNullSafe(True)
    )

    narrow_pairs = baskets.narrow.selectExpr(
        "posexplode(items) AS (place, a)", "items"
    ).selectExpr("a", "explode(slice(items, place + 2, size(items))) AS b")
    wide_pairs = (
        _split_into_tiles(remaining_items, baskets.width)
        .selectExpr("explode(firsts) AS a", "seconds")
        .selectExpr("a", "explode(seconds) AS b")
        .filter("a < b")
    )
    pair_counts = (
        narrow_pairs.union(wide_pairs)
        .groupBy("a", "b")
        .agg(F.count("*").alias("baskets"))
    )
    return _add_held_out_counts(pair_counts, held_out, baskets, min_baskets)


def _split_into_tiles(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Split each basket's pair matrix into tiles of about `tile_size` by `tile_size` items."""
    strip_counts = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / tile_size).alias("strips")
    )
    strips = (
        lookup_join(basket_items.select("basket", "item"), strip_counts, "basket")
        .groupBy("basket", "strips", F.expr("pmod(xxhash64(item), strips) AS strip"))
        .agg(F.collect_list("item").alias("items"))
        .withColumn("partner", F.expr("explode(sequence(0L, strips - 1))"))
    )
    tile_keys = ["basket", "row", "column"]
    num_partitions = get_shuffle_partitions(basket_items.sparkSession)
    row_strips = strips.select("basket", "strip", "partner", "items").toDF(
        *tile_keys, "firsts"
    )
    column_strips = strips.select("basket", "partner", "strip", "items").toDF(
        *tile_keys, "seconds"
    )
    joined = row_strips.repartition(num_partitions, *tile_keys).join(
        column_strips.hint("merge"), tile_keys
    )
    return joined.select("firsts", "seconds")


def _add_held_out_counts(
    pair_counts: DataFrame, held_out: DataFrame, baskets: Baskets, min_baskets: int
) -> DataFrame:
    """Add to each pair's count the baskets that contain both items but had either held out."""
    for item_col in ("a", "b"):
        item_held_out = held_out.toDF(item_col, f"out_{item_col}")
        pair_counts = lookup_join(
            pair_counts,
            item_held_out,
            item_col,
            "left",
            keys_like=baskets.items().toDF(item_col),
        )
    # An item with no held-out baskets is not in any wide basket, so there is nothing to probe.
    baskets_to_probe = F.array_union("out_a", "out_b")
    max_extra_count = F.when(F.isnull(baskets_to_probe), 0).otherwise(
        F.least(F.size("out_a"), F.size("out_b"))
    )
    # Pairs with a null basket never match. Hash their join key to avoid skew on popular items.
    other_item = F.expr("if(array_contains(out_a, basket), b, a)")
    return (
        pair_counts.filter(F.col("baskets") + max_extra_count >= min_baskets)
        .withColumn("basket", F.explode_outer(baskets_to_probe))
        .withColumn(
            "item",
            F.when(F.isnull("basket"), F.xxhash64("a", "b")).otherwise(other_item),
        )
        .join(baskets.wide, ["basket", "item"], "left")
        .groupBy("a", "b")
        .agg((F.max("baskets") + F.count("size")).alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )
