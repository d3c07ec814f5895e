"""Frequent itemset mining by pattern growth (Han, Pei and Yin, 2000), using DataFrame aggregations.

A branch consists of a frequent prefix itemset, a suffix of larger items, and a basket count. Each
iteration counts the itemsets that are one item longer and extends the branches along the frequent
ones. Identical branches are merged, which compresses the baskets as a prefix tree would. No task
holds a tree in memory, so the number of distinct baskets is unbounded.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicehouse.operators.lookup import lookup_join
from slicehouse.scratch import materialize, materialize_with_metrics, release

_EXTENDED_ITEMSET_EXPR = "concat_ws(',', members, item) AS members"


def find_frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return itemsets of 2+ items in at least `min_baskets` baskets, with `size` and `baskets`.

    `basket_items` has `basket` and bigint `item` columns and may contain duplicates. `members`
    lists an itemset's items in ascending order, separated by commas.
    """
    results = []
    branches = materialize(
        _extend_branches(_group_frequent_items_by_basket(basket_items, min_baskets))
    )
    for size in count(2):
        candidates = branches.withColumn("item", F.explode("rest")).groupBy(
            "members", "item"
        )
        frequent, metrics = materialize_with_metrics(
            candidates.agg(F.sum("baskets").alias("baskets")).filter(
                F.col("baskets") >= min_baskets
            ),
            count=F.count("*"),
        )
        results.append(
            frequent.selectExpr(_EXTENDED_ITEMSET_EXPR, f"{size} AS size", "baskets")
        )
        # A frequent itemset with one more item requires size + 1 frequent subsets of this size.
        if metrics["count"] <= size:
            break
        previous_branches = branches
        branches = materialize(_extend_branches(_prune_branches(branches, frequent)))
        release(previous_branches)
    release(branches)
    return reduce(DataFrame.union, results)


def _group_frequent_items_by_basket(
    basket_items: DataFrame, min_baskets: int
) -> DataFrame:
    """Build one initial branch per basket, with an empty prefix.

    Only items with at least `min_baskets` rows are collected. This bounds branch length by the row
    count divided by `min_baskets`, regardless of basket size.
    """
    frequent_items = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_baskets)
    )
    return (
        lookup_join(basket_items, materialize(frequent_items), "item", "left_semi")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_set("item")).alias("rest"))
        .selectExpr("string(NULL) AS members", "rest", "1 AS baskets")
    )


def _extend_branches(branches: DataFrame) -> DataFrame:
    """Extend each branch's prefix by one item and merge identical branches."""
    return (
        branches.selectExpr(
            "members", "rest", "baskets", "posexplode(rest) AS (place, item)"
        )
        .filter("place + 1 < size(rest)")
        .selectExpr(
            _EXTENDED_ITEMSET_EXPR,
            "slice(rest, place + 2, size(rest)) AS rest",
            "baskets",
        )
        .groupBy("members", "rest")
        .agg(F.sum("baskets").alias("baskets"))
    )


def _prune_branches(branches: DataFrame, frequent: DataFrame) -> DataFrame:
    """Keep only the suffix items that form a frequent itemset with the branch's prefix."""
    extensions = frequent.groupBy("members").agg(
        F.collect_list("item").alias("extensions")
    )
    pruned_suffix = F.array_intersect("rest", "extensions")
    return lookup_join(branches, extensions, "members").withColumn(
        "rest", F.sort_array(pruned_suffix)
    )
