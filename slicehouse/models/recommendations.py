"""Recommend products based on the purchases of customers in the same cluster.

Customers are assigned to clusters (the `taste` column) using a mixture of distributions over
products, fitted by hard expectation-maximization. All purchases are used, and cost scales only with
their number: no product pairs are generated, and no customer is scored against the full catalog.

Purchases are processed in blocks of bounded size. Each block receives the buyer counts for its own
products once, so per-task memory does not grow with the number of customers or products.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicehouse.operators.latest import get_top_n_per_key
from slicehouse.operators.lookup import lookup_join
from slicehouse.operators.ordered import number_rows
from slicehouse.operators.repeat import repeat_rows
from slicehouse.scratch import materialize, materialize_with_metrics, release
from slicehouse.session import ROWS_PER_TASK, compute_num_blocks, repartition_if_large

TASTES, ROUNDS = 48, 4
# Pseudo-count of average buyers per product, so that a few sales don't tie it to one cluster.
SHRINKAGE = 16
# Evidence is scaled to integers so that its sum does not depend on aggregation order.
EVIDENCE_SCALE = 10**6
# Customers with more products than this are split into multiple baskets, spread across blocks.
BASKET_SIZE = 1024
PURCHASES_PER_BLOCK = 1_000_000


class _BuyerCounts(NamedTuple):
    """Per-cluster `buyers` counts for each `product_id`, and each cluster's share of purchases."""

    by_product: DataFrame
    shares: list[float]


class _Baskets(NamedTuple):
    """Arrays of `products` with `customer_id`, `owned`, `taste` and `block`, plus a block count."""

    rows: DataFrame
    blocks: int

    def purchases(self) -> DataFrame:
        """Explode baskets into one row per `product_id`, with one partition per `block`."""
        by_block = self.rows.repartitionById(self.blocks, "block")
        return by_block.select(
            "block", "taste", F.explode("products").alias("product_id")
        )


def recommend(purchases: DataFrame, count: int) -> DataFrame:
    """Return each customer's top `count` products among those bought only by other customers.

    `purchases` must have `customer_id` and `product_id`. A product's score is its buyer count
    multiplied by its lift in the customer's cluster.
    """
    distinct_purchases = materialize(
        purchases.select("customer_id", "product_id").distinct()
    )
    return recommend_by_cluster(
        distinct_purchases, cluster_customers(distinct_purchases), count
    )


def cluster_customers(purchases: DataFrame) -> DataFrame:
    """Return each `customer_id` with its cluster (`taste`) and product count (`owned`).

    Clusters are initialized randomly. Each iteration reassigns every customer to the cluster that
    maximizes the likelihood of their purchases, given the cluster's other members.
    """
    customers = purchases.groupBy("customer_id").agg(F.count("*").alias("owned"))
    customers = materialize(
        customers.withColumn("taste", F.pmod(F.hash("customer_id"), TASTES))
    )
    baskets = _build_baskets(purchases, customers)
    block_products = materialize(
        baskets.purchases().select("block", "product_id").distinct()
    )
    to_release = [customers, baskets.rows]
    for _ in range(ROUNDS):
        buyer_counts = _count_buyers(baskets.purchases())
        scored_baskets = materialize(
            _score_baskets(baskets, block_products, buyer_counts), compression="zstd"
        )
        multi_basket_clusters = materialize(
            _assign_multi_basket_clusters(scored_baskets)
        )
        release(*to_release, buyer_counts.by_product)
        to_release = [scored_baskets, multi_basket_clusters]
        reassigned = (
            lookup_join(scored_baskets, multi_basket_clusters, "customer_id", "left")
            .withColumn("taste", F.coalesce("joint_taste", "taste"))
            .select(*baskets.rows.columns)
        )
        baskets = _Baskets(reassigned, baskets.blocks)
    customers = materialize(
        baskets.rows.select("customer_id", "owned", "taste").distinct()
    )
    release(*to_release, block_products)
    return customers


def recommend_by_cluster(
    purchases: DataFrame, customers: DataFrame, count: int
) -> DataFrame:
    """Return recommendations for `customers` that are already assigned to clusters.

    In either the cluster ranking or the global one, a recommended product is outranked only by
    purchased products and other recommendations. Reading each to that depth gives exact results.
    """
    baskets = _build_baskets(purchases, customers)
    rankings = _rank_products(_count_buyers(baskets.purchases()))
    rank_ranges = rankings.groupBy("taste").agg(
        F.min("entry").alias("first"), F.count("*").alias("size")
    )
    single_basket_top, multi_basket_top = (
        get_top_n_per_key(
            candidates, ["customer_id"], [F.desc("score"), "product_id"], count
        )
        for candidates in (
            _get_single_basket_candidates(baskets, rankings, rank_ranges, count),
            _get_multi_basket_candidates(baskets, rankings, rank_ranges, count),
        )
    )
    return single_basket_top.unionByName(multi_basket_top).select(
        "customer_id", "place", "product_id", "score"
    )


def _build_baskets(purchases: DataFrame, customers: DataFrame) -> _Baskets:
    num_purchases = purchases.count()
    num_blocks = compute_num_blocks(
        purchases.sparkSession, num_purchases, PURCHASES_PER_BLOCK
    )
    basket_counts = customers.filter(F.col("owned") > BASKET_SIZE).select(
        "customer_id", F.ceil(F.col("owned") / BASKET_SIZE).alias("baskets")
    )
    basket_items = lookup_join(
        purchases, materialize(basket_counts), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "product_id",
        "pmod(hash(product_id), ifnull(baskets, 1)) AS basket",
    )
    empty_baskets = customers.filter(F.col("owned") == 0).withColumn(
        "products", F.array()
    )
    baskets_df = (
        repartition_if_large(basket_items, num_purchases, "customer_id", "basket")
        .groupBy("customer_id", "basket")
        .agg(F.collect_list("product_id").alias("products"))
        .join(customers, "customer_id")
        .unionByName(empty_baskets, allowMissingColumns=True)
        .withColumn("block", F.pmod(F.hash("customer_id", "basket"), num_blocks))
        .select("customer_id", "owned", "block", "products", "taste")
    )
    return _Baskets(materialize(baskets_df, compression="zstd"), num_blocks)


def _score_baskets(
    baskets: _Baskets, wanted: DataFrame, buyer_counts: _BuyerCounts
) -> DataFrame:
    """Assign each basket its most likely cluster, adding `evidence` for multi-basket customers."""
    product_stats = lookup_join(
        wanted, buyer_counts.by_product, "product_id"
    ).withColumn("buyers", F.col("buyers").cast("array<int>"))
    grouped_baskets, grouped_stats = (
        df.repartitionById(baskets.blocks, "block").groupBy("block")
        for df in (baskets.rows, product_stats)
    )
    basket_schema = ", ".join(f"{name} {dtype}" for name, dtype in baskets.rows.dtypes)
    return grouped_baskets.cogroup(grouped_stats).applyInArrow(
        _make_block_scorer(buyer_counts.shares),
        f"{basket_schema}, evidence array<bigint>",
    )


def _make_block_scorer(shares: list[float]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a block scorer that excludes a customer's own purchases from their cluster's counts."""

    def score_block(baskets: pa.Table, product_stats: pa.Table) -> pa.Table:
        products = baskets["products"].combine_chunks()
        sizes = products.value_lengths().to_numpy()
        offsets = np.cumsum(sizes) - sizes
        product_ids = product_stats["product_id"].combine_chunks()
        product_indices = pc.index_in(products.flatten(), product_ids).to_numpy()
        current_clusters = np.repeat(baskets["taste"].to_numpy(), sizes)
        buyer_counts = (
            product_stats["buyers"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, TASTES)
        )

        evidence = np.empty((len(baskets), TASTES), np.int64)
        for cluster, share in enumerate(shares):
            other_buyers = np.ascontiguousarray(buyer_counts[:, cluster])[
                product_indices
            ] - (current_clusters == cluster)
            weights = np.floor(
                EVIDENCE_SCALE * np.log1p(other_buyers / (SHRINKAGE * share))
            )
            evidence[:, cluster] = np.add.reduceat(weights.astype(np.int64), offsets)

        is_partial = baskets["owned"].to_numpy() > sizes
        partial_evidence = (
            row if needed else None for row, needed in zip(evidence, is_partial)
        )
        return (
            baskets.drop_columns("taste")
            .append_column("taste", pa.array(evidence.argmax(axis=1), pa.int32()))
            .append_column("evidence", pa.array(partial_evidence, pa.list_(pa.int64())))
        )

    return score_block


def _assign_multi_basket_clusters(scored_baskets: DataFrame) -> DataFrame:
    """Sum each multi-basket customer's evidence and return the best cluster as `joint_taste`."""
    sum_exprs = ", ".join(f"sum(evidence[{n}])" for n in range(TASTES))
    best_cluster = F.array_position("total", F.array_max("total")).cast("int") - 1
    return (
        scored_baskets.filter(F.isnotnull("evidence"))
        .groupBy("customer_id")
        .agg(F.expr(f"array({sum_exprs}) AS total"))
        .select("customer_id", best_cluster.alias("joint_taste"))
    )


def _get_single_basket_candidates(
    baskets: _Baskets, rankings: DataFrame, rank_ranges: DataFrame, count: int
) -> DataFrame:
    """Return candidates for single-basket customers, who only need a broadcastable top N."""
    top_products = materialize(
        rankings.join(F.broadcast(rank_ranges), "taste")
        .filter(F.col("entry") - F.col("first") < BASKET_SIZE + count)
        .select("taste", "entry", "product_id", "score")
    )
    ranked_ids = F.sort_array(F.collect_list(F.struct("entry", "product_id")))[
        "product_id"
    ]
    ranked_by_cluster = top_products.groupBy("taste").agg(ranked_ids.alias("ranked"))
    unpurchased = F.array_except(
        F.slice("ranked", 1, F.size("products") + count), "products"
    )
    single_baskets = baskets.rows.filter(F.col("owned") <= BASKET_SIZE)
    num_partitions = compute_num_blocks(
        single_baskets.sparkSession, 2 * count * single_baskets.count(), ROWS_PER_TASK
    )
    return (
        _add_global_cluster(single_baskets.repartition(num_partitions, "customer_id"))
        .join(F.broadcast(ranked_by_cluster), "taste")
        .select(
            "customer_id",
            "taste",
            F.explode(F.slice(unpurchased, 1, count)).alias("product_id"),
        )
        .join(F.broadcast(top_products), ["taste", "product_id"])
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
    )


def _get_multi_basket_candidates(
    baskets: _Baskets, rankings: DataFrame, rank_ranges: DataFrame, count: int
) -> DataFrame:
    """Return candidates for multi-basket customers, distributing each customer across tasks."""
    multi_baskets = baskets.rows.filter(F.col("owned") > BASKET_SIZE)
    purchases = multi_baskets.select(
        "customer_id", F.explode("products").alias("product_id")
    )
    customer_clusters = _add_global_cluster(
        multi_baskets.select("customer_id", "owned", "taste").distinct()
    )
    depth = F.least("size", F.col("owned") + count)
    rank_offsets = repeat_rows(
        customer_clusters.join(F.broadcast(rank_ranges), "taste"), depth, "step"
    )
    entries = materialize(
        rank_offsets.selectExpr("customer_id", "first + step AS entry")
    )
    candidates = lookup_join(entries, rankings, "entry").select(
        *purchases.columns, "score"
    )
    candidates_and_purchases = candidates.unionByName(
        purchases, allowMissingColumns=True
    )
    return (
        repartition_if_large(
            candidates_and_purchases, entries.count(), *purchases.columns
        )
        .groupBy(*purchases.columns)
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.isnull("score")).alias("is_owned"),
        )
        .filter("NOT is_owned")
        .drop("is_owned")
    )


def _add_global_cluster(customers: DataFrame) -> DataFrame:
    return customers.withColumn("taste", F.explode(F.array("taste", F.lit(TASTES))))


def _count_buyers(purchases: DataFrame) -> _BuyerCounts:
    count_exprs = ", ".join(f"count_if(taste = {n})" for n in range(TASTES))
    sum_exprs = ", ".join(f"ifnull(sum(buyers[{n}]), 0) + 1" for n in range(TASTES))
    by_product, metrics = materialize_with_metrics(
        purchases.groupBy("product_id").agg(F.expr(f"array({count_exprs}) AS buyers")),
        sizes=F.expr(f"array({sum_exprs})"),
    )
    return _BuyerCounts(
        by_product, [size / sum(metrics["sizes"]) for size in metrics["sizes"]]
    )


def _rank_products(buyer_counts: _BuyerCounts) -> DataFrame:
    """Score the products bought in each cluster and number them (`entry`) by descending `score`.

    An extra cluster holds the global ranking: each product's score where it has no buyers.
    """
    by_cluster = buyer_counts.by_product.selectExpr(
        "product_id",
        "aggregate(buyers, 0L, (total, own) -> total + own) AS total",
        "posexplode(array_append(buyers, 0L)) AS (taste, own)",
    ).filter(f"own > 0 OR taste = {TASTES}")
    share = F.lit([*buyer_counts.shares, 1.0])[F.col("taste")]
    lift = (F.col("own") / share + SHRINKAGE) / (F.col("total") + SHRINKAGE)
    scored = by_cluster.select(
        "taste", "product_id", (F.col("total") * lift).alias("score")
    )
    return number_rows(scored, ["taste", F.desc("score"), "product_id"], "entry").rows
