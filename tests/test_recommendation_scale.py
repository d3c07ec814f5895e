"""Tests that chunked recommendations keep task sizes bounded without changing the results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from slicehouse.models import recommendations
from slicehouse.models.recommendations import SHRINKAGE, EVIDENCE_SCALE, ROUNDS, TASTES
from slicehouse.operators.lookup import lookup_join
from tests.support import to_multiset, counted_shuffles, create_df


def test_lookup_join_scales_partitions_with_row_count(spark, as_if_large):
    df = spark.range(6_000_000).selectExpr("id % 50000 AS key")
    joined_df = lookup_join(df, spark.range(50_000).toDF("key"), "key")
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6_000_000 and max(partition_sizes) < 600_000


def test_recommendations_do_not_shuffle_a_row_per_candidate(spark):
    purchases_df = spark.range(40_000).selectExpr(
        "id div 200 AS customer_id", "id % 300 AS product_id"
    )
    customers_df = spark.range(200).selectExpr(
        "id AS customer_id", "200L AS owned", "0 AS taste"
    )
    with counted_shuffles(spark) as shuffled:
        assert (
            len(
                recommendations.recommend_by_cluster(
                    purchases_df, customers_df, 10
                ).collect()
            )
            == 2000
        )
    assert 0 < shuffled[0] < 40_000


def test_chunked_clustering_and_recommendations_match_numpy_reference(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "BASKET_SIZE", 12)
    monkeypatch.setattr(recommendations, "PURCHASES_PER_BLOCK", 200)
    rng = np.random.default_rng(2)
    purchases = rng.random((150, 120)) < rng.random((150, 1)) * rng.random(120) ** 3
    purchases[:, 5] = purchases[0, 4:] = True
    purchases_df = create_df(
        spark, "customer_id bigint, product_id bigint", np.argwhere(purchases).tolist()
    )

    def compute_cluster_stats(labels):
        cluster_buyers = np.array(
            [purchases[labels == cluster].sum(axis=0) for cluster in range(TASTES)]
        )
        sizes = cluster_buyers.sum(axis=1, keepdims=True) + 1
        return cluster_buyers, sizes / sizes.sum()

    labels = np.ravel(
        spark.range(len(purchases)).select(F.pmod(F.hash("id"), TASTES)).collect()
    )
    for _ in range(ROUNDS):
        cluster_buyers, shares = compute_cluster_stats(labels)
        for customer, purchased_mask in enumerate(purchases):
            other_buyers = (
                cluster_buyers[:, purchased_mask]
                - (np.arange(TASTES) == labels[customer])[:, None]
            )
            evidence = np.floor(
                EVIDENCE_SCALE * np.log1p(other_buyers / (SHRINKAGE * shares))
            )
            labels[customer] = evidence.sum(axis=1).argmax()
    customers_df = recommendations.cluster_customers(purchases_df)
    assert to_multiset(customers_df) == to_multiset(
        zip(range(len(purchases)), purchases.sum(axis=1), labels)
    )

    (cluster_buyers, shares), total_buyers = compute_cluster_stats(
        labels
    ), purchases.sum(axis=0)
    scores = (
        total_buyers
        * ((cluster_buyers / shares + SHRINKAGE) / (total_buyers + SHRINKAGE))
    )[labels]
    expected = {}
    for customer, purchased_mask in enumerate(purchases):
        ranked = sorted(
            np.flatnonzero(~purchased_mask & (total_buyers > 0)),
            key=lambda p: -scores[customer, p],
        )
        for rank, product in enumerate(ranked[:10], 1):
            expected[customer, rank, product] = scores[customer, product]
    actual = recommendations.recommend_by_cluster(
        purchases_df, customers_df, 10
    ).collect()
    assert len(actual) == len(expected)
    assert {row[:3]: row.score for row in actual} == pytest.approx(expected, rel=1e-12)
