"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicehouse.operators.lookup import lookup_join
from slicehouse.scratch import materialize, materialize_with_metrics, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of every `node` linked to another node by the bigint `edges` (a, b).

    A component is identified by one of its nodes. Each iteration merges every node into the
    lowest-ranked of itself and its neighbours. Ranking by a fresh hash removes a constant fraction
    of nodes on average, so the graph shrinks and any chain takes O(log n) iterations. The first
    iteration ranks by id instead, which immediately collapses a star around its smallest node.
    """
    mappings = []
    edges, metrics = materialize_with_metrics(
        _normalize_edges(edges), count=F.count("*")
    )
    while metrics["count"]:
        mappings.append(materialize(_find_min_neighbours(edges, seed=len(mappings))))
        previous_edges = edges
        contracted = _normalize_edges(_relabel_nodes(edges, ["a", "b"], mappings[-1]))
        edges, metrics = materialize_with_metrics(contracted, count=F.count("*"))
        release(previous_edges)

    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        previous_components = components
        components = materialize(_relabel_nodes(mapping, ["component"], components))
        release(mapping, previous_components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Order each edge's endpoints, drop self-loops and deduplicate."""
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    rank_a, rank_b = (
        F.xxhash64(F.lit(seed), endpoint) if seed else F.col(endpoint)
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b")).alias("offer"),
        F.least(rank_a, rank_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(F.min_by("offer", "rank").alias("component"))


def _relabel_nodes(df: DataFrame, columns: list[str], mapping: DataFrame) -> DataFrame:
    """Replace the node ids in `columns` using `mapping`, leaving unmapped nodes unchanged."""
    relabelled = df
    for name in columns:
        joined = lookup_join(
            relabelled, mapping.toDF(name, "_merged"), name, "left", keys_like=df
        )
        relabelled = joined.withColumn(name, F.coalesce("_merged", name)).drop(
            "_merged"
        )
    return relabelled
