"""Match catalogue records to products by name, normalized for case and whitespace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicehouse.catalogue.records import AVAILABLE, DOWNLOADED
from slicehouse.functions.text import normalize_product_name
from slicehouse.operators.components import connected_components
from slicehouse.operators.edit_distance import edit_distance_join
from slicehouse.operators.lookup import join_many_to_many, lookup_join
from slicehouse.scratch import materialize


def reconcile(catalogue_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return downloaded records that match no product and available records that already do."""
    products_by_name_df = products_df.groupBy(
        normalize_product_name("name").alias("text")
    ).agg(F.count("*").alias("match_count"), F.min("id").alias("product_id"))
    joined_df = lookup_join(
        catalogue_df.withColumn("text", normalize_product_name("name")),
        products_by_name_df,
        "text",
        "left",
    )
    status = F.col("status")
    has_match = F.isnotnull("product_id")
    problem = F.when((status == DOWNLOADED) & ~has_match, "lost").when(
        (status == AVAILABLE) & has_match, "already_listed"
    )
    return (
        joined_df.select(
            "record_no", problem.alias("problem"), "name", "match_count", "product_id"
        )
        .filter(F.isnotnull("problem"))
        .fillna({"match_count": 0})
    )


def find_likely_typos(
    catalogue_df: DataFrame, products_df: DataFrame, max_edits: int
) -> DataFrame:
    """Pair available records with products whose names are 1 to `max_edits` edits away."""
    normalized_name = normalize_product_name("name").alias("text")
    available_df = materialize(
        catalogue_df.filter(F.col("status") == AVAILABLE).select(
            "record_no", normalized_name
        )
    )
    product_names_df = products_df.select(
        F.col("id").alias("product_id"), normalized_name
    )
    near_matches_df = materialize(
        edit_distance_join(available_df, product_names_df, max_edits).filter(
            F.col("distance") > 0
        )
    )

    record_matches_df = lookup_join(
        available_df.withColumnRenamed("text", "left_text"),
        near_matches_df,
        "left_text",
    )
    keyed_products_df = product_names_df.withColumnRenamed("text", "right_text")
    pairs_df = join_many_to_many(
        keyed_products_df, materialize(record_matches_df), "right_text"
    )
    return pairs_df.select("record_no", "product_id", "distance")


def group_relisted_products(staged_products_df: DataFrame) -> DataFrame:
    """Group ids into connected components by shared name, using the smallest id as `group_id`.

    Each id gets an edge only to the smallest id with the same name, which yields the same
    components as linking every pair.
    """
    names_df = materialize(
        staged_products_df.select(
            "id", normalize_product_name("name").alias("text")
        ).distinct()
    )
    non_empty_names_df = names_df.filter(F.col("text") != "")
    name_stats_df = non_empty_names_df.groupBy("text").agg(
        F.min("id").alias("first_id"), F.count("*").alias("ids")
    )
    edges_df = lookup_join(
        non_empty_names_df, name_stats_df.filter(F.col("ids") > 1), "text"
    ).select("first_id", "id")

    components_df = connected_components(edges_df.toDF("a", "b")).toDF(
        "id", "component"
    )
    groups_df = components_df.groupBy("component").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        names_df.select("id")
        .distinct()
        .join(lookup_join(components_df, groups_df, "component"), "id", "left")
        .select(
            "id",
            F.coalesce("group_id", "id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
