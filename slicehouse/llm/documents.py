"""Helpers to key, materialize and filter documents using only DataFrame functions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicehouse.scratch import materialize
from slicehouse.session import repartition_if_small

# Matches runs of ASCII whitespace, except single spaces, which need no replacement.
IRREGULAR_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r](?:[ \t\n\x0B\f\r]+|(?<! ))"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, IRREGULAR_WHITESPACE_PATTERN, " ")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def select_ids_and_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select a bigint `doc_id`, non-null `text` and `extra_cols`, partitioned to use all cores."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return repartition_if_small(
        documents.select(doc_id, text_or_empty().alias("text"), *extra_cols)
    )


def document_key(documents: DataFrame) -> Column:
    """Build a (`doc_id`, `text_hash`) join key that distinguishes rows with null or reused IDs."""
    return F.struct(
        documents["doc_id"].cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty(documents["text"])).alias("text_hash"),
    )


def select_keys_and_texts(documents: DataFrame) -> DataFrame:
    """Select each row's document key as `doc`, along with its `text`."""
    texts = select_ids_and_texts(documents)
    return texts.select(document_key(texts).alias("doc"), "text")


def min_document_key() -> Column:
    """Return an aggregate that selects the `doc` key with the smallest ID, nulls last."""
    return F.min(F.struct(F.isnull("doc.doc_id"), "doc"))["doc"]


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join `documents` against the keys in the `doc` column of `exclusions`."""
    keys = materialize_and_clean_shuffle(exclusions.select("doc").distinct())
    return documents.join(keys, document_key(documents) == keys["doc"], "left_anti")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return the document with the smallest ID per `key`, unpacked from the `row` struct column."""
    window_spec = Window.partitionBy(key).orderBy(F.col("row.doc_id").asc_nulls_last())
    ranked = df.select("row", F.row_number().over(window_spec).alias("place"))
    return ranked.filter(F.col("place") == 1).select("row.*")


def materialize_and_clean_shuffle(df: DataFrame, **options: str) -> DataFrame:
    """Materialize `df` in the shared scratch directory and delete its upstream shuffle files.

    Spark otherwise retains shuffle files until its next garbage collection, so a job's peak disk
    usage would be the sum of all its steps rather than that of the largest step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, **options)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
