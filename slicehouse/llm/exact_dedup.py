"""Skew-aware exact deduplication that avoids shuffling the largest duplicate groups.

Misra-Gries summaries identify candidate heavy-hitter digests. These are counted exactly and the IDs
to keep are broadcast, so their duplicates are resolved map-side. Every other digest accounts for at
most 1 / (`counters` + 1) of the rows and is shuffled as usual.

Texts are duplicates if they are identical after collapsing each ASCII whitespace run to one space.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicehouse.llm.documents import (
    deduplicate_by_key,
    select_ids_and_texts,
    collapse_whitespace,
    materialize_and_clean_shuffle,
    text_or_empty,
)

# Use more counters than shuffle partitions so no shuffled group exceeds the average task size.
MISRA_GRIES_COUNTERS = 16384


def find_exact_duplicates(
    documents: DataFrame, counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the `text_sha256` digest for each row.

    Exactly one row per duplicate group is kept, even if rows are identical. It has the smallest ID,
    reported as the group's `keep_id`. A row with a null ID is kept only if all IDs in its group are
    null. Null text is treated as empty, and long texts are compared in full. Other columns are
    ignored, and empty input produces an empty result.
    """
    digests = _compute_digests(documents)
    heavy_hitters = F.broadcast(find_frequent_digests(digests, counters))
    joined = digests.join(heavy_hitters, "digest", "left")

    frequent_duplicates = joined.filter(_is_frequent_duplicate("doc_id")).withColumn(
        "kept", F.lit(False)
    )
    digest_window = Window.partitionBy("digest")
    ordered_window = digest_window.orderBy(F.col("doc_id").asc_nulls_last())
    ranked = joined.filter(~_is_frequent_duplicate("doc_id")).withColumns(
        {
            "keep_id": F.min("doc_id").over(digest_window),
            "group_size": F.coalesce("group_size", F.count("*").over(digest_window)),
            "kept": F.row_number().over(ordered_window) == 1,
        }
    )
    return ranked.unionByName(frequent_duplicates).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, preserving all columns."""
    heavy_hitters = F.broadcast(
        find_frequent_digests(_compute_digests(documents), counters)
    )
    with_digest = documents.select(F.struct("*").alias("row"), _text_digest())
    candidates = with_digest.join(heavy_hitters, "digest", "left").filter(
        ~_is_frequent_duplicate("row.doc_id")
    )
    return deduplicate_by_key(candidates, "digest")


def find_frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Return up to `counters` duplicated digests with their exact `keep_id` and `group_size`.

    The result includes every duplicated digest found in more than 1 / (`counters` + 1) of the rows.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = misra_gries(
            (batch["digest"].to_pylist() for batch in batches), counters
        )
        if summary:
            yield pa.record_batch(
                {"digest": list(summary), "weight": list(summary.values())}
            )

    summaries = digests.select("digest").mapInArrow(
        summarize_partition, "digest binary, weight bigint"
    )
    merged = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
    candidates = merged.orderBy(F.desc("weight"), "digest").limit(counters)
    exact_counts = (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return materialize_and_clean_shuffle(exact_counts.filter(F.col("group_size") > 1))


def misra_gries(batches: Iterable[Iterable[Hashable]], counters: int) -> Counter:
    """Summarize N items in up to `counters` counts, each low by at most N / (`counters` + 1)."""
    summary: Counter = Counter()
    for batch in batches:
        summary.update(batch)
        if len(summary) > counters:
            threshold = heapq.nlargest(counters + 1, summary.values())[-1]
            summary = Counter(
                {
                    item: count - threshold
                    for item, count in summary.items()
                    if count > threshold
                }
            )
    return summary


def _text_digest() -> Column:
    return F.unhex(F.sha2(collapse_whitespace(text_or_empty()), 256)).alias("digest")


def _compute_digests(documents: DataFrame) -> DataFrame:
    return materialize_and_clean_shuffle(
        select_ids_and_texts(documents).select("doc_id", _text_digest())
    )


def _is_frequent_duplicate(id_col: str) -> Column:
    """Check whether a row has a heavy-hitter digest whose `keep_id` is another document."""
    return F.isnotnull("keep_id") & ~F.col(id_col).eqNullSafe(F.col("keep_id"))
