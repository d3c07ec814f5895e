"""Near-duplicate detection using SimHash (Charikar, 2002) and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance d if and only if some value is within d / 2 bits of
both. Each distinct fingerprint therefore emits its variants within half the distance, and those
that share a variant are linked. Fingerprints are deduplicated first, so the number per variant is
bounded by the volume of a Hamming ball (65 for a distance of 2), regardless of data skew.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from slicehouse.llm.batches import map_texts
from slicehouse.llm.documents import (
    document_key,
    min_document_key,
    deduplicate_by_key,
    select_keys_and_texts,
    materialize_and_clean_shuffle,
    exclude_documents,
)
from slicehouse.operators.components import connected_components
from slicehouse.operators.lookup import lookup_join

SEED = 42
FINGERPRINT_BITS = 64


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` as a bigint, and `component_id`.

    Documents are linked if their fingerprints differ in at most `max_distance` bits. Each connected
    component is identified by its smallest id, or null if all its ids are null.

    Null and empty texts have fingerprint 0 and are linked like any other. Long texts are not
    truncated, and tied bits resolve to 0. Duplicate rows get identical results, other columns are
    ignored, and empty input returns an empty result.
    """
    return _assign_representatives(documents, shingle_words, max_distance).select(
        "doc.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per `find_near_duplicates` component."""
    members = materialize_and_clean_shuffle(
        _assign_representatives(documents, shingle_words, max_distance)
    )
    is_representative = F.col("doc") == F.col("leader")
    representatives = exclude_documents(documents, members.filter(~is_representative))

    # Deduplicating rows with the same key shuffles the texts, so skip it unless duplicates exist.
    if (
        members.filter(is_representative)
        .groupBy("doc")
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        return representatives
    keyed_rows = representatives.select(
        F.struct("*").alias("row"), document_key(representatives).alias("doc")
    )
    return deduplicate_by_key(keyed_rows, "doc")


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise strict majority of a text's XXH64 shingle hashes as a signed integer.

    Shingles are ASCII-lowercased word n-grams joined by spaces, and are weighted by frequency.
    A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def find_similar_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return pairs (`a`, `b`) of `fingerprint` values at Hamming distance 1 to `max_distance`.

    The result has the same connected components as the full set of such pairs. Fingerprints that
    share a variant are paired with one hub instead of with each other. The hub is within
    `max_distance // 2` bits of the variant, so it is in range of the rest even for odd distances.
    """
    expanded = fingerprints.select("fingerprint").distinct()
    expanded = expanded.withColumn(
        "flips", F.explode(_hamming_ball_masks((max_distance + 1) // 2))
    )
    variants = expanded.select(F.expr("fingerprint ^ flips").alias("variant"), "flips")

    fingerprint = F.expr("variant ^ flips")
    hub = F.min(F.when(F.bit_count("flips") <= max_distance // 2, fingerprint))
    candidate_pairs = variants.select(
        hub.over(Window.partitionBy("variant")).alias("a"), fingerprint.alias("b")
    )
    verified = candidate_pairs.filter(
        F.bit_count(F.expr("a ^ b")).between(1, max_distance)
    )
    return verified.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _hamming_ball_masks(radius: int) -> Column:
    """Return an array column of all bitmasks with at most `radius` bits set."""
    bits = [1 << position for position in range(FINGERPRINT_BITS - 1)] + [
        -(1 << FINGERPRINT_BITS - 1)
    ]
    masks = (
        sum(subset)
        for count in range(radius + 1)
        for subset in combinations(bits, count)
    )
    return F.split(F.lit(",".join(map(str, masks))), ",").cast("array<bigint>")


def _assign_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (`doc`), `fingerprint` and component representative key (`leader`)."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("A shingle needs a word, and a distance can't be negative")

    def hash_batch(texts: list[bytes]) -> list[list[int]]:
        return [[compute_simhash(text, shingle_words) for text in texts]]

    fingerprints = materialize_and_clean_shuffle(
        map_texts(select_keys_and_texts(documents), hash_batch, "fingerprint bigint")
    )
    components = connected_components(find_similar_pairs(fingerprints, max_distance))
    joined = lookup_join(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    members = materialize_and_clean_shuffle(
        joined.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = members.groupBy("component").agg(
        min_document_key().alias("leader")
    )
    return lookup_join(members, representatives, "component").drop("component")
