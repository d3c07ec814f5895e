"""An exact edit-distance join that uses blocking to avoid a cross join.

If a string is split into k + 1 segments, k edits leave one intact and shift it by at most k
positions (Li, Deng, Wang and Feng, "Pass-Join", 2011). Only strings that share a segment, forming a
block, need to be compared. A common segment, such as a brand, can produce an oversized block.
Similar strings remain similar without the shared segment, so such blocks are split recursively.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicehouse.operators.lookup import lookup_join
from slicehouse.scratch import materialize, materialize_with_metrics
from slicehouse.session import repartition_if_small

# A block is compared pairwise once either side has at most this many strings.
BLOCK_SPLIT_THRESHOLD = 200


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    max_edits: int,
    split_threshold: int = BLOCK_SPLIT_THRESHOLD,
) -> DataFrame:
    """Return all (`left_text`, `right_text`) pairs within `max_edits`, with their `distance`.

    Both inputs must have a `text` column; duplicates and nulls are ignored. An edit inserts,
    deletes or replaces one code point.
    """
    texts = materialize(
        _build_initial_block(left, probes=True).union(
            _build_initial_block(right, probes=False)
        )
    )
    length_diffs = F.when(F.col("probes"), _build_offsets(max_edits)).otherwise(
        F.array(F.lit(0))
    )
    texts = texts.withColumn("surplus", F.explode(length_diffs))

    matches = []
    while True:
        segments = _split_into_blocks(texts, max_edits)
        blocks, metrics = materialize_with_metrics(
            _find_shared_blocks(segments, max_edits, split_threshold),
            crowded=F.count_if("crowded"),
        )
        members = materialize(lookup_join(segments, blocks, "block"))
        matches.append(
            _compare_within_blocks(members.filter(~F.col("crowded")), max_edits)
        )
        if not metrics["crowded"]:
            return reduce(DataFrame.unionByName, matches).distinct()
        texts = members.filter("crowded")


def _build_offsets(max_offset: int) -> Column:
    return F.sequence(F.lit(-max_offset), F.lit(max_offset))


def _build_initial_block(df: DataFrame, probes: bool) -> DataFrame:
    """Assign all distinct strings to a single block, with no segments removed yet.

    `letters` is a 64-bit mask with one bit set for each code point in the string.
    """
    bitmask_expr = "aggregate(split(text, ''), 0L, (bits, letter) -> bits | shiftleft(1L, hash(letter)))"
    texts = repartition_if_small(df.select("text").dropna(), "text").distinct()
    return texts.selectExpr(
        "text",
        f"{bitmask_expr} AS letters",
        f"{probes} AS probes",
        "text AS rest",
        "0L AS block",
    )


def _split_into_blocks(texts: DataFrame, max_edits: int) -> DataFrame:
    """Assign each string to one block per segment, and remove that segment from its `rest`.

    A probe-side string looks for matches that are `surplus` code points shorter, so it uses their
    segment boundaries plus a shift. Some intact segment always has no more edits than segments
    before it, and likewise after it, which limits the shifts to try.
    """
    num_segments = max_edits + 1
    segment_index = F.col("piece")
    shift = F.col("shift")
    target_length = F.length("rest") - F.col("surplus")
    start, end = (
        F.floor(target_length * n / num_segments).cast("int") + shift
        for n in (segment_index, segment_index + 1)
    )
    candidates = (
        texts.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
        .withColumn("shift", F.explode(_build_offsets(max_edits)))
        .filter(F.col("probes") | (shift == 0))
        .filter(
            (F.abs(shift) <= segment_index)
            & (F.abs(F.col("surplus") - shift) <= max_edits - segment_index)
        )
        .filter((target_length >= 0) & (start >= 0) & (end <= F.length("rest")))
    )
    segment = F.substr("rest", start + 1, end - start)
    return candidates.select(
        "text",
        "letters",
        "probes",
        "surplus",
        F.xxhash64("block", target_length, segment_index, segment).alias("block"),
        F.concat(F.left("rest", start), F.substr("rest", end + 1)).alias("rest"),
    )


def _find_shared_blocks(
    members: DataFrame, max_edits: int, split_threshold: int
) -> DataFrame:
    """Return blocks present on both sides, flagging the larger side and whether to split again."""
    sizes = members.groupBy("block").agg(
        F.count_if("probes").alias("left"),
        F.count_if(~F.col("probes")).alias("right"),
        F.max(F.length("rest") - F.col("surplus")).alias("length"),
    )
    smaller_count = F.least("left", "right")
    return sizes.filter(smaller_count > 0).select(
        "block",
        (F.col("left") > F.col("right")).alias("mostly_probes"),
        ((smaller_count > split_threshold) & (F.col("length") > max_edits)).alias(
            "crowded"
        ),
    )


def _compare_within_blocks(members: DataFrame, max_edits: int) -> DataFrame:
    """Compare each string on the larger side of a block with those on the smaller side.

    An edit introduces at most one new character, so a cheap bitmask check prunes most pairs.
    """
    on_larger_side = F.col("probes") == F.col("mostly_probes")
    larger_side = members.filter(on_larger_side).select(
        "block", "probes", "text", "letters"
    )
    smaller_side = members.filter(~on_larger_side).selectExpr(
        "block", "text AS partner", "letters AS others"
    )
    min_distance = F.expr(
        "greatest(bit_count(letters & ~others), bit_count(others & ~letters))"
    )
    text, other_text = F.col("text"), F.col("partner")
    pairs = lookup_join(larger_side, smaller_side, "block").select(
        F.when(F.col("probes"), text).otherwise(other_text).alias("left_text"),
        F.when(F.col("probes"), other_text).otherwise(text).alias("right_text"),
        F.when(
            min_distance <= max_edits, F.levenshtein(text, other_text, max_edits)
        ).alias("distance"),
    )
    return pairs.filter(F.col("distance") >= 0)
