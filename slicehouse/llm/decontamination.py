"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is treated as a set of shingles. A document containing the window
must contain all of its shingles, so with shingles ordered by corpus frequency, the prefix filter
only needs the rarest one. Documents are joined on that shingle alone. Each match gives a candidate
position, which is pruned by length and position bounds and then verified by exact comparison.

Only DataFrame functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicehouse.llm.documents import (
    select_keys_and_texts,
    materialize_and_clean_shuffle,
    text_or_empty,
    exclude_documents,
)
from slicehouse.operators.lookup import lookup_join

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
# List characters individually: Java matches such a class in one lookup, but checks ranges one by one.
WORD = "[^" + "".join(rf"\x{ord(char):02X}" for char in SEPARATORS) + "]+"
WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# Broadcast threshold for the shingle index (16 bytes per row). Larger indexes use a shuffle join.
MAX_BROADCAST_ROWS = 4_000_000


def compute_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    max_words_per_hit: int = 20,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids` and a `contaminated` flag for each row.

    `benchmark` must have `item_id` and `text` columns. A window is `window_size` consecutive words
    of an item (or the whole item, if shorter), with ASCII letters lowercased. `n_hit` counts the
    document's words covered by a matching window, and `item_ids` lists the matched items as sorted
    strings. A document is contaminated if it has hits and they make up at least
    1 / `max_words_per_hit` of its words.

    Null and empty texts have no words in either input. Items with a null ID count towards hits but
    are omitted from `item_ids`. Duplicate items are listed once.
    """
    texts = select_keys_and_texts(documents)
    matches = _find_window_matches(texts, benchmark, window_size, broadcast_rows).drop(
        "n_words"
    )
    word_counts = texts.select(
        "doc", F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("n_words")
    )
    overlap = word_counts.join(matches, "doc", "left").select(
        "doc.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )
    return overlap.withColumn("contaminated", _is_contaminated(max_words_per_hit))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    max_words_per_hit: int = 20,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Drop the rows of `documents` that `compute_benchmark_overlap` flags as contaminated."""
    matches = _find_window_matches(
        select_keys_and_texts(documents), benchmark, window_size, broadcast_rows
    )
    return exclude_documents(
        documents, matches.filter(_is_contaminated(max_words_per_hit))
    )


def _is_contaminated(max_words_per_hit: int) -> Column:
    n_hit = F.col("n_hit").cast("bigint")
    return (n_hit > 0) & (n_hit * max_words_per_hit >= F.col("n_words"))


def _find_window_matches(
    texts: DataFrame, benchmark: DataFrame, window_size: int, broadcast_rows: int
) -> DataFrame:
    """Return `n_words`, `n_hit` and `item_ids` for each `doc` containing a benchmark window."""
    if window_size < 1:
        raise ValueError("A window needs at least one word")
    windows = materialize_and_clean_shuffle(
        _build_benchmark_windows(benchmark, window_size)
    )
    shingle_length = F.least("size", F.lit(SHINGLE_WORDS))
    shingle_lengths, index_rows = windows.agg(
        F.collect_set(shingle_length), F.sum(F.col("size") - shingle_length + 1)
    ).first()
    can_broadcast = (index_rows or 0) <= broadcast_rows

    tokenized = texts.select("doc", _split_words("text").alias("words"))
    postings = _build_postings(tokenized, sorted(shingle_lengths) or [SHINGLE_WORDS])
    prefixes = _select_rarest_shingles(windows, postings, can_broadcast)
    if can_broadcast:
        prefix_matches = _filter_within_bounds(
            postings.join(F.broadcast(prefixes), "shingle"), F.size("words")
        )
    else:
        prefix_matches = _match_with_shuffle_join(tokenized, postings, prefixes)
    passage = F.array_join(F.slice("words", F.col("start") + 1, F.col("size")), " ")
    candidates = prefix_matches.select(
        "doc", F.size("words").alias("n_words"), "start", passage.alias("passage")
    )

    exact_matches = lookup_join(
        materialize_and_clean_shuffle(candidates), windows, "passage"
    )
    span = F.struct("start", (F.col("start") + F.col("size")).alias("end"))
    return exact_matches.groupBy("doc", "n_words").agg(
        _count_covered_words(F.array_sort(F.collect_set(span))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )


def _split_words(text: Column | str) -> Column:
    replacements = string.ascii_lowercase + " " * len(SEPARATORS)
    normalized = F.translate(text, string.ascii_uppercase + SEPARATORS, replacements)
    return F.array_remove(F.split(normalized, " "), "")


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return each distinct window as a `passage`, with its `size` in words and its `item_ids`."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _split_words(text_or_empty()).alias("words")
    )
    size = F.least(F.size("words"), F.lit(window_size))
    window_starts = _explode_positions(items).filter(
        F.col("place") + size <= F.size("words")
    )
    passage = F.array_join(F.slice("words", F.col("place") + 1, size), " ")
    grouped = window_starts.groupBy(passage.alias("passage"), size.alias("size"))
    return grouped.agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))


def _explode_positions(df: DataFrame) -> DataFrame:
    """Explode `words` into one row per position (`place`), with a null position for empty arrays.

    A non-outer explode would add an empty-array filter, which tokenizes every text a second time.
    """
    return df.select("*", F.posexplode_outer("words").alias("place", "word")).drop(
        "word"
    )


def _shingle_hash(length: int) -> Column:
    """Hash up to `length` elements of `words`, starting at position `place`."""
    return F.xxhash64(
        *(F.get("words", F.col("place") + offset) for offset in range(length))
    )


def _build_postings(tokenized: DataFrame, shingle_lengths: list[int]) -> DataFrame:
    """Emit one `shingle` per position and length. Short benchmark items need shorter shingles."""
    shingles = F.explode_outer(F.array(*map(_shingle_hash, shingle_lengths)))
    return _explode_positions(tokenized).withColumn("shingle", shingles)


def _select_rarest_shingles(
    windows: DataFrame, postings: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Return each window's rarest `shingle`, its `offset` in the window, and the window `size`.

    Rows are deduplicated to limit join fan-out when many windows share a shingle.
    """
    positions = _explode_positions(
        windows.select("passage", "size", F.split("passage", " ").alias("words"))
    )
    is_valid_start = (F.col("place") == 0) | (
        F.col("place") + SHINGLE_WORDS <= F.col("size")
    )
    shingles = positions.filter(is_valid_start).select(
        "passage",
        "size",
        F.col("place").alias("offset"),
        _shingle_hash(SHINGLE_WORDS).alias("shingle"),
    )

    corpus_shingles = postings.select("shingle")
    if can_broadcast:
        corpus_shingles = corpus_shingles.join(
            F.broadcast(shingles.select("shingle").distinct()), "shingle", "left_semi"
        )
    shingle_counts = shingles.join(
        corpus_shingles.groupBy("shingle").count(), "shingle", "left"
    ).fillna({"count": 0})
    rarest = F.min(F.struct("count", "shingle", "offset")).alias("rarest")
    prefixes = shingle_counts.groupBy("passage", "size").agg(rarest)
    return materialize_and_clean_shuffle(
        prefixes.select("rarest.shingle", "rarest.offset", "size").distinct()
    )


def _filter_within_bounds(matches: DataFrame, n_words: Column) -> DataFrame:
    """Add the window's `start` position and keep matches whose window fits in the document."""
    with_start = matches.withColumn("start", F.col("place") - F.col("offset"))
    is_long_enough = n_words >= F.col("size")
    return with_start.filter(
        is_long_enough & F.col("start").between(0, n_words - F.col("size"))
    )


def _match_with_shuffle_join(
    tokenized: DataFrame, postings: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Shuffle-join postings without their word arrays, then join matches back once per document."""
    narrow_postings = postings.select(
        "doc", F.size("words").alias("n_words"), "place", "shingle"
    )
    matches = _filter_within_bounds(
        lookup_join(narrow_postings, prefixes, "shingle"), F.col("n_words")
    )
    spans = matches.groupBy("doc").agg(
        F.collect_set(F.struct("start", "size")).alias("spans")
    )
    return tokenized.join(spans, "doc").select("doc", "words", F.inline("spans"))


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of sorted (`start`, `end`) spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        newly_covered = end - F.greatest(acc["end"], span["start"])
        return F.struct(
            (acc["covered"] + newly_covered).alias("covered"), end.alias("end")
        )

    initial = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
    return F.aggregate(spans, initial, merge_span)["covered"]
