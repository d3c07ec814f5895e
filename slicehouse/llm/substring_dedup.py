"""Substring deduplication: remove passages found in an earlier document, using window doubling.

A window of words can only be a duplicate if both of its halves are. Short windows are compared
first, and duplicates are repeatedly doubled in length until no candidates remain or the target
length is reached. Longer duplicates are covered by overlapping windows of that length.

Intermediate levels shuffle 32 bits per window, since a hash collision there only adds an extra
candidate. The final level compares 64 bits within a shard selected by a second hash.
"""

from __future__ import annotations

import re
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicehouse.llm.blocks import (
    TextBlocks,
    get_group_key,
    pack_messages,
    apply_per_group,
    get_source_blocks,
    flatten_list_column,
)
from slicehouse.llm.documents import select_ids_and_texts, materialize_and_clean_shuffle
from slicehouse.llm.hashing import (
    GOLDEN,
    positions_in_sequences,
    hash_windows,
    hash_words,
)

SHORT_KEYS_SCHEMA = "shard bigint, block bigint, keys array<int>"
FULL_KEYS_SCHEMA = (
    "shard bigint, block bigint, keys array<bigint>, doc_ids array<bigint>"
)
REPLIES_SCHEMA = "block bigint, keys array<bigint>"
RESULT_SCHEMA = "doc_id bigint, text binary, n_words bigint, n_removed bigint"

MAX_DOC_ID = np.iinfo(np.int64).max
WORD_WITH_WHITESPACE_PATTERN = re.compile(rb"\S+\s*")


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 13,
    first_length: int = 4,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove every span of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. All windows are matched
    against the original input. Doubling starts at `first_length` words, which affects only cost.

    Returns `doc_id`, the remaining `text` with its original spacing, `n_words` and `n_removed`.
    Texts shorter than a window are preserved, as are duplicates within a document or between rows
    with the same id. Null ids sort last. Null texts are returned as empty, and long texts are not
    truncated. Other columns are ignored, and empty input returns an empty result.
    """
    if window < 1 or first_length < 1:
        raise ValueError("A window needs at least one word")
    blocks = TextBlocks.of(select_ids_and_texts(documents), block_bytes)

    matches = documents.sparkSession.createDataFrame([], REPLIES_SCHEMA)
    match_length = 0
    while (length := min(2 * match_length or first_length, window)) > match_length:
        emit_keys, keys_schema, find_matches = (
            (_emit_short_keys, SHORT_KEYS_SCHEMA, _find_duplicate_keys)
            if length < window
            else (_emit_full_keys, FULL_KEYS_SCHEMA, _find_keys_in_earlier_docs)
        )
        candidates = blocks.apply_with(
            matches,
            partial(emit_keys, blocks.shards, match_length, length),
            keys_schema,
        )
        matches = materialize_and_clean_shuffle(
            apply_per_group(candidates, ["shard"], find_matches, REPLIES_SCHEMA)
        )
        match_length = length
        if matches.isEmpty():
            break

    result = blocks.apply_with(
        matches, partial(_remove_duplicate_windows, window), RESULT_SCHEMA
    )
    return result.withColumn("text", F.col("text").cast("string"))


class _BlockWords:
    """The words of all texts in a block, flattened into parallel arrays."""

    def __init__(self, rows: pa.Table) -> None:
        self.texts = rows["text"].to_pylist()
        self.hashes, self.counts = hash_words(text.split() for text in self.texts)
        self.room = np.repeat(self.counts, self.counts) - positions_in_sequences(
            self.counts
        )
        self.doc_ids = np.repeat(
            rows["doc_id"].fill_null(MAX_DOC_ID).to_numpy(), self.counts
        )

    def candidates(
        self, length: int, repeated: pa.Table, half: int, shards: int
    ) -> np.ndarray:
        """Flag starts of `length`-word windows whose first and last `half` words are `repeated`."""
        in_bounds = self.room >= length
        if not half:
            return in_bounds
        is_repeated = _is_in_replies(
            _short_keys(hash_windows(self.hashes, half), shards), repeated
        )
        return in_bounds & is_repeated & np.roll(is_repeated, half - length)


def _short_keys(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Return keys with the shard id in the high bits and a 32-bit hash in the low bits."""
    return (hashes % np.uint64(shards << 32)).view(np.int64)


def _is_in_replies(keys: np.ndarray, replies: pa.Table) -> np.ndarray:
    reply_keys = pa.array(flatten_list_column(replies, "keys"), pa.int64())
    return pc.is_in(pa.array(keys), reply_keys).to_numpy(zero_copy_only=False)


def _min_doc_id_per_key(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest document id for each entry in `keys`, and one index per distinct key."""
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    min_doc_ids = np.full(len(unique_keys), MAX_DOC_ID)
    unique_indices = np.empty(len(unique_keys), np.int64)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    unique_indices[group_ids] = np.arange(len(keys))
    return min_doc_ids[group_ids], unique_indices


def _emit_short_keys(
    shards: int, half: int, length: int, rows: pa.Table, repeated: pa.Table
) -> pa.Table:
    """Emit each candidate key once, or twice if it is duplicated within the block."""
    words = _BlockWords(rows)
    is_candidate = words.candidates(length, repeated, half, shards)
    keys, counts = np.unique(
        _short_keys(hash_windows(words.hashes, length)[is_candidate], shards),
        return_counts=True,
    )
    keys = np.repeat(keys, np.minimum(counts, 2))
    block = get_group_key(rows, "block")
    return pack_messages("shard", keys >> 32, block=block, keys=keys.astype(np.int32))


def _find_duplicate_keys(offers: pa.Table) -> pa.Table:
    keys = flatten_list_column(offers, "keys")
    sorted_keys = np.sort(keys)
    duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    is_duplicate = pc.is_in(pa.array(keys), duplicate_keys).to_numpy(
        zero_copy_only=False
    )
    keys_with_shard = keys[is_duplicate].view(np.uint32) + np.int64(
        get_group_key(offers, "shard") << 32
    )
    return pack_messages(
        "block", get_source_blocks(offers)[is_duplicate], keys=keys_with_shard
    )


def _emit_full_keys(
    shards: int, half: int, length: int, rows: pa.Table, repeated: pa.Table
) -> pa.Table:
    """Emit each candidate key once, with its smallest document id in this block."""
    words = _BlockWords(rows)
    is_candidate = words.candidates(length, repeated, half, shards)
    keys = hash_windows(words.hashes, length)[is_candidate].view(np.int64)
    shard_ids = hash_windows(words.hashes ^ np.uint64(GOLDEN), length)[
        is_candidate
    ] % np.uint64(shards)
    min_doc_ids, unique_indices = _min_doc_id_per_key(keys, words.doc_ids[is_candidate])
    block = get_group_key(rows, "block")
    return pack_messages(
        "shard",
        shard_ids[unique_indices],
        block=block,
        keys=keys[unique_indices],
        doc_ids=min_doc_ids[unique_indices],
    )


def _find_keys_in_earlier_docs(offers: pa.Table) -> pa.Table:
    keys = flatten_list_column(offers, "keys")
    doc_ids = flatten_list_column(offers, "doc_ids")
    in_earlier_doc = _min_doc_id_per_key(keys, doc_ids)[0] < doc_ids
    return pack_messages(
        "block", get_source_blocks(offers)[in_earlier_doc], keys=keys[in_earlier_doc]
    )


def _remove_duplicate_windows(
    window: int, rows: pa.Table, owned_elsewhere: pa.Table
) -> pa.Table:
    """Remove windows that occur in an earlier document, whether in this block or another."""
    words = _BlockWords(rows)
    starts = np.flatnonzero(words.room >= window)
    keys = hash_windows(words.hashes, window)[starts].view(np.int64)
    doc_ids = words.doc_ids[starts]
    starts = starts[
        _is_in_replies(keys, owned_elsewhere)
        | (_min_doc_id_per_key(keys, doc_ids)[0] < doc_ids)
    ]

    size = len(words.hashes) + 1
    coverage_deltas = np.bincount(starts, minlength=size) - np.bincount(
        starts + window, minlength=size
    )
    keep_masks = np.split(
        np.cumsum(coverage_deltas)[:-1] == 0, np.cumsum(words.counts)[:-1]
    )
    removed_counts = words.counts - [np.count_nonzero(mask) for mask in keep_masks]
    texts = [
        (
            b"".join(
                compress(WORD_WITH_WHITESPACE_PATTERN.findall(text), mask.tolist())
            )
            if n_removed
            else text
        )
        for text, mask, n_removed in zip(words.texts, keep_masks, removed_counts)
    ]
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "text": pa.array(texts, pa.binary()),
            "n_words": words.counts,
            "n_removed": removed_counts,
        }
    )
