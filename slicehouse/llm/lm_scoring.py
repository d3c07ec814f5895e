"""Score documents with an n-gram model trained on the corpus and stored as a backoff automaton.

The model contains every training n-gram, so it grows with the corpus and is never collected on one
node. Each document block sends its local n-gram counts to the shards, receives the corpus-wide
counts, and builds only the states and arcs reachable from its own texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicehouse.llm.backoff import BackoffAutomaton, TokenizedTexts
from slicehouse.llm.blocks import (
    TextBlocks,
    get_group_key,
    pack_messages,
    apply_per_group,
    get_source_blocks,
    flatten_list_column,
)
from slicehouse.llm.documents import select_ids_and_texts, materialize_and_clean_shuffle

LOCAL_COUNTS_SCHEMA = (
    "shard bigint, length bigint, block bigint, keys array<bigint>, counts array<int>"
)
CORPUS_COUNTS_SCHEMA = "block bigint, length bigint, shard bigint, counts array<bigint>, total bigint, kinds bigint"
SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class _ModelParams:
    """Model hyperparameters, training token count (`tokens`) and vocabulary size (`kinds`)."""

    order: int
    strength: float
    tokens: int
    kinds: int

    def unigrams(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.tokens + 0.5 * (self.kinds + 1))


def score_documents(
    documents: DataFrame,
    training: Column,
    order: int = 2,
    prior_strength: float = 1000.0,
    block_bytes: int | None = None,
) -> DataFrame:
    """Train an n-gram model of the given `order` where `training` is true, and score every row.

    Texts are split on ASCII whitespace, ASCII letters are lowercased, and an end token is appended.
    A context must occur `prior_strength` times to have the same weight as its backoff context.
    N-grams are identified by 64-bit hashes.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` (log10 unigram
    probability with add-0.5 smoothing), `score` (log10 probability under the full model) and
    `train_tokens`. A null or empty text has only the end token. Null `training` values count as
    false. With no training rows, every token maps to the unknown token and all scores are 0.

    Long texts are processed in full, null IDs pass through, and duplicate rows are each counted and
    scored. Other columns are ignored, and empty input produces an empty result.
    """
    if order < 1 or prior_strength <= 0:
        raise ValueError("The order and the strength must be positive")
    texts = select_ids_and_texts(
        documents, F.coalesce(training, F.lit(False)).alias("training")
    )
    blocks = TextBlocks.of(texts, block_bytes)

    local_counts = blocks.apply(
        partial(_count_block, order, blocks.shards), LOCAL_COUNTS_SCHEMA
    )
    aggregated = apply_per_group(
        local_counts, ["length", "shard"], _aggregate_shard_counts, CORPUS_COUNTS_SCHEMA
    )
    corpus_counts = materialize_and_clean_shuffle(aggregated, compression="zstd")
    unigram_stats = (
        corpus_counts.filter(F.col("length") == 1)
        .select("shard", "total", "kinds")
        .distinct()
    )
    n_tokens, vocab_size = unigram_stats.agg(F.sum("total"), F.sum("kinds")).first()

    model = _ModelParams(order, prior_strength, n_tokens or 0, vocab_size or 0)
    scores = blocks.apply_with(
        corpus_counts, partial(_score_block, model), SCORES_SCHEMA
    )
    return scores.withColumn("train_tokens", F.lit(model.tokens).cast("bigint"))


def _tokenize_block(rows: pa.Table, order: int) -> TokenizedTexts:
    return TokenizedTexts.of(
        rows["text"].to_pylist(), rows["training"].to_numpy(), order
    )


def _count_block(order: int, shards: int, rows: pa.Table) -> pa.Table:
    """Range-partition a block's n-gram counts by sorted key, so ordered replies can omit the keys."""
    messages = []
    for length, ngrams in enumerate(_tokenize_block(rows, order).grams, start=1):
        sort_indices = np.argsort(ngrams.keys)
        keys = ngrams.keys[sort_indices]
        messages.append(
            pack_messages(
                "shard",
                (keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32),
                length=length,
                block=get_group_key(rows, "block"),
                keys=keys.view(np.int64),
                counts=ngrams.counts[sort_indices].astype(np.int32),
            )
        )
    return pa.concat_tables(messages)


def _aggregate_shard_counts(received: pa.Table) -> pa.Table:
    unique_keys, key_indices = np.unique(
        flatten_list_column(received, "keys"), return_inverse=True
    )
    totals = np.zeros(len(unique_keys), np.int64)
    np.add.at(
        totals, key_indices, flatten_list_column(received, "counts").astype(np.int64)
    )
    return pack_messages(
        "block",
        get_source_blocks(received),
        length=get_group_key(received, "length"),
        shard=get_group_key(received, "shard"),
        counts=totals[key_indices],
        total=totals.sum(),
        kinds=np.count_nonzero(totals),
    )


def _score_block(model: _ModelParams, rows: pa.Table, replies: pa.Table) -> pa.Table:
    texts = _tokenize_block(rows, model.order)
    replies = replies.sort_by("shard")
    counts = [np.empty(len(ngrams.keys), np.int64) for ngrams in texts.grams]
    for length, (ngrams, ngram_counts) in enumerate(zip(texts.grams, counts), start=1):
        matching_replies = replies.filter(pc.equal(replies["length"], length))
        ngram_counts[np.argsort(ngrams.keys)] = flatten_list_column(
            matching_replies, "counts"
        )

    unigram_probs = model.unigrams(counts[0])
    automaton = BackoffAutomaton.of(texts.grams, counts, unigram_probs, model.strength)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_tokens": texts.lengths - 1,
            "n_known": texts.totals(np.sign(counts[0])),
            "base_score": texts.totals(np.log10(unigram_probs)),
            "score": automaton.score(texts),
        }
    )
