"""Predefined queries that apply the text operators to the tables in a corpus folder.

The folder contains `documents` (doc_id, text, lang, source), `pages` (page_id, url, html), `labels`
(doc_id, toxic) and `benchmark` (item_id, text), each as `NAME.parquet`. Where an operator returns
long texts or lists, its query reports their SHA-256 digests, which makes runs cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicehouse.llm.bpe import Tokenizer
from slicehouse.llm.decontamination import compute_benchmark_overlap
from slicehouse.llm.documents import collapse_whitespace
from slicehouse.llm.exact_dedup import find_exact_duplicates
from slicehouse.llm.language_id import (
    extract_document_signals,
    identify_languages,
    is_accepted,
    extract_page_signals,
)
from slicehouse.llm.language_profiles import train_profiles
from slicehouse.llm.line_dedup import TemplateTree
from slicehouse.llm.lm_scoring import score_documents
from slicehouse.llm.simhash import find_near_duplicates
from slicehouse.llm.substring_dedup import remove_repeated_passages
from slicehouse.llm.toxicity import ToxicityModel
from slicehouse.llm.url_examples import generate_seed_urls
from slicehouse.llm.url_filter import ALLOW, BLOCK, Rule, UrlModel, classify_urls

FOLDS = 5
TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer(spark: SparkSession, folder: str | None = None) -> Tokenizer:
    """Load the default tokenizer from `folder`, falling back to `$TOKENIZER_DIR`."""
    return Tokenizer.from_file(
        spark, f"{folder or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def is_held_out(fold: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, one of five folds. Null ids are in every fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == fold, F.lit(True)
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    scores = ToxicityModel.train(documents, labels.filter(~is_held_out(0))).score(
        documents
    )
    return scores.select(
        "doc_id", is_held_out(0).alias("held_out"), "score", "predicted"
    )


def template_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without the lines whose template recurs across documents."""
    return TemplateTree().remove_lines(read_table(spark, folder, "documents"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and remaining-text digest."""
    deduplicated = remove_repeated_passages(read_table(spark, folder, "documents"))
    text_digest = F.sha2(F.trim(collapse_whitespace("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the representative and size of each document's exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by the rules, falling back to the seed model."""
    model = UrlModel.train(generate_seed_urls(spark))
    return classify_urls(read_table(spark, folder, "pages"), model, URL_RULES)


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each document (by `doc_id`) and each page (by `page_id`).

    The profiles are trained only on documents that aren't `held_out`, never on pages.
    """
    documents, pages = (
        read_table(spark, folder, name) for name in ("documents", "pages")
    )
    profiles = train_profiles(documents.filter(~is_held_out(0)))
    signals = extract_document_signals(documents).unionByName(
        extract_page_signals(pages), True
    )
    identified = identify_languages(signals, profiles, ids=["doc_id", "page_id"])
    return identified.withColumns(
        {"accepted": is_accepted(), "held_out": is_held_out(0)}
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = default_tokenizer(spark, tokenizer_dir)
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokenizer.round_trip(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching item ids."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return compute_benchmark_overlap(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a model trained without the held-out fold."""
    scores = score_documents(
        read_table(spark, folder, "documents"), training=~is_held_out(1)
    )
    count_columns = ("n_tokens", "n_known", "train_tokens")
    return scores.select(
        "doc_id",
        is_held_out(1).alias("held_out"),
        *count_columns,
        "base_score",
        "score",
    )
