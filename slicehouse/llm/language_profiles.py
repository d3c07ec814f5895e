"""Estimate per-language text likelihoods with naive Bayes over hashed byte trigrams."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicehouse.llm.batches import encode_text_column, slice_batches
from slicehouse.llm.documents import text_or_empty
from slicehouse.session import repartition_if_small

UNDETERMINED = "und"
BUCKET_BITS = 16
BUCKETS = 2**BUCKET_BITS
# Smoothing weight: the expected fraction of out-of-language trigrams, e.g. from names and quotes.
NOISE = 0.05
# Translation table that maps non-letter ASCII characters to spaces.
LETTERS_ONLY_TABLE = bytes(
    b if b > 127 or chr(b) in string.ascii_letters else 32 for b in range(256)
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Log probabilities of the trigram hash buckets for each language in `languages`.

    The last language is `und`, which has a uniform distribution. It scores highest when a text
    matches none of the other profiles.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def likelihoods(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language likelihoods, normalized to sum to 1, and its trigram count."""
        text_indices, buckets = _extract_trigrams(texts)
        log_likelihoods = np.column_stack(
            [
                np.bincount(text_indices, profile.take(buckets), len(texts))
                for profile in self.log_probabilities
            ]
        )
        # Divide by 3 because overlapping trigrams count each byte three times.
        scaled = np.exp(
            (log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)) / 3
        )
        return scaled / scaled.sum(axis=1, keepdims=True), np.bincount(
            text_indices, None, len(texts)
        )


def train_profiles(
    labelled_df: DataFrame, max_languages: int = 256
) -> LanguageProfiles:
    """Train trigram profiles from every `text` that has a language tag in `lang`.

    Profiles are sent to every task, so exceeding `max_languages` raises a `ValueError`. If there
    are no labelled rows, `und` is the only language.
    """
    train_df = labelled_df.select(
        primary_language("lang").alias("lang"), text_or_empty().alias("text")
    )
    train_df = train_df.filter(~F.col("lang").isin("", UNDETERMINED))
    languages = sorted(
        lang for (lang,) in train_df.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")

    partial_counts = encode_text_column(repartition_if_small(train_df)).mapInArrow(
        _count_trigrams, "lang string, bucket bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("n"))
        .toArrow()
    )
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.zeros((len(languages) + 1, BUCKETS))
    counts[language_indices, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    counts[-1] = 1

    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - NOISE) * frequencies + NOISE / BUCKETS
    return LanguageProfiles(
        (*languages, UNDETERMINED), np.log(smoothed).astype(np.float32)
    )


def primary_language(tag: Column | str) -> Column:
    """Extract the lowercase primary subtag from a tag like `en-GB` or `pt_BR`; empty if missing."""
    return F.lower(F.regexp_extract(text_or_empty(tag), r"^\s*([A-Za-z0-9]+)", 1))


def _extract_trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each byte trigram centred on a letter."""
    lowercased = [text.decode(errors="replace").lower().encode() for text in texts]
    joined = b" ".join([b"", *lowercased, b""]).translate(LETTERS_ONLY_TABLE)
    data = np.frombuffer(joined, np.uint8).astype(np.uint32)
    is_letter = data[1:-1] != ord(" ")
    text_indices = np.repeat(
        np.arange(len(texts)), [len(text) + 1 for text in lowercased]
    )[:-1]
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[is_letter]
    buckets = trigrams * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)
    return text_indices[is_letter], buckets.astype(np.intp)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    for batch in slice_batches(batches):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
            counts[lang.as_py()] += np.bincount(
                _extract_trigrams(texts)[1], minlength=BUCKETS
            )
    for lang, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts)
        columns = {
            "lang": pa.repeat(lang, len(nonzero_buckets)),
            "bucket": nonzero_buckets,
            "count": bucket_counts[nonzero_buckets],
        }
        yield pa.record_batch(columns)
