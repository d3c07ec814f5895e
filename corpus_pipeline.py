"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages
except the last only filter rows and preserve every input column, regardless of its name. Empty
input produces empty output. Null ids are allowed, and sort last when deduplicating by smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicehouse.llm.decontamination import drop_contaminated
from slicehouse.llm.documents import materialize_and_clean_shuffle
from slicehouse.llm.exact_dedup import drop_exact_duplicates
from slicehouse.llm.language_id import filter_by_language
from slicehouse.llm.language_profiles import train_profiles
from slicehouse.llm.queries import default_tokenizer, read_table
from slicehouse.llm.simhash import drop_near_duplicates


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose detected language is one of the corpus's labeled languages.

    Texts that are null, empty or contain no letters are dropped. A row's own `lang` is ignored, and
    a null `source` is treated as a regular source. Duplicate rows are all kept or all dropped.
    """
    return filter_by_language(
        docs, train_profiles(read_table(spark, sf_dir, "documents"))
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and treating null as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, `decoded` text and `n_tokens` (0 for null text) per row."""
    tokenized_df = default_tokenizer(spark).round_trip(docs)
    return tokenized_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs
