"""Small synthetic corpora and shared helpers for the LLM tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

Rows = list[tuple[int | None, str | None]]

LONG_TEXT = " ".join(f"w{number * number % 9973}" for number in range(30_000))
EDGE_CASE_ROWS: Rows = [
    (1001, None),
    (1002, ""),
    (1003, " \t\r\n\x0b\x0c"),
    (1004, "Ünï ÇÖDE 文字\u00a0joined \x1cby 🙂 odd\u2003spaces\x00"),
    (1005, LONG_TEXT),
    (1006, "the same row comes twice"),
    (1006, "the same row comes twice"),
    (1007, "one id with a first text"),
    (1007, "and a second text under it"),
    (None, "the same row comes twice"),
    (None, "a text without an id"),
    (-5, "ONE  id with a\tfirst text"),
    (2**62, "x"),
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block count digest doc fingerprint host keep_id kept language line place row score shard "
    "text_hash training words _key _salt"
).split()


def create_documents_df(
    spark: SparkSession, rows: Iterable, num_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned (doc_id, text) DataFrame with extra columns to test name conflicts."""
    docs_df = create_df(spark, "doc_id bigint, text string", rows).repartition(
        num_partitions
    )
    return docs_df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def generate_overlapping_texts(seed: int, count: int, vocabulary: int = 40) -> Rows:
    """Generate documents with shuffled IDs from random words and spans of earlier documents."""
    rng, token_lists = random.Random(seed), []
    for _ in range(count):
        tokens = []
        for _ in range(rng.randint(1, 4)):
            if token_lists and rng.random() < 0.5:
                source = rng.choice(token_lists)
                start = rng.randrange(len(source))
                tokens += source[start : start + rng.randint(1, 30)]
            else:
                tokens += [
                    f"w{rng.randrange(vocabulary)}" for _ in range(rng.randint(1, 20))
                ]
        token_lists.append(tokens)
    texts = [
        "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in doc)
        for doc in token_lists
    ]
    return list(zip(rng.sample(range(count), count), texts))


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def nulls_last(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders IDs ascending with nulls last."""
    return doc_id is None, doc_id or 0


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
