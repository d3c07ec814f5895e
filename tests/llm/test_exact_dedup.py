"""Test exact deduplication against an in-memory reference implementation."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from slicehouse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_frequent_digests,
    misra_gries,
)
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, nulls_last
from tests.support import to_multiset, create_df

HOT_KEY_ROWS = [
    (number, "hot" + " \n"[number % 2] * (1 + number % 3) + "text")
    for number in range(7, 90)
]
ROWS = [
    *EDGE_CASE_ROWS,
    *HOT_KEY_ROWS,
    HOT_KEY_ROWS[0],
    (None, "hot text"),
    (1, " hot text"),
    (2, "Hot text"),
]


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=nulls_last)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("counters", [1, 3, 1000])
def test_groups_are_independent_of_broadcast_digest_count(spark, counters):
    assert to_multiset(
        find_exact_duplicates(create_documents_df(spark, ROWS), counters)
    ) == to_multiset(expected_groups(ROWS))


def test_keeps_one_row_per_group_with_all_columns(spark, as_if_large):
    docs_df = create_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df, counters=2)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(row[0], "extra") for row in expected_groups(ROWS) if row[3]]
    assert to_multiset(deduplicated_df, "doc_id", "digest") == to_multiset(expected)


def test_frequent_digests_have_exact_count_and_min_doc_id(spark):
    rows = [(n, b"hot" if n % 3 == 2 else b"%d" % n) for n in range(600)]
    digests_df = create_df(spark, "doc_id bigint, digest binary", rows).repartition(5)
    assert to_multiset(find_frequent_digests(digests_df, counters=4)) == to_multiset(
        [(b"hot", 2, 200)]
    )


@pytest.mark.parametrize("counters", [1, 5, 20])
def test_misra_gries_satisfies_error_bound(counters):
    rng = random.Random(counters)
    items = [int(rng.paretovariate(0.7)) for _ in range(5000)]
    summary = misra_gries(
        (items[i : i + 70] for i in range(0, len(items), 70)), counters
    )
    assert len(summary) <= counters
    for item, count in Counter(items).items():
        assert count - len(items) / (counters + 1) <= summary[item] <= count


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()
