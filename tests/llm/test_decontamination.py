"""Test the prefix-filtered decontamination join against a brute-force n-gram search."""

import re
from collections import defaultdict

import pytest

from slicehouse.llm.decontamination import (
    MAX_BROADCAST_ROWS,
    compute_benchmark_overlap,
    drop_contaminated,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    create_documents_df,
    generate_overlapping_texts,
)
from tests.support import to_multiset, create_df, values

ITEM_COLUMNS = "item_id bigint, text string"
TEXTS = generate_overlapping_texts(seed=9, count=150, vocabulary=12)
ROWS = [*TEXTS[30:], *EDGE_CASE_ROWS, (500, "W1,w2;W3!"), (501, "ÜNÏ çöde")]
ITEMS = [
    *TEXTS[:30],
    TEXTS[3],
    (900, TEXTS[3][1].upper()),
    (901, None),
    (902, "?!"),
    (903, "X"),
    (904, "w1 w2 w3"),
    (905, "Ünï ÇÖde"),
    (None, "row comes twice"),
    (10_000, LONG_TEXT[5000:5400]),
]


def expected_overlap(rows, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize(text)
        for i in range(max(len(tokens) - 12, 1) if tokens else 0):
            item_ids_by_ngram[tokens[i : i + 13]].add(item_id)
    for doc_id, text in rows:
        tokens = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for i in range(len(tokens) - size + 1):
                if tokens[i : i + size] in item_ids_by_ngram:
                    hit_positions.update(range(i, i + size))
                    matched_ids |= item_ids_by_ngram[tokens[i : i + size]]
        item_ids = tuple(sorted(map(str, matched_ids - {None})))
        yield doc_id, len(tokens), len(hit_positions), item_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(tokens)


@pytest.mark.parametrize("broadcast_rows", [MAX_BROADCAST_ROWS, 0])
def test_finds_all_overlaps_with_and_without_broadcast(
    spark, as_if_large, broadcast_rows
):
    docs_df = create_documents_df(spark, ROWS)
    items_df = create_df(spark, ITEM_COLUMNS, ITEMS)
    overlap = compute_benchmark_overlap(
        docs_df, items_df, broadcast_rows=broadcast_rows
    ).collect()
    actual = [(*row[:3], tuple(row.item_ids), row.contaminated) for row in overlap]
    assert to_multiset(actual) == to_multiset(expected_overlap(ROWS, ITEMS))


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    passage = " ".join(f"q{n}" for n in range(13))
    rows = [
        (1, passage + " x" * 247),
        (2, passage + " x" * 248),
        (3, passage[:-4]),
        (4, None),
    ]
    docs_df = create_documents_df(spark, [*rows, (None, passage), rows[0]])
    clean_df = drop_contaminated(
        docs_df, create_df(spark, ITEM_COLUMNS, [(1, passage)])
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert values(clean_df, "doc_id") == [2, 3, 4]


def test_handles_empty_documents_or_benchmark(spark):
    overlap_df = compute_benchmark_overlap(
        create_documents_df(spark, [(1, "a b")]), create_df(spark, ITEM_COLUMNS, [])
    )
    assert list(overlap_df.first()) == [1, 2, 0, [], False]
    assert compute_benchmark_overlap(
        create_documents_df(spark, []), create_df(spark, ITEM_COLUMNS, ITEMS)
    ).isEmpty()
