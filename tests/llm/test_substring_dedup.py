"""Test substring deduplication against a brute-force sliding-window reference."""

import pytest

from slicehouse.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    nulls_last,
    generate_overlapping_texts,
    get_physical_plan,
    words,
)
from tests.support import to_multiset


def expected_texts(rows, window):
    def iter_windows(tokens):
        return (
            (i, tuple(tokens[i : i + window])) for i in range(len(tokens) - window + 1)
        )

    first_doc_by_passage = {}
    for doc_id, text in sorted(rows, key=lambda row: nulls_last(row[0])):
        for _, passage in iter_windows(words(text)):
            first_doc_by_passage.setdefault(passage, doc_id)
    for doc_id, text in rows:
        tokens = words(text)
        starts = [
            i
            for i, passage in iter_windows(tokens)
            if first_doc_by_passage[passage] != doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        yield doc_id, tuple(
            token for i, token in enumerate(tokens) if i not in removed_positions
        ), len(tokens), len(removed_positions)


@pytest.mark.parametrize(
    "window, first_length, block_bytes",
    [(13, 4, 900), (13, 1, 10**6), (8, 2, 3000), (3, 9, 2000)],
)
def test_prefix_doubling_matches_brute_force(spark, window, first_length, block_bytes):
    rows = [
        *generate_overlapping_texts(window, 120),
        *EDGE_CASE_ROWS,
        (2000, LONG_TEXT[60_000:] + " and a new end"),
    ]
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, rows), window, first_length, block_bytes
    )
    actual = [
        (doc_id, tuple(words(text)), *counts)
        for doc_id, text, *counts in deduplicated_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(expected_texts(rows, window))
    assert sum(0 < removed < total for *_, total, removed in actual) > 10


def test_preserves_whitespace_and_avoids_shuffling_text(spark):
    rows = [(1, "a b c a b c"), (2, "own\nwords a b\tc  go\n\non"), (3, " a b \n")]
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, rows), window=3, first_length=1
    )
    assert get_physical_plan(deduplicated_df).count(
        "Exchange"
    ) == 1 and "Bucketed: true" in get_physical_plan(deduplicated_df)
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        [rows[0], (2, "own\nwords go\n\non"), rows[2]]
    )


def test_prefix_doubling_stops_early_without_candidates(spark):
    rows = [
        (doc_id, " ".join(f"{doc_id}.{i}" for i in range(30))) for doc_id in range(5)
    ]
    assert to_multiset(
        remove_repeated_passages(create_documents_df(spark, rows)), "doc_id", "text"
    ) == to_multiset(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).isEmpty()
