"""Test template-based line deduplication against hand-computed results and a reference tree."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from slicehouse.llm.line_dedup import TemplateTree
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, words
from tests.support import to_multiset

# Synthetic pages that mix page-specific lines with two templates containing variable fields.
PAGES = [
    (1, "Posted by Ada on Monday\nThe river rose all night long\nPage 1 of 9\n1 2 3"),
    (
        2,
        "Posted  by Bo on Friday\r\n\nThe river is wide near town\nPage 2 of 12\n4 5 6",
    ),
    (
        3,
        "Page 3a of 4\nThe river froze during that winter\n\nPosted by Cy on Monday\n7 8 9",
    ),
    (4, "again\nagain\nagain\n\nPosted by Di on Sunday"),
]


def test_replaces_variable_fields_with_wildcards(spark):
    assert to_multiset(
        TemplateTree().recurring_templates(create_documents_df(spark, PAGES))
    ) == to_multiset([("Posted by <*> on <*>", 4, 1), ("Page <*> of <*>", 3, 1)])


def test_removes_only_lines_matching_recurring_templates(spark, as_if_large):
    unchanged_rows = [
        (doc_id, text or "", (text or "").count("\n") + 1, 0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        TemplateTree().remove_lines(create_documents_df(spark, PAGES + EDGE_CASE_ROWS))
    ) == to_multiset(
        [
            (*PAGES[0], 4, 0),
            (2, "\nThe river is wide near town\n4 5 6", 5, 2),
            (3, "The river froze during that winter\n\n7 8 9", 5, 2),
            (4, "again\nagain\nagain\n", 5, 1),
            *unchanged_rows,
        ]
    )


def expected_texts(rows, tree):
    def get_token_keys(line):
        tokens = [
            "<*>" if re.search("[0-9]", token) else token for token in words(line)
        ]
        return [
            (len(tokens), *tokens[: tree.depth], *indexed_token)
            for indexed_token in enumerate(tokens)
        ]

    lines = [(doc_id, line) for doc_id, text in rows for line in text.split("\n")]
    key_counts = Counter(key for _, line in lines for key in get_token_keys(line))

    def build_template(line):
        keys = get_token_keys(line)
        min_constants = max(
            math.ceil(len(keys) * tree.similarity), min(len(keys), tree.depth + 1)
        )
        threshold = sorted(key_counts[key] for key in keys)[-min_constants]
        return tuple(key[-1] if key_counts[key] >= threshold else "<*>" for key in keys)

    doc_ids_by_template = defaultdict(set)
    for doc_id, line in lines:
        doc_ids_by_template[build_template(line)].add(doc_id)
    for doc_id, text in rows:
        retained_lines = (
            doc_line
            for doc_line in text.split("\n")
            if len(doc_ids_by_template[build_template(doc_line)]) < tree.min_documents
        )
        yield doc_id, "\n".join(retained_lines)


@pytest.mark.parametrize("plan", [{}, {"local_tokens": 0, "broadcast_leaves": 0}])
def test_both_execution_plans_match_reference(spark, as_if_large, plan):
    rng = random.Random(3)

    def generate_line():
        """Generate a line with a skewed first token, so "p" and "q" form the largest leaves."""
        suffix = rng.choices([*"abcdefghij", "x1", "22"], k=rng.randint(0, 7))
        return " ".join([rng.choice("ppppqqqqrstuvwxy"), *suffix])

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(6))) for doc_id in range(90)
    ]
    tree = TemplateTree(depth=1, similarity=0.5, min_documents=2, **plan)
    cleaned_rows = tree.remove_lines(
        create_documents_df(spark, rows), keep_first=False
    ).collect()
    assert to_multiset(row[:2] for row in cleaned_rows) == to_multiset(
        expected_texts(rows, tree)
    )
    assert 100 < sum(row.n_removed for row in cleaned_rows) < 440


def test_empty_input_returns_no_rows(spark):
    assert TemplateTree().remove_lines(create_documents_df(spark, [])).isEmpty()
