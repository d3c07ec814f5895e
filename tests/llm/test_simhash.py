"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from slicehouse.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    create_documents_df,
    nulls_last,
    words,
)
from tests.support import to_multiset, create_df


def signed(bits):
    return bits - 2**64 if bits >= 2**63 else bits


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def expected_fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return signed(sum(1 << bit for bit in bits))


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_close_pairs(nodes, max_distance):
    return [
        (a, b)
        for a in nodes
        for b in nodes
        if a < b and hamming_distance(a, b) <= max_distance
    ]


def generate_near_duplicate_chain():
    """Yield texts that each change one word of the previous one, so the endpoints are dissimilar."""
    rng = random.Random(5)
    tokens = [f"w{number}" for number in range(500)]
    for doc_id in rng.sample(range(60), 60):
        tokens[rng.randrange(len(tokens))] = f"new{doc_id}"
        yield doc_id, " ".join(tokens)


ROWS = [*EDGE_CASE_ROWS, *generate_near_duplicate_chain()]


def expected_groups():
    fingerprints = [(doc_id, expected_fingerprint(text)) for doc_id, text in ROWS]
    nodes = {fingerprint for _, fingerprint in fingerprints}
    components = find_components(nodes, brute_force_close_pairs(nodes, 2))
    assert max(map(len, components.values())) > 2
    for doc_id, fingerprint in fingerprints:
        member_ids = (
            other_id
            for other_id, other_fingerprint in fingerprints
            if other_fingerprint in components[fingerprint]
        )
        yield doc_id, fingerprint, min(member_ids, key=nulls_last)


def test_groups_near_duplicates_transitively(spark, as_if_large):
    assert to_multiset(
        find_near_duplicates(create_documents_df(spark, ROWS))
    ) == to_multiset(expected_groups())


def test_keeps_one_row_per_component_with_duplicate_input_rows(spark):
    rows = [
        (3, "a b c"),
        (3, "a b c"),
        (4, "A b  C"),
        (None, "a b c"),
        (None, "d e"),
        (5, None),
    ]
    docs_df = create_documents_df(spark, [*rows, (6, " "), (7, "f g h"), (7, "i j k")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df, "doc_id") == to_multiset(
        [(3,), (None,), (5,), (7,), (7,)]
    )


@pytest.mark.parametrize("most", [0, 1, 2, 3, 4])
def test_similar_pairs_are_within_max_distance_and_preserve_components(spark, most):
    rng = random.Random(most)
    nodes = {0, 2**63, 2**64 - 1}
    for _ in range(80):
        flip_mask = sum(
            1 << bit for bit in rng.sample([*range(10), 62, 63], rng.randint(1, 5))
        )
        nodes.add(rng.choice([*sorted(nodes), rng.getrandbits(64)]) ^ flip_mask)
    nodes = set(map(signed, nodes))
    actual_pairs = to_multiset(
        find_similar_pairs(create_df(spark, "fingerprint bigint", zip(nodes)), most)
    )
    assert actual_pairs <= to_multiset(brute_force_close_pairs(nodes, most))
    assert find_components(nodes, actual_pairs) == find_components(
        nodes, brute_force_close_pairs(nodes, most)
    )


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    expected_hash = spark.range(1).select(F.xxhash64(F.lit("É b c"))).first()[0]
    assert compute_simhash("É  B\nc".encode(), 3) == expected_hash


def test_tied_bits_resolve_to_zero():
    assert compute_simhash(b"a b c d", 3) == compute_simhash(
        b"a b c", 3
    ) & compute_simhash(b"b c d", 3)


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()
