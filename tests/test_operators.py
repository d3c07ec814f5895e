"""Tests comparing the generic operators with brute-force results on skewed data."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from slicehouse.operators.components import connected_components
from slicehouse.operators.cooccurrence import Baskets, frequent_pairs
from slicehouse.operators.edit_distance import edit_distance_join
from slicehouse.operators.latest import get_latest_per_key, get_top_n_per_key
from slicehouse.operators.lookup import join_many_to_many, lookup_join
from slicehouse.operators.ordered import forward_fill, number_rows, add_running_total
from slicehouse.operators.quantiles import describe_distribution
from slicehouse.operators.repeat import repeat_rows
from tests import brute_force
from tests.support import to_multiset, create_df


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


@pytest.fixture
def uneven(spark):
    """Return a skewed DataFrame in which a third of the keys are 0 and a sixth are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id % 500 END AS key"
    return spark.range(0, 30_000, numPartitions=32).selectExpr(
        key_expr, "id % 2 AS side"
    )


def draw_skewed_key(rng: random.Random) -> int:
    return rng.choice([5, 5, rng.randrange(9)])


def largest_partition_share(df) -> float:
    partition_counts = to_multiset(df.select(F.spark_partition_id()))
    return max(partition_counts.values()) / partition_counts.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, uneven, as_if_large, how):
    lookup_df = create_df(
        spark, "key bigint, text string", [(0, "a"), (0, "b"), (2, "c"), (None, "d")]
    )
    assert to_multiset(lookup_join(uneven, lookup_df, "key", how)) == to_multiset(
        uneven.join(lookup_df, "key", how)
    )


def test_lookup_join_applies_extra_join_condition(spark, uneven, as_if_large):
    lookup_df = create_df(spark, "key bigint, wanted bigint", [(0, 1)])
    joined_df = lookup_join(
        uneven, lookup_df, "key", "left", where=F.col("side") == F.col("wanted")
    )
    assert to_multiset(joined_df, "wanted") == {(1,): 5_000, (None,): 25_000}


def test_lookup_join_spreads_hot_key_across_partitions(spark, uneven, as_if_large):
    lookup_df = spark.range(500).selectExpr("id AS key", "id AS detail")
    assert largest_partition_share(uneven.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        largest_partition_share(lookup_join(uneven, lookup_df, "key", "left")) < 1 / 4
    )


def test_many_to_many_join_matches_plain_join_and_spreads_hot_key(spark, as_if_large):
    def make_skewed_df(name):
        return spark.range(0, 900, 1, 8).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", f"id AS {name}"
        )

    joined_df = join_many_to_many(make_skewed_df("a"), make_skewed_df("b"), "key")
    assert to_multiset(joined_df) == to_multiset(
        make_skewed_df("a").join(make_skewed_df("b"), "key")
    )
    assert largest_partition_share(joined_df) < 1 / 3


def test_latest_and_top_n_per_key_handle_nulls(spark):
    df = create_df(
        spark,
        "key int, day int, hour int, text string",
        [
            (1, 1, 9, "old"),
            (1, 2, 1, "older"),
            (1, 2, 5, None),
            (None, 1, 1, "unkeyed"),
        ],
    )
    latest_df = get_latest_per_key(df, ["key"], ["day", "hour"], rows=F.count("*"))
    assert to_multiset(latest_df) == to_multiset(
        [(1, 2, 5, None, 3), (None, 1, 1, "unkeyed", 1)]
    )
    assert to_multiset(
        get_top_n_per_key(df, ["key"], [F.desc("hour")], 2), "hour", "place"
    ) == to_multiset([(9, 1), (5, 2), (1, 1)])


@pytest.mark.parametrize("count", [0, 3, 2_000])
def test_rows_are_numbered_in_order_without_gaps(spark, chance, as_if_large, count):
    ids = chance.sample(range(-(2**50), 2**50), count)
    numbered = number_rows(
        create_df(spark, "id bigint", zip(ids)), ["id"], "number", start=2**40
    )
    assert numbered.count == count
    assert to_multiset(numbered.rows, "number", "id") == to_multiset(
        enumerate(sorted(ids), 2**40)
    )


def test_running_total_carries_across_partitions(spark, chance, as_if_large):
    rows = [
        (draw_skewed_key(chance), position, chance.randint(-9, 9))
        for position in range(600)
    ]
    totals, expected = Counter(), []
    for key, position, value in rows:
        totals[key] += value
        expected.append((key, position, value, totals[key]))

    df = create_df(spark, "key int, place int, value int", rows)
    assert to_multiset(
        add_running_total(df, ["key"], ["place"], "value", "total")
    ) == to_multiset(expected)


def test_forward_fill_carries_across_partitions(spark, chance, as_if_large):
    rows = [(draw_skewed_key(chance), position, None) for position in range(600)]
    for position in (10, 11, 12, 13, 400, 401):
        rows[position] = (rows[position][0], position, f"from {position}")
    last_values, expected = {}, []
    for key, position, text in rows:
        last_values[key] = text or last_values.get(key)
        expected.append((key, position, last_values[key]))

    df = create_df(spark, "key int, place int, text string", rows)
    assert to_multiset(forward_fill(df, ["key"], "place", ["text"])) == to_multiset(
        expected
    )


def test_repeated_rows_are_indexed_and_spread_across_partitions(spark):
    repeats = {1: None, 2: -1, 3: 0, 4: 1, 5: 2_048, 6: 2_049, 7: 60_000}
    result_df = repeat_rows(
        create_df(spark, "id int, times int", repeats.items()), F.col("times"), "copy"
    )
    assert to_multiset(result_df, "id", "copy") == to_multiset(
        (i, n) for i in repeats for n in range(repeats[i] or 0)
    )
    assert largest_partition_share(result_df) < 1 / 3


def test_quantiles_use_nearest_rank(spark, chance):
    groups = {
        "close": [chance.randint(-3, 3) for _ in range(200)],
        "far apart": [chance.randint(-(10**9), 10**9) for _ in range(101)],
        None: [4_095, 4_096, None],
        "unknown": [None, None],
    }
    expected = []
    for name, group in groups.items():
        non_null = sorted(value for value in group if value is not None)
        quantiles = [
            non_null[math.ceil(p * len(non_null) / 100) - 1] if non_null else None
            for p in (50, 95)
        ]
        expected.append(
            (name, len(group), len(non_null), max(non_null, default=None), *quantiles)
        )

    df = create_df(
        spark, "name string, n bigint", [(g, n) for g in groups for n in groups[g]]
    )
    stats_df = describe_distribution(
        df, ["name"], F.col("n"), {"median": 50, "high": 95}
    )
    assert to_multiset(stats_df.drop("mean")) == to_multiset(expected)


def test_connected_components_handles_long_chains_and_large_stars(spark, chance):
    chain = pairwise(chance.sample(range(1_000, 2_000), 60))
    star = [(-1, leaf) for leaf in range(-50, 0)]
    edges = [*chain, *star, (7, 8), (8, 7), (7, 8)]

    nodes_by_component = defaultdict(set)
    edges_df = create_df(spark, "a bigint, b bigint", [*edges, (99, 99)])
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == brute_force.find_components(edges)


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_pair_counts_are_exact_for_small_and_large_baskets(spark, chance, min_baskets):
    sizes = [1, 2, 3, 4] * 12 + [5, 9, 20, 20, 35, 40]
    raw_baskets = [chance.sample(range(40), size) for size in sizes]
    pair_counts = Counter(
        pair for items in raw_baskets for pair in combinations(sorted(items), 2)
    )

    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(raw_baskets)
        for item in items
    ]
    baskets = Baskets.of(
        create_df(spark, "basket bigint, item bigint", rows + rows[::7]), width=4
    )
    assert baskets.count == len(raw_baskets)
    assert to_multiset(frequent_pairs(baskets, min_baskets)) == to_multiset(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )


@pytest.mark.parametrize("max_edits, crowd", [(1, 1_000), (2, 6)])
def test_edit_distance_join_finds_all_matches_even_in_oversized_blocks(
    spark, chance, max_edits, crowd
):
    def generate_texts() -> set[str]:
        suffixes = (
            "".join(chance.choices("ab\U0001fa91", k=chance.randrange(6)))
            for _ in range(70)
        )
        return {chance.choice(["", "brand "]) + suffix for suffix in suffixes}

    left, right = generate_texts(), generate_texts()
    distances = [(a, b, brute_force.edit_distance(a, b)) for a in left for b in right]

    input_dfs = (
        create_df(spark, "text string", zip([*texts, *texts, None]))
        for texts in (left, right)
    )
    assert to_multiset(edit_distance_join(*input_dfs, max_edits, crowd)) == to_multiset(
        pair for pair in distances if pair[2] <= max_edits
    )
