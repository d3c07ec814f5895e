"""Mart tests for cases the reference SQL does not cover: stored state, estimates and large groups."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from slicehouse.marts import baskets, facts, payments, queries
from slicehouse.sources.schemas import SOURCE
from tests.support import march_at, to_multiset, list_data_files, create_df, march, sql


def test_incremental_refresh_matches_rebuild_and_skips_unaffected_partitions(
    spark, warehouse
):
    def make_order(order_id, day, last_update):
        return {"id": order_id, "order_date": march(day), "last_update": last_update}

    def make_line(order_id, last_update):
        return {
            "order_id": order_id,
            "quantity": 2,
            "price": Decimal(3),
            "last_update": last_update,
        }

    orders = [
        make_order(1, 1, march_at(1)),
        make_order(2, 2, None),
        make_order(3, 3, march_at(9)),
        make_order(4, 4, march_at(9)),
    ]
    lines = [
        make_line(1, march_at(1)),
        make_line(2, None),
        make_line(2, march_at(9)),
        make_line(3, march_at(3)),
        make_line(99, march_at(9)),
    ]
    orders = create_df(spark, SOURCE["orders"], orders)
    lines = create_df(spark, SOURCE["order_items"], lines)
    table = facts.daily_sales_table(warehouse)
    is_unchanged = ~facts.changed_since(march_at(9))
    table.overwrite(
        facts.aggregate_daily_sales(
            lines.filter(is_unchanged), orders.filter(is_unchanged)
        )
    )
    unaffected_files = {
        name for name in list_data_files(table.path) if "2022-03-01" in name
    }

    assert facts.refresh_daily_sales(table, lines, orders, march_at(9)) == [
        march(2),
        march(3),
        march(4),
    ]
    assert to_multiset(table.read()) == to_multiset(
        [
            (march(1), None, 1, 1, 6),
            (march(2), None, 1, 2, 12),
            (march(3), None, 1, 1, 6),
        ]
    )
    assert unaffected_files and unaffected_files < list_data_files(table.path)


def test_fifo_allocation_matches_brute_force_when_customer_spans_partitions(
    spark, as_if_large
):
    rng = random.Random(3)

    def generate_entries(count):
        """Return random (id, customer_id, day, cents) tuples in settlement order."""
        customer_ids = rng.choices([1, 2, 3, 4], [20, 2, 1, 1], k=count)
        entries = [
            (*entry, *rng.choices(range(1, 10), k=2))
            for entry in enumerate(customer_ids)
        ]
        return sorted(entries, key=lambda entry: entry[2])

    order_entries = generate_entries(150)
    payment_entries = generate_entries(160)
    unpaid_cents = defaultdict(list)
    expected = Counter()
    for order_id, customer_id, _, cents in order_entries:
        unpaid_cents[customer_id] += [order_id] * cents
    for payment_id, customer_id, _, cents in payment_entries:
        for _ in range(cents):
            order_id = (
                unpaid_cents[customer_id].pop(0) if unpaid_cents[customer_id] else None
            )
            expected[f"{payment_id:03}", order_id, customer_id] += Decimal("0.01")

    order_rows = [
        {"id": n, "customer_id": c, "order_date": march(day)}
        for n, c, day, _ in order_entries
    ]
    line_rows = [
        {"order_id": n, "quantity": cents, "price": Decimal("0.01")}
        for n, *_, cents in order_entries
    ]
    payment_rows = [
        (f"{n:03}", c, march(day), None, Decimal(cents) / 100)
        for n, c, day, cents in payment_entries
    ]
    allocations_df = payments.allocate_payments_fifo(
        create_df(spark, SOURCE["orders"], order_rows),
        create_df(spark, SOURCE["order_items"], line_rows),
        create_df(spark, SOURCE["payments"], payment_rows),
    )
    assert to_multiset(allocations_df) == to_multiset(
        (*key, amount) for key, amount in expected.items()
    )


def test_frequent_bundles_count_baskets_of_every_size(spark):
    rng = random.Random(5)
    small_baskets = [rng.sample(range(8, 13), rng.randint(1, 5)) for _ in range(40)]
    support_counts = Counter(
        bundle
        for items in [*small_baskets, range(8, 13)]
        for size in range(2, 6)
        for bundle in combinations(sorted(items), size)
    )
    large_basket = range(500)
    rows = [
        (n, item)
        for n, items in enumerate([*small_baskets, large_basket])
        for item in items
    ]
    lines_df = create_df(spark, "order_id bigint, product_id bigint", rows * 2)
    assert to_multiset(
        baskets.find_frequent_bundles(lines_df, min_baskets=10, one_in=3)
    ) == to_multiset(
        (",".join(map(str, bundle)), len(bundle), n)
        for bundle, n in support_counts.items()
        if n >= 41 / 3
    )
