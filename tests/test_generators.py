"""Range, distribution and determinism tests for random orders, product releases and samples."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import permutations
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F

from slicehouse.functions.draws import KeyedRandom
from slicehouse.generators import queries
from slicehouse.generators.orders import (
    PROFILES,
    SHIP_MODES,
    OrderRequest,
    append_random_orders,
    generate_random_orders,
    orders_with_lines,
)
from slicehouse.generators.products import (
    ReleaseRequest,
    current_catalogue,
    release_products,
)
from slicehouse.generators.subset import copy_customer_sample
from slicehouse.sources.folder import DataFolder
from slicehouse.sources.tables import Table
from tests.support import RUN_TIME, to_multiset, sql, stopped_at, values, write_tables


def assert_drawn_from(sample: Sequence, population: Sequence) -> None:
    """Assert that all sampled values are in `population` and the means agree within five standard errors."""
    assert set(sample) <= set(population)
    error = abs(fmean(sample) - fmean(population))
    assert error <= 5 * pstdev(population) / math.sqrt(len(sample))


def range_with_half_weight_endpoints(low: int, high: int) -> list[int]:
    """Return the integers from `low` through `high`, with endpoints once and the rest twice."""
    return [*range(low, high), *range(low + 1, high + 1)]


@pytest.fixture
def shop(spark, tmp_path) -> DataFolder:
    """Create two customers, three products, one order, an orphaned order line and a catalogue."""
    records = ['"O\'Neil, ""XL""", Home ,Стол,0'] * 11 + ["used,b,c,1", "too,short,0"]
    tables = {
        "src_customers": [{"id": -4}, {"id": 2**40}],
        "src_products": [{"id": i} for i in (3, 50, 700)],
        "src_orders": [{"id": 8}],
        "src_order_items": [{"order_id": 9, "product_id": 3}],
        "catalogue_records": enumerate(records),
    }
    return DataFolder(spark, write_tables(tmp_path / "shop", **tables))


def test_short_baskets_match_expected_distributions(spark, medium_dir):
    lines = queries.generate_orders_short_baskets(spark, medium_dir).collect()
    orders = list({line.order_id: line for line in lines}.values())
    folder = DataFolder(spark, medium_dir)
    customer_ids, product_ids, existing_order_ids = (
        values(folder.source(name), "id")
        for name in ("customers", "products", "orders")
    )

    assert sorted(o.order_id - existing_order_ids[-1] for o in orders) == list(
        range(1, len(customer_ids) + 1)
    )
    assert len({(line.order_id, line.product_id) for line in lines}) == len(lines)
    assert {line.currency_id for line in lines} == {1}
    assert_drawn_from([o.customer_id for o in orders], customer_ids)
    assert_drawn_from([(o.ship_date - o.order_date).days for o in orders], range(65))
    assert_drawn_from([SHIP_MODES.index(o.ship_mode) for o in orders], range(3))
    assert_drawn_from(
        Counter(line.order_id for line in lines).values(),
        range_with_half_weight_endpoints(1, 11),
    )
    assert_drawn_from([line.product_id for line in lines], product_ids)
    assert_drawn_from([line.quantity for line in lines], range(1, 201))
    assert_drawn_from(
        [int(line.price * 100) for line in lines],
        range_with_half_weight_endpoints(0, 15_000),
    )
    assert_drawn_from(
        [int(line.discount * 100) for line in lines],
        range_with_half_weight_endpoints(0, 20),
    )


def test_wide_baskets_match_expected_distributions(spark, awkward_dir):
    rows = queries.generate_orders_wide_baskets(
        spark, awkward_dir, count=2_000
    ).collect()
    lines = [row for row in rows if row.product_id is not None]
    orders = list({row.order_id: row for row in rows}.values())
    product_ids = values(DataFolder(spark, awkward_dir).source("products"), "id")
    basket_sizes = Counter(line.order_id for line in lines)

    assert len(orders) == 2_000 == len(basket_sizes) + len(rows) - len(lines)
    assert len({(line.order_id, line.product_id) for line in lines}) == len(lines)
    assert max(basket_sizes.values()) < len(product_ids)
    assert len(lines) / len(orders) == pytest.approx(
        (len(product_ids) - 1) / 4, rel=0.1
    )
    assert_drawn_from(
        [(o.ship_date - o.order_date).days for o in orders], range(1, 101)
    )
    assert_drawn_from(
        [product_ids.index(line.product_id) for line in lines], range(len(product_ids))
    )
    assert_drawn_from([line.quantity for line in lines], range(1, 101))
    assert_drawn_from(
        [int(line.price * 100) for line in lines], range(10_000, 100_001, 10)
    )
    assert_drawn_from([int(line.discount * 100) for line in lines], range(20))


def test_nearest_samples_endpoints_half_as_often(spark):
    counts = to_multiset(
        spark.range(40_000).select(KeyedRandom(1, ["id"]).nearest("test", 1, 5))
    )
    expected = {(1,): 5_000, (2,): 10_000, (3,): 10_000, (4,): 10_000, (5,): 5_000}
    assert counts == pytest.approx(expected, rel=0.06)


def test_shuffled_samples_permutations_uniformly(spark):
    position_cols = (
        KeyedRandom(1, ["id"]).shuffled("test", F.lit(position), 4)
        for position in range(4)
    )
    counts = to_multiset(spark.range(24_000).select(*position_cols))
    assert counts == pytest.approx(
        dict.fromkeys(permutations(range(4)), 1_000), rel=0.16
    )


def test_orders_depend_on_seed_but_not_row_order_or_partitioning(spark):
    def generate(ids_df, seed):
        batch = generate_random_orders(
            ids_df, ids_df, 1, OrderRequest(PROFILES["short"], 30, seed, RUN_TIME)
        )
        return to_multiset(batch.orders), to_multiset(batch.lines)

    reversed_ids_df = spark.range(99, -1, -1, numPartitions=7)
    assert (
        generate(spark.range(100), 1)
        == generate(reversed_ids_df, 1)
        != generate(spark.range(100), 2)
    )


def test_appended_orders_use_new_ids_and_cap_basket_size_at_product_count(shop):
    request = OrderRequest(PROFILES["short"], 20, 1, RUN_TIME)
    assert [append_random_orders(shop, shop, request) for _ in range(2)] == [
        range(10, 30),
        range(30, 50),
    ]
    basket_sizes = to_multiset(shop.source("order_items"), "order_id")
    assert (len(basket_sizes), max(basket_sizes.values())) == (41, 3)


def test_orders_have_no_lines_without_products(spark, tmp_path):
    folder = DataFolder(spark, write_tables(tmp_path, src_customers=[{"id": 5}]))
    append_random_orders(folder, folder, OrderRequest(PROFILES["wide"], 2, 1, RUN_TIME))
    assert to_multiset(
        orders_with_lines(folder), "order_id", "product_id"
    ) == to_multiset([(1, None), (2, None)])


def test_insert_rejects_single_file_table_before_any_write(spark, shop, tmp_path):
    (tmp_path / "src_order_items.parquet").touch()
    with pytest.raises(ValueError, match="single file"):
        DataFolder(spark, str(tmp_path)).insert(
            orders=shop.source("orders"), order_items=shop.source("order_items")
        )
    assert {path.name for path in tmp_path.iterdir()} == {
        "shop",
        "src_order_items.parquet",
    }


def test_crash_between_order_and_line_writes_leaves_no_order_without_lines(shop):
    with stopped_at(Table, "move_in", call=2):
        append_random_orders(
            shop, shop, OrderRequest(PROFILES["short"], 3, 1, RUN_TIME)
        )
    assert values(shop.stored("orders"), "id") == [8, 10, 11, 12]
    assert set(values(shop.stored("order_items"), "order_id")) == {9, 10, 11, 12}


def test_records_are_released_once_and_unchanged_until_exhausted(shop):
    def release(size):
        request = ReleaseRequest(size, 1, RUN_TIME)
        return release_products(shop.catalogue_records(), shop, shop, request).collect()

    first_batch = release(Fraction(1, 10))
    second_batch = release(100)
    third_batch = release(1)

    assert (len(first_batch), len(second_batch), third_batch) == (2, 9, [])
    assert sorted(row.record_no for row in first_batch + second_batch) == list(
        range(11)
    )
    new_products_df = shop.source("products").filter("id > 700")
    assert to_multiset(
        new_products_df, "id", "name", "category", "sub_category"
    ) == to_multiset((i, 'O\'Neil, "XL"', " Home ", "Стол") for i in range(701, 712))
    status_counts = to_multiset(
        current_catalogue(shop.catalogue_records(), shop), "status"
    )
    assert status_counts == {("downloaded",): 12, ("rejected",): 1}


def test_crash_between_product_and_download_writes_causes_no_loss_or_duplicates(shop):
    with stopped_at(Table, "move_in", call=2):
        release_products(
            shop.catalogue_records(), shop, shop, ReleaseRequest(4, 1, RUN_TIME)
        )
    release_products(
        shop.catalogue_records(), shop, shop, ReleaseRequest(100, 1, RUN_TIME)
    )

    assert values(shop.source("products"), "id") == [3, 50, *range(700, 712)]
    assert values(shop.source("catalogue_downloads"), "record_no") == list(range(11))


def test_release_samples_catalogue_uniformly_and_deterministically(
    spark, medium_dir, as_if_large
):
    first_df, second_df = (
        queries.catalogue_release_products(spark, medium_dir) for _ in range(2)
    )
    record_numbers = values(
        DataFolder(spark, medium_dir).catalogue_records(), "record_no"
    )
    assert to_multiset(first_df) == to_multiset(second_df)
    assert_drawn_from(values(first_df, "record_no"), record_numbers)


@pytest.mark.parametrize("tables, share", [("medium_dir", 0.1), ("awkward_dir", 0.8)])
def test_customer_sample_includes_all_related_rows(request, spark, tables, share):
    data_dir = request.getfixturevalue(tables)
    source_counts = sql(
        data_dir,
        """
        SELECT c.id, count(DISTINCT o.id), count(order_id), count(DISTINCT p.id)
        FROM src_customers AS c
        LEFT JOIN src_orders AS o ON customer_id = c.id
        LEFT JOIN src_order_items ON order_id = o.id
        LEFT JOIN src_products AS p ON product_id = p.id
        GROUP BY c.id
        """,
    )
    sample_counts = to_multiset(queries.sample_customer_subset(spark, data_dir, share))
    assert sample_counts <= to_multiset(source_counts)
    assert abs(len(sample_counts) - share * len(source_counts)) <= 1.5 * math.sqrt(
        len(source_counts)
    )


def test_customer_sample_is_stable_when_customers_are_added(spark, tmp_path):
    def sample_customer_ids(count):
        customers = [{"id": i} for i in range(count)]
        sales = DataFolder(
            spark, write_tables(tmp_path / f"{count}", src_customers=customers)
        )
        target = DataFolder(spark, str(tmp_path / f"copy_of_{count}"))
        copy_customer_sample(sales, target, 0.5, seed=3)
        return values(target.source("customers"), "id")

    assert sample_customer_ids(40) == [i for i in sample_customer_ids(80) if i < 40]
