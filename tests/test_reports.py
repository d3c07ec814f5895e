"""Tests for data quality checks and reports on a small synthetic dataset with hand-computed results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from unittest import mock

import pytest

from slicehouse.queries import QUERIES
from slicehouse.sources.warehouse import Warehouse
from tests.support import march_at, to_multiset, march, values, write_tables


def line(
    order_id, product_id, quantity, price, discount="0", currency_id=1, updated=None
):
    amounts = quantity, Decimal(price), currency_id, discount and Decimal(discount)
    return order_id, product_id, *amounts, None, updated


SAMPLE_TABLES = {
    "src_customers": [
        (1, "Ann", march_at(1)),
        (2, "x" * 51, march_at(1, 9)),
        (3, None, None),
    ],
    "src_products": [(10, "Desk", "Office", "Tables"), (20, "Lamp", " office", None)],
    "src_currencies": [(1, "EUR", "Euro")],
    "src_orders": [
        (100, 1, march(1), march(3), "First Class", march_at(1, 9)),
        (101, 1, march(8), march(14), " first class", march_at(8)),
        (102, 9, march(2), march(1), None, None),
        (103, 2, None, None, "First Class", march_at(8, 9)),
    ],
    "src_order_items": [
        line(100, 10, 2, 10, "0.1", updated=march_at(1, 9)),
        line(100, 10, 2, 10, "0.1", updated=march_at(1, 9)),
        line(100, 20, 1, 5, None, updated=march_at(1)),
        line(101, 10, 1, 1000),
        line(102, 20, -1, 5),
        line(999, 30, 1, 1, currency_id=7),
    ],
    "src_payments": [
        ("a", 1, march(1), 100, Decimal(41)),
        ("b", 1, march(9), 101, Decimal(300)),
        ("c", 1, march(9), 101, Decimal(300)),
        ("d", 3, None, 103, Decimal(2)),
    ],
    "stg_products": [
        (
            10,
            "Desk",
            "Home",
            "Tables",
            None,
            march_at(1, 9),
            "SLS",
            march_at(2, 5),
            march(1),
        ),
        (
            10,
            "Desk",
            "Home",
            "Tables",
            None,
            march_at(3, 23),
            "SLS",
            march_at(4, 5),
            march(3),
        ),
        (
            10,
            "Dsk",
            "Office",
            "Tables",
            None,
            march_at(5, 8),
            "SLS",
            march_at(5, 12),
            march(5),
        ),
        (
            10,
            "Desk",
            "Office",
            "Tables",
            None,
            march_at(5, 9),
            "SLS",
            march_at(6, 5),
            march(5),
        ),
        (
            40,
            "Rug",
            "Home",
            None,
            None,
            march_at(3, 1),
            "SLS",
            march_at(3, 5),
            march(1),
        ),
        (40, "Rug", None, None, None, march_at(3, 2), "SLS", march_at(4, 5), march(3)),
    ],
    "stg_customers": [(1, "Ann", "SLS", march_at(4), march(3))],
    "stg_orders": [
        (100, 1, march(1), march(5), "First Class", "SLS", march_at(2), march(1)),
        (100, 1, march(1), march(3), "First Class", "SLS", march_at(3), march(2)),
        (102, 9, march(2), march(4), "", "SLS", march_at(3), march(2)),
        (104, 1, march(3), None, None, "SLS", march_at(4), march(3)),
    ],
}

# Query name -> (columns to compare, row filter, expected rows).
EXPECTED = {
    "source_column_profile": (
        "column_name row_count null_count distinct_count max_length",
        "table_name = 'src_customers'",
        [("id", 3, 0, 3, None), ("name", 3, 1, 2, 51), ("last_update", 3, 1, 2, None)],
    ),
    "source_rule_violations": (
        "*",
        "bad_rows > 0",
        [
            ("src_customers", "name", "required", 3, 1),
            ("src_customers", "name", "max_50", 3, 1),
            ("src_products", "sub_category", "required", 2, 1),
            ("src_orders", "order_date", "required", 4, 1),
            ("src_orders", "ship_date", "required", 4, 1),
            ("src_orders", "ship_mode", "required", 4, 1),
            ("src_order_items", "discount", "required", 6, 1),
            ("src_payments", "pay_date", "required", 4, 1),
        ],
    ),
    "orphan_references": (
        "*",
        "true",
        [
            ("src_orders", "customer_id", 9, 1),
            ("src_order_items", "order_id", 999, 1),
            ("src_order_items", "product_id", 30, 1),
            ("src_order_items", "currency_id", 7, 1),
        ],
    ),
    "order_items_quarantine": (
        "order_id product_id status",
        "true",
        [
            (100, 10, "accepted"),
            (100, 10, "repeat"),
            (100, 20, "missing_value"),
            (101, 10, "accepted"),
            (102, 20, "out_of_range"),
            (999, 30, "unknown_reference"),
        ],
    ),
    "midnight_rows_lost": (
        "*",
        "true",
        [
            ("customers", march(1), 1, 2),
            ("orders", march(8), 1, 2),
            ("order_items", march(1), 1, 3),
        ],
    ),
    "slice_health": (
        "execution_date row_count id_count run_count repeated_ids status",
        "table_name = 'stg_products' AND execution_date BETWEEN '2022-03-01' AND '2022-03-05'",
        [
            (march(1), 2, 2, 2, 0, "ok"),
            (march(2), 0, 0, 0, 0, "missing"),
            (march(3), 2, 2, 1, 0, "ok"),
            (march(4), 0, 0, 0, 0, "missing"),
            (march(5), 2, 1, 2, 1, "repeated"),
        ],
    ),
    "staging_latency": (
        "*",
        "true",
        [
            (march(1), 2, 3600, 17 * 3600, 17 * 3600),
            (march(3), 2, 3 * 3600, 24 * 3600, 24 * 3600),
            (march(5), 2, 3600, 17 * 3600, 17 * 3600),
        ],
    ),
    "orders_reconcile": (
        "*",
        "true",
        [
            (100, "match", None, march_at(1, 9), march(2)),
            (101, "missing", None, march_at(8), None),
            (102, "stale", "ship_date,ship_mode", None, march(2)),
            (103, "missing", None, march_at(8, 9), None),
            (104, "deleted", None, None, march(3)),
        ],
    ),
    "products_reconcile": (
        "product_id status",
        "true",
        [(10, "match"), (20, "missing"), (40, "deleted")],
    ),
    "late_arriving_customers": (
        "*",
        "true",
        [(1, 1, march(1), march(3), 2), (9, 1, march(2), None, None)],
    ),
    "price_outliers": ("order_id price median_price", "true", [(101, 1000, 10)]),
    "payment_anomalies": (
        "id repeats ordered_by",
        "true",
        [("c", "b", None), ("d", None, 2)],
    ),
    "fact_order_lines": (
        "order_id product_id customer_id version_date category currency_code net",
        "true",
        [
            (100, 10, 1, march(1), "Home", "EUR", 18),
            (100, 10, 1, march(1), "Home", "EUR", 18),
            (100, 20, 1, None, None, "EUR", 5),
            (101, 10, 1, march(5), "Office", "EUR", 1000),
            (102, 20, 9, None, None, "EUR", -5),
            (999, 30, None, None, None, None, 1),
        ],
    ),
    "revenue_category_rollup": (
        "*",
        "true",
        [
            (0, 1, None, None, None, 3, 5, 1036),
            (1, 1, march(1), None, None, 3, 5, 1036),
            (2, 1, march(1), "Office", None, 2, 3, 1036),
            (2, 1, march(1), " office", None, 2, 2, 0),
            (3, 1, march(1), "Office", "Tables", 2, 3, 1036),
            (3, 1, march(1), " office", None, 2, 2, 0),
        ],
    ),
    "revenue_restatement": (
        "*",
        "true",
        [(1, "Home", "Office", 2, 36), (1, "Office", "Office", 1, 1000)],
    ),
    "top_products_by_category": (
        "*",
        "true",
        [
            (march(1), "office", 1, 10, "Desk", 5),
            (march(1), "office", 2, 20, "Lamp", 1),
        ],
    ),
    "customer_order_summary": (
        "*",
        "true",
        [
            (1, 2, march(1), march(8), 54, 4, 2, 6),
            (2, 1, None, None, None, 0, 0, 0),
            (3, 0, None, None, None, 0, 0, 0),
        ],
    ),
    "customer_cohort_retention": (
        "*",
        "true",
        [(date(2022, 2, 28), 0, 2, 2, 1.0), (date(2022, 2, 28), 1, 1, 2, 0.5)],
    ),
    "shipping_lead_times": (
        "*",
        "true",
        [
            (march(1), "first class", 2, 2, 4.0, 2, 6),
            (march(1), None, 1, 0, None, None, None),
        ],
    ),
    "open_order_backlog": (
        "*",
        "open_orders > 0",
        [(march(day), 1, 5, march(1)) for day in (1, 2)]
        + [(march(day), 1, 1, march(8)) for day in range(8, 14)],
    ),
    "ship_date_revisions": ("*", "true", [(100, 1, march(5), march(3), -2, march(2))]),
    "order_payment_status": (
        "*",
        "true",
        [
            (100, 1, 41, 41, 0, "settled"),
            (101, 1, 1000, 600, 400, "partial"),
            (102, 9, -5, 0, -5, "overpaid"),
            (103, 2, 0, 2, -2, "overpaid"),
        ],
    ),
    "customer_running_balance": (
        "*",
        "true",
        [
            (1, march(1), 41, 41, 0),
            (1, march(8), 1000, 0, 1000),
            (1, march(9), 0, 600, 400),
            (9, march(2), -5, 0, -5),
        ],
    ),
    "dds_products_as_of": (
        "snapshot_date id category execution_date",
        "snapshot_date < '2022-04-01'",
        [(march(31), 10, "Office", march(5)), (march(31), 40, None, march(3))],
    ),
    "dds_products_compact": (
        "id execution_date category valid_from valid_to merged_versions",
        "true",
        [
            (10, march(1), "Home", march(1), march(4), 2),
            (10, march(5), "Office", march(5), None, 1),
            (40, march(1), "Home", march(3), march(2), 1),
            (40, march(3), None, march(3), None, 1),
        ],
    ),
    "dds_version_audit": (
        "*",
        "true",
        [(40, march(1), march(3), march(2), "inverted")],
    ),
    "product_attribute_changes": (
        "*",
        "true",
        [
            (10, march(5), "category", march_at(5, 9), "Home", "Office"),
            (40, march(3), "category", march_at(3, 2), "Home", None),
        ],
    ),
    "category_assortment_daily": (
        "*",
        "report_date <= '2022-03-05'",
        [(march(day), "Home", 1) for day in (1, 2, 3, 4)]
        + [(march(day), None, 1) for day in (3, 4, 5)]
        + [(march(5), "Office", 1)],
    ),
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("shop"), **SAMPLE_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, shop_dir, name):
    columns, condition, expected_rows = EXPECTED[name]
    assert to_multiset(
        QUERIES[name](spark, shop_dir).filter(condition), *columns.split()
    ) == to_multiset(expected_rows)


def test_product_pairs_require_min_support_and_report_lift(spark, tmp_path):
    baskets = [[1, 2, 2], [1, 2, 3], [1, 2, 3], [1], [4], [4]]
    lines = [
        (order_id, product)
        for order_id, basket in enumerate(baskets)
        for product in basket
    ]
    data_dir = write_tables(tmp_path, src_order_items=lines)
    assert to_multiset(
        QUERIES["products_bought_together"](spark, data_dir)
    ) == to_multiset([(1, 2, 3, 4, 3, 1.5)])


def test_recovered_rows_and_placeholders_are_written_to_warehouse(
    spark, shop_dir, warehouse
):
    with mock.patch.object(Warehouse, "scratch", return_value=warehouse):
        QUERIES["midnight_rows_lost"](spark, shop_dir)
        QUERIES["late_arriving_customers"](spark, shop_dir)

    def read_table(name):
        return spark.read.parquet(warehouse.path(name))

    assert to_multiset(read_table("recovered.customers"), "name", "execution_date") == {
        ("Ann", march(1)): 1
    }
    assert values(read_table("recovered.orders"), "id") == [101]
    assert values(read_table("recovered.order_items"), "product_id") == [20]
    assert [row[0] for row in read_table("dds.customer_placeholders").collect()] == [9]
