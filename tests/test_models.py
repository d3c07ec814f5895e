"""Tests for model accuracy on holdout data and for leakage of that data into training."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest

from slicehouse.functions.dates import inclusive_date_range
from slicehouse.models import queries
from slicehouse.models.demand import forecast
from slicehouse.models.recommendations import SHRINKAGE, TASTES, recommend_by_cluster
from slicehouse.models.selection import compare_models
from tests.support import to_multiset, create_df, march, sql, write_tables


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def copy_sales_before(cutoff: date, data_dir: str, output_dir) -> str:
    """Copy the sales tables, keeping only orders dated before `cutoff`."""
    orders = read_table_rows(data_dir, "src_orders")
    return write_tables(
        output_dir,
        src_orders=[
            order for order in orders if (order["order_date"] or cutoff) < cutoff
        ],
        **{
            name: read_table_rows(data_dir, name)
            for name in ("src_order_items", "src_products")
        },
    )


@pytest.fixture
def relabelled_dir(medium_dir, tmp_path) -> str:
    """Copy the products table, giving holdout rows a dummy category and an uppercase name."""
    products = read_table_rows(medium_dir, "src_products")
    for product in products:
        if (product["created_dt"] or datetime.max) >= datetime(2022, 3, 1):
            product["name"] = product["name"] and product["name"].upper()
            product["category"] = "made up"
            product["sub_category"] = product["sub_category"] and "made up"
    return write_tables(tmp_path, src_products=products)


def test_category_model_trains_on_older_products_only(
    spark, medium_dir, relabelled_dir
):
    rows = queries.product_category_model(spark, medium_dir).collect()

    assert (
        fmean(row.predicted == row.label for row in rows if row.split == "test") >= 0.75
    )
    assert all(0 <= row.confidence <= 1 for row in rows)
    relabelled_df = queries.product_category_model(spark, relabelled_dir)
    assert to_multiset(relabelled_df, "id", "predicted") == to_multiset(
        (row.id, row.predicted) for row in rows
    )


def test_every_named_product_gets_a_category_seen_in_training(spark, awkward_dir):
    rows = queries.product_category_model(spark, awkward_dir).collect()
    expected_sql = """
        SELECT id, nullif(lower(trim(category, ' ')), '') AS label,
               CASE WHEN label IS NULL THEN 'unlabelled'
                    WHEN created_dt < '2022-03-01' THEN 'train' ELSE 'test' END
        FROM src_products WHERE name IS NOT NULL
    """
    assert to_multiset((row.id, row.label, row.split) for row in rows) == to_multiset(
        sql(awkward_dir, expected_sql)
    )
    assert {row.predicted for row in rows} <= {
        row.label for row in rows if row.split == "train"
    }


@pytest.mark.parametrize(
    "created, predicted", [(datetime(2022, 1, 1), "office"), (None, None)]
)
def test_category_model_handles_zero_or_one_training_label(
    spark, tmp_path, created, predicted
):
    products = [{"id": 1, "name": "desk", "category": "Office", "created_dt": created}]
    predictions_df = queries.product_category_model(
        spark, write_tables(tmp_path, src_products=products)
    )
    assert to_multiset(predictions_df, "predicted") == {(predicted,): 1}


@pytest.mark.parametrize(
    "names",
    [
        ["TV 55", "PC 12", "A4 80", "椅子"],
        [f"article{number}" for number in range(2000)],
    ],
)
def test_category_model_handles_short_tokens_digits_and_many_labels(
    spark, tmp_path, names
):
    products = [
        {
            "id": 2 * n + bool(created),
            "name": name,
            "category": f"c{n}",
            "created_dt": created,
        }
        for n, name in enumerate(names)
        for created in (datetime(2022, 1, 1), None)
    ]
    predictions_df = queries.product_category_model(
        spark, write_tables(tmp_path, src_products=products)
    )
    assert to_multiset(predictions_df.selectExpr("predicted = label")) == {
        (True,): len(products)
    }


def test_candidate_models_are_scored_on_holdout_products(
    spark, medium_dir, relabelled_dir
):
    rows = queries.train_and_choose_model(spark, medium_dir).collect()
    scores = {
        m: 10 * fmean(r.predicted == r.label for r in rows if r.model == m)
        for m in "ABC"
    }

    assert {row.model: row.score for row in rows} == pytest.approx(scores)
    assert {row.model for row in rows if row.is_best} == {max(scores, key=scores.get)}
    assert max(scores.values()) >= 4
    relabelled_df = queries.train_and_choose_model(spark, relabelled_dir)
    predictions = to_multiset((row.model, row.id, row.predicted) for row in rows)
    assert to_multiset(relabelled_df, "model", "id", "predicted") == predictions


@pytest.mark.parametrize("right, verdict", [(8, "inaccurate"), (9, "accurate")])
def test_score_above_eight_is_accurate_and_ties_select_first_model(
    spark, right, verdict
):
    rows = [(n, "x", "y", *["x" if n < right else "y"] * 2) for n in range(10)]
    predictions_df = create_df(
        spark, "id int, label string, A string, B string, C string", rows
    )
    results = set(
        to_multiset(
            compare_models(predictions_df, "ABC"),
            "model",
            "score",
            "is_best",
            "verdict",
        )
    )
    assert results == {(m, 0 if m == "A" else right, m == "B", verdict) for m in "ABC"}


def test_forecast_outperforms_flat_baseline_without_leakage(
    spark, medium_dir, tmp_path
):
    rows = queries.category_demand_forecast(spark, medium_dir).collect()

    def sum_absolute_errors(column):
        return sum(abs(row[column] - row.actual_lines) for row in rows)

    assert sum_absolute_errors("forecast") < sum_absolute_errors("baseline")
    pre_cutoff_dir = copy_sales_before(date(2022, 4, 17), medium_dir, tmp_path)
    pre_cutoff_df = queries.category_demand_forecast(spark, pre_cutoff_dir)
    assert to_multiset(pre_cutoff_df) == to_multiset(
        (*row[:2], 0, *row[3:]) for row in rows
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outlier(spark):
    def get_typical_demand(day):
        return 40 if day.weekday() >= 5 else 100

    days = inclusive_date_range(date(2022, 1, 1), date(2022, 3, 31))
    rows = [
        ("office", day, 9_000 if day == march(16) else get_typical_demand(day))
        for day in days
    ]
    demand_df = create_df(spark, "category string, order_date date, lines bigint", rows)
    for row in forecast(demand_df, days[0], days[-1], days_ahead=7).collect():
        assert row.forecast == pytest.approx(get_typical_demand(row.forecast_date))


def test_forecast_includes_actuals_and_four_week_mean(spark, awkward_dir):
    expected_sql = """
        WITH sold AS (
            SELECT lower(trim(category, ' ')) AS label, order_date
            FROM src_order_items
            JOIN src_orders AS o ON o.id = order_id JOIN src_products AS p ON p.id = product_id
        )
        SELECT label, CAST(range AS DATE), count(*) FILTER (order_date = range),
               count(*) FILTER (order_date BETWEEN '2022-03-20' AND '2022-04-16') / 28
        FROM sold, range(DATE '2022-04-17', DATE '2022-05-01', INTERVAL 1 DAY)
        WHERE label IS NOT NULL
        GROUP BY label, range
        HAVING bool_or(order_date BETWEEN '2022-01-01' AND '2022-04-16')
    """
    forecast_df = queries.category_demand_forecast(spark, awkward_dir).filter(
        "forecast >= 0"
    )
    assert to_multiset(forecast_df.drop("forecast")) == to_multiset(
        sql(awkward_dir, expected_sql)
    )


def assert_ranked_and_calibrated(rows):
    positive_scores = np.array([row.probability for row in rows if row.ordered_again])
    negative_scores = np.array(
        [row.probability for row in rows if not row.ordered_again]
    )

    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert roc_auc >= 0.75
    assert abs(fmean(row.probability - row.ordered_again for row in rows)) <= 0.15


@pytest.mark.parametrize("bulk_day", [march(17), date(2022, 2, 25)])
def test_repeat_purchase_model_is_robust_to_bulk_import(
    spark, medium_dir, tmp_path, bulk_day
):
    orders = read_table_rows(medium_dir, "src_orders")
    for order in orders[::3]:
        order["order_date"] = bulk_day
    data_dir = write_tables(tmp_path, src_orders=orders)
    assert_ranked_and_calibrated(
        queries.repeat_purchase_model(spark, data_dir).collect()
    )


def test_repeat_purchase_model_ranks_well_without_leakage(spark, medium_dir, tmp_path):
    rows = queries.repeat_purchase_model(spark, medium_dir).collect()
    assert_ranked_and_calibrated(rows)
    pre_cutoff_dir = copy_sales_before(date(2022, 4, 1), medium_dir, tmp_path)
    pre_cutoff_scores = to_multiset(
        queries.repeat_purchase_model(spark, pre_cutoff_dir),
        "customer_id",
        "probability",
    )
    assert pre_cutoff_scores == to_multiset(
        (row.customer_id, row.probability) for row in rows
    )


def test_every_customer_with_prior_orders_gets_a_probability(spark, awkward_dir):
    expected_sql = """
        SELECT customer_id, count(*) FILTER (order_date < '2022-04-01') AS prior,
               max(order_date) FILTER (order_date < '2022-04-01'),
               bool_or(order_date BETWEEN '2022-04-01' AND '2022-04-30')
        FROM src_orders GROUP BY customer_id HAVING prior > 0
    """
    predictions_df = queries.repeat_purchase_model(spark, awkward_dir).filter(
        "probability BETWEEN 0 AND 1"
    )
    assert to_multiset(predictions_df.drop("probability")) == to_multiset(
        sql(awkward_dir, expected_sql)
    )


def test_segments_are_compact(spark, medium_dir):
    rows = queries.customer_segments(spark, medium_dir).collect()
    features = np.array(
        [(r.recency_days, np.log(r.order_count), r.active_days) for r in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.3 * (features**2).sum()


@pytest.mark.parametrize(
    "ages", [[30] * 300, [30] * 300 + [29, 28, 27, 26], [1, 2, 3, 60, 3000]]
)
def test_few_distinct_customer_profiles_get_one_segment_each(spark, tmp_path, ages):
    num_profiles = len(set(ages))
    orders = [
        (n, n, date(2022, 5, 1) - timedelta(days=age)) for n, age in enumerate(ages)
    ]
    segments_df = queries.customer_segments(
        spark, write_tables(tmp_path, src_orders=orders)
    )
    by_recency = sorted(to_multiset(segments_df, "recency_days", "segment"))
    assert [segment for _, segment in by_recency] == list(range(num_profiles))


def recommendations(spark, data_dir):
    """Assert that each customer gets as many unpurchased products as possible, up to ten, ranked by score.

    Returns one tuple of product ID sets per customer: (recommended, popularity baseline, holdout purchases).
    """
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    rows_by_customer = defaultdict(list)
    purchases_sql = """
        SELECT customer_id, product_id, order_date < '2022-04-01'
        FROM src_order_items JOIN src_orders ON id = order_id WHERE order_date IS NOT NULL
    """
    for customer, product, is_train in sql(data_dir, purchases_sql):
        (train_purchases if is_train else holdout_purchases)[customer].add(product)
    for row in sorted(queries.product_recommendations(spark, data_dir).collect()):
        rows_by_customer[row.customer_id].append(row)
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert set(rows_by_customer) <= set(train_purchases)
    results = []
    for customer, purchased in train_purchases.items():
        rows, eligible = rows_by_customer[customer], [
            p for p in by_popularity if p not in purchased
        ]
        recommended = {row.product_id for row in rows}
        assert [row.place for row in rows] == list(range(1, len(eligible[:10]) + 1))
        assert len(recommended.intersection(eligible)) == len(rows)
        assert rows == sorted(rows, key=lambda row: -row.score)
        results.append((recommended, set(eligible[:10]), holdout_purchases[customer]))
    return results


def test_recommendations_outperform_popularity_baseline(spark, medium_dir):
    results = recommendations(spark, medium_dir)
    hits = sum(bool(recommended & purchased) for recommended, _, purchased in results)
    assert hits >= 1.7 * sum(
        bool(popular & purchased) for _, popular, purchased in results
    )


def test_recommendations_match_brute_force_scoring(spark, as_if_large):
    rng = np.random.default_rng(1)
    purchases = rng.random((150, 120)) < rng.random((150, 1)) * rng.random(120) ** 3
    purchases[0, 4:] = True
    clusters = rng.integers(TASTES, size=len(purchases))

    cluster_counts = np.array(
        [purchases[clusters == cluster].sum(axis=0) for cluster in range(TASTES)]
    )
    totals = cluster_counts.sum(axis=1, keepdims=True) + 1
    buyer_counts = purchases.sum(axis=0)
    scores = (
        buyer_counts
        * (cluster_counts * totals.sum() / totals + SHRINKAGE)
        / (buyer_counts + SHRINKAGE)
    )
    expected = [
        (customer, score)
        for customer, is_purchased in enumerate(purchases)
        for score in np.sort(
            scores[clusters[customer]][~is_purchased & (buyer_counts > 0)]
        )[-10:]
    ]

    purchases_df = create_df(
        spark, "customer_id bigint, product_id bigint", np.argwhere(purchases).tolist()
    )
    customer_rows = zip(
        range(len(purchases)), purchases.sum(axis=1).tolist(), clusters.tolist()
    )
    customers_df = create_df(
        spark, "customer_id bigint, owned bigint, taste int", customer_rows
    )
    result_df = recommend_by_cluster(purchases_df, customers_df, 10).select(
        "customer_id", "score"
    )
    assert np.allclose(sorted(result_df.collect()), expected, rtol=1e-12)


def test_recommendations_handle_edge_case_orders(spark, awkward_dir):
    assert (
        max(len(recommended) for recommended, *_ in recommendations(spark, awkward_dir))
        == 10
    )


def test_recommends_all_remaining_products_when_fewer_than_ten_are_eligible(
    spark, tmp_path
):
    purchases = {1: range(30), 2: range(27), 3: range(2)}
    orders = [{"id": c, "customer_id": c, "order_date": march(1)} for c in purchases]
    order_items = [
        {"order_id": c, "product_id": product}
        for c in purchases
        for product in purchases[c]
    ]
    data_dir = write_tables(tmp_path, src_orders=orders, src_order_items=order_items)
    assert sorted(len(result[0]) for result in recommendations(spark, data_dir)) == [
        0,
        3,
        10,
    ]
