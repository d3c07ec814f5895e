"""Tests that the classifier scores names in batches without shuffling every (name, label) pair."""

from __future__ import annotations

import pytest

from slicehouse.models.names import CANDIDATE_MODELS
from tests.support import to_multiset, counted_shuffles, create_df


def test_shuffle_size_is_bounded_for_term_with_many_labels(spark, as_if_large):
    train_df = spark.range(400).selectExpr(
        "concat('big item', id) AS name", "string(id) AS label"
    )
    with counted_shuffles(spark) as shuffled_rows:
        predictions = to_multiset(
            CANDIDATE_MODELS["A"].predict(train_df, train_df), "name", "predicted"
        )
    assert predictions == to_multiset(train_df)
    assert 0 < shuffled_rows[0] < 30 * 400


def test_predict_sums_votes_and_falls_back_to_majority_label(spark):
    train_rows = [("oak desk", "office"), ("oak bed", "home"), ("rug", "home")]
    train_df = create_df(spark, "name string, label string", train_rows)
    names_df = create_df(
        spark, "name string", zip(["new oak desk", "new oak desk", "lamp", ""])
    )
    assert sorted(
        map(tuple, CANDIDATE_MODELS["A"].predict(train_df, names_df).collect())
    ) == [
        ("", "home", 0),
        ("lamp", "home", 0),
        (
            "new oak desk",
            "office",
            pytest.approx((1 / 25 + 1 / 16) / (2 / 25 + 1 / 16)),
        ),
    ]
