"""Tests that the revenue rollup scales its partition count with the input and keeps counts exact."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from slicehouse import session
from slicehouse.functions.money import total_net
from slicehouse.marts.revenue import ROLLUP_LEVELS, category_rollup
from tests.support import to_multiset


@pytest.mark.parametrize("order_id", ["id div 4", "if(id % 3 = 0, 0, id div 4)"])
def test_rollup_scales_partitions_with_row_count(
    spark, as_if_large, monkeypatch, capsys, order_id
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2000)
    lines_df = spark.range(40_000).selectExpr(
        f"{order_id} AS order_id",
        "if(id % 5 = 0, 0, id % 107) AS product_id",
        "nullif(id % 3, 2) AS currency_id",
        "int(id % 7) AS quantity",
        "1.25 AS price",
        "0.10 AS discount",
    )
    orders_df = spark.range(9000).selectExpr(
        "id", "DATE'2022-01-01' + int(id % 70) AS order_date"
    )
    products_df = spark.range(100).selectExpr(
        "id", "string(id % 2) AS category", "string(id % 6) AS sub_category"
    )
    expected_df = (
        lines_df.join(orders_df.withColumnRenamed("id", "order_id"), "order_id")
        .join(products_df.withColumnRenamed("id", "product_id"), "product_id", "left")
        .withColumn("order_month", F.trunc("order_date", "month"))
        .rollup(*ROLLUP_LEVELS)
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count("*").alias("line_count"),
            total_net().alias("net"),
            (3 - F.bit_count(F.grouping_id())).alias("depth"),
        )
        .filter("depth >= 0")
    )

    result_df = category_rollup(lines_df, orders_df, products_df)
    result_df.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(order_id#\w+, (\d+)\)", capsys.readouterr().out
    )
    assert partition_counts and min(map(int, partition_counts)) >= 16
    assert to_multiset(result_df) == to_multiset(expected_df, *result_df.columns)
