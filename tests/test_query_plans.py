"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame

from slicehouse.dimensions.current import merge_into_current
from slicehouse.marts.facts import daily_sales_table, refresh_daily_sales
from slicehouse.operators.as_of import lookup_as_of
from slicehouse.operators.narrowing import (
    IdRanges,
    semi_join_ids,
    anti_join_keys,
    prefilter_by_id_ranges,
)
from slicehouse.queries import QUERIES
from slicehouse.sources.folder import DataFolder
from slicehouse.sources.schemas import STAGED
from slicehouse.staging.feeds import CUSTOMERS
from slicehouse.staging.loads import load_days
from tests.support import (
    LARGE_INPUT_SETTINGS,
    RUN_TIME,
    march_at,
    to_multiset,
    counted_shuffles,
    create_df,
    march,
    recorded_writes,
    settings,
    values,
    write_tables,
)

UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|EvalPython|Window .*\n.*Sort .*\n.*SinglePartition"


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def test_feed_pushes_down_interval_filter(spark, small_dir):
    extracted_df = CUSTOMERS.rows_of_interval(
        DataFolder(spark, small_dir), march(10), march_at(11)
    )
    (pushed_filters,) = re.findall(
        r"PushedFilters: .*", explain_plan(extracted_df, "formatted")
    )
    assert "GreaterThan(last_update,2022-03-10T00:00)" in pushed_filters
    assert "LessThan(last_update,2022-03-11T00:00)" in pushed_filters


def test_slice_read_prunes_other_partitions(spark, small_dir, warehouse):
    load_days(
        DataFolder(spark, small_dir),
        warehouse,
        CUSTOMERS,
        march(1),
        march(20),
        RUN_TIME,
    )
    table = warehouse.staging("customers")
    partition, *other_partitions = table.partitions()
    assert other_partitions and all(
        partition in path for path in table.read([partition]).inputFiles()
    )


def test_version_count_reads_only_key_columns(spark, small_dir):
    plan = explain_plan(QUERIES["dds_products_count"](spark, small_dir), "formatted")
    assert "ReadSchema: struct<id:bigint,execution_date:date>" in plan


def test_top_products_applies_group_limit_before_shuffle(spark, small_dir):
    plan = explain_plan(QUERIES["top_products_by_category"](spark, small_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_unscalable_plan_pattern_matches_unpartitioned_window(spark):
    numbered_df = spark.range(9).selectExpr("row_number() OVER (ORDER BY id)")
    assert re.search(UNSCALABLE_PLAN_PATTERN, explain_plan(numbered_df))


@pytest.mark.parametrize(
    "name",
    [
        "dds_products_load",
        "generate_orders_short_baskets",
        "catalogue_release_products",
        "fact_order_lines",
        "payment_allocation",
    ],
)
def test_query_plans_have_no_unscalable_operators(spark, small_dir, as_if_large, name):
    with recorded_writes() as writes:
        result_df = QUERIES[name](spark, small_dir)
    plans = [explain_plan(df) for df in (result_df, *(df for _, df in writes))]
    assert len(plans) > 1
    assert re.findall(UNSCALABLE_PLAN_PATTERN, "\n".join(plans)) == []


def test_prefilter_merges_ranges_over_limit_without_dropping_matches(
    spark, as_if_large
):
    ids = [-(2**63), -70, *range(1000, 1040), 2**63 - 1]
    ids_df = create_df(spark, "id bigint", zip(ids))
    df = spark.range(-5000, 5000).union(ids_df).distinct()

    assert values(prefilter_by_id_ranges(df, ids_df, "id"), "id") == ids
    assert values(semi_join_ids(df, ids_df, "id"), "id") == ids
    candidate_ids = values(prefilter_by_id_ranges(df, ids_df, "id", most=10), "id")
    assert set(ids) < set(candidate_ids) and len(candidate_ids) < 100
    assert prefilter_by_id_ranges(df, ids_df.limit(0), "id").isEmpty()


@pytest.mark.parametrize("most", [100, 4])
def test_precomputed_ranges_match_exactly_and_shuffle_only_if_merged(
    spark, as_if_large, most
):
    ids = [-70, *range(1000, 1040)]
    unmatched_rows = [(-71,), (1040,), (5000,), (None,)]
    ranges = IdRanges.covering(
        create_df(spark, "id bigint", zip([*ids, *ids, None])), "id", most
    )
    df = create_df(spark, "id bigint", [*zip(ids), *unmatched_rows] * 2)

    with counted_shuffles(spark) as shuffled:
        assert to_multiset(semi_join_ids(df, ranges, "id")) == to_multiset(zip(ids * 2))
        assert to_multiset(anti_join_keys(df, ranges)) == to_multiset(
            unmatched_rows * 2
        )
    assert (shuffled[0] == 0) == (most > len(ids))


def test_daily_sales_refresh_shuffles_only_affected_dates(
    spark, warehouse, tmp_path, as_if_large
):
    orders = [{"id": n, "order_date": march(1 if n else 2)} for n in range(5000)]
    lines = [
        {"order_id": n, "last_update": march_at(3 if n else 9)} for n in range(5000)
    ]
    sales = DataFolder(
        spark, write_tables(tmp_path, src_orders=orders, src_order_items=lines)
    )
    table = daily_sales_table(warehouse)

    with counted_shuffles(spark) as shuffled:
        refresh_daily_sales(
            table, sales.source("order_items"), sales.source("orders"), march_at(8)
        )
    assert 0 < shuffled[0] < 50
    assert to_multiset(table.read(), "order_date", "line_count") == {(march(2), 1): 1}


@pytest.mark.parametrize("changed", [{}, LARGE_INPUT_SETTINGS])
def test_merge_shuffles_only_target_rows_with_matching_ids(spark, warehouse, changed):
    def create_staged_df(day, ids):
        rows = ((n, "a", "SLS", march_at(day), march(day)) for n in ids)
        return create_df(spark, STAGED["customers"], rows)

    merge_into_current(warehouse, "customers", create_staged_df(1, range(5000)))
    with settings(spark, changed), counted_shuffles(spark) as shuffled:
        merge_into_current(warehouse, "customers", create_staged_df(2, [7, 9999]))
    assert 0 < shuffled[0] < (25 if changed else 10)


def test_as_of_lookup_handles_many_versions_without_range_join(spark, as_if_large):
    days = [date(2020, 1, 1) + timedelta(days=n) for n in range(-1, 2001)]
    versions = [(1, day, n) for n, day in enumerate(days[1:-1:2])] + [(2, days[5], -1)]
    rows = [*((1, day) for day in days), (1, None), (2, days[9]), (3, days[9])]

    result_df = lookup_as_of(
        create_df(spark, "id bigint, day date", rows),
        create_df(spark, "id bigint, starts date, version int", versions),
        *("id", "day", "starts"),
    )
    expected = [None, *(n // 2 for n in range(2000)), 999, None, -1, None]
    assert to_multiset(result_df) == to_multiset(
        (*row, version) for row, version in zip(rows, expected, strict=True)
    )
    assert not any(
        "day" in join for join in re.findall(r"\w+Join .*", explain_plan(result_df))
    )
