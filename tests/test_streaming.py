"""Tests that streaming job results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from slicehouse.dimensions.current import current_table
from slicehouse.dimensions.queries import dds_products_history
from slicehouse.operators.narrowing import MAX_RANGES, IdRanges
from slicehouse.sources import files
from slicehouse.sources.folder import DataFolder
from slicehouse.sources.tables import PartitionedTable
from slicehouse.statements import read_statement
from slicehouse.streaming import landing, queries, sales
from slicehouse.streaming.arrivals import drain, keep_running
from slicehouse.streaming.jobs import STREAM_JOBS
from tests.support import (
    assert_same_rows,
    march_at,
    to_multiset,
    counted_reads,
    list_data_files,
    create_df,
    march,
    stopped_at,
    values,
    write_tables,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that writes rows to each stream's input directory and runs the job on them."""
    currencies = [{"id": 1, "code": "EUR"}]
    static_data = DataFolder(
        spark, write_tables(tmp_path / "sales", src_currencies=currencies)
    )

    def run_job(job_name: str, **rows_by_stream) -> None:
        job = STREAM_JOBS[job_name]
        for name, schema in job.streams.items():
            input_dir = tmp_path / "inbox" / name
            input_dir.mkdir(parents=True, exist_ok=True)
            if name in rows_by_stream:
                create_df(spark, schema, rows_by_stream[name]).write.parquet(
                    str(input_dir), "append"
                )
        drain(job.writers(warehouse, str(tmp_path / "inbox"), static_data))

    return run_job


def simulate_crash_before_checkpoint(warehouse) -> None:
    """Delete each checkpoint's latest commit, as if the job crashed right after writing its last batch."""
    for commits_dir in Path(warehouse.root).glob("progress/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdecimal()
        )
        (commits_dir / f"{last_batch_id}").unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def line(order_id: int, timestamp: datetime | None) -> dict:
    amounts = {"quantity": 2, "price": Decimal(5), "currency_id": 1}
    return {
        "order_id": order_id,
        "created": timestamp,
        "last_update": timestamp,
        **amounts,
    }


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_streamed_dimension_matches_history_except_surrogate_keys(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    dimension_df = queries.stream_dds_products(spark, data_dir)

    history_sql = f"SELECT * EXCLUDE (sk, processed_dttm) FROM ({read_statement(dds_products_history)})"
    assert_same_rows(dimension_df.drop("sk").toArrow(), history_sql, data_dir)
    ids, surrogate_keys = zip(*to_multiset(dimension_df, "id", "sk"))
    assert len(set(ids)) == len(ids) and sorted(surrogate_keys) == list(
        range(1, len(ids) + 1)
    )


def test_streamed_staging_contains_all_timestamped_lines(spark, awkward_dir):
    staged_df = queries.stream_stage_order_items(spark, awkward_dir).dropna(
        subset="processed_dttm"
    )
    expected_sql = """
        SELECT *, 'SLS' AS source_db, CAST(last_update AS DATE) AS execution_date
        FROM src_order_items WHERE last_update IS NOT NULL
    """
    assert_same_rows(
        staged_df.drop("processed_dttm").toArrow(), expected_sql, awkward_dir
    )


def test_stages_lines_exactly_once_and_quarantines_null_timestamps(warehouse, deliver):
    deliver(
        "stage-lines",
        order_items=[line(1, march_at(5)), line(1, march_at(5)), line(2, None)],
    )
    simulate_crash_before_checkpoint(warehouse)
    deliver("stage-lines", order_items=[line(3, march_at(1, 23))])

    staged_rows = to_multiset(
        warehouse.staging("order_items").read(), "order_id", "execution_date"
    )
    assert staged_rows == {(1, march(5)): 2, (3, march(1)): 1}
    assert to_multiset(landing.get_quarantine_table(warehouse).read(), "order_id") == {
        (2,): 1
    }


@pytest.mark.parametrize("step", ["write_text", "move_data_files"])
def test_slice_has_no_duplicates_after_interrupted_batch(warehouse, deliver, step):
    with stopped_at(files, step):
        deliver("stage-lines", order_items=[line(1, march_at(5)), line(2, march_at(6))])
    assert warehouse.staging("order_items").read([march(5)]).isEmpty()
    deliver("stage-lines")
    assert to_multiset(
        warehouse.staging("order_items").read([march(5)]), "order_id"
    ) == {(1,): 1}


def test_batch_does_not_rewrite_unrelated_pending_lines(warehouse, deliver):
    deliver("match-orders", order_items=[line(9, march_at(1))])
    pending_files = list_data_files(sales.get_pending_lines_table(warehouse).path)
    deliver(
        "match-orders",
        orders=[{"id": 1}],
        order_items=[line(1, march_at(20)), line(2, march_at(20))],
    )
    assert pending_files < list_data_files(
        sales.get_pending_lines_table(warehouse).path
    )


def test_deduplicates_lines_across_restarts(warehouse, deliver):
    timestamps = [march_at(5), march_at(5, 0, 0, 0, 1), None]
    deliver(
        "drop-resent-lines",
        order_items=[line(1, march_at(5)), line(1, march_at(5)), line(1, None)],
    )
    simulate_crash_before_checkpoint(warehouse)
    deliver(
        "drop-resent-lines",
        order_items=[line(1, timestamp) for timestamp in timestamps],
    )
    assert to_multiset(
        landing.get_deduplicated_lines_table(warehouse).read(), "created"
    ) == to_multiset(zip(timestamps))


def test_deduplication_reads_batch_twice_and_stored_lines_once(
    spark, warehouse, deliver, as_if_large
):
    lines = [
        {**line(n % 10, march_at(1 + n % 2)), "product_id": n} for n in range(1500)
    ]
    deliver("drop-resent-lines", order_items=lines[:1000])
    with counted_reads(spark) as rows_read:
        deliver("drop-resent-lines", order_items=lines[500:])
    assert 2000 <= rows_read[0] < 3 * 1000 + 100
    assert values(
        landing.get_deduplicated_lines_table(warehouse).read(), "product_id"
    ) == list(range(1500))


def test_deduplication_handles_nulls_skew_and_empty_batches(
    warehouse, deliver, as_if_large
):
    edge_cases = [line(None, march_at(5)), line(-(2**63), None), {"order_id": 2}]
    deliver(
        "drop-resent-lines", order_items=[line(1, march_at(5))] * 300 + edge_cases * 2
    )
    deliver("drop-resent-lines", order_items=[])
    deliver("drop-resent-lines", order_items=[line(1, march_at(6))])
    simulate_crash_before_checkpoint(warehouse)
    deliver("drop-resent-lines", order_items=[line(1, march_at(5)), *edge_cases[1:]])
    assert to_multiset(
        landing.get_deduplicated_lines_table(warehouse).read(),
        "order_id",
        "last_update",
    ) == to_multiset(
        [
            (1, march_at(5)),
            (1, march_at(6)),
            (None, march_at(5)),
            (-(2**63), None),
            (2, None),
        ]
    )


def test_hourly_revenue_includes_late_lines_and_counts_replayed_batch_once(
    warehouse, deliver
):
    deliver(
        "hourly-revenue",
        order_items=[line(1, march_at(1, 9, 59)), line(2, march_at(20)), line(3, None)],
    )
    simulate_crash_before_checkpoint(warehouse)
    deliver("hourly-revenue", order_items=[line(4, march_at(1, 9))])
    assert to_multiset(sales.hourly_revenue(warehouse).read()) == to_multiset(
        [(march_at(1, 9), 1, "EUR", 2, 20), (march_at(20), 1, "EUR", 1, 10)]
    )


def test_stream_with_lost_checkpoint_fails_instead_of_double_counting(
    warehouse, deliver
):
    for day in (1, 2):
        deliver("hourly-revenue", order_items=[line(1, march_at(day))])
    Path(warehouse.path("progress.hourly_revenue")).rename(
        warehouse.path("progress.mislaid")
    )
    with pytest.raises(StreamingQueryException, match="can't be next"):
        deliver("hourly-revenue")


def test_older_customer_row_never_overwrites_a_newer_one(warehouse, deliver):
    deliver("customers", stg_customers=[(7, None, "SLS", march_at(9), march(8))])
    simulate_crash_before_checkpoint(warehouse)
    deliver(
        "customers",
        stg_customers=[(7, "old name", "SLS", march_at(30), date(2022, 1, 5))],
    )

    current_df = current_table(warehouse, "customers").read()
    assert to_multiset(
        current_df.selectExpr("name", "execution_date", "month(first_staged)")
    ) == {(None, march(8), 1): 1}


def test_lines_are_buffered_until_order_arrives_and_counted_once_across_restarts(
    warehouse, deliver
):
    orders = [{"id": order_id, "order_date": march(5)} for order_id in (1, 2)]
    deliver(
        "match-orders",
        order_items=[line(1, march_at(5)), line(1, march_at(7)), line(9, march_at(5))],
    )
    simulate_crash_before_checkpoint(warehouse)
    with stopped_at(PartitionedTable, "move_in", call=2):
        deliver("match-orders", orders=orders)
    deliver(
        "match-orders",
        order_items=[
            line(1, march_at(6, 23, 59)),
            line(2, march_at(4, 23)),
            line(2, None),
        ],
    )

    columns = "order_id", "timely_lines", "other_lines", "flagged"
    assert to_multiset(
        sales.get_matched_orders_table(warehouse).read(), *columns
    ) == to_multiset([(1, 2, 1, False), (2, 0, 2, True)])
    assert to_multiset(sales.get_pending_lines_table(warehouse).read()) == {
        (9, march(5), 1): 1
    }


def test_matching_reads_stored_rows_only_for_lookup_and_rewrite(
    spark, deliver, as_if_large
):
    orders = [{"id": n, "order_date": march(5)} for n in range(1001)]
    pending_lines = [line(n, march_at(5)) for n in range(1000, 2000)]
    deliver("match-orders", orders=orders[:-1], order_items=pending_lines)
    with counted_reads(spark) as rows_read:
        deliver("match-orders", orders=orders[-1:], order_items=[line(0, march_at(5))])
    assert 2000 < rows_read[0] < 2 * 2000 + 50


@pytest.mark.parametrize("most", [MAX_RANGES, 2])
def test_matching_handles_null_and_duplicate_ids(
    warehouse, deliver, as_if_large, monkeypatch, most
):
    original_covering = IdRanges.covering
    monkeypatch.setattr(
        IdRanges, "covering", lambda ids, key, *_: original_covering(ids, key, most)
    )
    first_batch, second_batch = (
        [{"id": order_id, "order_date": march(5)} for order_id in ids]
        for ids in ([1, 2, 2, 3, None], [1, 4, None])
    )
    deliver(
        "match-orders",
        orders=first_batch,
        order_items=[line(n, march_at(5)) for n in (1, 2, 4, 5, None)],
    )
    deliver("match-orders", orders=[], order_items=[])
    deliver(
        "match-orders",
        orders=second_batch,
        order_items=[line(n, None) for n in (3, 3, None)],
    )

    counts = to_multiset(
        sales.get_matched_orders_table(warehouse).read(),
        "order_id",
        "timely_lines",
        "other_lines",
    )
    assert counts == to_multiset(
        [(1, 0, 0), (2, 2, 0), (3, 0, 2), (4, 1, 0), (None, 0, 0), (None, 0, 0)]
    )
    assert to_multiset(sales.get_pending_lines_table(warehouse).read()) == to_multiset(
        [(5, march(5), 1), (None, march(5), 1), (None, None, 1)]
    )


def test_corrupt_file_fails_job_and_leaves_no_active_streams(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox" / "order_items"
    input_dir.mkdir(parents=True)
    # Simulate a corrupt file: plain text with a .parquet extension.
    (input_dir / "broken.parquet").write_text("not parquet at all")
    with pytest.raises(StreamingQueryException):
        keep_running(
            STREAM_JOBS["stage-lines"].writers(warehouse, str(input_dir.parent))
        )
    assert spark.streams.active == []
