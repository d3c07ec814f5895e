"""The daily run: load all five feeds and the product dimension, with an audit record per table."""

from __future__ import annotations

from datetime import date, datetime
from itertools import chain
from typing import NamedTuple

from slicehouse.dimensions.products import ProductDimension
from slicehouse.session import run_concurrently
from slicehouse.sources.protocols import SalesSource
from slicehouse.sources.schemas import (
    BIGINT,
    DATE,
    STRING,
    TIMESTAMP,
    schema,
    create_small_df,
)
from slicehouse.sources.tables import Table
from slicehouse.sources.warehouse import Warehouse
from slicehouse.staging.feeds import FEEDS, PRODUCTS, Feed
from slicehouse.staging.loads import load_slice

RUN_AUDIT_SCHEMA = schema(
    execution_date=DATE,
    run_time=TIMESTAMP,
    target=STRING,
    rows_deleted=BIGINT,
    rows_inserted=BIGINT,
    rows_closed=BIGINT,
    rows_after=BIGINT,
)


class AuditRecord(NamedTuple):
    """Row counts for one target table in a run."""

    target: str
    rows_deleted: int
    rows_inserted: int
    rows_closed: int
    rows_after: int

    def __str__(self) -> str:
        return "{}: {} deleted, {} inserted, {} closed, {} stored".format(*self)


def get_run_audit_table(warehouse: Warehouse) -> Table:
    """Return `audit.daily_runs`, the audit log of all completed runs, including reruns."""
    return warehouse.table("audit.daily_runs", RUN_AUDIT_SCHEMA)


def run_day(
    source: SalesSource, warehouse: Warehouse, day: date, run_time: datetime
) -> list[AuditRecord]:
    """Load `day` into all staging tables and the product dimension, and write audit records.

    The feeds run concurrently. The dimension is loaded as soon as the product feed succeeds, and
    skipped if it fails. The day can safely be rerun after any failure. A day before the dimension's
    last loaded day is rejected, because its versions would close those of later days.
    """
    dimension = ProductDimension(warehouse)
    if dimension.last_day and day < dimension.last_day:
        raise ValueError(
            f"dds.products is loaded through {dimension.last_day};"
            f" repair the staging of {day} and merge it as a late slice instead"
        )

    def run_feed(feed: Feed) -> list[AuditRecord]:
        audit_records = [_stage_feed(source, warehouse, feed, day, run_time)]
        if feed is PRODUCTS:
            result = dimension.load_day(
                warehouse.staging(feed.name).read([day]), day, run_time
            )
            counts = (
                result.deleted,
                result.inserted,
                result.closed,
                dimension.table.read().count(),
            )
            audit_records.append(AuditRecord("dds.products", *counts))
        return audit_records

    audit_records = list(
        chain(*run_concurrently(warehouse.spark, run_feed, FEEDS.values()))
    )
    entries = [(day, run_time, *record) for record in audit_records]
    get_run_audit_table(warehouse).append(
        create_small_df(warehouse.spark, entries, RUN_AUDIT_SCHEMA).coalesce(1)
    )
    return audit_records


def _stage_feed(
    source: SalesSource, warehouse: Warehouse, feed: Feed, day: date, run_time: datetime
) -> AuditRecord:
    table = warehouse.staging(feed.name)
    rows_deleted = table.read([day]).count()
    transfer = load_slice(source, warehouse, feed, day, run_time)
    return AuditRecord(
        f"stg.{feed.name}", rows_deleted, transfer.rows, 0, table.read().count()
    )
