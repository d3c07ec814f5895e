"""Registry of streaming jobs and the inbox folders they read from."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from slicehouse.sources.protocols import SalesSource
from slicehouse.sources.schemas import SOURCE, STAGED
from slicehouse.sources.warehouse import Warehouse
from slicehouse.streaming import dimensions, landing, sales
from slicehouse.streaming.arrivals import read_parquet_stream

ORDER_LINE_STREAMS = {"order_items": SOURCE["order_items"]}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job and its inputs: inbox subfolders read as `streams`, and `static` tables."""

    build: Callable[..., Sequence[DataStreamWriter]]
    streams: Mapping[str, StructType]
    static: Sequence[str] = ()

    def writers(
        self, warehouse: Warehouse, inbox: str, source: SalesSource | None = None
    ) -> Sequence[DataStreamWriter]:
        """Build the job's stream writers without starting them."""
        if self.static and source is None:
            raise ValueError(
                f"This job needs the sales tables, for {', '.join(self.static)}"
            )
        input_streams = [
            read_parquet_stream(warehouse.spark, f"{inbox}/{name}", schema)
            for name, schema in self.streams.items()
        ]
        return self.build(
            warehouse, *input_streams, *(source.source(name) for name in self.static)
        )


STREAM_JOBS = {
    "stage-lines": StreamJob(landing.stage_lines, ORDER_LINE_STREAMS),
    "drop-resent-lines": StreamJob(landing.drop_resent_lines, ORDER_LINE_STREAMS),
    "products": StreamJob(
        dimensions.maintain_products, {"stg_products": STAGED["products"]}
    ),
    "customers": StreamJob(
        dimensions.maintain_customers, {"stg_customers": STAGED["customers"]}
    ),
    "hourly-revenue": StreamJob(
        sales.maintain_hourly_revenue, ORDER_LINE_STREAMS, static=["currencies"]
    ),
    "match-orders": StreamJob(
        sales.match_orders_with_lines,
        {"orders": SOURCE["orders"], **ORDER_LINE_STREAMS},
    ),
}
