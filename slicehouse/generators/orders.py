"""Generate random orders in bulk for existing customers and products.

Customers and products are indexed in id order and sampled by index, so the cost scales with the
number of generated lines rather than with orders times products.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicehouse.functions.dates import timestamp_ntz_literal
from slicehouse.functions.draws import KeyedRandom
from slicehouse.generators.ids import next_id
from slicehouse.operators.lookup import lookup_join
from slicehouse.operators.ordered import NumberedRows, number_rows
from slicehouse.operators.repeat import repeat_rows
from slicehouse.session import run_concurrently
from slicehouse.sources.protocols import SalesSource

# The ship modes of the sales database, and the currency of all generated lines.
SHIP_MODES = ("First Class", "Second Class", "Standard Class")
CURRENCY_ID = 1


class OrderProfile(Protocol):
    """The value ranges used to generate an order and its lines."""

    def days_to_ship(self, order: KeyedRandom) -> Column:
        """Return the number of days from the order date to the ship date."""

    def line_count(self, order: KeyedRandom, products: int) -> Column:
        """Return the number of order lines, given a product count of at least one."""

    def line_values(self, line: KeyedRandom) -> dict[str, Column]:
        """Return the quantity, price and discount columns for an order line."""


class ShortBaskets:
    """Typical orders of 1 to 11 lines."""

    def days_to_ship(self, order: KeyedRandom) -> Column:
        return order.between("days to ship", 0, 64)

    def line_count(self, order: KeyedRandom, products: int) -> Column:
        return F.least(order.nearest("lines", 1, 11), F.lit(products))

    def line_values(self, line: KeyedRandom) -> dict[str, Column]:
        return {
            "quantity": line.between("quantity", 1, 200),
            "price": _hundredths_to_decimal(line.nearest("price", 0, 15_000)),
            "discount": _hundredths_to_decimal(line.nearest("discount", 0, 20)),
        }


class WideBaskets:
    """Orders containing from none to nearly all of the products, a quarter of them on average."""

    def days_to_ship(self, order: KeyedRandom) -> Column:
        return order.between("days to ship", 1, 100)

    def line_count(self, order: KeyedRandom, products: int) -> Column:
        return order.between("lines", 0, order.between("most lines", 0, products - 1))

    def line_values(self, line: KeyedRandom) -> dict[str, Column]:
        return {
            "quantity": line.between("quantity", 1, 100),
            "price": _hundredths_to_decimal(line.between("price", 1_000, 10_000) * 10),
            "discount": _hundredths_to_decimal(line.between("discount", 0, 19)),
        }


PROFILES: dict[str, OrderProfile] = {"short": ShortBaskets(), "wide": WideBaskets()}


@dataclass(frozen=True)
class OrderRequest:
    """The profile, count, seed and timestamp of the orders to generate."""

    profile: OrderProfile
    count: int
    seed: int
    placed_at: datetime


class SamplingPool(NamedTuple):
    """The customers and products to sample from, each indexed in id order."""

    buyers: NumberedRows
    assortment: NumberedRows


class GeneratedOrders(NamedTuple):
    """New orders with their ids and lines."""

    ids: range
    orders: DataFrame
    lines: DataFrame


def append_random_orders(
    sales: SalesSource,
    target: SalesSource,
    request: OrderRequest,
    choices: SamplingPool | None = None,
    first_free: int | None = None,
) -> range:
    """Atomically append random orders and their lines to `target`, and return the new ids.

    `target` may be `sales` itself. Ids come from its sequence. If it has none, they continue after
    the maximum id in either source, including deleted orders with orphaned lines in `target`.

    To avoid recomputation across repeated calls, pass the sampling pool of `sales` as `choices`,
    and an id known to be greater than all stored ids as `first_free`.
    """
    if first_free is None:
        first_free = get_next_order_id(sales, target)
    first_id = target.take_ids("orders", request.count, first_free).start
    customers = sales.source("customers")
    products = sales.source("products")
    generated = generate_random_orders(customers, products, first_id, request, choices)
    target.insert(orders=generated.orders, order_items=generated.lines)
    return generated.ids


def get_next_order_id(sales: SalesSource, target: SalesSource) -> int:
    """Return the next id after all orders in either source or referenced by lines in `target`."""
    referenced_ids = target.stored("order_items").select(F.col("order_id").alias("id"))
    if target is sales:
        return next_id(sales.source("orders"), referenced_ids)
    return next_id(sales.source("orders"), target.stored("orders"), referenced_ids)


def build_sampling_pool(customers: DataFrame, products: DataFrame) -> SamplingPool:
    """Index customers and products for sampling. The result is valid until their ids change."""
    spark = customers.sparkSession
    tables = {"customer": customers, "product": products}
    return SamplingPool(
        *run_concurrently(
            spark, lambda entity: _index_ids(tables[entity], entity), tables
        )
    )


def generate_random_orders(
    customers: DataFrame,
    products: DataFrame,
    first_id: int,
    request: OrderRequest,
    choices: SamplingPool | None = None,
) -> GeneratedOrders:
    """Generate orders and lines. Returns no orders without customers, no lines without products."""
    spark = customers.sparkSession
    customer_pool, product_pool = choices or build_sampling_pool(customers, products)
    profile = request.profile
    placed_at = timestamp_ntz_literal(request.placed_at)
    order_rng = KeyedRandom(request.seed, ["order_id"])
    end_id = first_id + (request.count if customer_pool.count else 0)
    order_ids = spark.range(first_id, end_id).toDF("order_id")

    order_date = F.lit(request.placed_at.date())
    headers = order_ids.select(
        F.col("order_id").alias("id"),
        order_rng.between("customer", 0, max(customer_pool.count, 1) - 1).alias(
            "customer_no"
        ),
        order_date.alias("order_date"),
        F.date_add(order_date, profile.days_to_ship(order_rng).cast("int")).alias(
            "ship_date"
        ),
        order_rng.choice("ship mode", SHIP_MODES).alias("ship_mode"),
        placed_at.alias("last_update"),
    )

    line_count = (
        profile.line_count(order_rng, product_pool.count)
        if product_pool.count
        else F.lit(0)
    )
    lines = repeat_rows(order_ids, line_count, "line_no").withColumns(
        {
            "product_no": order_rng.shuffled(
                "products", F.col("line_no"), product_pool.count
            ),
            **profile.line_values(KeyedRandom(request.seed, ["order_id", "line_no"])),
            "currency_id": F.lit(CURRENCY_ID),
            "created": placed_at,
            "last_update": placed_at,
        }
    )
    # Uniform sampling avoids key skew. Left joins prevent broadcasting the generated side.
    return GeneratedOrders(
        range(first_id, end_id),
        headers.join(customer_pool.rows, "customer_no", "left"),
        lines.join(product_pool.rows, "product_no", "left"),
    )


def orders_with_lines(sales: SalesSource) -> DataFrame:
    """Join each line to its order. Orders without lines get one row with null line columns."""
    orders = (
        sales.source("orders").drop("last_update").withColumnRenamed("id", "order_id")
    )
    lines = sales.source("order_items").drop("created", "last_update")
    empty_orders = orders.join(
        lines.select("order_id").distinct(), "order_id", "left_anti"
    )
    return empty_orders.unionByName(
        lookup_join(lines, orders, "order_id"), allowMissingColumns=True
    )


def _index_ids(table: DataFrame, entity: str) -> NumberedRows:
    ids = table.select(F.col("id").alias(f"{entity}_id"))
    return number_rows(ids, ids.columns, f"{entity}_no", start=0)


def _hundredths_to_decimal(count: Column) -> Column:
    return count * F.expr("0.01")
