"""Order line amounts, computed with exact decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from slicehouse.sources.schemas import PRICE

NET = DecimalType(38, 4)
MONEY = DecimalType(38, 2)


def null_to_zero(value: Column | str) -> Column:
    """Replace nulls in `value` with 0."""
    return F.coalesce(value, F.lit(0))


def price_to_cents(price_col: str) -> Column:
    """Convert a price column to integer cents."""
    return (F.col(price_col) * 100).cast("bigint")


def cents_to_price(cents: Column) -> Column:
    """Convert integer cents to a decimal price."""
    return (cents * F.expr("0.01")).cast(PRICE)


def line_net() -> Column:
    """Return the unrounded line amount after discount, or null if quantity or price is null."""
    return (
        F.col("quantity")
        * F.col("price")
        * F.coalesce(1 - F.col("discount"), F.expr("1.00"))
    )


def total_net() -> Column:
    """Sum the net line amounts in a group, treating nulls as 0."""
    return null_to_zero(F.sum(line_net())).cast(NET)
