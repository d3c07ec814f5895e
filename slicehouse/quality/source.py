"""Source table checks: profiling, constraints, referential integrity and order line validation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicehouse.functions.money import null_to_zero
from slicehouse.operators.lookup import lookup_join
from slicehouse.operators.repeat import repeat_rows
from slicehouse.scratch import materialize

# Columns that the database schema declares as required.
REQUIRED_COLUMNS = {
    "customers": ("name",),
    "products": ("name", "category", "sub_category"),
    "orders": ("order_date", "ship_date", "ship_mode"),
    "order_items": ("quantity", "price", "currency_id", "discount"),
    "payments": ("pay_date", "amount"),
}
# Maximum lengths of those columns: 50 in the sales schema, 255 in the product dimension.
LENGTH_LIMITS = {"customers": (50,), "products": (50, 255)}


class ForeignKey(NamedTuple):
    """A foreign key from `column` of `table` to the id of `target`."""

    table: str
    column: str
    target: str


FOREIGN_KEYS = (
    ForeignKey("orders", "customer_id", "customers"),
    ForeignKey("order_items", "order_id", "orders"),
    ForeignKey("order_items", "product_id", "products"),
    ForeignKey("order_items", "currency_id", "currencies"),
    ForeignKey("payments", "customer_id", "customers"),
    ForeignKey("payments", "order_id", "orders"),
)


class LineValidationResult(NamedTuple):
    """Accepted and rejected order lines. `rejected` has the rejection reason in `status`."""

    accepted: DataFrame
    rejected: DataFrame


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts and max string length per column in one scan.

    Cells are unpivoted into narrow rows with one value column per data type. They are
    pre-aggregated and then shuffled by value, so no column is concentrated in a single task.
    """
    dtypes = [field.dataType.simpleString() for field in df.schema]
    value_columns = {
        dtype: f"slot_{n}" for n, dtype in enumerate(dict.fromkeys(["string", *dtypes]))
    }

    def build_cell_expr(index: int, name: str) -> str:
        value_exprs = (
            (
                f"`{name}` AS {value_col}"
                if dtype == dtypes[index]
                else f"CAST(NULL AS {dtype}) AS {value_col}"
            )
            for dtype, value_col in value_columns.items()
        )
        return f"struct({index} AS index, `{name}` IS NULL AS is_null, {', '.join(value_exprs)})"

    unpivoted = df.selectExpr(
        f"inline(array({', '.join(starmap(build_cell_expr, enumerate(df.columns)))}))"
    )
    zero_counts = df.sparkSession.range(0, len(dtypes), numPartitions=1).selectExpr(
        "int(id) AS index", "true AS is_null", "0L AS count"
    )
    profile = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("index")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(count) FILTER (WHERE is_null) AS null_count"),
            F.expr("count_if(NOT is_null) AS distinct_count"),
            F.max(F.length(value_columns["string"])).alias("max_length"),
        )
    )
    column_name = F.lit(df.columns)[F.col("index")].alias("column_name")
    return profile.select(column_name, *profile.columns[1:])


def count_rule_violations(
    df: DataFrame, required_columns: Sequence[str], length_limits: Sequence[int]
) -> DataFrame:
    """Count not-null and length limit violations for each required column in one scan.

    Trailing spaces are ignored because a database truncates them rather than rejecting the value.
    """
    violations = {(name, "required"): F.isnull(name) for name in required_columns}
    for limit in length_limits:
        violations |= {
            (name, f"max_{limit}"): F.length(F.rtrim(name)) > limit
            for name in required_columns
        }
    results = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(rule).alias("rule_name"),
            F.count("*").alias("checked_rows"),
            null_to_zero(F.count_if(is_violation)).alias("bad_rows"),
        )
        for (name, rule), is_violation in violations.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def find_orphan_keys(df: DataFrame, column: str, target: DataFrame) -> DataFrame:
    """Return each id in `column` that is absent from `target` as `missing_id`, with a row count."""
    key_counts = (
        df.filter(F.isnotnull(column))
        .groupBy(F.col(column).alias("missing_id"))
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(
        target.select(F.col("id").alias("missing_id")), "missing_id", "left_anti"
    )


def validate_order_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame, currencies: DataFrame
) -> LineValidationResult:
    """Split order lines into accepted and rejected rows without dropping any.

    The rejection reason is the first that applies: a missing value, a value out of range, an
    unknown order, product or currency, or a duplicate of an accepted line. Identical lines are
    counted first and validated once, so large numbers of resent lines don't skew a single task.
    """
    line_counts = lines.groupBy(*lines.columns).agg(F.count("*").alias("copies"))
    targets = {"currency_id": currencies, "product_id": products, "order_id": orders}
    for column, target in targets.items():
        ids = target.select(
            F.col("id").alias(column), F.lit(True).alias(f"known_{column}")
        )
        line_counts = lookup_join(line_counts, ids, column, "left", keys_like=lines)

    in_range = (
        (F.col("quantity") >= 1)
        & (F.col("price") >= 0)
        & F.col("discount").between(0, 1)
    )
    rejection_reason = (
        F.when(_any_null(REQUIRED_COLUMNS["order_items"]), "missing_value")
        .when(~in_range, "out_of_range")
        .when(_any_null([f"known_{column}" for column in targets]), "unknown_reference")
    )
    validated = materialize(
        line_counts.select(*lines.columns, "copies", rejection_reason.alias("fault"))
    )

    rejected_count = F.col("copies") - F.isnull("fault").cast("int")
    status = F.coalesce("fault", F.lit("repeat")).alias("status")
    return LineValidationResult(
        accepted=validated.filter(F.isnull("fault")).select(*lines.columns),
        rejected=repeat_rows(validated, rejected_count, "copy").select(
            *lines.columns, status
        ),
    )


def _any_null(columns: Sequence[str]) -> Column:
    return F.greatest(*(F.isnull(name) for name in columns))
