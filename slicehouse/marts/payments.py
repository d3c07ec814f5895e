"""Reconciliation of payments against orders. Payments have no currency, so currency is ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicehouse.functions.money import MONEY, null_to_zero, total_net
from slicehouse.operators.lookup import select_with_key_alias, lookup_join
from slicehouse.operators.ordered import forward_fill, add_running_total
from slicehouse.scratch import materialize


def with_amount_due(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each order with the amount `due` for its lines, rounded to cents after summing."""
    order_totals = lines.groupBy("order_id").agg(F.round(total_net(), 2).alias("due"))
    order_headers = select_with_key_alias(
        orders, "order_id", "customer_id", "order_date"
    )
    return order_headers.join(order_totals, "order_id", "left").withColumn(
        "due", null_to_zero("due").cast(MONEY)
    )


def compute_order_balances(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute each order's `due`, `paid`, `balance` and `status`, matching payments by order id."""
    payment_totals = payments.groupBy("order_id").agg(F.sum("amount").alias("paid"))
    status = (
        F.when(F.col("balance") == 0, "settled")
        .when(F.col("balance") < 0, "overpaid")
        .when(F.col("paid") <= 0, "unpaid")
        .otherwise("partial")
    )
    return (
        with_amount_due(orders, lines)
        .join(payment_totals, "order_id", "left")
        .withColumn("paid", null_to_zero("paid").cast(MONEY))
        .withColumn("balance", (F.col("due") - F.col("paid")).cast(MONEY))
        .withColumn("status", status)
    )


def compute_running_balances(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute charges, payments and the running balance for each customer and day with activity."""
    charges = with_amount_due(orders, lines).select(
        "customer_id", F.col("order_date").alias("entry_date"), "due"
    )
    credits = payments.select(
        "customer_id", F.col("pay_date").alias("entry_date"), "amount"
    )
    daily_totals = (
        charges.unionByName(credits, allowMissingColumns=True)
        .filter(F.isnotnull("entry_date"))
        .groupBy("customer_id", "entry_date")
        .agg(
            null_to_zero(F.sum("due")).cast(MONEY).alias("charged"),
            null_to_zero(F.sum("amount")).cast(MONEY).alias("paid"),
        )
    )
    # Pre-aggregating limits window skew: even the walk-in account has only one row per day.
    running_window = Window.partitionBy("customer_id").orderBy("entry_date")
    balance = F.sum(F.col("charged") - F.col("paid")).over(running_window)
    return daily_totals.withColumn("balance", balance.cast(MONEY))


def allocate_payments_fifo(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Allocate payments with no order id to the customer's debts, oldest first on both sides.

    Running totals turn each customer's payments and debts into two series of intervals. A final
    unbounded debt with no order absorbs any remainder. Each interval start begins an allocation
    from the active payment to the active debt, which extends until either interval ends.
    This avoids cross-joining payments with debts, and no customer has to fit into one task.
    """
    intervals = add_running_total(
        materialize(_build_allocation_queues(orders, lines, payments)),
        keys=["customer_id", "is_payment"],
        order=["is_rest", F.asc_nulls_last("day"), "payment_id", "order_id"],
        value="amount",
        name="end",
    )
    payment = F.struct(F.col("payment_id").alias("id"), "end")
    debt = F.struct(
        F.col("order_id").alias("id"),
        F.when(~F.col("is_rest"), F.col("end")).alias("end"),
    )
    interval_starts = intervals.groupBy(
        "customer_id", (F.col("end") - F.col("amount")).alias("start")
    ).agg(
        F.max(F.when(F.col("is_payment"), payment)).alias("payment"),
        F.max(F.when(~F.col("is_payment"), debt)).alias("debt"),
    )
    active_pairs = forward_fill(
        interval_starts, ["customer_id"], "start", ["payment", "debt"]
    )
    allocated = F.least("payment.end", "debt.end") - F.col("start")
    return active_pairs.filter(allocated > 0).select(
        F.col("payment.id").alias("payment_id"),
        F.col("debt.id").alias("order_id"),
        "customer_id",
        allocated.cast(MONEY).alias("allocated"),
    )


def _build_allocation_queues(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Union on-account payments, their payers' debts and one remainder placeholder per payer."""
    on_account = payments.filter(F.isnull("order_id") & (F.col("amount") > 0)).select(
        "customer_id",
        F.col("pay_date").alias("day"),
        F.col("id").alias("payment_id"),
        "amount",
    )
    payers = on_account.select("customer_id").distinct()
    outstanding_orders = compute_order_balances(orders, lines, payments).filter(
        F.col("balance") > 0
    )
    debts = lookup_join(
        outstanding_orders, payers, "customer_id", "left_semi", keys_like=orders
    ).select(
        "customer_id",
        F.col("order_date").alias("day"),
        "order_id",
        F.col("balance").alias("amount"),
    )
    entries = on_account.unionByName(debts, allowMissingColumns=True).unionByName(
        payers.withColumn("amount", F.lit(0)), allowMissingColumns=True
    )
    return entries.withColumns(
        {"is_payment": F.isnotnull("payment_id"), "is_rest": F.col("amount") == 0}
    )
