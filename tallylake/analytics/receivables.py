"""Accounts receivable. Payments have no order reference, so the oldest orders are settled first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallylake.functions.money import as_double, to_money
from tallylake.model import CANCELLED
from tallylake.operators.ordered import Scan, scan_groups
from tallylake.reports.totals import compute_order_values, sum_payments_by_customer
from tallylake.workspace import materialize

# Minimum age in days for each bucket, listed oldest first to match the settlement order.
AGING_BUCKETS = {"due_over_90": 91, "due_61_90": 61, "due_31_60": 31, "due_0_30": 0}


def customer_balances(
    customers: DataFrame, orders: DataFrame, order_lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute the balance and credit limit status for every customer number in the inputs."""
    billed_value = when(col("status") != CANCELLED, col("order_value"))
    order_totals = (
        orders.join(compute_order_values(order_lines), "ordernumber", "left")
        .groupBy("customernumber")
        .agg(F.sum(billed_value).alias("ordered"))
    )
    accounts = customers.select(
        "customernumber",
        lit(True).alias("known"),
        to_money("creditlimit").alias("limit"),
    )
    # Aggregating over a union replaces two full outer joins with a single shuffle.
    ledger = accounts.unionByName(order_totals, allowMissingColumns=True).unionByName(
        sum_payments_by_customer(payments), allowMissingColumns=True
    )
    balance = zeroifnull(F.sum("ordered")) - zeroifnull(F.sum("paid"))
    return ledger.groupBy("customernumber").agg(
        (count("known") > 0).alias("known_customer"),
        as_double(F.sum("ordered")).alias("ordered_value"),
        as_double(F.sum("paid")).alias("paid_total"),
        as_double(balance).alias("balance"),
        F.max("limit").cast("double").alias("creditlimit"),
        (balance > F.max("limit")).alias("over_limit"),
    )


def payment_allocation(
    orders: DataFrame, order_lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Allocate positive payments to orders on a first-in, first-out (FIFO) basis.

    To avoid sequential processing, each customer's orders and payments are mapped to intervals of
    their respective cumulative amounts; the allocation is the overlap between two intervals. Every
    overlap begins at the start of an order or payment, so only a running total and a forward fill
    are needed, both of which distribute a large customer across many tasks.
    """
    order_entries = _get_billable_orders(orders, order_lines).select(
        "customernumber",
        lit(True).alias("is_order"),
        col("orderdate").alias("day"),
        "ordernumber",
        col("order_value").alias("amount"),
    )
    payment_entries = payments.filter(col("amount") > 0).select(
        "customernumber",
        lit(False).alias("is_order"),
        col("paymentdate").alias("day"),
        "checknumber",
        to_money("amount").alias("amount"),
    )
    queues = materialize(
        order_entries.unionByName(payment_entries, allowMissingColumns=True)
    )
    return scan_groups(queues, ["customernumber"], _allocate_by_overlap)


def receivables_aging(
    orders: DataFrame, order_lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Split each customer's unpaid order value into aging buckets as of the dataset's latest order.

    Payments settle the oldest orders first, so the unpaid amount at or above a given age is the
    value of orders at least that old minus total payments. This avoids sorting the orders.
    """
    as_of_date = orders.agg(F.max("orderdate")).scalar()
    aged_orders = _get_billable_orders(orders, order_lines).withColumn(
        "age", datediff(as_of_date, "orderdate")
    )
    cumulative_ordered = [
        F.sum(when(col("age") >= min_age, col("order_value"))).alias(bucket)
        for bucket, min_age in AGING_BUCKETS.items()
    ]
    accounts = aged_orders.groupBy("customernumber").agg(*cumulative_ordered)
    accounts = accounts.join(
        sum_payments_by_customer(payments), "customernumber", "left"
    )

    cumulative_due = [
        _clamp_to_zero(col(bucket) - _clamp_to_zero(col("paid")))
        for bucket in AGING_BUCKETS
    ]
    due_by_bucket = [
        as_double(due - older_due).alias(bucket)
        for bucket, due, older_due in zip(
            AGING_BUCKETS, cumulative_due, [lit(0), *cumulative_due]
        )
    ]
    return accounts.filter(cumulative_due[-1] > 0).select(
        "customernumber",
        *reversed(due_by_bucket),
        as_double(cumulative_due[-1]).alias("total_due"),
    )


def _allocate_by_overlap(queues: DataFrame, scan: Scan) -> DataFrame:
    is_order = col("is_order")
    amount = col("amount")
    cumulative = scan.running_totals(
        queues,
        ["day", "ordernumber", "checknumber"],
        owed=when(is_order, amount),
        received=when(~is_order, amount),
    )
    end = when(is_order, col("owed")).otherwise(col("received"))
    interval_pairs = scan.fill_forward(
        cumulative.withColumns({"start": end - amount, "end": end}).drop(
            "owed", "received"
        ),
        ["start", "is_order"],
        order=when(is_order, struct("ordernumber", "day", "end")),
        payment=when(~is_order, struct("checknumber", "day", "end")),
    )
    overlap = least("order.end", "payment.end") - col("start")
    return (
        interval_pairs.dropna(subset=["order", "payment"])
        .filter(overlap > 0)
        .select(
            "customernumber",
            "payment.checknumber",
            "order.ordernumber",
            as_double(overlap).alias("allocated"),
            datediff("payment.day", "order.day").alias("days_to_pay"),
        )
    )


def _get_billable_orders(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return non-cancelled orders with a positive order value."""
    order_values = compute_order_values(order_lines).filter(col("order_value") > 0)
    return orders.filter(col("status") != CANCELLED).join(order_values, "ordernumber")


def _clamp_to_zero(amount: Column) -> Column:
    return greatest(amount, lit(0))
