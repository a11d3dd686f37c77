"""Sales force analytics: rep performance, reporting hierarchy and team sales rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tallylake.functions.money import as_double
from tallylake.operators import hierarchy
from tallylake.operators.ordered import Scan, scan_groups
from tallylake.reports.totals import compute_order_values, sum_payments_by_customer
from tallylake.workspace import materialize


def rep_performance(
    employees: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    order_lines: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Compute customer count, order count, ordered value and payments received per sales rep.

    Reps are ranked by payments received within each office. Orders and payments are each
    pre-aggregated to one row per customer to avoid join fan-out.
    """
    order_totals = (
        orders.join(compute_order_values(order_lines), "ordernumber", "left")
        .groupBy("customernumber")
        .agg(count("*").alias("orders"), F.sum("order_value").alias("ordered"))
    )
    rep_metrics = (
        _select_customer_reps(customers)
        .join(order_totals, "customernumber", "left")
        .join(sum_payments_by_customer(payments), "customernumber", "left")
        .groupBy("employeenumber")
        .agg(
            count("*").alias("customer_count"),
            zeroifnull(F.sum("orders")).alias("order_count"),
            as_double(F.sum("ordered")).alias("ordered_value"),
            zeroifnull(F.sum("paid")).alias("total_sales"),
        )
    )
    staff = employees.select("employeenumber", "officecode").join(
        rep_metrics, "employeenumber"
    )
    ranked = scan_groups(materialize(staff), ["officecode"], _rank_in_office)
    return ranked.withColumn("total_sales", as_double("total_sales"))


def reporting_chain(employees: DataFrame) -> DataFrame:
    """Resolve where each reporting chain ends: ``top``, ``missing_manager`` or ``cycle``."""
    chains = hierarchy.resolve_roots(_select_manager_edges(employees))
    return chains.replace(hierarchy.BROKEN, "missing_manager", "ending").select(
        col("node").alias("employeenumber"),
        col("ending").alias("chain_end"),
        col("root").alias("top_employeenumber"),
        col("depth").cast("int").alias("chain_depth"),
    )


def team_sales(
    employees: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute each employee's own sales and rolled-up team size and sales, including themselves."""
    own_sales = (
        sum_payments_by_customer(payments)
        .join(_select_customer_reps(customers), "customernumber")
        .groupBy(col("employeenumber").alias("node"))
        .agg(F.sum("paid").alias("value"))
    )
    nodes = _select_manager_edges(employees).join(own_sales, "node", "left")
    return hierarchy.subtree_totals(
        nodes.withColumn("value", zeroifnull("value"))
    ).select(
        col("node").alias("employeenumber"),
        as_double("value").alias("own_sales"),
        col("size").alias("team_size"),
        as_double("total").alias("team_sales"),
    )


def _rank_in_office(staff: DataFrame, scan: Scan) -> DataFrame:
    return scan.rank_descending(
        staff, "office_rank", "total_sales", row_id="employeenumber"
    )


def _select_customer_reps(customers: DataFrame) -> DataFrame:
    return customers.selectExpr(
        "customernumber", "salesrepemployeenumber AS employeenumber"
    )


def _select_manager_edges(employees: DataFrame) -> DataFrame:
    return employees.select("employeenumber", "reportsto").toDF("node", "parent")
