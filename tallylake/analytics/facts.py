"""Denormalized order line fact table that analysts can query without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallylake.functions.money import line_value
from tallylake.operators.joins import HotKeys, join_dimension
from tallylake.workspace import materialize

_SALES_REP_COLUMN = "salesrepemployeenumber"


def order_line_fact(
    order_lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    offices: DataFrame,
) -> DataFrame:
    """Enrich every order line with order, product, customer, sales rep and office attributes.

    Unmatched foreign keys produce nulls. The smaller dimensions are joined to each other first, so
    the order lines go through only two joins.
    """
    reps = join_dimension(
        employees.select(col("employeenumber").alias(_SALES_REP_COLUMN), "officecode"),
        offices.select("officecode", "territory"),
        "officecode",
        "left",
    )
    customer_dim = materialize(
        join_dimension(
            customers.select("customernumber", "country", _SALES_REP_COLUMN),
            reps,
            _SALES_REP_COLUMN,
            "left",
        )
    )
    order_headers = orders.select(
        "ordernumber", "orderdate", "status", "customernumber"
    )
    order_headers = join_dimension(
        order_headers, customer_dim, "customernumber", "left"
    )

    lines = order_lines.select(
        "ordernumber", "productcode", "quantityordered", "priceeach"
    )
    product_dim = products.select("productcode", "productline", "buyprice")
    hot_keys = HotKeys(lines, "productcode", "ordernumber")
    lines_with_cost = join_dimension(
        lines, product_dim, "productcode", "left", skewed_like=hot_keys
    )
    return join_dimension(
        lines_with_cost, order_headers, "ordernumber", "left", skewed_like=hot_keys
    ).select(
        "ordernumber",
        "productcode",
        "quantityordered",
        line_value().cast("double").alias("revenue"),
        "orderdate",
        "status",
        "customernumber",
        "productline",
        line_value("buyprice").cast("double").alias("line_cost"),
        "country",
        _SALES_REP_COLUMN,
        "officecode",
        "territory",
    )
