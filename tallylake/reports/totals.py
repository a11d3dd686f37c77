"""Exact totals per order, product and customer, used as inputs to most analyses.

Pre-aggregating reduces the large tables to one row per key, which avoids skew in downstream joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.money import line_value, to_money


def compute_order_values(order_lines: DataFrame) -> DataFrame:
    """Return ``order_value`` for each order number that has order lines."""
    return order_lines.groupBy("ordernumber").agg(
        F.sum(line_value()).alias("order_value")
    )


def compute_product_revenue(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``revenue`` and ``productname`` for each known product that has order lines."""
    revenue_df = order_lines.groupBy("productcode").agg(
        F.sum(line_value()).alias("revenue")
    )
    return revenue_df.join(products.select("productcode", "productname"), "productcode")


def sum_payments_by_customer(payments: DataFrame) -> DataFrame:
    """Return the total ``paid``, net of refunds, for each customer number that has payments."""
    return payments.groupBy("customernumber").agg(
        F.sum(to_money("amount")).alias("paid")
    )
