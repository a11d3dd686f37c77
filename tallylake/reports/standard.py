"""The five reports that every refresh publishes.

The first three measure payments received and the fourth measures order value, so their totals may
differ. None filters on order status, and strings are grouped without normalization. They accept
both source and curated tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, datediff

from tallylake.functions.dates import month_label, month_number
from tallylake.functions.money import merge_money_sums, sum_money, total


def aggregate_customer_payments(payments: DataFrame) -> DataFrame:
    """Return the partial aggregate ``paid`` for each customer number that has payments."""
    return payments.groupBy("customernumber").agg(sum_money("amount").alias("paid"))


def sales_by_country(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum payments by customer country, dropping payments with no matching customer.

    Payments are pre-aggregated to one row per customer to avoid skew in the join.
    """
    customer_payments = aggregate_customer_payments(payments)
    return (
        customer_payments.join(
            customers.select("customernumber", "country"), "customernumber"
        )
        .groupBy("country")
        .agg(total(merge_money_sums("paid")).alias("total_sales"))
    )


def monthly_payments(payments: DataFrame) -> DataFrame:
    """Count and sum payments for each month that has any. Null dates group under a null month."""
    return (
        payments.groupBy(month_number("paymentdate").alias("month"))
        .agg(
            count("*").alias("payment_count"),
            total(sum_money("amount")).alias("monthly_revenue"),
        )
        .select(
            month_label("month").alias("year_month"), "payment_count", "monthly_revenue"
        )
    )


def monthly_revenue(payments: DataFrame) -> DataFrame:
    """Sum payments per calendar month. Months without payments are omitted."""
    return monthly_payments(payments).drop("payment_count")


def customer_lifetime_value(payments: DataFrame) -> DataFrame:
    """Sum each customer's payments to date, net of refunds, with no forecasting or discounting."""
    lifetime_value = total("paid").alias("customer_lifetime_value")
    return aggregate_customer_payments(payments).select(
        "customernumber", lifetime_value
    )


def product_performance(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sum order value for each known product that has order lines, including cancelled orders."""
    order_value = sum_money("priceeach", times="quantityordered")
    return (
        order_lines.groupBy("productcode")
        .agg(order_value.alias("ordered"))
        .join(products.select("productcode", "productname"), "productcode")
        .groupBy("productcode", "productname")
        .agg(total(merge_money_sums("ordered")).alias("total_revenue"))
    )


def order_fulfillment(orders: DataFrame) -> DataFrame:
    """Add ``fulfillment_days``: signed days from order date to ship date, or null if unshipped."""
    return orders.withColumn("fulfillment_days", datediff("shippeddate", "orderdate"))


@dataclass(frozen=True)
class Report:
    """A published report: its table name, input tables and measure column."""

    name: str
    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    measure: str

    def build(self, read_table: Callable[[str], DataFrame]) -> DataFrame:
        """Compute the report, reading only the tables that it needs."""
        return self.compute(*map(read_table, self.inputs))


SALES_BY_COUNTRY = Report(
    "sales_by_country", sales_by_country, ("payments", "customers"), "total_sales"
)
MONTHLY_REVENUE = Report(
    "monthly_revenue", monthly_revenue, ("payments",), "monthly_revenue"
)
LIFETIME_VALUE = Report(
    "clv", customer_lifetime_value, ("payments",), "customer_lifetime_value"
)
PRODUCT_PERFORMANCE = Report(
    "product_perf", product_performance, ("orderdetails", "products"), "total_revenue"
)
ORDER_FULFILLMENT = Report(
    "order_fulfillment", order_fulfillment, ("orders",), "fulfillment_days"
)

REPORTS = (
    SALES_BY_COUNTRY,
    MONTHLY_REVENUE,
    LIFETIME_VALUE,
    PRODUCT_PERFORMANCE,
    ORDER_FULFILLMENT,
)
