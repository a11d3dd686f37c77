"""Entry points that run the analytics queries against a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.analytics import (
    customers,
    facts,
    products,
    receivables,
    revenue,
    sales_force,
    shipping,
    sketches,
)
from tallylake.lake import Lake
from tallylake.sources.dataset import read_source_tables


def sales_by_clean_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by normalized country name."""
    return revenue.sales_by_clean_country(
        *read_source_tables(spark, data_dir, "payments", "customers")
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per country, with growth, moving average and year-to-date total."""
    return revenue.revenue_trend(
        *read_source_tables(spark, data_dir, "payments", "customers")
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down yearly cash revenue change by acquisition, churn, expansion and contraction."""
    return revenue.revenue_bridge(*read_source_tables(spark, data_dir, "payments"))


def sales_rollup_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up payments by territory, office and year, with subtotals."""
    tables = read_source_tables(
        spark, data_dir, "payments", "customers", "employees", "offices"
    )
    return revenue.sales_rollup_by_territory(*tables)


def top_products_by_line_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per product line and year."""
    tables = read_source_tables(spark, data_dir, "orderdetails", "orders", "products")
    return products.top_products_by_line_and_year(*tables)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to products by cumulative revenue share."""
    return products.abc_classes(
        *read_source_tables(spark, data_dir, "orderdetails", "products")
    )


def product_line_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross margin and discount per product line and quarter."""
    tables = read_source_tables(spark, data_dir, "orderdetails", "orders", "products")
    return products.product_line_margin(*tables)


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product line's yearly change in ordered value into price, volume and range."""
    tables = read_source_tables(spark, data_dir, "orderdetails", "orders", "products")
    return products.price_volume_bridge(*tables)


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's stock with open orders and recent demand."""
    tables = read_source_tables(spark, data_dir, "products", "orderdetails", "orders")
    return products.stock_cover(*tables)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders."""
    return products.bought_together(
        *read_source_tables(spark, data_dir, "orderdetails")
    )


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress ordered quantity on discount per product line."""
    return products.discount_response(
        *read_source_tables(spark, data_dir, "orderdetails", "products")
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score paying customers on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(*read_source_tables(spark, data_dir, "payments"))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention and cumulative value by month of first payment."""
    return customers.cohort_lifetime_value(
        *read_source_tables(spark, data_dir, "payments")
    )


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate customer accounts and compute each group's combined lifetime value."""
    return customers.duplicate_groups(
        *read_source_tables(spark, data_dir, "customers", "payments")
    )


def customer_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's outstanding balance and check it against the credit limit."""
    tables = read_source_tables(
        spark, data_dir, "customers", "orders", "orderdetails", "payments"
    )
    return receivables.customer_balances(*tables)


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate payments to each customer's oldest unpaid orders first (FIFO)."""
    tables = read_source_tables(spark, data_dir, "orders", "orderdetails", "payments")
    return receivables.payment_allocation(*tables)


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each customer's unpaid order value into aging buckets."""
    tables = read_source_tables(spark, data_dir, "orders", "orderdetails", "payments")
    return receivables.receivables_aging(*tables)


def fulfillment_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipping lead times and on-time performance by country and year."""
    return shipping.service_levels(
        *read_source_tables(spark, data_dir, "orders", "customers")
    )


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog of unshipped orders at the end of each day."""
    return shipping.daily_backlog(
        *read_source_tables(spark, data_dir, "orders", "orderdetails")
    )


def sales_rep_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute performance metrics for sales reps and rank them within each office."""
    table_names = ("employees", "customers", "orders", "orderdetails", "payments")
    return sales_force.rep_performance(
        *read_source_tables(spark, data_dir, *table_names)
    )


def employee_reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve where each employee's reporting chain ends."""
    return sales_force.reporting_chain(
        *read_source_tables(spark, data_dir, "employees")
    )


def manager_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's own sales and rolled-up team sales."""
    tables = read_source_tables(spark, data_dir, "employees", "customers", "payments")
    return sales_force.team_sales(*tables)


def order_line_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the denormalized order line fact table to a scratch lake."""
    table_names = (
        "orderdetails",
        "orders",
        "products",
        "customers",
        "employees",
        "offices",
    )
    fact = facts.order_line_fact(*read_source_tables(spark, data_dir, *table_names))
    return Lake.scratch(spark).presentation.overwrite("order_line_fact", fact)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly buyer sketches per product line and estimate distinct buyers for all periods."""
    tables = read_source_tables(spark, data_dir, "orderdetails", "orders", "products")
    zone = Lake.scratch(spark).presentation
    return sketches.estimate_distinct_buyers(
        zone.overwrite("buyers", sketches.buyer_sketches(*tables))
    )


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per country."""
    tables = read_source_tables(spark, data_dir, "orderdetails", "orders", "customers")
    return sketches.order_value_percentiles(*tables)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent products (heavy hitters) in the order lines."""
    return sketches.best_sellers(*read_source_tables(spark, data_dir, "orderdetails"))
