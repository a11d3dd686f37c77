"""Streaming queries over a dataset directory.

Each query processes all available data in a scratch lake and returns its output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.lake import Lake
from tallylake.model import ORDERS
from tallylake.sources.dataset import read_table, stream_table
from tallylake.streaming import curation, orders, payments
from tallylake.streaming.runtime import finish


def stream_curate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate order files as they arrive in the landing zone."""
    lake = Lake.scratch(spark)
    landing_files = stream_table(spark, data_dir, "landing_files")
    finish(*curation.curate_deliveries(lake, landing_files, ORDERS))
    return lake.curated.table(curation.streamed_table_name(ORDERS))


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue from the payment stream, including late-arriving records."""
    lake = Lake.scratch(spark)
    finish(
        payments.track_monthly_revenue(
            lake, stream_table(spark, data_dir, "landing_payments")
        )
    )
    return lake.presentation.table(payments.MONTHLY_REVENUE)


def stream_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by country from the payment stream, deduplicating redelivered records."""
    lake = Lake.scratch(spark)
    payment_stream = stream_table(spark, data_dir, "landing_payments")
    customers = read_table(spark, data_dir, "src_customers")
    finish(payments.track_sales_by_country(lake, payment_stream, customers))
    return lake.presentation.table(payments.SALES_BY_COUNTRY)


def stream_customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer lifetime value from source payments and subsequent streamed corrections."""
    lake = Lake.scratch(spark)
    initial_payments = read_table(spark, data_dir, "src_payments")
    payment_stream = stream_table(spark, data_dir, "landing_payments")
    finish(payments.track_lifetime_value(lake, initial_payments, payment_stream))
    return payments.lifetime_value_report(lake).read()


def stream_landing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor late and invalid payment records in sliding 24-hour windows."""
    lake = Lake.scratch(spark)
    finish(
        payments.monitor_landing(
            lake, stream_table(spark, data_dir, "landing_payments")
        )
    )
    return lake.presentation.table(payments.LANDING_MONITOR)


def stream_order_fulfillment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order's current status and fulfillment time from the nightly loads."""
    lake = Lake.scratch(spark)
    finish(orders.track_fulfillment(lake, stream_table(spark, data_dir, "order_loads")))
    return orders.fulfillment_report(lake).read()


def stream_unpaid_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments with no payment from the customer in the following 30 days."""
    lake = Lake.scratch(spark)
    streams = [
        stream_table(spark, data_dir, name) for name in ("src_orders", "src_payments")
    ]
    finish(orders.flag_unpaid_shipments(lake, *streams))
    return lake.presentation.table(orders.UNPAID_SHIPMENTS).drop("period")
