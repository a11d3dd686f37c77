"""The standard reports over a dataset folder. Each is published to a scratch lake and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.lake import Lake
from tallylake.plans.publish import publish_report
from tallylake.reports import ranking, standard
from tallylake.sources.dataset import source_reader, read_source_tables


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total payments received by customer country."""
    return _publish_to_scratch(spark, data_dir, standard.SALES_BY_COUNTRY)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total payments received per calendar month."""
    return _publish_to_scratch(spark, data_dir, standard.MONTHLY_REVENUE)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total payments to date."""
    return _publish_to_scratch(spark, data_dir, standard.LIFETIME_VALUE)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total order value for each product."""
    return _publish_to_scratch(spark, data_dir, standard.PRODUCT_PERFORMANCE)


def order_fulfillment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with the number of days it took to ship."""
    return _publish_to_scratch(spark, data_dir, standard.ORDER_FULFILLMENT)


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sold products by revenue."""
    return ranking.product_ranking(
        *read_source_tables(spark, data_dir, "orderdetails", "products")
    )


def _publish_to_scratch(
    spark: SparkSession, data_dir: str, report: standard.Report
) -> DataFrame:
    return publish_report(Lake.scratch(spark), report, source_reader(spark, data_dir))
