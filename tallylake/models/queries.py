"""Run the models on a dataset directory, holding out 2024 for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallylake.models import (
    customer_value,
    forecast,
    late_shipment,
    recommend,
    segments,
)
from tallylake.sources.dataset import read_source_tables

HOLDOUT_START_DATE = date(2024, 1, 1)


def forecast_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twelve months of forecast, baseline and actual revenue for each country."""
    tables = read_source_tables(spark, data_dir, "payments", "customers")
    return forecast.forecast_monthly_revenue(*tables, HOLDOUT_START_DATE)


def predict_late_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-shipment probability and actual outcome for each holdout order."""
    tables = read_source_tables(spark, data_dir, "orders", "orderdetails", "customers")
    return late_shipment.predict_late_shipment(*tables, HOLDOUT_START_DATE)


def predict_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual payment total for the holdout year."""
    tables = read_source_tables(spark, data_dir, "payments")
    return customer_value.predict_customer_value(*tables, HOLDOUT_START_DATE)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster paying customers into five segments by recency, frequency and monetary value."""
    return segments.customer_segments(*read_source_tables(spark, data_dir, "payments"))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products that each customer has not ordered yet."""
    tables = read_source_tables(spark, data_dir, "orderdetails", "orders", "products")
    return recommend.recommend_products(*tables, HOLDOUT_START_DATE)
