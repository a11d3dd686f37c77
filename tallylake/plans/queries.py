"""Batch jobs over a dataset directory. Each runs in a scratch lake and returns its output."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampType

from tallylake import model
from tallylake.concurrency import for_each
from tallylake.lake import Lake
from tallylake.operators.schema import Coercion, Lineage, enforce_schema
from tallylake.plans import inventory
from tallylake.plans.archive import ARCHIVED_TABLES, archive_dormant
from tallylake.plans.curate import CurationRun
from tallylake.plans.extract import extract_tables, require_all_landed
from tallylake.plans.publish import publish_reports
from tallylake.plans.refresh import Refresh
from tallylake.plans.reload import reload_tables
from tallylake.reports.standard import LIFETIME_VALUE, ORDER_FULFILLMENT
from tallylake.sources.dataset import read_table, source_reader
from tallylake.sources.deliveries import table_records

# Queries that return lineage columns use a fixed timestamp to keep their results deterministic.
FIXED_LINEAGE = Lineage(datetime(2025, 4, 1, tzinfo=timezone.utc))

DORMANT_SINCE = date(2023, 1, 1)

CUSTOMER_SERVICE_SQL = """
SELECT clv.customernumber,
       clv.customer_lifetime_value,
       coalesce(served.order_count, 0) AS order_count,
       coalesce(served.unshipped_orders, 0) AS unshipped_orders,
       served.avg_fulfillment_days
FROM clv
LEFT JOIN (
    SELECT customernumber,
           count(*) AS order_count,
           count_if(fulfillment_days IS NULL) AS unshipped_orders,
           avg(fulfillment_days) AS avg_fulfillment_days
    FROM order_fulfillment
    GROUP BY customernumber
) served USING (customernumber)
"""


def extract_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the eight source tables as CSV, then read them back and profile each column."""
    lake = Lake.scratch(spark)
    require_all_landed(extract_tables(lake, source_reader(spark, data_dir)))
    return inventory.profile_landed_columns(lake)


def scan_landing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all delivered product records as raw strings, mapped to columns by file header."""
    deliveries_df = read_table(spark, data_dir, "landing_files")
    records_df = table_records(deliveries_df, model.PRODUCTS, include_rejected=True)
    return records_df.select("file_id", *model.PRODUCTS.columns)


def curate_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the delivered files of all eight tables and return control totals for each column."""
    lake = Lake.scratch(spark)
    rejected_df = CurationRun(lake).curate_deliveries(
        read_table(spark, data_dir, "landing_files")
    )
    return inventory.profile_curated_columns(lake, rejected_df)


def curate_customers_keep_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate delivered customers, keeping numeric nulls so a missing sales rep is not set to 0."""
    return _curate_delivered(
        spark, data_dir, model.CUSTOMERS, Coercion(keep_null_numbers=True)
    )


def curate_orders_null_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate delivered orders, filling null strings with ``"None"`` as some consumers expect."""
    return _curate_delivered(
        spark, data_dir, model.ORDERS, Coercion(null_string="None")
    )


def curate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate delivered payments, coercing invalid numbers to 0 and invalid dates to null."""
    landed_df = read_table(spark, data_dir, "landing_payments")
    curation = CurationRun(Lake.scratch(spark), FIXED_LINEAGE)
    return curation.curate_rows(model.PAYMENTS, landed_df, keep=["record_id"])


def curate_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered payment date as a UTC timestamp, or null if it is malformed."""
    landed_df = read_table(spark, data_dir, "landing_payments")
    schema = StructType([StructField("paid_at", TimestampType())])
    return enforce_schema(
        landed_df.withColumnRenamed("paymentdate", "paid_at"),
        schema,
        keep=["record_id"],
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, curate and publish all tables, then return the row counts in each layer."""
    lake = Lake.scratch(spark)
    landed_counts = Refresh(lake, source_reader(spark, data_dir)).run()
    return inventory.summarize_stored_tables(lake, landed_counts)


def archive_dormant_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive dormant customers, then summarize the curated and archive zones."""
    lake = Lake.scratch(spark)
    read_source = source_reader(spark, data_dir)
    for_each(
        spark,
        ARCHIVED_TABLES,
        lambda t: lake.curated.overwrite(t.name, read_source(t.name)),
    )
    archive_dormant(lake, DORMANT_SINCE)
    return inventory.summarize_archived_tables(lake)


def reload_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed copies of the source tables, reload them in place, and profile each column."""
    zone = Lake.scratch(spark).source
    read_source = source_reader(spark, data_dir)
    reload_tables(zone, read_source)
    reload_tables(zone, read_source)
    return inventory.profile_typed_columns(zone)


def sql_over_published_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the published reports with SQL for each paying customer's fulfillment metrics."""
    lake = Lake.scratch(spark)
    publish_reports(
        lake, [LIFETIME_VALUE, ORDER_FULFILLMENT], source_reader(spark, data_dir)
    )
    return lake.presentation.sql(CUSTOMER_SERVICE_SQL)


def _curate_delivered(
    spark: SparkSession, data_dir: str, table: model.Table, coercion: Coercion
) -> DataFrame:
    lake = Lake.scratch(spark)
    deliveries_df = read_table(spark, data_dir, "landing_files")
    CurationRun(lake, FIXED_LINEAGE, coercion).curate_deliveries(deliveries_df, [table])
    return lake.curated.table(table.name)
