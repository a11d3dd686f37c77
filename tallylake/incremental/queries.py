"""Incremental jobs over a dataset directory. Jobs that write tables use a scratch lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallylake.incremental import orders, payments, snapshots
from tallylake.lake import Lake
from tallylake.model import CUSTOMERS
from tallylake.sources.dataset import read_table
from tallylake.workspace import materialize

TRACKED_CUSTOMER_COLUMNS = ("country", "salesrepemployeenumber", "creditlimit")


def compact_appended_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the appended customer snapshots into a catalog table with one row per customer."""
    loads = read_table(spark, data_dir, "customer_loads")
    compacted = snapshots.compact_snapshots(loads, CUSTOMERS.primary_key)
    return Lake.scratch(spark).curated.overwrite(CUSTOMERS.name, compacted)


def customer_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers inserted, updated and deleted by each run."""
    return snapshots.diff_snapshots(
        read_table(spark, data_dir, "customer_loads"), CUSTOMERS.primary_key
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each customer's country, sales rep and credit limit."""
    loads = read_table(spark, data_dir, "customer_loads")
    history = snapshots.build_scd2_history(
        loads, CUSTOMERS.primary_key, TRACKED_CUSTOMER_COLUMNS
    )
    return Lake.scratch(spark).curated.overwrite("customer_history", history)


def sales_by_country_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly payments by the customer's country as of the payment date."""
    return snapshots.sales_by_country_as_of(
        read_table(spark, data_dir, "src_payments"),
        read_table(spark, data_dir, "customer_loads"),
    )


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the nightly loads into the source orders in batches and add each row's change type."""
    source = read_table(spark, data_dir, "src_orders")
    table = orders.current_orders(Lake.scratch(spark).curated)
    table.create(source.withColumn("ingest_ts", lit(None).cast("timestamp")))
    for batch in orders.split_into_batches(
        read_table(spark, data_dir, "order_loads"), count=3
    ):
        table.upsert(batch.drop("source"))
    return orders.with_change_type(table.read(), source)


def replace_load_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order loads partitioned by date, deduplicate reruns and summarize each partition."""
    loads = read_table(spark, data_dir, "order_loads")
    table = orders.write_by_load_date(Lake.scratch(spark).curated, loads)
    return orders.summarize_load_partitions(
        table, replaced=orders.deduplicate_load_partitions(table)
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order status transitions between consecutive loads."""
    return orders.status_transitions(read_table(spark, data_dir, "order_loads"))


def merge_late_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late payments into the source payments and compare monthly reports before and after."""
    ledger = payments.PaymentLedger(Lake.scratch(spark))
    ledger.create(read_table(spark, data_dir, "src_payments"))
    report_before = materialize(ledger.report())
    ledger.merge(
        read_table(spark, data_dir, "landing_payments"), delivery="landing_payments"
    )
    return payments.compare_monthly_reports(report_before, ledger.report())
