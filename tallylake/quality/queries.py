"""Data quality checks over a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.lake import Lake
from tallylake.model import CUSTOMERS, ORDERS
from tallylake.operators.schema import Lineage
from tallylake.plans.curate import CurationRun
from tallylake.plans.extract import extract_tables, require_all_landed
from tallylake.plans.publish import publish_reports
from tallylake.quality import (
    integrity,
    landed,
    payments,
    profile,
    reconcile,
    runs,
    screening,
)
from tallylake.reports.standard import ORDER_FULFILLMENT, REPORTS
from tallylake.sources import deliveries
from tallylake.sources.dataset import read_table, source_reader, read_source_tables


def landing_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between each delivered file and its table's declared schema."""
    return landed.detect_header_drift(read_table(spark, data_dir, "landing_files"))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null primary keys in the delivered files."""
    records_df = deliveries.records(read_table(spark, data_dir, "landing_files"))
    return landed.primary_key_violations(records_df)


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered values that violate a not-null, length, type or range rule."""
    records_df = deliveries.records(read_table(spark, data_dir, "landing_files"))
    return landed.column_rule_violations(records_df)


def check_landed_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the delivered files, before curation coerces null keys to 0."""
    records_df = deliveries.records(read_table(spark, data_dir, "landing_files"))
    return landed.foreign_key_violations(records_df)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned values in the eight foreign keys of the source tables."""
    return integrity.foreign_key_violations(source_reader(spark, data_dir))


def check_order_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with inconsistent dates or status, or with no order lines."""
    return integrity.inconsistent_orders(
        *read_source_tables(spark, data_dir, "orders", "orderdetails")
    )


def quarantine_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid payments, quarantine the rest, and return each record's validation result."""
    return payments.quarantine_payments(
        Lake.scratch(spark),
        read_table(spark, data_dir, "landing_payments"),
        read_table(spark, data_dir, "src_customers"),
        Lineage(),
    )


def screen_landed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered records that satisfy all constraints and count rejections by reason."""
    deliveries_df = read_table(spark, data_dir, "landing_files")
    return screening.validate_deliveries(Lake.scratch(spark), deliveries_df, Lineage())


def suspected_double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate payments made under different check numbers."""
    return payments.suspected_double_payments(
        read_table(spark, data_dir, "src_payments")
    )


def suspected_mistyped_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that are ten times, or a tenth of, one of the customer's order values."""
    source_dfs = read_source_tables(
        spark, data_dir, "payments", "orders", "orderdetails"
    )
    return payments.suspected_mistyped_payments(*source_dfs)


def audit_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, duplicates and timing for each run that appended customers or orders."""
    load_tables = {CUSTOMERS: "customer_loads", ORDERS: "order_loads"}
    return runs.build_run_history(
        {t: read_table(spark, data_dir, name) for t, name in load_tables.items()}
    )


def profile_customer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the customer string columns for nulls, padding and most frequent values."""
    return profile.profile_text_columns(read_table(spark, data_dir, "src_customers"))


def verify_curated_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and curate the source tables as a refresh does, then count differences from the source.

    A healthy run shows only ``unchanged``, ``empty_to_null`` and ``null_to_zero``.
    """
    lake = Lake.scratch(spark)
    read_source = source_reader(spark, data_dir)
    require_all_landed(extract_tables(lake, read_source))
    CurationRun(lake).curate_snapshots()
    return reconcile.compare_copies(read_source, lake.curated.table)


def reconcile_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four financial reports and reconcile their totals with the source tables."""
    lake = Lake.scratch(spark)
    read_source = source_reader(spark, data_dir)
    publish_reports(
        lake, [r for r in REPORTS if r is not ORDER_FULFILLMENT], read_source
    )
    return reconcile.reconcile_reports(read_source, lake.presentation.table)
