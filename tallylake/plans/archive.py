"""Archive: move dormant customers and their related records out of the curated zone."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallylake.concurrency import for_each
from tallylake.lake import Lake
from tallylake.model import CUSTOMERS, ORDER_DETAILS, ORDERS, PAYMENTS, Table
from tallylake.operators.joins import join_dimension
from tallylake.sources import files

log = logging.getLogger(__name__)

ARCHIVED_TABLES = (CUSTOMERS, ORDERS, ORDER_DETAILS, PAYMENTS)


def find_dormant_customers(
    orders: DataFrame, payments: DataFrame, cutoff: date
) -> DataFrame:
    """Return each ``customernumber`` whose most recent order or payment is before ``cutoff``."""
    activity = orders.select("customernumber", "orderdate").union(
        payments.select("customernumber", "paymentdate")
    )
    last_seen = activity.groupBy("customernumber").agg(
        F.max("orderdate").alias("last_seen")
    )
    return last_seen.filter(col("last_seen") < cutoff).select("customernumber").dropna()


def archive_dormant(lake: Lake, cutoff: date) -> None:
    """Move dormant customers and their orders, order lines and payments to the archive.

    The keys to archive are persisted first, since recomputing them after a partial run would give a
    different set. All four archive tables are written before any curated rows are deleted. If a
    previous run was interrupted, it is resumed instead. Every step is idempotent.
    """
    spark = lake.spark
    state = lake.state_zone("archive")
    in_progress_marker = f"{state.folder}/_under_way"
    lake.curated.restore(*(table.name for table in ARCHIVED_TABLES))
    if not files.read_text(spark, in_progress_marker):
        orders = lake.curated.table(ORDERS.name)
        payments = lake.curated.table(PAYMENTS.name)
        dormant_customers = state.overwrite(
            "customernumber", find_dormant_customers(orders, payments, cutoff)
        )
        dormant_orders = join_dimension(
            orders.select("ordernumber", "customernumber"),
            dormant_customers,
            "customernumber",
        )
        state.overwrite("ordernumber", dormant_orders.select("ordernumber"))
        files.write_text(spark, in_progress_marker, cutoff.isoformat())

    def filter_curated(table: Table, how: str) -> DataFrame:
        key = "ordernumber" if table is ORDER_DETAILS else "customernumber"
        df = lake.curated.table(table.name)
        return join_dimension(df, state.read(key), key, how).select(*df.columns)

    def copy_to_archive(table: Table) -> None:
        dormant_df = filter_curated(table, "left_semi")
        lake.archive.restore(table.name)
        if lake.archive.is_declared(table.name):
            archived_df = lake.archive.table(table.name).select(*dormant_df.columns)
            lake.archive.append(table.name, dormant_df.exceptAll(archived_df))
        else:
            lake.archive.overwrite(table.name, dormant_df)

    def delete_from_curated(table: Table) -> None:
        lake.curated.rewrite(table.name, filter_curated(table, "left_anti"))
        log.info("archived dormant rows of %s", table.name)

    for_each(spark, ARCHIVED_TABLES, copy_to_archive)
    if not state.read("customernumber").isEmpty():
        for_each(spark, ARCHIVED_TABLES, delete_from_curated)
    files.write_text(spark, in_progress_marker)
