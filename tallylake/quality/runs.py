"""Audit the ingestion runs appended to tables to detect late, low-volume or retried runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lag, lit

from tallylake.functions.dates import hours_between
from tallylake.functions.money import safe_divide
from tallylake.model import Table
from tallylake.operators.summary import union_all


def build_run_history(
    loads: Mapping[Table, DataFrame], baseline_runs: int = 7
) -> DataFrame:
    """Return row, duplicate and new-key counts and hours since the previous run, per table and run.

    ``volume_ratio`` is the row count divided by the mean of the preceding ``baseline_runs`` runs.
    Duplicates are aggregated first, so no window partition has more rows than there are runs.
    """
    run_window = Window.partitionBy("table_name").orderBy("ingest_ts")
    avg_row_count = avg("row_count").over(run_window.rowsBetween(-baseline_runs, -1))
    return union_all(
        _count_rows_per_run(table, df) for table, df in loads.items()
    ).withColumns(
        {
            "hours_since_previous": hours_between(
                lag("ingest_ts").over(run_window), "ingest_ts"
            ),
            "volume_ratio": safe_divide("row_count", avg_row_count),
        }
    )


def _count_rows_per_run(table: Table, loads: DataFrame) -> DataFrame:
    first_seen = F.min("ingest_ts").over(Window.partitionBy(*table.primary_key))
    return (
        loads.groupBy(*table.primary_key, "ingest_ts")
        .count()
        .withColumn("is_new", col("ingest_ts") == first_seen)
        .groupBy(lit(table.name).alias("table_name"), "ingest_ts")
        .agg(
            F.sum("count").alias("row_count"),
            (F.sum("count") - count("*")).alias("repeated_rows"),
            count_if("is_new").alias("new_keys"),
        )
    )
