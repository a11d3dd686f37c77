"""Transformations for tables to which every run appends a full snapshot.

A *run* is a distinct ``ingest_ts``. It contains one version of each key, though a retried write may
have duplicated that row. Duplicates are removed by aggregation before any window function, so the
window partition for a key never has more rows than there have been runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    stack,
    struct,
    when,
    year,
)

from tallylake.functions.dates import utc_date
from tallylake.functions.money import as_double, to_money
from tallylake.operators.joins import join_dimension
from tallylake.operators.schema import LINEAGE_COLUMNS
from tallylake.operators.versions import get_latest_per_key
from tallylake.workspace import materialize


def compact_snapshots(loads: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest row per key, with its run count and whether it is in the latest run.

    Joining to the result no longer multiplies sums by the number of runs.
    """
    latest_run_ts = loads.agg(F.max("ingest_ts")).scalar()
    run_count = size(collect_set("ingest_ts")).cast("long")
    latest_rows = get_latest_per_key(
        loads, key_cols, ["ingest_ts"], run_count=run_count
    )
    return latest_rows.withColumn("in_latest_run", col("ingest_ts") == latest_run_ts)


def diff_snapshots(loads: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive runs.

    A key that reappears after a gap counts as a new insert. ``changed_columns`` lists the columns
    an update changed. The comparison is null-safe and excludes lineage columns.
    """
    compare_cols = [
        name for name in loads.columns if name not in (*key_cols, *LINEAGE_COLUMNS)
    ]
    changed_names = [
        when(~col("now")[name].eqNullSafe(col("before")[name]), name)
        for name in compare_cols
    ]
    update_label = when(col("now") != col("before"), "updated")
    upsert_label = when(col("held_before"), update_label).when(
        isnotnull("previous_run"), "inserted"
    )
    change_events = stack(
        lit(2),
        col("ingest_ts"),
        upsert_label,
        when(col("held_before"), concat_ws(",", *changed_names)),
        col("next_run"),
        when(isnotnull("next_run") & ~col("held_after"), "deleted"),
        lit(None),
    )
    return (
        _with_adjacent_snapshots(loads, key_cols, compare_cols)
        .select(
            *key_cols,
            change_events.alias("ingest_ts", "change_type", "changed_columns"),
        )
        .dropna(subset=["change_type"])
        .select("ingest_ts", *key_cols, "change_type", "changed_columns")
    )


def build_scd2_history(
    loads: DataFrame, key_cols: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one SCD Type 2 row per key and span of consecutive runs with equal ``tracked_cols``.

    A version is valid from its first run up to, but not including, the run after its last one.
    A version is also closed when its key is missing from a run.
    """
    key_window = Window.partitionBy(*key_cols).orderBy("ingest_ts")
    is_new_version = ~(col("held_before") & (col("now") == col("before")))
    return (
        _with_adjacent_snapshots(loads, key_cols, tracked_cols)
        .withColumn(
            "version_number", count_if(is_new_version).over(key_window).cast("int")
        )
        .select(*key_cols, "version_number", "now.*", "ingest_ts", "next_run")
        .groupBy(*key_cols, "version_number", *tracked_cols)
        .agg(
            F.min("ingest_ts").alias("valid_from"),
            max_by("next_run", "ingest_ts").alias("valid_to"),
        )
        .withColumn("is_current", isnull("valid_to"))
    )


def sales_by_country_as_of(payments: DataFrame, customer_loads: DataFrame) -> DataFrame:
    """Sum yearly payments by customer country as of the payment date, so past totals stay stable.

    A payment that predates all of its customer's loads uses the earliest one; payments with no load
    are dropped. Loads and payments are pre-aggregated per customer and day, so the forward-fill
    window is bounded by the number of days, however many payments one customer has.
    """
    country_snapshots = customer_loads.select(
        "customernumber",
        utc_date("ingest_ts").alias("day"),
        struct("ingest_ts", "country").alias("load"),
    )
    daily_loads = country_snapshots.groupBy("customernumber", "day").agg(
        F.min("load").alias("first_load"), F.max("load").alias("last_load")
    )
    daily_payments = payments.groupBy(
        "customernumber", col("paymentdate").alias("day")
    ).agg(count("*").alias("payments"), F.sum(to_money("amount")).alias("paid"))

    running_window = Window.partitionBy("customernumber").orderBy("day")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    effective_load = coalesce(
        F.max("last_load").over(running_window), F.min("first_load").over(full_window)
    )
    return (
        daily_payments.unionByName(daily_loads, allowMissingColumns=True)
        .withColumn("load", effective_load)
        .dropna(subset=["payments", "load"])
        .groupBy(year("day").alias("payment_year"), "load.country")
        .agg(
            F.sum("payments").alias("payment_count"),
            as_double(F.sum("paid")).alias("total_sales"),
        )
    )


def _with_adjacent_snapshots(
    loads: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return, per key and run, the current (``now``) and previous (``before``) ``value_cols``, the
    adjacent runs, and whether the key is present in those runs."""
    key_window = Window.partitionBy(*key_cols).orderBy("ingest_ts")
    versions = loads.select(
        *key_cols, "ingest_ts", struct(*value_cols).alias("now")
    ).distinct()
    versions = versions.withColumns(
        {
            "before": lag("now").over(key_window),
            "last_held": lag("ingest_ts").over(key_window),
            "next_held": lead("ingest_ts").over(key_window),
        }
    )
    return join_dimension(
        versions, _get_adjacent_runs(loads), "ingest_ts", skewed_like=loads
    ).withColumns(
        {
            "held_before": (col("last_held") == col("previous_run")).eqNullSafe(True),
            "held_after": (col("next_held") == col("next_run")).eqNullSafe(True),
        }
    )


def _get_adjacent_runs(loads: DataFrame) -> DataFrame:
    """Return each run's timestamp with those of the previous and next runs."""
    runs = loads.agg(sort_array(collect_set("ingest_ts")).alias("runs"))
    return materialize(
        runs.select("runs", posexplode("runs").alias("run", "ingest_ts")).select(
            "ingest_ts",
            get("runs", col("run") - 1).alias("previous_run"),
            get("runs", col("run") + 1).alias("next_run"),
        )
    )
