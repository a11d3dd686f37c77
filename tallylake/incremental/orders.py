"""Upsert nightly order loads, deduplicate reruns and track status transitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    isnull,
    lag,
    struct,
    unix_micros,
    when,
)

from tallylake.functions.dates import hours_between, utc_date
from tallylake.model import ORDERS
from tallylake.operators.versions import get_latest_per_key
from tallylake.sources.catalog import Zone
from tallylake.sources.partitioned import IdRanges, KeyedTable, PartitionedTable

CURRENT_ORDERS = "current_orders"


def current_orders(zone: Zone, ranges: IdRanges = IdRanges()) -> KeyedTable:
    """Return the upsert target for order loads, with one row per order.

    The row with the latest ``ingest_ts`` is kept, so batches can be replayed or arrive out of
    order. A null ``ingest_ts`` is treated as older than any load.
    """
    return KeyedTable(
        zone,
        CURRENT_ORDERS,
        ORDERS.primary_key,
        lambda versions: get_latest_per_key(
            versions, ORDERS.primary_key, ["ingest_ts"]
        ),
        ranges,
    )


def merge_order_loads(zone: Zone, loads: DataFrame) -> None:
    """Upsert ``loads`` into the current orders, initialized from the zone's ``orders`` table."""
    table = current_orders(zone)
    columns = [*ORDERS.columns, "ingest_ts"]
    if not table.exists():
        table.create(zone.read(ORDERS.name).select(*columns))
    table.upsert(loads.select(*columns))


def split_into_batches(loads: DataFrame, count: int) -> list[DataFrame]:
    """Split ``loads`` into at most ``count`` batches covering equal ``ingest_ts`` intervals."""
    ingest_micros = unix_micros("ingest_ts")
    min_micros, max_micros = loads.agg(
        F.min(ingest_micros), F.max(ingest_micros)
    ).first()
    if min_micros is None:
        return []
    interval_micros = (max_micros - min_micros) // count + 1
    return [
        loads.filter(f"ingest_ts >= timestamp_micros({start})").filter(
            f"ingest_ts < timestamp_micros({start + interval_micros})"
        )
        for start in range(min_micros, max_micros + 1, interval_micros)
    ]


def with_change_type(merged: DataFrame, original: DataFrame) -> DataFrame:
    """Label each order as ``inserted``, ``updated`` or ``unchanged`` relative to ``original``."""
    before = original.select("ordernumber", struct(*ORDERS.columns).alias("before"))
    change_type = (
        when(isnull("before"), "inserted")
        .when(struct(*ORDERS.columns) == col("before"), "unchanged")
        .otherwise("updated")
    )
    labelled = merged.join(before, "ordernumber", "left").withColumn(
        "change_type", change_type
    )
    return labelled.drop("before")


def write_by_load_date(zone: Zone, loads: DataFrame) -> PartitionedTable:
    """Write ``loads`` to the ``order_loads`` table, partitioned by UTC ingestion date."""
    table = PartitionedTable(zone, "order_loads", "load_date")
    table.create(loads.withColumn("load_date", utc_date("ingest_ts")))
    return table


def deduplicate_load_partitions(table: PartitionedTable) -> list[date]:
    """Keep only the latest run's distinct rows on dates with multiple runs; return those dates.

    Only those partitions are rewritten, and the driver collects just one timestamp for each.
    """
    ingest_micros = unix_micros("ingest_ts")
    run_bounds = [
        F.min(ingest_micros).alias("first_run"),
        F.max(ingest_micros).alias("last_run"),
    ]
    bounds_by_date = table.read().groupBy("load_date").agg(*run_bounds)
    last_runs = dict(
        bounds_by_date.filter("first_run < last_run").drop("first_run").collect()
    )
    deduplicated = (
        table.read(last_runs)
        .filter(ingest_micros.isin(list(last_runs.values())))
        .distinct()
    )
    table.replace(last_runs, table.clustered(deduplicated))
    return sorted(last_runs)


def summarize_load_partitions(
    table: PartitionedTable, replaced: list[date]
) -> DataFrame:
    """Return the row count, order count and latest ingestion time for each load date."""
    by_date = table.read().groupBy("load_date")
    return by_date.agg(
        col("load_date").isin(replaced).alias("replaced"),
        F.count("*").alias("row_count"),
        count_distinct("ordernumber").alias("order_count"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )


def status_transitions(loads: DataFrame) -> DataFrame:
    """Count order status transitions and measure the hours spent in the previous status.

    Consecutive loads with the same status are collapsed into one period. Rows are deduplicated
    first, so each window partition has at most one row per run.
    """
    history = (
        loads.select("ordernumber", "ingest_ts", "status")
        .dropna(subset=["status"])
        .distinct()
    )
    window = Window.partitionBy("ordernumber").orderBy("ingest_ts")
    status_changes = history.withColumn(
        "from_status", lag("status").over(window)
    ).filter(~col("from_status").eqNullSafe(col("status")))
    return (
        status_changes.withColumn(
            "hours", hours_between(lag("ingest_ts").over(window), "ingest_ts")
        )
        .dropna(subset=["from_status"])
        .groupBy("from_status", col("status").alias("to_status"))
        .agg(
            F.count("*").alias("transitions"),
            count_distinct("ordernumber").alias("order_count"),
            avg("hours").alias("avg_hours"),
            F.max("hours").alias("max_hours"),
        )
    )
