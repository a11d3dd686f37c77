"""Streaming jobs that track order fulfillment and flag unpaid shipments."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_add,
    expr,
    floor,
    isnotnull,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallylake import workspace
from tallylake.lake import Lake
from tallylake.model import CANCELLED, ORDERS
from tallylake.operators.joins import join_dimension
from tallylake.operators.versions import get_latest_per_key
from tallylake.reports.standard import order_fulfillment
from tallylake.sources import files
from tallylake.sources.partitioned import IdRanges, KeyedTable, PartitionedTable
from tallylake.streaming.runtime import start_foreach_batch

FULFILLMENT = "live_order_fulfillment"
UNPAID_SHIPMENTS = "unpaid_shipments"


def fulfillment_report(lake: Lake, ranges: IdRanges = IdRanges()) -> KeyedTable:
    """Return the report table maintained by :func:`track_fulfillment`.

    It holds the latest version of each order and the time the order was first seen.
    """

    def get_latest_orders(loads: DataFrame) -> DataFrame:
        first_seen = F.min("first_seen")
        return get_latest_per_key(
            loads, ORDERS.primary_key, ["ingest_ts"], first_seen=first_seen
        )

    return KeyedTable(
        lake.presentation, FULFILLMENT, ORDERS.primary_key, get_latest_orders, ranges
    )


def track_fulfillment(
    lake: Lake,
    loads: DataFrame,
    ranges: IdRanges = IdRanges(),
    every: str | None = None,
) -> StreamingQuery:
    """Upsert order loads, which may be duplicated or out of order, into the fulfillment report.

    The report is the only state. A late-arriving load may move ``first_seen`` earlier but never
    overwrites a newer version.
    """
    updates = order_fulfillment(loads).select(
        *ORDERS.columns,
        "fulfillment_days",
        col("ingest_ts").alias("first_seen"),
        "ingest_ts",
    )
    return start_foreach_batch(
        updates, lake, FULFILLMENT, every, fulfillment_report(lake, ranges).upsert
    )


def flag_unpaid_shipments(
    lake: Lake,
    orders: DataFrame,
    payments: DataFrame,
    grace_days: int = 30,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of shipments with no customer payment within ``grace_days`` after shipping.

    A shipment is flagged once the latest payment date reaches its due date. Neither stream is in
    date order, so a late-arriving payment may retract a flag, which a watermarked join cannot do.
    The state holds each customer's payment dates and the uncleared shipments. Like the output, both
    are partitioned by ``period``, and a batch reads and rewrites only the periods near its own
    dates. Cleared shipments are never re-evaluated.
    """
    shipments = orders.filter(
        isnotnull("shippeddate") & (col("status") != CANCELLED)
    ).select(
        "ordernumber",
        "customernumber",
        "shippeddate",
        date_add("shippeddate", grace_days).alias("due_date"),
    )
    events = shipments.unionByName(
        payments.select("customernumber", "paymentdate", "amount"),
        allowMissingColumns=True,
    )
    state = lake.state_zone(UNPAID_SHIPMENTS)
    uncleared = PartitionedTable(state, "uncleared", "period")
    flagged = PartitionedTable(lake.presentation, UNPAID_SHIPMENTS, "period")
    high_water_mark_file = f"{lake.state(UNPAID_SHIPMENTS)}/last_payment_day"

    def update_uncleared(candidates: DataFrame, periods: set[int]) -> None:
        if uncleared.exists():
            candidates = candidates.unionByName(uncleared.read(periods)).distinct()
        period_filter = col("period").isin(
            [*periods, *(period + 1 for period in periods)]
        )
        unpaid = _find_unpaid_shipments(
            candidates, state.table("receipts").filter(period_filter)
        )
        uncleared.replace(periods, unpaid.hint("rebalance", "period"))

    def update_flagged(periods: set[int], batch_max_day: int | None) -> None:
        """Recompute ``periods`` and any that fell due since the last payment high-water mark."""
        prev_max_day = json.loads(
            files.read_text(lake.spark, high_water_mark_file) or "-Infinity"
        )
        max_day = (
            prev_max_day if batch_max_day is None else max(prev_max_day, batch_max_day)
        )
        period_days = grace_days + 1
        first_due_day = {
            p: p * period_days + grace_days for p in map(int, uncleared.partitions())
        }
        newly_due = {
            p
            for p, day in first_due_day.items()
            if prev_max_day < min(max_day, day + grace_days)
        }
        stale = {
            p
            for p in periods | newly_due
            if p in first_due_day and first_due_day[p] <= max_day
        }
        flagged.replace(
            stale, uncleared.read(stale).filter(unix_date("due_date") <= max_day)
        )
        files.write_text(lake.spark, high_water_mark_file, json.dumps(max_day))

    def process_batch(batch: DataFrame) -> None:
        period = _grace_period_bucket(
            coalesce("paymentdate", "shippeddate"), grace_days
        )
        with workspace.temporary_folder(lake.spark) as folder:
            batch, metrics = workspace.store(
                batch.withColumn("period", period),
                folder,
                shipped_in=collect_set(when(isnotnull("shippeddate"), col("period"))),
                paid_in=collect_set(when(col("amount") > 0, col("period"))),
                last_day=F.max(unix_date("paymentdate")),
            )
            # Receipts are only queried for min/max dates, so duplicates from a replay are harmless.
            state.append("receipts", _aggregate_payment_dates(batch), ["period"])
            periods = {
                *metrics["shipped_in"],
                *metrics["paid_in"],
                *(p - 1 for p in metrics["paid_in"]),
            }
            update_uncleared(
                batch.dropna(subset="shippeddate").select(*shipments.columns, "period"),
                periods,
            )
        update_flagged(periods, metrics["last_day"])

    return start_foreach_batch(events, lake, UNPAID_SHIPMENTS, every, process_batch)


def _grace_period_bucket(day: Column, grace_days: int) -> Column:
    """Bucket dates into periods one grace window long, so a window overlaps at most two periods."""
    return floor(unix_date(day) / (grace_days + 1))


def _aggregate_payment_dates(events: DataFrame) -> DataFrame:
    """Return the first and last dates with a positive payment per customer and period."""
    payments = events.filter((col("amount") > 0) & isnotnull("paymentdate"))
    return payments.groupBy("customernumber", "period").agg(
        F.min("paymentdate").alias("first_paid"),
        F.max("paymentdate").alias("last_paid"),
    )


def _find_unpaid_shipments(shipments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return shipments with no payment in their grace window, using a many-to-one equi-join.

    A window covers the end of one period and the start of the next. It contains a payment if and
    only if the first period's last payment or the next period's first payment falls inside it.
    """
    same_period = receipts.select("customernumber", "period", "last_paid")
    next_period = receipts.select(
        "customernumber", (col("period") - 1).alias("period"), "first_paid"
    )
    payment_bounds = (
        same_period.unionByName(next_period, allowMissingColumns=True)
        .groupBy("customernumber", "period")
        .agg(
            F.max("last_paid").alias("last_paid"),
            F.min("first_paid").alias("first_paid"),
        )
    )
    is_cleared = expr("last_paid >= shippeddate OR first_paid <= due_date")
    return (
        join_dimension(shipments, payment_bounds, ["customernumber", "period"], "left")
        .filter(~is_cleared.eqNullSafe(True))
        .select(*shipments.columns)
    )
