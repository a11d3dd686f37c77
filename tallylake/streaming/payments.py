"""Streaming jobs that update the payment reports from delivered payment records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tallylake import workspace
from tallylake.functions.dates import utc_date
from tallylake.functions.money import (
    MONEY_SUM_TYPE,
    merge_money_sums,
    is_exact,
    exceeds_exact_limit,
    sum_money,
    total,
)
from tallylake.incremental.payments import to_initial_payments
from tallylake.lake import Lake
from tallylake.model import PAYMENTS
from tallylake.operators.schema import enforce_schema
from tallylake.operators.versions import get_latest_per_key
from tallylake.quality.payments import DELIVERY_ORDER, cast_payments
from tallylake.reports.standard import monthly_payments
from tallylake.sources.partitioned import IdRanges, KeyedTable
from tallylake.streaming.runtime import (
    start,
    start_deduplicated_stream,
    start_report_stream,
)
from tallylake.streaming.state import DoubleBufferedTable, Journal

MONTHLY_REVENUE = "live_monthly_revenue"
SALES_BY_COUNTRY = "live_sales_by_country"
LIFETIME_VALUE = "live_clv"
LANDING_MONITOR = "landing_monitor"

_CUSTOMER_KEY = "customernumber"
_JOURNAL_COLUMNS = (*PAYMENTS.primary_key, *DELIVERY_ORDER, "amount")


def track_monthly_revenue(
    lake: Lake, raw_payments: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply the batch monthly payments report to the stream.

    Records are not deduplicated, and the state holds one row per month.
    """
    totals = monthly_payments(enforce_schema(raw_payments, PAYMENTS.curated_schema))
    return start_report_stream(totals, lake, MONTHLY_REVENUE, every)


def monitor_landing(
    lake: Lake,
    raw_payments: DataFrame,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
    late_after_days: int = 7,
    every: str | None = None,
) -> StreamingQuery:
    """Count late payments, and values that curation would zero or null, per arrival-time window."""
    delay_days = datediff(utc_date("landed_at"), "paymentdate")
    counts = {
        "record_count": F.count("*"),
        "bad_customers": count_if(isnull("customernumber")),
        "bad_amounts": count_if(isnull("amount")),
        "bad_dates": count_if(isnull("paymentdate")),
        "late_payments": count_if(delay_days > late_after_days),
    }
    windowed_counts = (
        cast_payments(raw_payments)
        .groupBy(window("landed_at", window_duration, slide_duration))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select(col("window.start").alias("window_start"), *counts)
    )
    return start_report_stream(windowed_counts, lake, LANDING_MONITOR, every)


def track_sales_by_country(
    lake: Lake, raw_payments: DataFrame, customers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Aggregate payments by country, deduplicating records that are identical after casting.

    Deduplication state never expires, so only unseen payments are processed. They are aggregated
    per customer before the join to ``customers``, then added to the running totals.
    """
    countries = customers.select("customernumber", "country")
    totals = DoubleBufferedTable(lake, SALES_BY_COUNTRY, "totals")

    def aggregate_by_country(df: DataFrame) -> DataFrame:
        payment_count = F.sum("payment_count").alias("payment_count")
        return df.groupBy("country").agg(
            payment_count, merge_money_sums("paid").alias("paid")
        )

    def process_batch(payments: DataFrame, batch_id: int) -> None:
        by_customer = payments.groupBy("customernumber").agg(
            F.count("*").alias("payment_count"), sum_money("amount").alias("paid")
        )
        with_country = by_customer.join(countries, "customernumber").drop(
            "customernumber"
        )
        report = totals.advance(batch_id, with_country, aggregate_by_country).select(
            "country", "payment_count", total("paid").alias("total_sales")
        )
        lake.presentation.overwrite(SALES_BY_COUNTRY, report)

    typed = enforce_schema(raw_payments, PAYMENTS.curated_schema)
    return start_deduplicated_stream(
        typed, lake, SALES_BY_COUNTRY, every, process_batch
    )


def lifetime_value_report(lake: Lake, ranges: IdRanges = IdRanges()) -> KeyedTable:
    """Return the report table maintained by :func:`track_lifetime_value`."""
    return KeyedTable(
        lake.presentation, LIFETIME_VALUE, ["customernumber"], ranges=ranges
    )


def track_lifetime_value(
    lake: Lake,
    initial_payments: DataFrame,
    raw_payments: DataFrame,
    ranges: IdRanges = IdRanges(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain customer lifetime values from ``initial_payments`` and a payment stream.

    Streamed payments may be new, resent or corrected, and are recorded in an append-only journal.
    A correction records the new amount and reverses the old one to avoid double counting. Only the
    current batch's entries are aggregated and added to the running totals, which store their last
    batch id so that replays are idempotent.
    """
    journal = Journal(lake, LIFETIME_VALUE, "bookings", _CUSTOMER_KEY)
    totals = KeyedTable(
        lake.state_zone(LIFETIME_VALUE), "tallies", [_CUSTOMER_KEY], ranges=ranges
    )
    report = lifetime_value_report(lake, ranges)

    def process_batch(payments: DataFrame, batch_id: int) -> None:
        partitioning = totals.ranges()
        with workspace.temporary_folder(lake.spark) as folder:
            affected_ranges = collect_set(partitioning.of(_CUSTOMER_KEY))
            incoming, metrics = workspace.store(
                payments, f"{folder}/arrived", ranges=affected_ranges
            )
            range_filter = partitioning.covering(_CUSTOMER_KEY, metrics["ranges"])
            history = journal.read(batch_id - 1).filter(range_filter)
            deltas = _aggregate_journal_entries(
                journal.record(batch_id, _build_journal_entries(incoming, history))
            )
            existing = totals.read(metrics["ranges"]).join(
                deltas, _CUSTOMER_KEY, "left_semi"
            )
            updated, _ = workspace.store(
                _merge_totals_idempotently(existing, deltas), f"{folder}/updated"
            )
            totals.upsert(updated)
            report.upsert(
                _compute_lifetime_values(
                    updated, journal.read(batch_id).filter(range_filter)
                )
            )

    if not report.exists():
        entries = to_initial_payments(initial_payments).selectExpr(
            *_JOURNAL_COLUMNS, "1 AS sign"
        )
        entries = journal.record(Journal.OPENING, entries)
        totals.create(_aggregate_journal_entries(entries))
        report.create(_compute_lifetime_values(totals.read(), entries))
    valid_payments = cast_payments(raw_payments).select(*_JOURNAL_COLUMNS).dropna()
    return start(
        valid_payments.writeStream.foreachBatch(process_batch),
        lake,
        LIFETIME_VALUE,
        every,
    )


def _build_journal_entries(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Build an entry for each new or updated payment, plus a reversal of any previous version."""
    key = list(PAYMENTS.primary_key)
    version = struct(*DELIVERY_ORDER, "amount")
    existing = history.join(incoming.select(*key).distinct(), key, "left_semi")
    changed = (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            F.max(version).alias("new"),
            F.max(when(isnotnull("sign"), version)).alias("old"),
        )
        .filter("new IS DISTINCT FROM old")
    )
    entries = changed.selectExpr(*key, "stack(2, new, 1, old, -1) AS (version, sign)")
    return entries.dropna(subset=["version"]).select(*key, "version.*", "sign")


def _aggregate_journal_entries(entries: DataFrame) -> DataFrame:
    """Return each customer's payment count and total, net of reversals.

    Amounts too large to sum exactly are counted but excluded from the total.
    """
    amount = when(is_exact("amount"), col("amount")).otherwise(0)
    exact_entries = entries.withColumn("amount", amount)
    return exact_entries.groupBy(_CUSTOMER_KEY).agg(
        F.sum("sign").alias("payment_count"),
        sum_money("amount", times="sign").cast(MONEY_SUM_TYPE).alias("paid"),
        F.max("batch").alias("batch"),
    )


def _merge_totals_idempotently(existing: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add ``deltas`` to each customer's existing totals, unless the batch was already applied."""
    combined = existing.withColumn("is_stored", lit(True)).unionByName(
        deltas.withColumn("is_stored", lit(False))
    )
    deduplicated = get_latest_per_key(combined, [_CUSTOMER_KEY, "batch"], ["is_stored"])
    return deduplicated.groupBy(_CUSTOMER_KEY).agg(
        F.sum("payment_count").alias("payment_count"),
        merge_money_sums("paid").alias("paid"),
        F.max("batch").alias("batch"),
    )


def _compute_lifetime_values(totals: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute each customer's lifetime value: the running total plus unreversed oversized amounts.

    An oversized amount, such as a mistyped 1e300, must cancel against its reversal first or smaller
    amounts would be lost to floating-point rounding, so it is kept out of the running totals. Such
    entries are rare, so the scan for them skips almost all data.
    """
    oversized = (
        entries.filter(exceeds_exact_limit("amount"))
        .groupBy(_CUSTOMER_KEY, "amount")
        .sum("sign")
    )
    net_amount = F.sum(col("amount") * col("sum(sign)")).alias("outsized")
    return totals.join(
        oversized.groupBy(_CUSTOMER_KEY).agg(net_amount), _CUSTOMER_KEY, "left"
    ).select(
        _CUSTOMER_KEY,
        "payment_count",
        (total("paid") + zeroifnull("outsized")).alias("customer_lifetime_value"),
    )
