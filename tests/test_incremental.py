"""Tests for incremental merges: idempotency, out-of-order batches and failure recovery."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tallylake.incremental import orders, queries
from tallylake.incremental.payments import PaymentLedger
from tallylake.sources.dataset import SCHEMAS, read_table
from tallylake.sources.partitioned import IdRanges
from tests.support import assert_matches_definition, bag, get_file_mtimes, create_df

EXPECTED_MERGED_ROWS = {("2024-02", 1, 20.0): 1, ("2024-03", 2, 16.5): 1}


def delivery(spark, day: int, *records):
    landed_at = datetime(2025, 1, day, tzinfo=timezone.utc)
    rows = [(day * 100 + i, *record, landed_at) for i, record in enumerate(records)]
    return create_df(spark, SCHEMAS["landing_payments"], rows)


@pytest.fixture
def ledger(spark, lake) -> PaymentLedger:
    initial_rows = [
        (1, "A", date(2024, 1, 5), Decimal(10)),
        (1, "B", date(2024, 2, 5), Decimal(20)),
    ]
    payment_ledger = PaymentLedger(lake)
    payment_ledger.create(create_df(spark, SCHEMAS["src_payments"], initial_rows))
    return payment_ledger


@pytest.fixture
def corrections(spark):
    """Return a delivery with one update, one insert and one synthetic invalid record.

    The update moves January's only payment to March.
    """
    updated = ("1.0", "A", "2024-03-01", "11")
    inserted = ("2", "A", "2024-03-02", "5.5")
    return delivery(spark, 20, updated, inserted, ("1", "B", "?", "9"))


def test_correction_empties_month_and_persists_after_stale_and_replayed_merges(
    spark, lake, ledger, corrections
):
    february_mtimes = get_file_mtimes(f"{ledger.payments.path}/year_month=2024-02")
    ledger.merge(corrections, "second")
    assert bag(ledger.report()) == EXPECTED_MERGED_ROWS

    ledger.merge(delivery(spark, 10, ("1", "A", "2024-04-01", "99")), "first")
    ledger.merge(corrections, "second")
    assert bag(ledger.report()) == EXPECTED_MERGED_ROWS
    assert (
        get_file_mtimes(f"{ledger.payments.path}/year_month=2024-02") == february_mtimes
    )
    quarantined_df = lake.quarantine.table("late_payments").select(
        "paymentdate", "delivery"
    )
    assert bag(quarantined_df) == {("?", "second"): 1}


def test_unchanged_record_skips_rewrite_and_supersedes_older_correction(spark, ledger):
    before = get_file_mtimes(ledger.payments.path), bag(ledger.report())
    ledger.merge(delivery(spark, 20, ("1", "A", "2024-01-05", "10")), "second")
    ledger.merge(delivery(spark, 10, ("1", "A", "2024-04-01", "99")), "first")
    assert (get_file_mtimes(ledger.payments.path), bag(ledger.report())) == before


def test_correction_updates_null_payment_date(spark, lake):
    ledger = PaymentLedger(lake)
    initial_rows = [(1, "A", None, Decimal(10)), (1, "B", None, Decimal(20))]
    ledger.create(create_df(spark, SCHEMAS["src_payments"], initial_rows))
    ledger.merge(delivery(spark, 10, ("1", "A", "2024-04-01", "10")), "first")
    ledger.merge(delivery(spark, 11, ("1", "C", "2024-04-02", "5")), "second")

    assert bag(ledger.report()) == {(None, 1, 20.0): 1, ("2024-04", 2, 15.0): 1}


@pytest.mark.parametrize("report_lost", [False, True])
def test_merge_retry_recovers_from_failure_before_report_write(
    lake, ledger, corrections, monkeypatch, report_lost
):
    def simulate_crash(_):
        report_dir = Path(
            lake.presentation.path("monthly_payments").removeprefix("file:")
        )
        for path in report_dir.iterdir() if report_lost else []:
            path.unlink()
        raise RuntimeError("power cut")

    monkeypatch.setattr(ledger, "_restate", simulate_crash)
    with pytest.raises(RuntimeError, match="power cut"):
        ledger.merge(corrections, "second")

    restarted_ledger = PaymentLedger(lake)
    restarted_ledger.merge(corrections, "second")
    assert bag(restarted_ledger.report()) == EXPECTED_MERGED_ROWS


def test_order_upsert_handles_out_of_order_and_replayed_batches(
    spark, lake, awkward_dir
):
    source_df = read_table(spark, awkward_dir, "src_orders")
    loads_df = read_table(spark, awkward_dir, "order_loads").drop("source")
    older_batch, newer_batch = orders.split_into_batches(loads_df, 2)
    table = orders.current_orders(lake.curated, IdRanges(width=5))
    table.create(source_df.withColumn("ingest_ts", lit(None).cast("timestamp")))
    for batch in (newer_batch, older_batch, older_batch):
        table.upsert(batch)

    merged_df = orders.with_change_type(table.read(), source_df)
    assert_matches_definition(merged_df, queries.upsert_orders, awkward_dir)


def test_deduplication_rewrites_only_partitions_with_duplicates(
    spark, lake, awkward_dir
):
    table = orders.write_by_load_date(
        lake.curated, read_table(spark, awkward_dir, "order_loads")
    )
    before = get_file_mtimes(table.path)
    deduplicated_dates = orders.deduplicate_load_partitions(table)
    after = get_file_mtimes(table.path)

    rewritten_partitions = {
        name.split("/")[0] for name, _ in before.items() ^ after.items()
    }
    assert rewritten_partitions == {f"load_date={day}" for day in deduplicated_dates}
    assert deduplicated_dates and before.items() & after.items()
    assert (
        orders.deduplicate_load_partitions(table) == []
        and get_file_mtimes(table.path) == after
    )
