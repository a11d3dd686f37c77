"""Tests for the streaming jobs, covering out-of-order micro-batches and crash recovery."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tallylake.model import ORDERS, PAYMENTS
from tallylake.sources.dataset import SCHEMAS, read_table, stream_table
from tallylake.sources.deliveries import read_folder, rejected_files
from tallylake.sources.partitioned import IdRanges
from tallylake.streaming import curation, orders, payments, queries
from tallylake.streaming.runtime import finish, start_foreach_batch
from tallylake.streaming.state import Journal
from tests.support import (
    arrow_table,
    assert_matches_definition,
    bag,
    get_file_mtimes,
    create_df,
    settings,
    work_done,
)

BATCH_COUNT = 3
RANGES = IdRanges(width=20)


@pytest.fixture
def run_with_crash(spark, lake, awkward_dir, tmp_path):
    """Run two batches, delete the last checkpoint commit to force a replay, then run a third."""

    def write_batch(table: str, batch_id: int) -> None:
        rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
        indices = Random(0).sample(range(len(rows)), len(rows))
        folder = tmp_path / "feed" / f"{table}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            rows.take(indices[batch_id::BATCH_COUNT]), folder / f"{batch_id}.parquet"
        )

    def simulate_crash() -> None:
        for commits_dir in Path(lake.root.removeprefix("file:")).rglob("commits"):
            for commit_file in [commits_dir / "1", commits_dir / ".1.crc"]:
                commit_file.unlink()
        for zone in (lake.curated, lake.presentation):
            spark.sql(f"DROP DATABASE IF EXISTS {zone.database} CASCADE")

    def run(start_job, *tables: str) -> None:
        def process_batches(*batch_ids: int) -> None:
            for table in tables:
                for batch_id in batch_ids:
                    write_batch(table, batch_id)
            started = start_job(
                *(stream_table(spark, str(tmp_path / "feed"), t, 1) for t in tables)
            )
            finish(*(started if isinstance(started, list) else [started]))

        with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            process_batches(0, 1)
            simulate_crash()
            process_batches(2)

    return run


def test_files_are_curated_or_rejected_exactly_once(
    spark, lake, awkward_dir, run_with_crash
):
    run_with_crash(
        lambda files: curation.curate_deliveries(lake, files, ORDERS), "landing_files"
    )

    table_name = curation.streamed_table_name(ORDERS)
    rejected_df = rejected_files(
        read_table(spark, awkward_dir, "landing_files"), [ORDERS]
    )
    quarantined_ids = bag(lake.quarantine.read(table_name).select("file_id"))
    assert quarantined_ids == bag(rejected_df.select("file_id")) != {}
    curated_df = lake.curated.read(table_name)
    assert_matches_definition(
        curated_df, queries.stream_curate_landing_files, awkward_dir
    )


def test_new_files_are_ingested_incrementally(spark, lake, tmp_path):
    input_dir = tmp_path / "inbox"
    (input_dir / "payments").mkdir(parents=True)
    for customer in (1, 2):
        text = f"customernumber,checknumber,paymentdate,amount\n{customer},A,2025-01-09,5\n"
        (input_dir / "payments" / f"{customer}.csv").write_text(text)
        files = read_folder(spark, str(input_dir), as_stream=True)
        finish(*curation.curate_deliveries(lake, files, PAYMENTS))

    curated_df = lake.curated.read(curation.streamed_table_name(PAYMENTS))
    assert bag(curated_df.select("customernumber")) == {(1,): 1, (2,): 1}


def test_monthly_revenue(lake, awkward_dir, run_with_crash):
    run_with_crash(
        lambda stream: payments.track_monthly_revenue(lake, stream), "landing_payments"
    )
    report = lake.presentation.table(payments.MONTHLY_REVENUE)
    assert_matches_definition(report, queries.stream_monthly_revenue, awkward_dir)


def test_landing_monitor(lake, awkward_dir, run_with_crash):
    run_with_crash(
        lambda stream: payments.monitor_landing(lake, stream), "landing_payments"
    )
    report = lake.presentation.table(payments.LANDING_MONITOR)
    assert_matches_definition(report, queries.stream_landing_monitor, awkward_dir)


def test_sales_by_country(spark, lake, awkward_dir, run_with_crash):
    customers = read_table(spark, awkward_dir, "src_customers")
    run_with_crash(
        lambda stream: payments.track_sales_by_country(lake, stream, customers),
        "landing_payments",
    )
    report = lake.presentation.table(payments.SALES_BY_COUNTRY)
    assert_matches_definition(report, queries.stream_sales_by_country, awkward_dir)


def test_sales_by_country_with_empty_customers_table(
    spark, lake, awkward_dir, empty_dir
):
    stream = stream_table(spark, awkward_dir, "landing_payments")
    customers = read_table(spark, empty_dir, "src_customers")
    finish(payments.track_sales_by_country(lake, stream, customers))
    assert lake.presentation.table(payments.SALES_BY_COUNTRY).isEmpty()


def test_lifetime_value(spark, lake, awkward_dir, run_with_crash):
    initial_payments = read_table(spark, awkward_dir, "src_payments")
    run_with_crash(
        lambda stream: payments.track_lifetime_value(
            lake, initial_payments, stream, RANGES
        ),
        "landing_payments",
    )
    report = payments.lifetime_value_report(lake, RANGES).read()
    assert_matches_definition(
        report, queries.stream_customer_lifetime_value, awkward_dir
    )


def test_correcting_extreme_amounts_preserves_precision_and_state_is_append_only(
    spark, lake, tmp_path
):
    initial_payments = create_df(
        spark, SCHEMAS["src_payments"], [(1, "A", None, Decimal("0.10"))]
    )
    folder = tmp_path / "feed" / "landing_payments.parquet"
    folder.mkdir(parents=True)
    # These amounts are synthetic.
    batches = [{"B": "1e300", "C": "1e20", "D": "0.005"}, {"B": "1", "C": "2"}]
    mtimes_by_batch = []
    for day, amounts in enumerate(batches, start=1):
        landed_at = datetime(2025, 1, day, tzinfo=timezone.utc)
        records = [
            (day, "1", check, None, amount, landed_at)
            for check, amount in amounts.items()
        ]
        pq.write_table(
            arrow_table(SCHEMAS["landing_payments"], records), folder / f"{day}.parquet"
        )
        stream = stream_table(spark, str(folder.parent), "landing_payments")
        finish(payments.track_lifetime_value(lake, initial_payments, stream))
        mtimes_by_batch.append(
            get_file_mtimes(f"{lake.state(payments.LIFETIME_VALUE)}/bookings")
        )

    assert payments.lifetime_value_report(lake).read().collect() == [
        (1, 4, pytest.approx(3.105))
    ]
    assert mtimes_by_batch[0].items() < mtimes_by_batch[1].items()


def test_order_fulfillment(lake, awkward_dir, run_with_crash):
    run_with_crash(
        lambda stream: orders.track_fulfillment(lake, stream, RANGES), "order_loads"
    )
    report = orders.fulfillment_report(lake, RANGES).read()
    assert_matches_definition(report, queries.stream_order_fulfillment, awkward_dir)


def test_unpaid_shipments(lake, awkward_dir, run_with_crash):
    run_with_crash(
        lambda *streams: orders.flag_unpaid_shipments(lake, *streams),
        "src_orders",
        "src_payments",
    )
    report = lake.presentation.table(orders.UNPAID_SHIPMENTS).drop("period")
    assert_matches_definition(report, queries.stream_unpaid_shipments, awkward_dir)


def feed(folder: Path, table: str, batch_id: int, rows: list) -> None:
    (folder / f"{table}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(SCHEMAS[table], rows),
        folder / f"{table}.parquet/{batch_id}.parquet",
    )


def test_small_batch_has_bounded_shuffle_and_writes_with_large_history(
    spark, lake, tmp_path
):
    history = spark.range(50_000).selectExpr(
        "id % 200 AS customernumber",
        "hex(id) AS checknumber",
        "null AS paymentdate",
        "1 AS amount",
    )

    def process_batch(batch_id: int, check: str, amount: str) -> None:
        landed_at = datetime(2025, 1, 1, tzinfo=timezone.utc)
        feed(
            tmp_path,
            "landing_payments",
            batch_id,
            [(batch_id, "7", check, None, amount, landed_at)],
        )
        stream = stream_table(spark, str(tmp_path), "landing_payments")
        finish(payments.track_lifetime_value(lake, history, stream, RANGES))

    process_batch(0, "new", "5")
    with work_done(spark) as metrics:
        process_batch(1, "7", "3")

    assert metrics["shuffled"] < 30 and 0 < metrics["wrote"] < 3 * RANGES.width
    assert (7, 251, 257) in bag(payments.lifetime_value_report(lake).read())


def test_late_payment_updates_only_affected_periods_and_clears_unpaid_flag(
    spark, lake, tmp_path
):
    days = [date(2020, 1, 1) + timedelta(n // 10) for n in range(10_000)]
    shipped_orders = [
        (n, day, day, day, "Shipped", None, n) for n, day in enumerate(days)
    ]
    feed(tmp_path, "src_orders", 0, shipped_orders)

    def process_batch(batch_id: int, rows: list[tuple[int, date]]) -> None:
        feed(
            tmp_path,
            "src_payments",
            batch_id,
            [(n, "A", day, Decimal(1)) for n, day in rows],
        )
        streams = [
            stream_table(spark, str(tmp_path), t)
            for t in ("src_orders", "src_payments")
        ]
        finish(orders.flag_unpaid_shipments(lake, *streams))

    def get_unpaid_order_ids() -> set[int]:
        return {row[0] for row in bag(lake.presentation.table(orders.UNPAID_SHIPMENTS))}

    process_batch(0, list(enumerate(days))[:9_000:2])
    assert get_unpaid_order_ids() == set(range(1, 8_700, 2))
    with work_done(spark) as metrics:
        process_batch(1, [(4_001, days[4_001])])
    assert metrics["shuffled"] < 2_500 and 0 < metrics["wrote"] < 700
    process_batch(2, [(-1, days[-1])])
    assert get_unpaid_order_ids() == {*range(1, 9_000, 2), *range(9_000, 9_700)} - {
        4_001
    }


@pytest.mark.parametrize("first", [Journal.OPENING, 0])
def test_journal_stores_and_compacts_each_batch_once(spark, lake, first):
    journal = Journal(lake, "job", "rows", "id", gather_every=2)
    for batch_id in sorted([*range(first, 7), 3, 4]):
        journal.record(batch_id, spark.range(1).coalesce(1))
        assert bag(journal.read(batch_id)) == {
            (0, n): 1 for n in range(first, batch_id + 1)
        }

    folders = {
        name.split("/")[0] for name in get_file_mtimes(f"{lake.state('job')}/rows")
    }
    assert len(list(filter(str.isdigit, folders))) == 4
    assert spark.read.parquet(f"{lake.state('job')}/rows/gathered-*").count() == 6


def test_query_failure_stops_other_running_queries(spark, lake, awkward_dir):
    def fail_batch(_):
        raise RuntimeError("power cut")

    stream = stream_table(spark, awkward_dir, "order_loads")
    healthy_query = start_foreach_batch(
        stream, lake, "endless", "1 second", lambda _: None
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        finish(
            healthy_query,
            start_foreach_batch(stream, lake, "failing", "1 second", fail_batch),
        )
    assert not healthy_query.isActive


def test_missing_input_path_raises_error(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_table(spark, str(tmp_path), "order_loads")
