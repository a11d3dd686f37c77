"""End-to-end tests for the batch jobs, covering reruns, failures and restarts."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import assert_true, col, isnull, lit

from tallylake import Lake, Lineage, model
from tallylake.analytics.receivables import payment_allocation
from tallylake.plans import inventory
from tallylake.plans.curate import CurationRun
from tallylake.plans.extract import ExtractError, extract_tables
from tallylake.plans.publish import PublishError, publish_report, publish_reports
from tallylake.plans.queries import full_refresh
from tallylake.plans.refresh import Refresh, get_latest_run_time
from tallylake.quality.reconcile import compare_copies, reconcile_reports
from tallylake.reports.standard import (
    LIFETIME_VALUE,
    ORDER_FULFILLMENT,
    REPORTS,
    SALES_BY_COUNTRY,
)
from tallylake.sources.dataset import source_reader
from tests.support import (
    bag,
    get_file_mtimes,
    create_df,
    physical_plan,
    settings,
    supplied,
    work_done,
)


@pytest.fixture(scope="module")
def source(spark):
    return source_reader(spark, supplied("sf0.001"))


@pytest.fixture(scope="module")
def unbroken(spark, source, tmp_path_factory) -> Lake:
    root = str(tmp_path_factory.mktemp("unbroken"))
    lake = Lake(
        spark, root, name="unbroken", landing_prefix="raw", curated_prefix="typed/v1"
    )
    Refresh(lake, source).run()
    return lake


@pytest.fixture(scope="module")
def odd_refresh(spark, tmp_path_factory) -> Refresh:
    """A completed refresh of synthetic data with null keys, duplicates and four empty tables."""
    payment = {"customernumber": 1, "checknumber": "A", "amount": Decimal("0.10")}
    rows_by_table = {
        "customers": [{"customernumber": 1, "country": "Peru"}] * 2 + [{"country": ""}],
        "orders": [{"ordernumber": 7, "comments": 'a "b",\n\nc'}] * 1_000 + [{}],
        "orderdetails": [{}] * 2,
        "payments": [payment] * 3_000 + [{"amount": Decimal("5.00")}, {}],
    }

    def read_source(table: str):
        return create_df(
            spark,
            model.TABLES_BY_NAME[table].source_schema,
            rows_by_table.get(table, []),
        )

    lake = Lake(spark, str(tmp_path_factory.mktemp("odd")), name="odd")
    refresh = Refresh(lake, read_source, order_buckets=2)
    refresh.run()
    return refresh


def collect_lake_contents(lake: Lake) -> dict:
    curated = {
        t.name: bag(lake.curated.table(t.name).drop("ingest_ts")) for t in model.TABLES
    }
    return curated | {r.name: bag(lake.presentation.table(r.name)) for r in REPORTS}


def collect_run_timestamps(lake: Lake) -> set:
    timestamp_dfs = [
        lake.curated.table(table.name).select("ingest_ts") for table in model.TABLES
    ]
    return set().union(*map(bag, timestamp_dfs))


def test_zones_use_configured_prefixes(unbroken):
    folders = {name.rpartition("/")[0] for name in get_file_mtimes(unbroken.root)}
    assert {"raw/orders", "typed/v1/orders", "presentation/clv"} <= folders


def test_rerun_changes_only_ingest_timestamp(unbroken, source):
    before = collect_lake_contents(unbroken)
    first_run_timestamps = collect_run_timestamps(unbroken)
    Refresh(unbroken, source).run()

    assert collect_lake_contents(unbroken) == before
    assert (
        collect_run_timestamps(unbroken)
        == {(get_latest_run_time(unbroken),)}
        != first_run_timestamps
    )


def test_fulfillment_lineage_columns_are_stored_but_hidden_from_catalog(unbroken):
    file_columns = unbroken.presentation.read(ORDER_FULFILLMENT.name).columns
    catalog_columns = unbroken.presentation.table(ORDER_FULFILLMENT.name).columns

    assert catalog_columns == [*model.ORDERS.columns, "fulfillment_days"]
    assert set(file_columns) - set(catalog_columns) == {"ingest_ts", "source"}


def test_reports_prune_unused_columns(unbroken):
    plan = physical_plan(SALES_BY_COUNTRY.build(unbroken.curated.read))

    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {
        "struct<customernumber:bigint,amount:double>",
        "struct<customernumber:bigint,country:string>",
    }
    assert "Exchange" not in physical_plan(
        ORDER_FULFILLMENT.build(unbroken.curated.read)
    )


def test_payment_allocation_matches_on_curated_doubles_and_source_decimals(
    unbroken, source
):
    inputs = ["orders", "orderdetails", "payments"]
    from_curated = payment_allocation(*map(unbroken.curated.table, inputs))
    assert bag(from_curated) == bag(payment_allocation(*map(source, inputs)))


def test_externally_landed_file_is_included_in_reports(lake, tmp_path):
    landing_dir = tmp_path / "lake" / "landing"
    landing_dir.mkdir(parents=True)
    (landing_dir / "payments.csv").write_text(
        "customerNumber,checkNumber,paymentDate,amount\n8.0,A,2024-10-19,0.1\n8,B,,0.2\n,C,,\n"
    )
    CurationRun(lake).curate_snapshot(model.PAYMENTS)
    assert set(bag(publish_report(lake, LIFETIME_VALUE))) == {(8, 0.3), (0, 0.0)}


def test_reconciliation_detects_duplicated_report_rows(unbroken, source):
    def read_with_duplicates(name: str):
        report = unbroken.presentation.table(name)
        return report.union(report) if name == "clv" else report

    rows = reconcile_reports(unbroken.curated.table, read_with_duplicates).collect()
    diffs = {
        row.report: row.source_total - row.dropped_total - row.report_total
        for row in rows
    }
    assert [report for report, diff in diffs.items() if abs(diff) > 0.005] == ["clv"]


def test_compare_copies_distinguishes_expected_coercions_from_corruption(
    source, unbroken
):
    def read_corrupted(table: str):
        df = unbroken.curated.table(table)
        first_df = df.orderBy(*model.TABLES_BY_NAME[table].primary_key).limit(1)
        if table == "orders":
            return df.exceptAll(first_df).union(
                first_df.withColumn("status", lit("Mangled"))
            )
        return {"payments": df.exceptAll(first_df), "offices": df.union(first_df)}.get(
            table, df
        )

    is_expected = col("kind").isin("unchanged", "empty_to_null", "null_to_zero")
    assert set(bag(compare_copies(source, read_corrupted).filter(~is_expected))) == {
        ("orders", "status", "changed", 1),
        ("payments", None, "lost", 1),
        ("offices", None, "added", 1),
    }


def test_report_union_includes_every_row_with_key_label_and_measure(unbroken):
    report_rows = bag(inventory.union_published_reports(unbroken))
    assert report_rows.total() == sum(
        unbroken.presentation.table(r.name).count() for r in REPORTS
    )
    for product in bag(unbroken.presentation.table("product_perf")):
        assert ("product_perf", *product) in report_rows


def test_mid_read_failure_preserves_previous_snapshot_and_report(lake, source):
    def failing_source(table: str):
        df = source(table)
        return df.union(df.filter(assert_true(isnull("amount")).isNull()))

    extract_tables(lake, source, ["payments"])
    publish_reports(lake, [LIFETIME_VALUE], source)

    def collect_stored_state() -> tuple:
        zone = lake.presentation
        return (
            bag(lake.landing.read("payments")),
            bag(zone.table("clv")),
            zone.definition("clv"),
        )

    before = collect_stored_state()
    assert extract_tables(lake, failing_source, ["payments"])[0].error
    with pytest.raises(PublishError, match="clv"):
        publish_reports(lake, [LIFETIME_VALUE], failing_source)
    assert collect_stored_state() == before and all(before)


def test_failed_extract_lands_other_tables_and_skips_curation(lake, source):
    def failing_source(table: str):
        return source("no_such_table" if table == "employees" else table)

    with pytest.raises(ExtractError, match="employees"):
        Refresh(lake, failing_source, concurrency=2).run()

    assert lake.landing.read("products").count() == source("products").count()
    assert get_file_mtimes(lake.curated.folder) == {}


def test_interrupted_refresh_resumes_without_reprocessing_or_duplicates(
    lake, source, unbroken
):
    class FailOnOrdersRefresh(Refresh):
        def curate_table(self, table: model.Table) -> None:
            super().curate_table(table)
            if table == model.ORDERS:
                raise RuntimeError("power cut")

    lineage = Lineage()
    with pytest.raises(RuntimeError, match="power cut"):
        FailOnOrdersRefresh(lake, source, lineage, concurrency=1).run()
    committed_mtimes = {
        name: mtime
        for name, mtime in get_file_mtimes(lake.root).items()
        if not name.startswith("curated/orders/")
    }
    assert (
        not lake.curated.has_files("payments")
        and get_file_mtimes(lake.presentation.folder) == {}
    )

    lake.curated.drop("customers")
    resumed = Refresh(lake, source, lineage)
    resumed.run()
    final_mtimes = get_file_mtimes(lake.root)
    attempts = dict(
        inventory.summarize_refresh_attempts(resumed)
        .select("table_name", "attempt")
        .collect()
    )

    assert committed_mtimes.items() <= final_mtimes.items()
    assert collect_lake_contents(lake) == collect_lake_contents(unbroken)
    assert [attempts.pop(table.name) for table in model.TABLES] == [
        1,
        1,
        1,
        1,
        2,
        2,
        2,
        2,
    ]
    assert attempts == {report.name: 2 for report in REPORTS}

    resumed.run()
    assert get_file_mtimes(lake.root) == final_mtimes


def test_attempt_summary_does_not_rescan_rows(spark, odd_refresh):
    original_conf = spark.conf.getAll
    with work_done(spark) as metrics:
        summary_df = inventory.summarize_refresh_attempts(odd_refresh)
        counts = dict(summary_df.select("table_name", "row_count").collect())

    expected = {"customers": 3, "orders": 1_001, "orderdetails": 2, "payments": 3_002}
    expected |= {
        "sales_by_country": 2,
        "monthly_revenue": 1,
        "clv": 2,
        "order_fulfillment": 1_001,
    }
    assert counts == {table.name: 0 for table in (*model.TABLES, *REPORTS)} | expected
    assert metrics["read"] <= len(get_file_mtimes(odd_refresh.lake.root))
    assert summary_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_attempt_summary_counts_currently_stored_rows(lake, source):
    refresh = Refresh(lake, source)
    orders = source("orders")
    lake.curated.overwrite("orders", orders, partition_by=["status"])
    refresh.progress().record("curated", "orders")
    lake.curated.append("orders", orders)

    expected_row = ("curated", "orders", 1, 2 * orders.count())
    with settings(lake.spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert bag(inventory.summarize_refresh_attempts(refresh)) == {expected_row: 1}


def test_full_refresh_does_not_rescan_tables_for_row_counts(spark):
    with work_done(spark) as metrics:
        summary_rows = full_refresh(spark, supplied("sf0.001")).collect()

    counts = {row.table_name: row.row_count for row in summary_rows}
    source_reads = sum(counts[table.name] for table in model.TABLES)
    report_reads = sum(
        counts[table] for report in REPORTS for table in (*report.inputs, report.name)
    )
    headers_and_footers = 50
    assert metrics["read"] <= 2 * source_reads + report_reads + headers_and_footers


def test_landing_row_counts_match_stored_row_counts(lake, odd_refresh):
    refresh = Refresh(lake, odd_refresh.read_table)
    landed_counts = refresh.run()
    summary_rows = bag(inventory.summarize_stored_tables(lake, landed_counts))

    assert summary_rows == bag(inventory.summarize_stored_tables(lake))
    for layer in ("landing", "curated"):
        assert {(layer, "orders", 1_001, None), (layer, "offices", 0, None)} <= set(
            summary_rows
        )
    assert ("presentation", "sales_by_country", 2, 605.0) in summary_rows
    assert refresh.run() == {}


def test_refresh_aggregates_customer_payments_once(spark, lake, odd_refresh):
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with work_done(spark) as metrics:
        landed_counts = Refresh(lake, odd_refresh.read_table).run()

    report_reads = metrics["read"] - sum(landed_counts.values())
    assert (report_reads - landed_counts["orders"]) // landed_counts["payments"] == 2
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    assert bag(lake.presentation.table("clv")) == {(1, 300.0): 1, (0, 5.0): 1}
    assert bag(lake.presentation.table("sales_by_country")) == {
        ("Peru", 600.0): 1,
        (None, 5.0): 1,
    }


def test_curation_can_append_and_partition(lake, source):
    extract_tables(lake, source, ["orders"])
    for _ in range(2):
        curation = CurationRun(lake, append=True, partition_by={"orders": ["status"]})
        curation.curate_snapshot(model.ORDERS)

    rows_per_run = bag(lake.curated.table("orders").select("ingest_ts"))
    assert list(rows_per_run.values()) == [source("orders").count()] * 2
    assert all(
        name.startswith("status=")
        for name in get_file_mtimes(lake.curated.path("orders"))
    )
