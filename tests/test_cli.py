"""Tests for the CLI and for resolving the shared checkpoint directory."""

from __future__ import annotations

from datetime import datetime, timezone
from types import SimpleNamespace

import pytest

from tallylake import Lineage, build_session, workspace
from tallylake.analytics.queries import stock_cover
from tallylake.cli import main
from tallylake.model import TABLES
from tallylake.plans.curate import CurationRun
from tallylake.sources.dataset import source_reader
from tallylake.streaming import queries as streams
from tests.support import (
    assert_matches_definition,
    bag,
    get_file_mtimes,
    settings,
    supplied,
)


@pytest.fixture
def run(lake):
    return lambda command, *args: main(
        [command, "--root", lake.root, "--name", lake.name, *args]
    )


@pytest.fixture
def dataset(spark, lake) -> str:
    """Curate the source tables with a timestamp before all loads and return the dataset path."""
    data_dir = supplied("sf0.001")
    curation = CurationRun(lake, Lineage(datetime(2024, 12, 31, tzinfo=timezone.utc)))
    for table in TABLES:
        curation.curate_rows(table, source_reader(spark, data_dir)(table.name))
    return data_dir


def test_batch_commands_run_end_to_end(lake, run, capsys):
    assert run("extract", "--source-dir", supplied("sf0.001")) == 0
    assert run("check") == 1
    assert (
        run("curate", "--source-label", "shop", "--partition-by", "orders", "status")
        == 0
    )
    assert run("publish") == 0
    assert "primary_key_violations: 0" in capsys.readouterr().out
    assert set(bag(lake.curated.table("offices").select("source"))) == {("shop",)}
    assert all(
        name.startswith("status=")
        for name in get_file_mtimes(lake.curated.path("orders"))
    )

    lake.presentation.drop("clv")
    assert run("sql", "SELECT count(*) > 0 AS has_customers FROM clv") == 0
    assert "true" in capsys.readouterr().out


def test_resuming_completed_refresh_writes_nothing(lake, run):
    run("refresh", "--source-dir", supplied("sf0.001"), "--resume")
    completed_mtimes = get_file_mtimes(lake.root)
    run("refresh", "--source-dir", supplied("sf0.001"), "--resume")
    assert get_file_mtimes(lake.root) == completed_mtimes != {}


def test_failed_extract_returns_nonzero_exit_code(run, tmp_path, capsys):
    assert run("extract", "--source-dir", str(tmp_path), "--tables", "offices") == 1
    assert "offices: failed" in capsys.readouterr().out


def test_curate_loads_valid_delivered_files_and_rejects_invalid_ones(
    lake, run, tmp_path, capsys
):
    payments_dir = tmp_path / "inbox" / "payments"
    payments_dir.mkdir(parents=True)
    (payments_dir / "a.csv").write_text(
        "customernumber,checknumber,paymentdate,amount\n1.0,A,,5\n"
    )
    (payments_dir / "b.csv").write_text(
        "amount,paymentdate,checknumber,customernumber\n6,,B,2\n"
    )
    (payments_dir / "c.csv").write_text("amount\n7\n")

    assert (
        run("curate", "--deliveries", str(payments_dir.parent), "--tables", "payments")
        == 0
    )
    assert "rejected files: 1" in capsys.readouterr().out
    curated_df = lake.curated.table("payments").select("customernumber", "amount")
    assert set(bag(curated_df)) == {(1, 5.0), (2, 6.0)}


def test_published_analyses_are_queryable_with_sql(lake, run, dataset):
    assert (
        run(
            "analyze",
            "stock_cover",
            "forecast_monthly_revenue",
            "--as-of",
            "2025-01-01",
        )
        == 0
    )

    assert_matches_definition(
        lake.presentation.table("stock_cover"), stock_cover, dataset
    )
    month_range_sql = (
        "SELECT min(year_month), max(year_month) FROM forecast_monthly_revenue"
    )
    assert lake.presentation.sql(month_range_sql).first() == ("2025-01", "2025-12")


def test_merges_initialize_from_curated_tables_without_modifying_them(
    spark, lake, run, dataset
):
    initial_mtimes = get_file_mtimes(lake.curated.folder)
    loads_path = f"{dataset}/order_loads.parquet"
    payments_path = f"{dataset}/landing_payments.parquet"
    assert run("merge-orders", "--loads", loads_path) == 0
    assert (
        run("merge-payments", "--records", payments_path, "--delivery", "spring") == 0
    )

    versions_df = lake.curated.table("orders").unionByName(
        spark.read.parquet(loads_path)
    )
    merged_df = lake.curated.table("current_orders").select("ordernumber", "ingest_ts")
    assert bag(merged_df) == bag(
        versions_df.groupBy("ordernumber").agg({"ingest_ts": "max"})
    )
    assert (
        lake.curated.table("payment_ledger").count()
        > lake.curated.table("payments").count()
    )
    assert initial_mtimes.items() < get_file_mtimes(lake.curated.folder).items()


def test_streams_run_concurrently_on_one_lake(spark, lake, run, dataset):
    reports = {
        "live_monthly_revenue": streams.stream_monthly_revenue,
        "live_sales_by_country": streams.stream_sales_by_country,
        "live_clv": streams.stream_customer_lifetime_value,
        "live_order_fulfillment": streams.stream_order_fulfillment,
        "landing_monitor": streams.stream_landing_monitor,
        "unpaid_shipments": streams.stream_unpaid_shipments,
    }
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert run("stream", *reports, "streamed_orders", "--feed", dataset) == 0

    for table, query in reports.items():
        published_df = lake.presentation.table(table).drop("id_range", "period")
        assert_matches_definition(published_df, query, dataset)
    curated_df = lake.curated.table("streamed_orders")
    assert_matches_definition(curated_df, streams.stream_curate_landing_files, dataset)


def test_query_writes_result_to_output_path(spark, tmp_path):
    output_path = str(tmp_path / "result")
    options = ["--data-dir", supplied("sf0.001"), "--output", output_path]
    main(["query", "profile_customer_columns", *options])
    assert spark.read.parquet(output_path).count() == 10


def test_session_defaults_do_not_override_existing_settings(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert build_session().conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == "8000"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )

    assert workspace.get_checkpoint_dir(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
