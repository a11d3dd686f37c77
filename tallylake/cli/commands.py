"""CLI command handlers. An integer return value is used as the exit status."""

from __future__ import annotations

import os
from argparse import Namespace

from pyspark.sql import DataFrame

from tallylake.incremental.orders import merge_order_loads
from tallylake.incremental.payments import PaymentLedger
from tallylake.lake import Lake
from tallylake.model import PAYMENTS, TABLES_BY_NAME, Table
from tallylake.operators.schema import Coercion, Lineage
from tallylake.plans.analyze import publish_analyses
from tallylake.plans.archive import archive_dormant
from tallylake.plans.curate import CurationRun
from tallylake.plans.extract import extract_tables
from tallylake.plans.publish import publish_reports
from tallylake.plans.refresh import Refresh, get_latest_run_time
from tallylake.plans.reload import reload_tables
from tallylake.quality.audit import audit_landing
from tallylake.quality.screening import validate_deliveries
from tallylake.registry import all_queries
from tallylake.session import build_session
from tallylake.sources import deliveries
from tallylake.sources.database import Database
from tallylake.sources.dataset import TableReader, source_reader
from tallylake.streaming.jobs import start_job
from tallylake.streaming.runtime import finish

# Credentials come from the environment, which keeps them out of process lists and shell history.
CREDENTIAL_VARIABLES = {
    "user": "TALLYLAKE_DB_USER",
    "password": "TALLYLAKE_DB_PASSWORD",
}

ZONES = ("landing", "curated", "presentation", "quarantine")


def refresh(args: Namespace) -> None:
    """Extract, curate and publish everything."""
    lake = _build_lake(args)
    resumed_run_at = get_latest_run_time(lake) if args.resume else None
    lineage = Lineage(resumed_run_at or args.run_at, args.source_label)
    Refresh(
        lake,
        _build_source_reader(args),
        lineage,
        _build_coercion(args),
        args.order_buckets,
    ).run()


def extract(args: Namespace) -> int:
    """Snapshot source tables into the landing zone; exit with 1 if any table fails."""
    results = extract_tables(_build_lake(args), _build_source_reader(args), args.tables)
    for result in results:
        print(f"{result.table}: {'failed' if result.error else 'landed'}")
    return int(any(result.error for result in results))


def check(args: Namespace) -> int:
    """Validate the landed snapshot against source constraints; exit with 1 on any violation."""
    violation_counts = audit_landing(_build_lake(args))
    for name, count in violation_counts.items():
        print(f"{name}: {count}")
    return int(any(violation_counts.values()))


def curate(args: Namespace) -> None:
    """Load the landed snapshot, or a folder of delivered files, into typed curated tables."""
    lake = _build_lake(args)
    curation = CurationRun(
        lake,
        Lineage(args.run_at, args.source_label),
        _build_coercion(args),
        append=args.append,
        partition_by={
            table: columns.split(",") for table, columns in args.partition_by
        },
        order_buckets=args.order_buckets,
    )
    if args.deliveries:
        files = deliveries.read_folder(lake.spark, args.deliveries)
        print(
            f"rejected files: {curation.curate_deliveries(files, _get_selected_tables(args)).count()}"
        )
    else:
        curation.curate_snapshots(_get_selected_tables(args))


def screen(args: Namespace) -> None:
    """Load the delivered records that satisfy source constraints, and quarantine the rest."""
    lake = _build_lake(args)
    files = deliveries.read_folder(lake.spark, args.deliveries)
    counts = validate_deliveries(lake, files, Lineage(args.run_at, args.source_label))
    for table, status, count in sorted(counts.collect()):
        print(f"{table} {status}: {count}")


def publish(args: Namespace) -> None:
    """Rebuild the five reports from the curated tables."""
    publish_reports(_build_lake(args))


def reload(args: Namespace) -> None:
    """Drop, create and load typed copies of the source tables."""
    reload_tables(
        _build_lake(args).source, _build_source_reader(args), _get_selected_tables(args)
    )


def merge_orders(args: Namespace) -> None:
    """Upsert order loads into the current orders table, initialized from curated orders."""
    lake = _build_lake(args)
    merge_order_loads(lake.curated, lake.spark.read.parquet(args.loads))


def merge_payments(args: Namespace) -> None:
    """Upsert delivered payments into the ledger, initialized from curated payments."""
    lake = _build_lake(args)
    ledger = PaymentLedger(lake)
    if not ledger.payments.exists():
        ledger.create(lake.curated.read(PAYMENTS.name))
    ledger.merge(lake.spark.read.parquet(args.records), args.delivery)


def stream(args: Namespace) -> None:
    """Run streaming jobs that update tables from a feed, resuming each where it last stopped."""
    lake = _build_lake(args)
    finish(
        *(
            stream_query
            for job in args.jobs
            for stream_query in start_job(lake, job, args.feed, args.every)
        )
    )


def analyze(args: Namespace) -> None:
    """Run analyses or models on the curated tables and publish their results."""
    publish_analyses(_build_lake(args), args.analyses, args.as_of, args.screened)


def archive(args: Namespace) -> None:
    """Move dormant customers, with their orders and payments, to the archive."""
    archive_dormant(_build_lake(args), args.cutoff)


def sql(args: Namespace) -> None:
    """Run SQL over the published tables."""
    lake = _build_lake(args)
    lake.restore_catalog()
    _write_or_show(lake.presentation.sql(args.text), args)


def query(args: Namespace) -> None:
    """Run a predefined query on a dataset folder."""
    _write_or_show(all_queries()[args.query](build_session(), args.data_dir), args)


def queries(_: Namespace) -> None:
    """List the predefined queries."""
    for name, query_fn in all_queries().items():
        print(f"{name:32} {query_fn.__doc__.splitlines()[0]}")


def _build_lake(args: Namespace) -> Lake:
    prefixes = {f"{zone}_prefix": getattr(args, f"{zone}_prefix") for zone in ZONES}
    return Lake(build_session(), args.root, name=args.name, **prefixes)


def _build_source_reader(args: Namespace) -> TableReader:
    if args.source_dir:
        return source_reader(build_session(), args.source_dir)
    credentials = {
        key: os.environ[var]
        for key, var in CREDENTIAL_VARIABLES.items()
        if var in os.environ
    }
    database = Database(build_session(), args.jdbc_url, credentials, args.slices)
    database.check_connection(list(TABLES_BY_NAME))
    return database.read


def _get_selected_tables(args: Namespace) -> list[Table]:
    return [TABLES_BY_NAME[name] for name in args.tables]


def _build_coercion(args: Namespace) -> Coercion:
    date_formats = tuple(args.date_format)
    return Coercion(
        args.keep_null_numbers, args.null_string, args.trim_strings, date_formats
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)
