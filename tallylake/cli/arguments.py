"""The commands' names and options."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import date, datetime, timezone

from tallylake.cli import commands
from tallylake.model import TABLES_BY_NAME
from tallylake.operators.schema import DEFAULT_SOURCE
from tallylake.plans.analyze import ANALYSES
from tallylake.registry import all_queries
from tallylake.streaming.jobs import JOBS


def build_parser() -> ArgumentParser:
    """A parser whose result has the chosen function of ``commands`` as ``command``."""
    parser = ArgumentParser(
        prog="tallylake", description="Run the jobs of a sales data lake."
    )
    choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *shared: Callable[[ArgumentParser], None]) -> Callable:
        name = run.__name__.replace("_", "-")
        added = choices.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(command=run)
        for add_options in shared:
            add_options(added)
        return added.add_argument

    add = command(commands.refresh, _lake, _source, _lineage, _curation)
    add("--resume", action="store_true", help="finish the last refresh")

    command(commands.extract, _lake, _source, _tables)
    command(commands.check, _lake)

    add = command(commands.curate, _lake, _tables, _lineage, _curation)
    add("--deliveries", help="a folder of <table>/*.csv files")
    add("--append", action="store_true", help="add to the curated tables")
    add(
        "--partition-by",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "COLUMN,..."),
    )

    add = command(commands.screen, _lake, _lineage)
    add("--deliveries", required=True, help="a folder of <table>/*.csv files")

    command(commands.publish, _lake)
    command(commands.reload, _lake, _source, _tables)

    add = command(commands.merge_orders, _lake)
    add("--loads", required=True, help="Parquet with the order columns and ingest_ts")

    add = command(commands.merge_payments, _lake)
    add("--records", required=True, help="Parquet with delivered payment records")
    add(
        "--delivery",
        required=True,
        help="the name under which unusable records are quarantined",
    )

    add = command(commands.stream, _lake)
    add(
        "jobs", nargs="+", choices=list(JOBS), metavar="JOB", help="any of: %(choices)s"
    )
    add(
        "--feed", required=True, help="a dataset folder to whose tables files are added"
    )
    add("--every", help="such as '1 minute'; by default the jobs catch up and stop")

    add = command(commands.analyze, _lake)
    add(
        "analyses",
        nargs="+",
        choices=list(ANALYSES),
        metavar="NAME",
        help="any of: %(choices)s",
    )
    add(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="models predict from here",
    )
    add("--screened", action="store_true", help="read the tables that screen admitted")

    add = command(commands.archive, _lake)
    add(
        "--cutoff",
        type=date.fromisoformat,
        required=True,
        help="no trade since is dormant",
    )

    add = command(commands.sql, _lake, _output)
    add("text", help="Spark SQL in which bare names mean the published tables")

    add = command(commands.query, _output)
    add("query", choices=list(all_queries()), metavar="NAME")
    add("--data-dir", required=True, help="the dataset folder")

    command(commands.queries)
    return parser


def _lake(parser: ArgumentParser) -> None:
    parser.add_argument("--root", required=True, help="path or URI of the lake")
    parser.add_argument(
        "--name", default="sales", help="prefix of the catalog databases"
    )
    for zone in commands.ZONES:
        parser.add_argument(
            f"--{zone}-prefix", default=zone, help="folder under the root"
        )


def _source(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--jdbc-url", help="the source database")
    source.add_argument(
        "--source-dir", help="a folder of src_<table>.parquet in its place"
    )
    parser.add_argument("--slices", type=int, default=8, help="connections per table")


def _tables(parser: ArgumentParser) -> None:
    names = list(TABLES_BY_NAME)
    parser.add_argument(
        "--tables", nargs="+", choices=names, default=names, metavar="TABLE"
    )


def _lineage(parser: ArgumentParser) -> None:
    add = parser.add_argument
    now = datetime.now(timezone.utc)
    add(
        "--run-at",
        type=datetime.fromisoformat,
        default=now,
        help="ISO instant with its zone",
    )
    add("--source-label", default=DEFAULT_SOURCE, help="stamped on every curated row")


def _curation(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--keep-null-numbers",
        action="store_true",
        help="do not fill missing numbers with 0",
    )
    add("--null-string", help="text to store for a missing string")
    add(
        "--trim-strings",
        action="store_true",
        help="remove surrounding spaces from text",
    )
    add(
        "--date-format",
        action="append",
        default=[],
        help="a further pattern, such as MM/dd/yyyy",
    )
    add(
        "--order-buckets",
        type=int,
        help="bucket orders and their lines, to join them unshuffled",
    )


def _output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument("--show", type=int, default=20, help="rows to print otherwise")
