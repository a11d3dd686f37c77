"""Refresh: extract, curate and publish in order, with checkpoints to resume an interrupted run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial

from tallylake.concurrency import DEFAULT_CONCURRENCY, for_each
from tallylake.lake import Lake
from tallylake.model import TABLES, Table
from tallylake.operators.schema import Coercion, Lineage
from tallylake.plans.curate import CurationRun
from tallylake.plans.extract import ExtractResult, extract_table, require_all_landed
from tallylake.plans.publish import publish_report, shared_payments
from tallylake.reports.standard import REPORTS, Report
from tallylake.sources import files
from tallylake.sources.dataset import TableReader

LANDING = "landing"
CURATED = "curated"
PRESENTATION = "presentation"

_RUN_FORMAT = "%Y%m%dT%H%M%S.%fZ"
_START_MARKER = ("attempt", "started")


class RefreshProgress:
    """The persistent checkpoint state of one refresh and its next attempt number.

    Each completed table gets an empty marker file named ``<layer>.<table>.<attempt>``. A file name
    cannot be partially written, and one directory listing loads the entire state.
    """

    def __init__(self, lake: Lake, run_at: datetime) -> None:
        self._spark = lake.spark
        run_id = run_at.astimezone(timezone.utc).strftime(_RUN_FORMAT)
        self._folder = f"{lake.state('refresh')}/{run_id}"
        markers = [
            name.split(".") for name in files.list_names(self._spark, self._folder)
        ]
        self.attempt = 1 + max((int(attempt) for *_, attempt in markers), default=0)
        self.finished = {
            (layer, table): int(attempt) for layer, table, attempt in markers
        }
        self.finished.pop(_START_MARKER, None)

    def remaining(self, layer: str, tables: Sequence[Table | Report]) -> list:
        return [table for table in tables if (layer, table.name) not in self.finished]

    def record(self, layer: str, table: str) -> None:
        files.write_text(self._spark, f"{self._folder}/{layer}.{table}.{self.attempt}")


def get_latest_run_time(lake: Lake) -> datetime | None:
    """Return the run timestamp of the latest refresh started on ``lake``, completed or not."""
    run_ids = files.list_names(lake.spark, lake.state("refresh"))
    return (
        datetime.strptime(run_ids[-1], _RUN_FORMAT).replace(tzinfo=timezone.utc)
        if run_ids
        else None
    )


@dataclass(frozen=True)
class Refresh:
    """A full refresh of ``lake`` from the source that ``read_table`` reads.

    A refresh is identified by its run timestamp. Rerunning with the same timestamp resumes it:
    completed tables are skipped, partial writes are overwritten, and a completed refresh writes
    nothing. A new timestamp reprocesses everything; for the same input, only ``ingest_ts`` changes.
    """

    lake: Lake
    read_table: TableReader
    lineage: Lineage = field(default_factory=Lineage)
    coercion: Coercion = Coercion()
    order_buckets: int | None = None
    concurrency: int = DEFAULT_CONCURRENCY

    def run(self) -> dict[str, int]:
        """Run one attempt. Each layer starts only after the previous layer completes.

        Return the record count of each table landed by this attempt.
        """
        progress = self.progress()
        spark = self.lake.spark

        def run_extract(table: Table) -> ExtractResult:
            result = extract_table(self.lake, self.read_table, table.name)
            if result.error is None:
                progress.record(LANDING, table.name)
            return result

        def run_curate(table: Table) -> None:
            self.curate_table(table)
            progress.record(CURATED, table.name)

        def run_publish(read_curated: TableReader, report: Report) -> None:
            publish_report(self.lake, report, read_curated)
            progress.record(PRESENTATION, report.name)

        if progress.remaining(PRESENTATION, REPORTS):
            progress.record(*_START_MARKER)
        extract_results = for_each(
            spark, progress.remaining(LANDING, TABLES), run_extract, self.concurrency
        )
        require_all_landed(extract_results)
        for_each(
            spark, progress.remaining(CURATED, TABLES), run_curate, self.concurrency
        )
        reports = progress.remaining(PRESENTATION, REPORTS)
        with shared_payments(self.lake, reports) as read_curated:
            for_each(
                spark, reports, partial(run_publish, read_curated), self.concurrency
            )
        if progress.finished:
            self.lake.restore_catalog()
        return {result.table: result.records for result in extract_results}

    def progress(self) -> RefreshProgress:
        """Load the checkpoint state: the completed tables and the attempt that wrote each one."""
        return RefreshProgress(self.lake, self.lineage.run_at)

    def curate_table(self, table: Table) -> None:
        """Curate one landed table. Override this for table-specific handling."""
        options = {"coercion": self.coercion, "order_buckets": self.order_buckets}
        CurationRun(self.lake, self.lineage, **options).curate_snapshot(table)
