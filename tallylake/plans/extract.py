"""Extract: snapshot source tables, unchanged, into the landing zone."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from tallylake.concurrency import DEFAULT_CONCURRENCY, for_each
from tallylake.lake import Lake
from tallylake.model import TABLES_BY_NAME
from tallylake.sources.dataset import TableReader

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractResult:
    """Result of extracting one table: ``error`` on failure, or the ``records`` count on success."""

    table: str
    error: Exception | None = None
    records: int | None = None


class ExtractError(RuntimeError):
    """Raised when any table fails to extract, meaning the landing zone must not be curated."""

    def __init__(self, failures: Sequence[ExtractResult]) -> None:
        super().__init__(
            f"could not land: {', '.join(failure.table for failure in failures)}"
        )
        self.failures = list(failures)


def extract_table(lake: Lake, read_table: TableReader, table: str) -> ExtractResult:
    """Overwrite one table's snapshot. Errors are logged and returned rather than raised."""
    try:
        record_count = lake.landing.write(table, read_table(table))
    except Exception as error:
        log.error("could not land %s: %s", table, error)
        return ExtractResult(table, error)
    log.info("landed %s", table)
    return ExtractResult(table, records=record_count)


def extract_tables(
    lake: Lake,
    read_table: TableReader,
    tables: Sequence[str] = tuple(TABLES_BY_NAME),
    concurrency: int = DEFAULT_CONCURRENCY,
) -> list[ExtractResult]:
    """Extract all ``tables``, continuing after failures, and return one result per table."""
    return for_each(
        lake.spark,
        tables,
        lambda table: extract_table(lake, read_table, table),
        concurrency,
    )


def require_all_landed(results: Sequence[ExtractResult]) -> None:
    """Raise :class:`ExtractError` if any table failed, so stale snapshots aren't treated as new."""
    if failures := [result for result in results if result.error]:
        raise ExtractError(failures) from failures[0].error
