"""Publish: build the reports, overwrite their directories and register them in the catalog."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tallylake.concurrency import DEFAULT_CONCURRENCY, for_each
from tallylake.lake import Lake
from tallylake.model import PAYMENTS
from tallylake.operators.schema import LINEAGE_COLUMNS
from tallylake.reports.standard import (
    LIFETIME_VALUE,
    REPORTS,
    SALES_BY_COUNTRY,
    Report,
    aggregate_customer_payments,
)
from tallylake.sources.dataset import TableReader

log = logging.getLogger(__name__)


class PublishError(RuntimeError):
    """Raised when reports fail to rebuild. Their previous versions remain published."""

    def __init__(self, failures: Mapping[str, Exception]) -> None:
        super().__init__(f"could not publish: {', '.join(failures)}")
        self.failures = dict(failures)


def publish_report(
    lake: Lake, report: Report, read_table: TableReader | None = None
) -> DataFrame:
    """Rebuild one report, by default from the curated files, and return its published table.

    Any lineage columns are written to the report's files but excluded from its catalog table.
    """
    report_df = report.build(read_table or lake.curated.read)
    published_df = lake.presentation.overwrite(
        report.name, report_df, hidden=LINEAGE_COLUMNS
    )
    log.info("published %s", report.name)
    return published_df


@contextmanager
def shared_payments(lake: Lake, reports: Sequence[Report]) -> Iterator[TableReader]:
    """Yield a curated file reader that lets ``reports`` share cached per-customer payment totals.

    Spark matches the cached aggregate in each report's query plan. It is persisted to disk and
    unpersisted when the context exits.
    """
    if not {SALES_BY_COUNTRY, LIFETIME_VALUE} <= set(reports):
        yield lake.curated.read
        return
    payments_df = lake.curated.read(PAYMENTS.name)
    customer_totals_df = aggregate_customer_payments(payments_df).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        yield lambda table: (
            payments_df if table == PAYMENTS.name else lake.curated.read(table)
        )
    finally:
        customer_totals_df.unpersist()


def publish_reports(
    lake: Lake,
    reports: Sequence[Report] = REPORTS,
    read_table: TableReader | None = None,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> None:
    """Fully rebuild and publish ``reports``, raising any failures after all have been attempted."""

    def try_publish(report: Report) -> Exception | None:
        try:
            publish_report(lake, report, read_table)
        except Exception as error:
            log.error("could not publish %s: %s", report.name, error)
            return error
        return None

    errors = for_each(lake.spark, reports, try_publish, concurrency)
    if failures := {
        report.name: error for report, error in zip(reports, errors) if error
    }:
        raise PublishError(failures) from next(iter(failures.values()))
