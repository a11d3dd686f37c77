"""Curate: convert raw landing data into typed Parquet catalog tables with lineage columns.

Each table takes one scan, projection and write. No records are dropped, merged or repaired.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from tallylake.concurrency import DEFAULT_CONCURRENCY, for_each
from tallylake.lake import Lake
from tallylake.model import ORDER_DETAILS, ORDERS, TABLES, Table
from tallylake.operators.schema import (
    Coercion,
    Lineage,
    enforce_schema,
    add_lineage_columns,
)
from tallylake.sources.deliveries import sorted_by_table

log = logging.getLogger(__name__)

REJECTED_FILES = "rejected_files"

_ORDER_KEYED_TABLES = {ORDERS.name, ORDER_DETAILS.name}


@dataclass(frozen=True)
class CurationRun:
    """A single curation run over a lake. Fails fast on the first read or write error.

    Attributes:
        append: Append to existing tables. By default they are overwritten, since appending a second
            full snapshot would double-count every row.
        partition_by: Partition columns, keyed by table name.
        order_buckets: Number of buckets for orders and order lines, bucketed by order number. This
            adds a shuffle on write but saves one in every analysis that joins or aggregates them.
    """

    lake: Lake
    lineage: Lineage = field(default_factory=Lineage)
    coercion: Coercion = Coercion()
    append: bool = False
    partition_by: Mapping[str, Sequence[str]] = field(default_factory=dict)
    order_buckets: int | None = None
    concurrency: int = DEFAULT_CONCURRENCY

    def __post_init__(self) -> None:
        if self.order_buckets and (
            self.append or self.partition_by.keys() & _ORDER_KEYED_TABLES
        ):
            raise ValueError(
                "bucketed orders can be neither appended to nor partitioned"
            )

    def curate_rows(
        self, table: Table, raw_df: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Enforce the schema, add lineage columns, then write and register the table.

        ``keep`` lists undeclared columns to retain.
        """
        typed_df = enforce_schema(raw_df, table.curated_schema, self.coercion, keep)
        curated_df = self._store(
            table.name, add_lineage_columns(typed_df, self.lineage)
        )
        log.info("curated %s", table.name)
        return curated_df

    def curate_snapshot(self, table: Table) -> DataFrame:
        """Curate one table from the landing zone."""
        return self.curate_rows(table, self.lake.landing.read(table.name))

    def curate_snapshots(self, tables: Sequence[Table] = TABLES) -> None:
        """Curate the landing zone snapshots of ``tables``."""
        for_each(self.lake.spark, tables, self.curate_snapshot, self.concurrency)

    def curate_deliveries(
        self, deliveries: DataFrame, tables: Sequence[Table] = TABLES
    ) -> DataFrame:
        """Curate delivered files and return the quarantine table listing the rejected files."""
        with sorted_by_table(deliveries, tables) as files:

            def curate(table: Table) -> DataFrame:
                return self.curate_rows(table, files.table_records(table))

            def report_rejected() -> DataFrame:
                return self.lake.quarantine.overwrite(
                    REJECTED_FILES, files.rejected_files()
                )

            steps = [report_rejected, *(partial(curate, table) for table in tables)]
            rejected_df, *_ = for_each(
                self.lake.spark, steps, lambda step: step(), self.concurrency
            )
        return rejected_df

    def _store(self, table: str, df: DataFrame) -> DataFrame:
        zone = self.lake.curated
        if self.order_buckets and table in _ORDER_KEYED_TABLES:
            return zone.overwrite_bucketed(table, df, "ordernumber", self.order_buckets)
        write = zone.append if self.append else zone.overwrite
        return write(table, df, self.partition_by.get(table, ()))
