"""Reload: copy the source tables into a catalog database, preserving their data types."""

from __future__ import annotations

from collections.abc import Sequence

from tallylake.concurrency import DEFAULT_CONCURRENCY, for_each
from tallylake.model import TABLES, Table
from tallylake.sources.catalog import TableDefinition, Zone
from tallylake.sources.dataset import TableReader


def reload_tables(
    zone: Zone,
    read_table: TableReader,
    tables: Sequence[Table] = TABLES,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> None:
    """Drop each table if it exists, create it from its declared schema and load all its rows."""

    def reload_table(table: Table) -> None:
        source_df = (
            read_table(table.name).select(*table.columns).to(table.source_schema)
        )
        zone.drop(table.name)
        zone.declare(table.name, TableDefinition(table.source_schema))
        zone.overwrite(table.name, source_df)

    for_each(zone.spark, tables, reload_table, concurrency)
