"""Curate delivered files as they arrive, processing each exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallylake.lake import Lake
from tallylake.model import Table
from tallylake.operators.schema import DEFAULT_SOURCE, Coercion, enforce_schema
from tallylake.sources.catalog import TableDefinition, Zone
from tallylake.sources.deliveries import rejected_files, table_records
from tallylake.streaming.runtime import start


def streamed_table_name(table: Table) -> str:
    """Return the table name used for both streamed rows and rejected files."""
    return f"streamed_{table.name}"


def curate_deliveries(
    lake: Lake,
    deliveries: DataFrame,
    table: Table,
    coercion: Coercion = Coercion(),
    source: str = DEFAULT_SOURCE,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append typed records to the curated zone, and rejected files to the quarantine zone.

    Each row keeps its ``file_id`` and uses the file's arrival time as ``ingest_ts``. Both queries
    are stateless, and Spark's file sink makes a batch visible only after it is committed.
    """
    records = table_records(deliveries, table)
    typed = enforce_schema(
        records, table.curated_schema, coercion, keep=["file_id", "landed_at"]
    )
    with_metadata = typed.withColumns(
        {"ingest_ts": col("landed_at"), "source": lit(source)}
    )
    name = streamed_table_name(table)

    def start_append_stream(df: DataFrame, zone: Zone, job: str) -> StreamingQuery:
        zone.declare(name, TableDefinition(df.schema))
        writer = df.writeStream.format("parquet").option("compression", "snappy")
        return start(writer.option("path", zone.path(name)), lake, job, every)

    return [
        start_append_stream(with_metadata.drop("landed_at"), lake.curated, name),
        start_append_stream(
            rejected_files(deliveries, [table]), lake.quarantine, f"{name}_rejected"
        ),
    ]
