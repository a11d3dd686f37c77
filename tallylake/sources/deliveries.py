"""Parse delivered CSV files using each file's own header.

Upstream extracts are subject to schema drift: columns get reordered, added and omitted from file
to file, and Spark's CSV reader would apply the first header to them all. Here a *delivery* is a
row ``(file_id, table_name, landed_at, csv_text)``, and each one is parsed with its own header. If
a declared column is missing, the entire file is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    element_at,
    expr,
    octet_length,
    posexplode,
    posexplode_outer,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from tallylake import workspace
from tallylake.functions import csv_text
from tallylake.functions.text import sql_array, sql_string
from tallylake.model import TABLES, Table
from tallylake.operators.sizing import occupies_all_cores

# The columns that uniquely identify a record and define its order within a file.
RECORD_ID = ("file_id", "record_number")
# Files larger than this are split into chunks so that multiple tasks can parse them in parallel.
LARGE_FILE_BYTES = 256 * 1024
_RECORDS_PER_CHUNK = 1000
_FILE_METADATA_COLUMNS = ("table_name", "landed_at", "positions")


def read_folder(spark: SparkSession, folder: str, as_stream: bool = False) -> DataFrame:
    """Read ``folder/<table>/*.csv`` as deliveries. ``file_id`` is a hash of the path."""
    reader = spark.readStream if as_stream else spark.read
    files_df = reader.load(
        folder,
        format="binaryFile",
        schema="path string, modificationTime timestamp, length bigint, content binary",
        pathGlobFilter="*.csv",
        recursiveFileLookup=True,
    )
    return files_df.select(
        xxhash64("path").alias("file_id"),
        element_at(split("path", "/"), -2).alias("table_name"),
        col("modificationTime").alias("landed_at"),
        csv_text.normalize_csv(col("content").cast("string")).alias("csv_text"),
    )


def lookup_by_table(
    tables: Sequence[Table], get_literal: Callable[[Table], str]
) -> Column:
    """Map each row's ``table_name`` to the SQL literal that ``get_literal`` returns for that table.

    This handles all tables in a single scan, whereas filtering would take one scan per table.
    """
    entries = ", ".join(
        f"{sql_string(table.name)}, {get_literal(table)}" for table in tables
    )
    return expr(f"try_element_at(map({entries}), table_name)")


def with_headers(deliveries: DataFrame, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Filter to the files of ``tables``, adding the column name arrays ``header``, ``declared``
    and ``missing``, and a ``rejected`` flag."""
    declared_columns = lookup_by_table(
        tables, lambda table: sql_array(map(sql_string, table.columns))
    )
    return (
        deliveries.filter(col("table_name").isin([table.name for table in tables]))
        .withColumns(
            {"header": csv_text.header(col("csv_text")), "declared": declared_columns}
        )
        .withColumn("missing", array_except("declared", "header"))
        .withColumn("rejected", size("missing") > 0)
    )


def rejected_files(
    deliveries: DataFrame, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Return the files that lack declared columns, with the missing column names."""
    return _get_rejected_files(with_headers(deliveries, tables))


@dataclass(frozen=True)
class ChunkedDeliveries:
    """Delivered files split into chunks, for jobs that process one table at a time."""

    _pieces: DataFrame

    def table_records(self, table: Table, include_rejected: bool = False) -> DataFrame:
        """Parse one table's records. See :func:`table_records`."""
        chunks_df = self._pieces.filter(col("table_name") == table.name)
        if not include_rejected:
            chunks_df = chunks_df.filter(~col("rejected"))
        return _select_declared_columns(_parse_chunks(chunks_df), table)

    def rejected_files(self) -> DataFrame:
        """Return the files that lack declared columns. See :func:`rejected_files`."""
        return _get_rejected_files(self._pieces.filter("coalesce(piece_number, 0) = 0"))


@contextmanager
def sorted_by_table(
    deliveries: DataFrame, tables: Sequence[Table] = TABLES
) -> Iterator[ChunkedDeliveries]:
    """Chunk and repartition the files of ``tables`` once, for use within a ``with`` block.

    With multiple tables, the chunks are staged in a temporary folder partitioned by table, so
    partition pruning limits each read to that table's data.
    """
    spark = deliveries.sparkSession
    chunks_df = _chunk_with_positions(
        with_headers(deliveries, tables), "missing", "rejected"
    )
    if len(tables) == 1:
        yield ChunkedDeliveries(chunks_df)
        return
    with workspace.temporary_folder(spark) as folder:
        chunks_df.write.partitionBy("table_name", "rejected").parquet(folder)
        yield ChunkedDeliveries(spark.read.schema(chunks_df.schema).parquet(folder))


def pieces(files_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Split each file's records into one or more text chunks (``piece``), with ``keep`` columns.

    Text compresses so well that a single input split or file can take minutes to parse, so chunks
    are repartitioned across cores. If the scan already uses every core, only the chunks of large
    files are repartitioned, and small files are parsed without a shuffle.
    """
    body = csv_text.strip_header(col("csv_text"))
    is_large = (octet_length("csv_text") > LARGE_FILE_BYTES).eqNullSafe(True)
    chunks = when(is_large, csv_text.pieces(body, _RECORDS_PER_CHUNK)).otherwise(
        array(body)
    )
    columns = [
        "file_id",
        *keep,
        posexplode_outer(chunks).alias("piece_number", "piece"),
    ]

    def chunk_and_repartition(df: DataFrame) -> DataFrame:
        return df.select(*columns).repartition("file_id", "piece_number")

    if occupies_all_cores(files_df):
        return (
            files_df.filter(~is_large)
            .select(*columns)
            .union(chunk_and_repartition(files_df.filter(is_large)))
        )
    return chunk_and_repartition(files_df)


def records(
    deliveries: DataFrame,
    tables: Sequence[Table] = TABLES,
    include_rejected: bool = False,
) -> DataFrame:
    """Return one row per record with its ID, its raw ``fields`` and each declared column's field
    index in ``positions``. Read the columns with :func:`get_declared_value`."""
    files_df = with_headers(deliveries, tables)
    if not include_rejected:
        files_df = files_df.filter(~col("rejected"))
    return _parse_chunks(_chunk_with_positions(files_df))


def get_declared_value(index: int | str) -> Column:
    """Return the raw string for the declared column at ``index``, an integer or a SQL expression.

    The result is null if the field is empty or is missing from the record or the file's header.
    """
    return csv_text.value(f"get(fields, get(positions, {index}))")


def table_records(
    deliveries: DataFrame, table: Table, include_rejected: bool = False
) -> DataFrame:
    """Parse a table's records into ``RECORD_ID``, ``landed_at`` and declared columns as strings."""
    return _select_declared_columns(
        records(deliveries, [table], include_rejected), table
    )


def _chunk_with_positions(files_df: DataFrame, *keep: str) -> DataFrame:
    positions = transform("declared", lambda name: array_position("header", name) - 1)
    return pieces(
        files_df.withColumn("positions", positions.cast("array<int>")),
        [*_FILE_METADATA_COLUMNS, *keep],
    )


def _parse_chunks(chunks_df: DataFrame) -> DataFrame:
    record_number = col("piece_number") * _RECORDS_PER_CHUNK + col("place") + 1
    return (
        chunks_df.select(
            "*", posexplode(csv_text.records(col("piece"))).alias("place", "record")
        )
        .withColumns(
            {"record_number": record_number, "fields": csv_text.fields(col("record"))}
        )
        .select(*RECORD_ID, *_FILE_METADATA_COLUMNS, "fields")
    )


def _select_declared_columns(records_df: DataFrame, table: Table) -> DataFrame:
    columns = [
        get_declared_value(index).alias(name)
        for index, name in enumerate(table.columns)
    ]
    return records_df.select(*RECORD_ID, "landed_at", *columns)


def _get_rejected_files(files_df: DataFrame) -> DataFrame:
    missing_columns = col("missing").alias("missing_columns")
    return files_df.filter("rejected").select(
        "file_id", "table_name", "landed_at", missing_columns
    )
