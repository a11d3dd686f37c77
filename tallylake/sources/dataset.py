"""Read a dataset: a folder with one ``<name>.parquet`` file or folder per input table.

``src_<table>``
    A copy of each of the eight source tables, with the source's types.
``landing_files``
    Delivered CSV files, one per row.
``landing_payments``
    Delivered payment records, parsed into string fields.
``customer_loads``, ``order_loads``
    Curated tables that every run appended to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallylake import model
from tallylake.operators.schema import LINEAGE_FIELDS
from tallylake.sources import files

# Reads a declared table by name, regardless of the underlying storage.
TableReader = Callable[[str], DataFrame]

SCHEMAS: dict[str, StructType | str] = {
    **{f"src_{table.name}": table.source_schema for table in model.TABLES},
    "landing_files": "file_id bigint, table_name string, landed_at timestamp, csv_text string",
    "landing_payments": (
        "record_id bigint, customernumber string, checknumber string, paymentdate string,"
        " amount string, landed_at timestamp"
    ),
    "customer_loads": StructType([*model.CUSTOMERS.curated_schema, *LINEAGE_FIELDS]),
    "order_loads": StructType([*model.ORDERS.curated_schema, *LINEAGE_FIELDS]),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def source_reader(spark: SparkSession, data_dir: str) -> TableReader:
    """Return a reader that uses the dataset's ``src_`` tables as the source database."""
    return lambda table: read_table(spark, data_dir, f"src_{table}")


def read_source_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    """Read multiple source tables and return them in the order given."""
    return list(map(source_reader(spark, data_dir), tables))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Read a dataset table as a stream that processes each file once."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    path = f"{data_dir}/{name}.parquet"
    if files.exists(spark, path) and not files.is_folder(spark, path):
        # Spark streams only from a directory or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{name}}}.parquet"
    return reader.parquet(path)
