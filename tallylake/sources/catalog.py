"""Data lake zones, each a folder of Snappy Parquet tables registered in a catalog database."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64
from pyspark.sql.types import StructField, StructType

from tallylake.functions.text import sql_name, sql_string
from tallylake.sources import files, swap

_DEFINITION_FILE = "_definition.json"

# Tables are written concurrently, and racing CREATE DATABASE calls can fail in the metastore.
_DATABASE_CREATION_LOCK = Lock()
# The current database is session state shared by all threads.
_CURRENT_DATABASE_LOCK = Lock()


def clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition rows to reduce the number of output files and balance write tasks.

    Salted range partitioning keeps each small partition in one task and splits a large one across
    many. Duplicate rows stay as distributed as they were in the input, and the salt is
    deterministic, so a retried task assigns each row to the same partition.
    """
    if not partition_by:
        return df
    salted_df = df.withColumn("_lot", xxhash64("*", spark_partition_id()))
    return salted_df.repartitionByRange(*partition_by, "_lot").drop("_lot")


def parquet_writer(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrameWriter:
    """Return a writer configured to write Snappy Parquet to a new folder."""
    return df.write.partitionBy(*partition_by).option("compression", "snappy")


def _columns_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(f"{sql_name(f.name)} {f.dataType.simpleString()}" for f in fields)


@dataclass(frozen=True)
class TableDefinition:
    """Catalog metadata for a table. The schema may omit columns present in the data files."""

    schema: StructType
    partition_by: Sequence[str] = ()
    bucket_by: str | None = None
    buckets: int = 0

    @classmethod
    def from_json(cls, text: str) -> TableDefinition:
        values = json.loads(text)
        return cls(StructType.fromJson(values.pop("schema")), **values)

    def to_json(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()})

    def to_sql(self) -> str:
        """Return the ``CREATE TABLE`` clauses between the table name and ``LOCATION``."""
        clauses = [
            f"({_columns_ddl(self.schema)}) USING parquet OPTIONS (compression 'snappy')"
        ]
        if self.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(sql_name, self.partition_by))})"
            )
        if self.bucket_by:
            clauses.append(
                f"CLUSTERED BY ({sql_name(self.bucket_by)}) INTO {self.buckets} BUCKETS"
            )
        return " ".join(clauses)


@dataclass(frozen=True)
class Zone:
    """Tables stored at ``folder/<table>`` and registered in the catalog as ``database.<table>``.

    Every table is external, so dropping or redefining it preserves its files. Its definition is
    also saved alongside those files, because a catalog without a metastore does not persist
    across sessions.
    """

    spark: SparkSession
    database: str
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def qualified_name(self, table: str) -> str:
        return f"{sql_name(self.database)}.{sql_name(table)}"

    def has_files(self, table: str) -> bool:
        return files.has_entries(self.spark, self.path(table))

    def is_complete(self, table: str) -> bool:
        """Return whether the table's last overwrite completed, based on its ``_SUCCESS`` marker."""
        return files.exists(self.spark, f"{self.path(table)}/_SUCCESS")

    def is_declared(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified_name(table))

    def definition(self, table: str) -> TableDefinition | None:
        """Load the table's last saved definition, if any, without using the catalog."""
        text = files.read_text(self.spark, self._definition_file(table))
        return TableDefinition.from_json(text) if text else None

    def read(self, table: str) -> DataFrame:
        """Read a table by path, without the catalog."""
        return self.spark.read.parquet(self.path(table))

    def table(self, table: str) -> DataFrame:
        """Read a table through the catalog."""
        return self.spark.table(self.qualified_name(table))

    def sql(self, query: str) -> DataFrame:
        """Run SQL, resolving unqualified table names against this zone's database."""
        catalog = self.spark.catalog
        with _CURRENT_DATABASE_LOCK:
            previous_database = catalog.currentDatabase()
            catalog.setCurrentDatabase(sql_name(self.database))
            try:
                return self.spark.sql(query)
            finally:
                catalog.setCurrentDatabase(previous_database)

    def create_database(self) -> None:
        """Create the database if it does not exist, in a location separate from the table data."""
        location = sql_string(f"{self.folder}/_database")
        with _DATABASE_CREATION_LOCK:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {sql_name(self.database)} LOCATION {location}"
            )

    def drop(self, table: str) -> None:
        """Drop a table if it exists. Raise for a managed table, as its files would be deleted."""
        if not self.is_declared(table):
            return
        name = self.qualified_name(table)
        if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table, so this zone will not drop it"
            )
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def declare(self, table: str, definition: TableDefinition) -> None:
        """Register an external table over the table's folder.

        An existing unpartitioned, unbucketed table with the same definition is kept, which
        preserves its grants and comments.
        """
        files.write_text(self.spark, self._definition_file(table), definition.to_json())
        self._register(table, definition)

    def restore(self, *tables: str) -> None:
        """Re-register any of ``tables`` (all by default) that are missing from the catalog."""
        swap.recover(self.spark, self.folder, *tables)
        for table in tables or files.list_names(self.spark, self.folder):
            if (definition := self.definition(table)) and not self.is_declared(table):
                self._create_table(table, definition)

    def overwrite(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        hidden: Collection[str] = (),
    ) -> DataFrame:
        """Replace a table's files and definition. ``hidden`` columns are stored but not registered.

        The existing table is untouched until the write completes, so ``df`` may read from it.
        """
        visible_schema = StructType(
            [field for field in df.schema if field.name not in hidden]
        )
        writer = parquet_writer(clustered(df, partition_by), partition_by)
        return self._replace(
            table, TableDefinition(visible_schema, partition_by), writer.parquet
        )

    def overwrite_bucketed(
        self, table: str, df: DataFrame, key: str, num_buckets: int
    ) -> DataFrame:
        """Overwrite a table, writing one file per hash bucket of ``key``.

        When read through the catalog, tables with the same bucketing can be grouped and joined on
        ``key`` without a shuffle.
        """
        writer = parquet_writer(df.repartition(num_buckets, key)).bucketBy(
            num_buckets, key
        )

        def write(staging_path: str) -> None:
            # Spark only supports bucketed writes to tables, so use a temporary staging table.
            staging_table = f"{table}_{uuid4().hex}"
            self.create_database()
            writer.saveAsTable(self.qualified_name(staging_table), path=staging_path)
            self.drop(staging_table)

        return self._replace(
            table, TableDefinition(df.schema, (), key, num_buckets), write
        )

    def rewrite(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the rows of a table, preserving its partitioning or bucketing."""
        definition = self.definition(table)
        if definition.bucket_by:
            return self.overwrite_bucketed(
                table, df, definition.bucket_by, definition.buckets
            )
        return self.overwrite(table, df, definition.partition_by)

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows with schema evolution, creating the table with ``partition_by`` if needed.

        Columns are matched by name. New columns are added to the definition and read as null from
        existing files, which are not rewritten. Columns missing from ``df`` are written as null.
        """
        definition = self.definition(table)
        if definition:
            self.restore(table)
        else:
            reader = self.spark.read.option("mergeSchema", True)
            schema_source_df = (
                reader.parquet(self.path(table)) if self.has_files(table) else df
            )
            definition = TableDefinition(schema_source_df.schema, partition_by)
            self.declare(table, definition)

        name = self.qualified_name(table)
        schema = self.table(table).schema
        existing_columns = {column.lower() for column in schema.names}
        if new_fields := [
            f for f in df.schema if f.name.lower() not in existing_columns
        ]:
            evolved_definition = replace(
                definition, schema=StructType([*schema, *new_fields])
            )
            files.write_text(
                self.spark, self._definition_file(table), evolved_definition.to_json()
            )
            self.spark.sql(
                f"ALTER TABLE {name} ADD COLUMNS ({_columns_ddl(new_fields)})"
            )

        input_columns = {column.lower() for column in df.columns}
        aligned_columns = [
            (
                col(sql_name(f.name))
                if f.name.lower() in input_columns
                else lit(None).alias(f.name)
            )
            for f in self.table(table).schema
        ]
        clustered(df.select(aligned_columns), definition.partition_by).write.insertInto(
            name
        )
        # A streaming micro-batch has its own session, and the insert refreshes only that session.
        self.spark.catalog.refreshTable(name)
        return self.table(table)

    def _replace(
        self, table: str, definition: TableDefinition, write: Callable[[str], None]
    ) -> DataFrame:
        with swap.replacing(self.spark, self.path(table)) as staging_path:
            write(staging_path)
            files.write_text(
                self.spark, f"{staging_path}/{_DEFINITION_FILE}", definition.to_json()
            )
        self._register(table, definition)
        return self.table(table)

    def _register(self, table: str, definition: TableDefinition) -> None:
        if self._is_declared_as(table, definition):
            self.spark.catalog.refreshTable(self.qualified_name(table))
        else:
            self.drop(table)
            self._create_table(table, definition)

    def _definition_file(self, table: str) -> str:
        return f"{self.path(table)}/{_DEFINITION_FILE}"

    def _is_declared_as(self, table: str, definition: TableDefinition) -> bool:
        """Return whether the catalog already has a matching unpartitioned, unbucketed table."""
        if not self.is_declared(table):
            return False
        describe_df = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified_name(table)} AS JSON"
        )
        metadata = json.loads(describe_df.first()[0])
        return (
            files.qualify_uri(self.spark, metadata.get("location", "/"))
            == self.path(table)
            and not (
                metadata.get("partition_columns") or metadata.get("bucket_columns")
            )
            and TableDefinition(self.table(table).schema).to_sql()
            == definition.to_sql()
        )

    def _create_table(self, table: str, definition: TableDefinition) -> None:
        self.create_database()
        name = self.qualified_name(table)
        location = sql_string(self.path(table))
        self.spark.sql(f"CREATE TABLE {name} {definition.to_sql()} LOCATION {location}")
        if definition.partition_by:
            self.spark.catalog.recoverPartitions(name)
