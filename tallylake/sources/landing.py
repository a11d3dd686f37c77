"""The landing zone: one folder of CSV files per table, holding a raw snapshot."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallylake.sources import files, swap
from tallylake.sources.single_csv import read_single_csv
from tallylake.workspace import observe_metrics

# Standard CSV. Spark's defaults escape with a backslash, trim whitespace, split quoted line breaks,
# rewrite carriage returns and drop NUL characters, so each option is needed to preserve values.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}
_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "lineSep": "\n",
}
_READ_OPTIONS = {"multiLine": True, "enforceSchema": False}


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    hex_columns = {name: F.hex(name) for name, dtype in df.dtypes if dtype == "binary"}
    return df.withColumns(hex_columns).write.options(**_DIALECT, **_WRITE_OPTIONS)


@dataclass(frozen=True)
class LandingZone:
    """CSV snapshots stored under ``folder``.

    A file with quoted line breaks must be read by a single task, so ``records_per_file`` limits
    file size to keep reads parallel as a table grows.
    """

    spark: SparkSession
    folder: str
    records_per_file: int = 1_000_000

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def write(self, table: str, df: DataFrame) -> int:
        """Overwrite the snapshot of ``table``, hex-encoding binary columns.

        The existing snapshot is kept if reading ``df`` fails. Return the number of records written,
        since counting them later would require parsing the CSV files again.
        """
        df, get_metrics = observe_metrics(df, records=count("*"))
        writer = _csv_writer(df).option("maxRecordsPerFile", self.records_per_file)
        with swap.replacing(self.spark, self.path(table)) as stage:
            writer.csv(stage)
        return get_metrics()["records"]

    def write_single_file(self, table: str, df: DataFrame) -> None:
        """Write a new table as a single ``<table>.csv`` file, visible only once complete.

        Part files are written in parallel and then concatenated after a single header.
        """
        path = self.path(table)
        if files.exists(self.spark, path) or files.exists(self.spark, f"{path}.csv"):
            raise FileExistsError(f"{table} is already landed in {self.folder}")
        with files.temporary_folder(self.spark, f"{self.folder}/_staged") as stage:
            _csv_writer(df.limit(0)).csv(stage)
            [header_file] = self._csv_files(stage)
            _csv_writer(df).csv(stage, mode="append", header=False)
            data_files = [
                part for part in self._csv_files(stage) if part != header_file
            ]
            files.concatenate(self.spark, [header_file, *data_files], f"{stage}/whole")
            files.move(self.spark, f"{stage}/whole", f"{path}.csv")

    def read(self, table: str) -> DataFrame:
        """Read the snapshot as string columns named by its header. Empty fields become null.

        If the table has no folder, fall back to a single ``<table>.csv``, such as one written by
        another tool, and read it in parallel. All files in a folder must have the same header or
        the read fails; see ``deliveries`` for files with differing headers.
        """
        swap.recover(self.spark, self.folder, table)
        path = self.path(table)
        if not files.exists(self.spark, path) and files.exists(
            self.spark, f"{path}.csv"
        ):
            return read_single_csv(
                self.spark, f"{path}.csv", self._scan(f"{path}.csv").columns
            )
        return self._scan(path)

    def _csv_files(self, folder: str) -> list[str]:
        names = files.list_names(self.spark, folder)
        return [f"{folder}/{name}" for name in names if name.endswith(".csv")]

    def _scan(self, path: str) -> DataFrame:
        reader = self.spark.read.options(**_DIALECT, **_READ_OPTIONS)
        df = reader.csv(path, lineSep="\n")
        if df.columns and df.columns[-1].endswith("\r"):
            return reader.csv(path, lineSep="\r\n")
        return df
