"""Checkpoint the steps of a long-running job so that it can resume after an interruption."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, lit, xxhash64

from tallylake.sources import files


@dataclass(frozen=True)
class CheckpointStore:
    """Store one Parquet table per completed step in ``folder``. Supports one writer at a time.

    Each result is written to a staging directory and renamed into place when complete, so partial
    tables are never visible. Nothing in the folder is ever overwritten.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        inputs: Sequence[str],
        resume: bool = False,
    ) -> CheckpointStore:
        """Create a store in a missing or empty ``folder``, or reopen one if ``resume`` is set.

        Resuming fails if any file under ``inputs`` has been added, removed or modified since the
        first run, because the steps would then mix two versions of the input.
        """
        marker_path = f"{folder}/_inputs-{_listing_digest(spark, inputs)}"
        if not files.has_entries(spark, folder):
            files.write_text(spark, marker_path)
        elif not resume:
            raise FileExistsError(
                f"{folder} is not empty: resume it, or name a new folder"
            )
        elif not files.exists(spark, marker_path):
            raise ValueError(f"{folder} was not started from these input files")
        return cls(spark, folder)

    def step(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the checkpointed table ``name``, calling ``compute`` only if it does not exist."""
        table_path = f"{self.folder}/{name}"
        if not files.exists(self.spark, table_path):
            with files.temporary_folder(
                self.spark, f"{self.folder}/_staged"
            ) as staging_path:
                compute().write.parquet(staging_path)
                files.move(self.spark, staging_path, table_path)
        return self.spark.read.parquet(table_path)


def _listing_digest(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of all files under ``paths``. Reads no content."""
    listing = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    metadata_hash = xxhash64("path", "length", "modificationTime")
    return listing.agg(F.hex(coalesce(bit_xor(metadata_hash), lit(0)))).first()[0]
