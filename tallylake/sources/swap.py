"""Replace a folder only after its new version is fully written, so a failed write loses no data.

The new version is staged next to the folder and renamed into place. The previous version is deleted
only if the current run wrote it, for example in an earlier micro-batch. Versions from other runs
are archived under ``_retired`` for rollback, until storage lifecycle rules expire them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import SparkSession

from tallylake.sources import files

_RUN_MARKER = f"_run-{uuid4().hex}"


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces ``folder`` if the block succeeds."""
    parent, _, name = folder.rpartition("/")
    _complete_swap(spark, parent, name)
    with files.temporary_folder(spark, f"{parent}/_staged") as stage:
        yield stage
        write_run_marker(spark, stage)
        files.move(spark, stage, f"{parent}/_complete/{name}")
    _complete_swap(spark, parent, name)


def recover(spark: SparkSession, parent: str, *names: str) -> None:
    """Restore the named folders (all by default) if an interrupted swap left them missing."""
    for name in names or files.list_names(spark, f"{parent}/_complete"):
        if not files.exists(spark, f"{parent}/{name}"):
            _complete_swap(spark, parent, name)


def write_run_marker(spark: SparkSession, folder: str) -> None:
    """Mark ``folder`` as written by the current run."""
    files.write_text(spark, f"{folder}/{_RUN_MARKER}")


def swap_folder(
    spark: SparkSession, replacement: str, folder: str, archive: str
) -> None:
    """Rename ``replacement`` to ``folder``, first moving any other run's version to ``archive``."""
    with files.temporary_folder(
        spark, f"{folder.rpartition('/')[0]}/_staged"
    ) as temp_folder:
        if files.exists(spark, f"{folder}/{_RUN_MARKER}"):
            files.move(spark, folder, temp_folder)
        elif files.exists(spark, folder):
            files.move(
                spark,
                folder,
                f"{archive}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}",
            )
        files.move(spark, replacement, folder)


def _complete_swap(spark: SparkSession, parent: str, name: str) -> None:
    if files.exists(spark, replacement := f"{parent}/_complete/{name}"):
        swap_folder(spark, replacement, f"{parent}/{name}", f"{parent}/_retired/{name}")
