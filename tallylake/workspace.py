"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallylake.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-JVM session may go without."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallylake-"))
    return sc.getCheckpointDir()


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a directory that is deleted on context exit, so long-running jobs don't leak files."""
    return files.temporary_folder(spark, get_checkpoint_dir(spark))


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Callable[[], dict[str, Any]]]:
    """Return ``rows`` with ``metrics`` attached, and a getter for their values after the write."""
    if not metrics:
        return rows, dict
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_cols), lambda: observation.get


def store(
    rows: DataFrame, output_dir: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``rows`` to a new directory and read them back; compute ``metrics`` during the write."""
    rows, get_metrics = observe_metrics(rows, **metrics)
    rows.write.parquet(output_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir), get_metrics()


def materialize_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute the aggregate ``metrics`` in the same pass."""
    spark = rows.sparkSession
    with files.temporary_folder(
        spark, get_checkpoint_dir(spark), until_exit=True
    ) as temp_dir:
        return store(rows, temp_dir, **metrics)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage. The copy lasts until the application exits.

    Unlike a checkpoint, a Parquet copy gives the optimizer accurate size statistics and supports
    column pruning.
    """
    return materialize_and_measure(rows)[0]
