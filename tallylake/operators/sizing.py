"""Heuristics based on input size. They affect how work is distributed, never the results."""

from __future__ import annotations

from pyspark.sql import DataFrame

_AMPLE_BYTES_PER_CORE = 512 * 1024 * 1024
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's auto-broadcast join threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimated_bytes(df) <= conf.autoBroadcastJoinThreshold()


def occupies_all_cores(df: DataFrame) -> bool:
    """Return whether ``df`` is large enough for several splits per core. False for streams."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return not df.isStreaming and _estimated_bytes(df) >= cores * _AMPLE_BYTES_PER_CORE


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it is too small for one split per core. Use before expensive work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = _estimated_bytes(df) < cores * _MIN_SPLIT_BYTES
    return df.repartition(cores) if is_small else df


def _estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``, which has no public PySpark API."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
