"""Detect hot keys: key values with too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, xxhash64

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 5


def build_hot_key_condition(
    df: DataFrame, key: Sequence[str], one_in_n: int
) -> Column | None:
    """Return a condition matching hot values of ``key``, or ``None`` if there are none.

    A value is hot if it accounts for more than ``1 / one_in_n`` of the rows, so fewer than
    ``one_in_n`` values are collected to the driver. Frequencies are estimated from a sample of the
    key columns; they only affect how work is distributed, never the results. The condition can be
    applied to any DataFrame that has the key columns.
    """
    return build_hot_key_conditions(df, [key], one_in_n)[0]


def build_hot_key_conditions(
    df: DataFrame, keys: Sequence[Sequence[str]], one_in_n: int
) -> list[Column | None]:
    """Like :func:`build_hot_key_condition`, for multiple ``keys`` in a single pass over ``df``."""
    # Hashes depend on the data type, so cast other DataFrames' keys to the types in df.
    key_hashes = [
        xxhash64(*(col(f.name).try_cast(f.dataType) for f in df.select(*key).schema))
        for key in keys
    ]
    sample = df.select(array(*key_hashes).alias("all")).sample(_SAMPLE_FRACTION, seed=0)
    exploded = sample.select(posexplode("all").alias("key", "fingerprint"))
    counts = exploded.groupBy("key", "fingerprint").count()
    count = col("count")
    sample_size = counts.agg(F.sum("count") / len(keys)).scalar()
    hot_keys = counts.filter(
        (count >= _MIN_SAMPLE_COUNT) & (count * one_in_n > sample_size)
    ).collect()
    hot_hashes = [
        [row.fingerprint for row in hot_keys if row.key == i] for i in range(len(keys))
    ]
    return [
        column.isin(hashes) if hashes else None
        for column, hashes in zip(key_hashes, hot_hashes)
    ]
