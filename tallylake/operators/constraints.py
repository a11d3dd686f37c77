"""Queries that find primary key and foreign key constraint violations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when


def find_key_violations(
    df: DataFrame, key_columns: Sequence[str], is_null_key: Column | None = None
) -> DataFrame:
    """Return each null or duplicate key with its ``record_count`` and ``problem``.

    By default, a key is considered null if any of its columns is null.
    """
    if is_null_key is None:
        is_null_key = reduce(or_, (col(column).isNull() for column in key_columns))
    violation_type = when(is_null_key, "null_key").when(
        col("record_count") > 1, "duplicate"
    )
    key_counts = df.groupBy(*key_columns).agg(count("*").alias("record_count"))
    return key_counts.withColumn("problem", violation_type).dropna(subset=["problem"])


def find_orphan_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each unmatched non-null foreign key (``missing_key``) and its count (``orphan_rows``).

    Child rows are aggregated before the join, reducing each hot key to one row to avoid skew.
    """
    key_counts = child_df.groupBy(col(foreign_key).alias("missing_key")).agg(
        count("*").alias("orphan_rows")
    )
    parent_keys = parent_df.select(col(parent_key).alias("missing_key"))
    return key_counts.dropna(subset=["missing_key"]).join(
        parent_keys, "missing_key", "left_anti"
    )
