"""Deduplicate versioned records, keeping the latest for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], version: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the entire row with the highest ``version`` for each ``key``, including its nulls.

    Null versions are treated as oldest. ``aggregates`` are computed over all versions of the key
    and added to the row, replacing any column of the same name.

    Uses an aggregation instead of a window, so a hot key's rows are reduced map-side rather than
    all being shuffled to one task.
    """
    payload = [
        name for name in df.columns if name not in key and name not in aggregates
    ]
    latest = df.groupBy(*key).agg(
        max_by(struct(*payload), struct(*version)).alias("_latest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    columns = dict.fromkeys([*df.columns, *aggregates])
    return latest.select(*key, "_latest.*", *aggregates).select(*columns)
