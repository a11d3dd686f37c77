"""Skew-aware joins for tables where one key holds a large share of the rows.

Jobs that compute sums avoid skew by pre-aggregating on the join key. These helpers are for joins
that must preserve individual rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, when

from tallylake.operators.sizing import fits_broadcast
from tallylake.operators.skew import build_hot_key_conditions
from tallylake.session import get_shuffle_partitions

# A key is salted if it alone would fill a shuffle partition, or exceeds one in this many rows.
_ALWAYS_HOT_ONE_IN = 100
_SALTS_PER_PARTITION = 4
_SALT_COLUMN = "_salt"


class HotKeys:
    """Lazily detect hot values for several ``keys`` of one table in a single sampling pass."""

    def __init__(self, rows: DataFrame, *keys: str | Sequence[str]) -> None:
        self._rows = rows
        self._keys = [[key] if isinstance(key, str) else list(key) for key in keys]

    def test(self, key: list[str]) -> Column | None:
        return self._tests[self._keys.index(key)]

    @cached_property
    def _tests(self) -> list[Column | None]:
        one_in_n = max(
            _ALWAYS_HOT_ONE_IN, get_shuffle_partitions(self._rows.sparkSession)
        )
        return build_hot_key_conditions(self._rows, self._keys, one_in_n)


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join a fact table to a dimension with skew handling. The result matches a regular join.

    If either side is within the session's broadcast threshold, Spark chooses the join strategy.
    Otherwise, fact rows with hot keys are salted across all tasks, and only the dimension rows for
    those keys are replicated.

    Hot key detection evaluates ``fact_df``. If that is expensive, set ``skewed_like`` to a cheaper
    DataFrame with the same ``key`` distribution, such as the source table. Multiple joins from one
    table can share a sampling pass by passing the same :class:`HotKeys`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup keeps rows of the facts only, so it cannot be {how!r}"
        )
    key = [key] if isinstance(key, str) else list(key)
    if fits_broadcast(dim_df) or fits_broadcast(fact_df):
        return fact_df.join(dim_df, key, how)
    if not isinstance(skewed_like, HotKeys):
        skewed_like = HotKeys(fact_df if skewed_like is None else skewed_like, key)
    is_hot = skewed_like.test(key)
    if is_hot is None:
        return fact_df.join(dim_df, key, how)
    return salted_join(fact_df, dim_df, key, is_hot, how)


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: Sequence[str],
    is_hot: Column,
    how: str = "inner",
) -> DataFrame:
    """Join on ``key``, salting fact rows that match ``is_hot`` to spread them across all tasks.

    The salt is a hash of the row, so partitioning is deterministic across task retries. Identical
    rows get the same salt, so ``fact_df`` should include a column that distinguishes its rows.
    """
    hot_key_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(fact_df.sparkSession)
    num_salts = when(is_hot, hot_key_salts).otherwise(1)
    salted = fact_df.withColumn(_SALT_COLUMN, pmod(F.hash(*fact_df.columns), num_salts))
    replicated = dim_df.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*key, _SALT_COLUMN], how).drop(_SALT_COLUMN)
