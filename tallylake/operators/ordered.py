"""Running totals, ranks and lagged values over groups of any size.

A window processes each group in one task, or the whole table if it is unpartitioned.
:class:`Scan` uses a regular window, :class:`SlicedScan` produces the same results while splitting
each group across tasks, and :func:`scan_groups` chooses between them based on group size.

In all cases, ``order_by`` must be unique within each group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    last,
    max_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tallylake.operators.skew import build_hot_key_condition
from tallylake.session import get_shuffle_partitions
from tallylake.workspace import materialize

Order = Sequence[Column | str]

_SLICE_COLUMN = "_slice"
_GROUP_COLUMN = "_group"
_CARRY_COLUMN = "_carried"


@dataclass(frozen=True)
class _ScanAggregator:
    """Functions to aggregate over a window, aggregate a whole slice, and merge across slices."""

    along: Callable[[Column], Column]
    over_slice: Callable[[Column, Order], Column]
    across: Callable[[Column, Column], Column]


_SUM = _ScanAggregator(
    along=F.sum,
    over_slice=lambda value, _: F.sum(value),
    across=lambda carry, local: coalesce(carry + local, carry, local),
)
_LAST_NON_NULL = _ScanAggregator(
    along=lambda value: last(value, ignorenulls=True),
    over_slice=lambda value, order: max_by(
        value, when(value.isNotNull(), struct(*order))
    ),
    across=lambda carry, local: coalesce(local, carry),
)


@dataclass(frozen=True)
class _ScanSpec:
    """An aggregation of ``values`` from the start of the group to row offset ``frame_end``."""

    fold: _ScanAggregator
    values: Mapping[str, Column]
    order_by: Order
    frame_end: int = Window.currentRow

    def within(self, partition_by: Sequence[str]) -> dict[str, Column]:
        window = _cumulative_window(partition_by, self.order_by, self.frame_end)
        return {
            name: self.fold.along(value).over(window)
            for name, value in self.values.items()
        }


@dataclass(frozen=True)
class Scan:
    """Window operations over groups that each fit in a single task."""

    group_by: Sequence[str] = ()

    def running_totals(
        self, rows: DataFrame, order_by: Order, **values: Column
    ) -> DataFrame:
        """Add a cumulative sum for each of ``values``, including the current row."""
        return self._run(rows, _ScanSpec(_SUM, values, order_by))

    def with_previous(
        self, rows: DataFrame, order_by: Order, **values: Column
    ) -> DataFrame:
        """Add the previous non-null value of each of ``values``. ``order_by`` must be ascending."""
        return self._run(
            rows, _ScanSpec(_LAST_NON_NULL, values, order_by, frame_end=-1)
        )

    def fill_forward(
        self, rows: DataFrame, order_by: Order, **values: Column
    ) -> DataFrame:
        """Forward-fill ``values``. Like :meth:`with_previous`, but includes the current row."""
        return self._run(rows, _ScanSpec(_LAST_NON_NULL, values, order_by))

    def rank_descending(
        self, rows: DataFrame, name: str, measure: str, row_id: str
    ) -> DataFrame:
        """Add a rank by descending ``measure``, with gaps after ties. ``row_id`` must be unique."""
        rank_window = Window.partitionBy(*self.group_by).orderBy(desc(measure))
        return rows.withColumn(name, F.rank().over(rank_window))

    def _run(self, rows: DataFrame, spec: _ScanSpec) -> DataFrame:
        return rows.withColumns(spec.within(self.group_by))


class SlicedScan(Scan):
    """Distributed window operations over large groups or a whole table.

    Rows are range-partitioned by sort order into evenly sized slices, one per shuffle partition.
    Each slice is scanned independently, then adjusted by the carry from preceding slices. Only the
    first group in a slice can start in an earlier one, so there is at most one carry row per slice
    regardless of data size. This makes the carry rows safe to broadcast.
    """

    def rank_descending(
        self, rows: DataFrame, name: str, measure: str, row_id: str
    ) -> DataFrame:
        sliced = _repartition_by_slice(self._cut(rows, [desc(measure), row_id]))
        sliced = sliced.withColumn(_GROUP_COLUMN, _group(self.group_by))
        ties = sliced.groupBy(
            _GROUP_COLUMN, _SLICE_COLUMN, col(measure).alias("value")
        ).count()
        summaries = ties.groupBy(_GROUP_COLUMN, _SLICE_COLUMN).agg(
            F.sum("count").alias("rows"),
            F.min(struct("value", "count")).alias("last_tie"),
        )
        # Ties can span slices, so carry the preceding row count and the last tie's value and count.
        preceding = _cumulative_window([_GROUP_COLUMN], [_SLICE_COLUMN], -1)
        tie_count = F.sum("last_tie.count").over(
            _cumulative_window([_GROUP_COLUMN, "last_tie.value"], [_SLICE_COLUMN], 0)
        )
        carry = struct(
            F.sum("rows").over(preceding).alias("rows"),
            last("last_tie.value").over(preceding).alias("value"),
            last("tied").over(preceding).alias("tied"),
        )
        summaries = summaries.repartition(_GROUP_COLUMN).withColumn("tied", tie_count)
        carry_col = col(_CARRY_COLUMN)
        carry_df = summaries.select(
            _GROUP_COLUMN, _SLICE_COLUMN, carry.alias(_CARRY_COLUMN)
        ).filter(carry_col.rows > 0)

        local_rank = F.rank().over(
            Window.partitionBy(_GROUP_COLUMN, _SLICE_COLUMN).orderBy(desc(measure))
        )
        tie_offset = when(carry_col.value.eqNullSafe(col(measure)), carry_col.tied)
        rank = local_rank + zeroifnull(carry_col.rows) - zeroifnull(tie_offset)
        ranked = sliced.join(
            broadcast(carry_df), [_GROUP_COLUMN, _SLICE_COLUMN], "left"
        )
        return ranked.select(*rows.columns, rank.cast("int").alias(name))

    def _run(self, rows: DataFrame, spec: _ScanSpec) -> DataFrame:
        sliced = self._cut(rows, spec.order_by)
        return _scan_slices(sliced, self.group_by, spec).drop(_SLICE_COLUMN)

    def _cut(self, rows: DataFrame, order_by: Order) -> DataFrame:
        """Assign slice IDs and materialize them so later passes see the same range boundaries."""
        partitioned = rows.repartitionByRange(*self.group_by, *order_by)
        return materialize(partitioned.withColumn(_SLICE_COLUMN, spark_partition_id()))


def scan_groups(
    rows: DataFrame,
    group_by: Sequence[str],
    transform: Callable[[DataFrame, Scan], DataFrame],
) -> DataFrame:
    """Apply ``transform``, slicing only the groups that are larger than a shuffle partition.

    ``rows`` is evaluated several times, so it should be a stored table or a cheap view of one.
    """
    is_large = build_hot_key_condition(
        rows, group_by, get_shuffle_partitions(rows.sparkSession)
    )
    if is_large is None:
        return transform(rows, Scan(group_by))
    small_groups = transform(rows.filter(~is_large), Scan(group_by))
    return small_groups.unionByName(
        transform(rows.filter(is_large), SlicedScan(group_by))
    )


def _cumulative_window(
    partition_by: Sequence[str], order_by: Order, frame_end: int
) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Partition directly by slice ID. A window's hashing would give some tasks multiple slices."""
    return sliced.repartitionById(
        get_shuffle_partitions(sliced.sparkSession), _SLICE_COLUMN
    )


def _group(group_by: Sequence[str]) -> Column:
    """Build the group key: a struct for null-safe joins, or a constant if ``group_by`` is empty."""
    return struct(*group_by) if group_by else isnotnull(_SLICE_COLUMN)


def _scan_slices(
    sliced: DataFrame, group_by: Sequence[str], spec: _ScanSpec
) -> DataFrame:
    """Apply ``spec`` to each materialized slice and merge in the carry from preceding slices."""
    group_key = _group(group_by)
    summaries = sliced.groupBy(group_key.alias(_GROUP_COLUMN), _SLICE_COLUMN).agg(
        *(
            spec.fold.over_slice(v, spec.order_by).alias(name)
            for name, v in spec.values.items()
        )
    )
    preceding = _cumulative_window([_GROUP_COLUMN], [_SLICE_COLUMN], -1)
    prefix_aggs = [
        spec.fold.along(col(name)).over(preceding).alias(name) for name in spec.values
    ]
    carry = when(count("*").over(preceding) > 0, struct(*prefix_aggs))
    carry_df = summaries.select(
        _GROUP_COLUMN, _SLICE_COLUMN, carry.alias(_CARRY_COLUMN)
    ).dropna(subset=[_CARRY_COLUMN])

    merged_columns = {
        name: spec.fold.across(col(_CARRY_COLUMN)[name], local)
        for name, local in spec.within([*group_by, _SLICE_COLUMN]).items()
    }
    return (
        _repartition_by_slice(sliced)
        .withColumn(_GROUP_COLUMN, group_key)
        .join(broadcast(carry_df), [_GROUP_COLUMN, _SLICE_COLUMN], "left")
        .withColumns(merged_columns)
        .drop(_GROUP_COLUMN, _CARRY_COLUMN)
    )
