"""Pack documents into fixed-capacity training sequences with bulk-synchronous best-fit packing.

Each superstep range-partitions and sorts the pending chunks together with the gaps (free space) in
open sequences, largest first, and sweeps over them. Each chunk is assigned to the smallest free gap
that fits it. Conflicts over a gap are resolved by rank, and the later chunk gets the next gap. Each
partition is swept by its own task. Chunks left unmatched in their partition are routed, by rank, to
the nearest preceding partitions with free gaps, so the result is equivalent to a single global
sweep.

A superstep opens only as many sequences as its longer chunks are guaranteed to need, and a gap
accepts as many chunks as are guaranteed to fit. The number of supersteps therefore depends on the
length distribution and barely on the number of documents. Only counts per length and per partition
are collected to the driver.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tallylake.llm.columns import unique_column_name
from tallylake.llm.tokens import ID_BYTES, Encoder
from tallylake.llm.workers import map_partitions
from tallylake.workspace import materialize

# Row kinds in a sweep. At equal sizes a gap sorts before the chunks that fill it exactly.
_GAP, _WAITING, _PLACED = 0, 1, 2
# ``seats`` is a gap's free slots: how many more chunks it may accept in this superstep. ``lot`` is
# the id of a bucket of a partition's unmatched rows. ``place`` is the rank of an unmatched row, or
# the offset of a placed chunk in its sequence.
_SWEEP_SCHEMA = (
    "kind int, id long, size int, seats int, lot long, place long, sequence_id long"
)
_BUCKETS_PER_SLICE = 64


def chunk_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split only documents longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers). A null or empty text yields only ``eos_id``.
    Duplicate rows and rows without an id are chunked like any other, and other columns are ignored.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def chunk_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            ids = broadcast_encoder.value.packed_ids(text or "") + eos_bytes
            for chunk_index, start in enumerate(
                range(0, len(ids) // ID_BYTES, capacity)
            ):
                chunk = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                yield doc_id, chunk_index, start, len(chunk) // ID_BYTES, chunk

    texts_df = docs.select(col("doc_id").cast("long"), "text")
    return map_partitions(
        texts_df,
        chunk_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(
    chunks: DataFrame, capacity: int = 2048, slice_rows: int = 250_000
) -> DataFrame:
    """Assign each row of ``chunks`` a ``sequence_id`` and an ``offset`` based on its ``length``.

    Chunks in a sequence are contiguous from offset 0. Existing columns with those two names are
    replaced, and all others are kept. Rows of equal length are interchangeable, a row whose length
    is null or less than 1 gets no sequence, and a length above ``capacity`` raises an error. Empty
    input returns no rows. Each task processes about ``slice_rows`` rows; this setting does not
    affect packing efficiency.
    """
    chunks = chunks.drop("sequence_id", "offset")
    join_key = unique_column_name(chunks, "piece")
    chunks = materialize(chunks.withColumn(join_key, monotonically_increasing_id()))
    size = least(col("length"), lit(capacity + 1))
    state_df = _rows(chunks.filter(col("length") > 0), _WAITING, col(join_key), size)
    histogram = _SizeHistogram.of(
        state_df.withColumns({"seats": lit(0), "lot": lit(0)}), capacity
    )

    sweep_dfs, num_sequences = [], 0
    while histogram.waiting.any():
        num_new = histogram.sequences_needed()
        new_sequences_df = chunks.sparkSession.range(
            num_sequences, num_sequences + num_new, 1, num_new // slice_rows + 1
        )
        num_sequences += num_new
        state_df = state_df.union(
            _rows(new_sequences_df, _GAP, col("id"), lit(capacity))
        )
        min_size, max_size = np.flatnonzero(histogram.waiting)[[0, -1]].tolist()
        num_rows = (
            int(histogram.waiting.sum() + histogram.gaps[min_size:].sum()) + num_new
        )
        slots = greatest(lit(1), floor(col("size") / max_size)).cast("int")
        usable_df = state_df.filter(col("size") >= min_size).withColumn("seats", slots)
        sweep_df, histogram = _superstep(
            usable_df, math.ceil(num_rows / slice_rows), capacity
        )
        sweep_dfs.append(sweep_df)
        state_df = sweep_df.filter(col("kind") != _PLACED).select("kind", "id", "size")

    if not sweep_dfs:
        null_long = lit(None).cast("long")
        return chunks.withColumns({"sequence_id": null_long, "offset": null_long}).drop(
            join_key
        )
    placed_df = reduce(DataFrame.union, sweep_dfs).filter(col("kind") == _PLACED)
    assignments_df = placed_df.select("id", "sequence_id", "place").toDF(
        join_key, "sequence_id", "offset"
    )
    return chunks.join(assignments_df, join_key, "left").drop(join_key)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids``, plus the ``doc_ids`` and
    ``offsets`` of its chunks for building per-document attention masks."""
    chunk = struct("offset", "doc_id", "ids")
    by_sequence = packed.dropna(subset="sequence_id").groupBy("sequence_id")
    return by_sequence.agg(sort_array(collect_list(chunk)).alias("pieces")).select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _rows(df: DataFrame, kind: int, row_id: Column, size: Column) -> DataFrame:
    return df.select(
        lit(kind).alias("kind"), row_id.alias("id"), size.cast("int").alias("size")
    )


@dataclass(frozen=True, eq=False)
class _SizeHistogram:
    """Counts of ``gaps`` and ``waiting`` chunks by size, and of unmatched chunks and slots by bucket."""

    gaps: np.ndarray
    waiting: np.ndarray
    leftovers: list[tuple[int, int, int]]

    @classmethod
    def of(cls, sweep_df: DataFrame, capacity: int) -> _SizeHistogram:
        kind = col("kind")
        groups = sweep_df.filter(kind != _PLACED).groupingSets(
            [["size"], ["lot"]], "size", "lot"
        )
        counts_df = groups.agg(
            count_if(kind == _GAP), count_if(kind == _WAITING), F.sum("seats")
        )
        histogram = cls(
            np.zeros(capacity + 1, np.int64), np.zeros(capacity + 1, np.int64), []
        )
        for size, bucket, num_gaps, num_waiting, slots in counts_df.collect():
            if size is None:
                histogram.leftovers.append((bucket, num_waiting, slots))
            elif size > capacity:
                raise ValueError(f"a piece is longer than the capacity of {capacity}")
            else:
                histogram.gaps[size], histogram.waiting[size] = num_gaps, num_waiting
        return histogram

    def sequences_needed(self) -> int:
        """Return a lower bound on new sequences for chunks over half as long as the longest.

        Chunks of at least a given size fit only gaps of at least that size, and any excess, in
        tokens or in chunk count, needs new sequences. Shorter chunks do not open sequences yet,
        because they are better used to fill later gaps.
        """
        capacity = len(self.gaps) - 1
        sizes = np.arange(capacity + 1)
        lower_bound = 0
        waiting_sizes = np.flatnonzero(self.waiting)
        for size in waiting_sizes[2 * waiting_sizes > waiting_sizes[-1]]:
            waiting = self.waiting[size:]
            gaps = self.gaps[size:]
            tail_sizes = sizes[size:]
            excess_tokens = int((waiting - gaps) @ tail_sizes)
            excess_chunks = int(waiting.sum() - gaps @ (tail_sizes // size))
            lower_bound = max(
                lower_bound,
                -(-excess_tokens // capacity),
                -(-excess_chunks // int(capacity // size)),
            )
        return lower_bound

    def routes(self) -> list[tuple[int, int, int, int, int]]:
        """Return ``(bucket, kind, start_rank, end_rank, task_id)`` routes for unmatched rows.

        Repeats the sweep over whole buckets instead of individual gaps and chunks, producing at
        most three routes per bucket.
        """
        routes, free_buckets, task_ids = [], [], {}
        for bucket, num_waiting, slots in sorted(self.leftovers):
            start_rank = 0
            while start_rank < num_waiting and free_buckets:
                target_bucket, free_slots = free_buckets.pop()
                num_routed, task_id = min(
                    free_slots, num_waiting - start_rank
                ), task_ids.setdefault(target_bucket, len(task_ids))
                routes.append(
                    (bucket, _WAITING, start_rank, start_rank + num_routed, task_id)
                )
                start_rank += num_routed
                if free_slots > num_routed:
                    free_buckets.append((target_bucket, free_slots - num_routed))
            if slots:
                free_buckets.append((bucket, slots))
        return routes + [
            (target_bucket, _GAP, 0, sys.maxsize, task_id)
            for target_bucket, task_id in task_ids.items()
        ]


def _superstep(
    rows: DataFrame, num_partitions: int, capacity: int
) -> tuple[DataFrame, _SizeHistogram]:
    """Match chunks to gaps within each partition, then across partitions."""
    sort_cols = [desc("size"), "kind", "id"]
    sweep_df = _sweep_slices(
        rows.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
            *sort_cols
        ),
        capacity,
    )
    histogram = _SizeHistogram.of(sweep_df, capacity)
    if not (routes := histogram.routes()):
        return sweep_df, histogram

    routes_table = pa.table(
        list(zip(*routes)), names=["from_lot", "of_kind", "first", "end", "task"]
    )
    # Spark broadcasts the routes if they fit its broadcast threshold, and otherwise joins by bucket.
    routes_df = rows.sparkSession.createDataFrame(routes_table)
    join_condition = expr(
        "lot = from_lot AND kind = of_kind AND place >= first AND place < end"
    )
    num_tasks = 1 + max(task_id for *_, task_id in routes)
    routed_df = sweep_df.join(routes_df, join_condition).repartitionById(
        num_tasks, col("task").cast("int")
    )
    second_sweep_df = _sweep_slices(
        routed_df.sortWithinPartitions("kind", "lot", "place"), capacity
    )
    sweep_df = sweep_df.join(routes_df, join_condition, "left_anti").union(
        second_sweep_df
    )
    return sweep_df, _SizeHistogram.of(sweep_df, capacity)


def _sweep_slices(partitioned_df: DataFrame, capacity: int) -> DataFrame:
    input_df = partitioned_df.select("kind", "id", "size", "seats")
    return materialize(
        map_partitions(
            input_df, partial(_sweep_partition, capacity=capacity), _SWEEP_SCHEMA
        )
    )


def _sweep_partition(rows: Iterator[tuple], capacity: int) -> Iterator[tuple]:
    """Assign chunks to gaps using a stack whose top is always the best fit for the next chunk."""
    base_bucket = TaskContext.get().partitionId() * _BUCKETS_PER_SLICE
    gaps, num_unmatched, num_rows = [], 0, 0
    for num_rows, (kind, row_id, size, slots) in enumerate(rows, 1):
        if kind == _GAP:
            gaps.append((row_id, size, slots))
        elif not gaps:
            yield _WAITING, row_id, size, 0, base_bucket, num_unmatched, None
            num_unmatched += 1
        else:
            sequence_id, gap_size, slots = gaps.pop()
            yield _PLACED, row_id, size, 0, base_bucket, capacity - gap_size, sequence_id
            if slots > 1:
                gaps.append((sequence_id, gap_size - size, slots - 1))
            elif gap_size > size:
                yield _GAP, sequence_id, gap_size - size, 0, base_bucket, None, None

    # A gap may have hundreds of slots for small chunks, so size buckets by slots rather than gaps.
    slots_per_bucket = max(
        num_rows, math.ceil(sum(slots for *_, slots in gaps) / _BUCKETS_PER_SLICE)
    )
    slot_offsets = accumulate((slots for *_, slots in gaps), initial=0)
    for rank, (gap, slot_offset) in enumerate(zip(gaps, slot_offsets)):
        yield _GAP, *gap, base_bucket + slot_offset // slots_per_bucket, rank, None
