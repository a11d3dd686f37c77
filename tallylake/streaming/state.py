"""Parquet tables that persist streaming state between micro-batches.

Both derive their paths from the batch ID, so a replayed batch overwrites only its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallylake.lake import Lake
from tallylake.sources.files import exists


class Journal:
    """An append-only state table with periodic compaction.

    Files are sorted by ``key`` to enable data skipping on range filters. Every ``gather_every``
    batches are compacted, once, into a directory with a few large files. The per-batch
    directories are then reused as a ring buffer.
    """

    # Sentinel batch ID for the initial state loaded before the stream starts.
    OPENING = -1

    def __init__(
        self, lake: Lake, job: str, name: str, key: str, gather_every: int = 100
    ) -> None:
        self._spark = lake.spark
        self._folder = f"{lake.state(job)}/{name}"
        self._key = key
        self._gather_every = gather_every

    def record(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch, overwriting any previous attempt, and return the stored rows."""
        block_id, offset = divmod(batch_id, self._gather_every)
        if block_id > 0 and offset == 0:
            batch_paths = map(
                self._slot, range(batch_id - self._gather_every, batch_id)
            )
            compacted_df = self._spark.read.parquet(*batch_paths).repartitionByRange(
                self._key
            )
            self._write(compacted_df, self._block(block_id - 1))
        df = df.withColumn("batch", lit(batch_id).cast("long"))
        if batch_id == self.OPENING:
            return self._write(
                df.repartitionByRange(self._key), self._block(self.OPENING)
            )
        return self._write(df, self._slot(batch_id))

    def read(self, batch_id: int) -> DataFrame:
        """Return all rows up to and including ``batch_id``, with their batch ID in ``batch``."""
        num_blocks = max(batch_id, 0) // self._gather_every
        first_block = (
            self.OPENING if exists(self._spark, self._block(self.OPENING)) else 0
        )
        uncompacted_ids = range(num_blocks * self._gather_every, batch_id + 1)
        paths = [
            *map(self._block, range(first_block, num_blocks)),
            *map(self._slot, uncompacted_ids),
        ]
        return self._spark.read.parquet(*paths)

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        df.sortWithinPartitions(self._key).write.parquet(path, mode="overwrite")
        return self._spark.read.schema(df.schema).parquet(path)

    def _block(self, block_id: int) -> str:
        return f"{self._folder}/{'opening' if block_id == self.OPENING else f'gathered-{block_id}'}"

    def _slot(self, batch_id: int) -> str:
        return f"{self._folder}/{batch_id % (2 * self._gather_every)}"


class DoubleBufferedTable:
    """A state table that each batch derives from the previous batch's state.

    Writes alternate between two directories, so the previous state stays intact for a replay.
    """

    def __init__(self, lake: Lake, job: str, name: str) -> None:
        self._spark = lake.spark
        self._folder = f"{lake.state(job)}/{name}"

    def advance(
        self,
        batch_id: int,
        batch_df: DataFrame,
        reduce: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Union ``batch_df`` with the previous state, then reduce, store and return the result."""
        combined_df = batch_df
        if batch_id > 0:
            combined_df = combined_df.unionByName(
                self._spark.read.parquet(self._slot(batch_id - 1))
            )
        state_df = reduce(combined_df)
        state_df.write.parquet(self._slot(batch_id), mode="overwrite")
        return self._spark.read.schema(state_df.schema).parquet(self._slot(batch_id))

    def _slot(self, batch_id: int) -> str:
        return f"{self._folder}/{'odd' if batch_id % 2 else 'even'}"
