"""Update plain partitioned Parquet in place, rewriting only the partitions that change.

Each table supports one writer at a time. A transactional table format would lift that limit.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, count, expr, percentile_approx

from tallylake import workspace
from tallylake.functions.text import sql_name, sql_string
from tallylake.model import BIGINT
from tallylake.sources import files, swap
from tallylake.sources.catalog import Zone, clustered, parquet_writer

# Deduplicates the versions of each key to a single row, preserving the columns.
Resolver = Callable[[DataFrame], DataFrame]

_ID_RANGE = "id_range"
_MIN_RANGE_WIDTH = 4096
_MIN_RANGES = 16
_MAX_ROWS_PER_RANGE = 1 << 20
_REACH = 1 << 16
_MAX_SPANS = 64
_LEAST_ID, _GREATEST_ID = BIGINT.bounds


class PartitionedTable:
    """A table in ``zone`` partitioned by a single non-null column."""

    def __init__(self, zone: Zone, name: str, partition_column: str) -> None:
        self.zone = zone
        self.name = name
        self.partition_column = partition_column
        self.path = zone.path(name)
        self._spark = zone.spark
        self._pending_file = f"{self.path}/_pending.json"

    def exists(self) -> bool:
        """Return whether :meth:`create` has completed."""
        return files.exists(self._spark, self._pending_file)

    def create(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows`` and register it in the catalog."""
        self.zone.overwrite(self.name, rows, [self.partition_column])
        files.write_text(self._spark, self._pending_file)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table or the given partitions, first completing any interrupted update."""
        self._recover()
        df = self.zone.table(self.name)
        if partitions is None:
            return df
        return df.filter(col(self.partition_column).isin(list(partitions)))

    def partitions(self) -> list[str]:
        """List the partition values as strings without reading any data."""
        return list(self._folders_in(self.path))

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Cluster shuffled rows to reduce the number of files written per partition."""
        return clustered(rows, [self.partition_column])

    def replace(self, partitions: Collection, rows: DataFrame) -> None:
        """Overwrite ``partitions`` with ``rows``, creating the table if needed.

        The rows, which may be read from this table, are written once to a staging folder inside it,
        whose path is recorded in a manifest. Each partition is then renamed into place. If the job
        fails midway, the next reader or writer resumes from the manifest, so no data is lost.
        """
        if not self.exists():
            return self.create(rows)
        if not partitions:
            return
        self._recover()
        values = [str(value) for value in partitions]
        with files.temporary_folder(self._spark, f"{self.path}/_staged") as stage:
            parquet_writer(rows, [self.partition_column]).parquet(stage)
            folders = self._folders_in(stage)
            if empty_partitions := values - folders.keys():
                existing = self._folders_in(self.path)
                folders |= {
                    value: existing[value]
                    for value in empty_partitions & existing.keys()
                }
            for name in folders.values():
                swap.write_run_marker(self._spark, f"{stage}/{name}")
            manifest = {"stage": stage, "partitions": list(folders)}
            files.write_text(self._spark, self._pending_file, json.dumps(manifest))
            self._swap_in(**manifest)

    def merge(
        self, changes: DataFrame, key: Sequence[str], partitions: Collection
    ) -> None:
        """Upsert one change per ``key``; ``partitions`` must cover the old and new row versions.

        Existing rows are only anti-joined against the changed keys, so they are not shuffled as
        long as the key set is small enough for Spark to broadcast.
        """
        unchanged = self.read(partitions).join(
            changes.select(*key), list(key), "left_anti"
        )
        self.replace(partitions, unchanged.unionByName(self.clustered(changes)))

    def _folders_in(self, folder: str) -> dict[str, str]:
        prefix = f"{self.partition_column}="
        names = (
            name
            for name in files.list_names(self._spark, folder)
            if name.startswith(prefix)
        )
        return {unquote(name.removeprefix(prefix)): name for name in names}

    def _recover(self) -> None:
        self.zone.restore(self.name)
        if manifest := files.read_text(self._spark, self._pending_file):
            self._swap_in(**json.loads(manifest))

    def _swap_in(self, stage: str, partitions: Sequence[str]) -> None:
        for name in self._folders_in(stage).values():
            archive_folder = f"{self.zone.folder}/_retired/{self.name}/{name}"
            swap.swap_folder(
                self._spark, f"{stage}/{name}", f"{self.path}/{name}", archive_folder
            )
        column = sql_name(self.partition_column)
        table = self.zone.qualified_name(self.name)
        if clauses := [
            f"PARTITION ({column} = {sql_string(value)})" for value in partitions
        ]:
            self._spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(clauses)}"
            )
        self._spark.catalog.refreshTable(table)
        files.write_text(self._spark, self._pending_file)


@dataclass(frozen=True)
class IdRanges:
    """Range partitioning with ``width`` consecutive ids per partition.

    Loads mostly touch recent ids, so range partitioning limits a merge to a few partitions, whereas
    hash partitioning would spread it over all of them. Ranges are fixed at table creation. By
    default the width is derived from the initial rows, so set it explicitly if the table will grow
    substantially. Ids very far from the ``middle`` range are clamped to the two outermost ranges,
    so outliers cannot each create a partition.
    """

    width: int | None = None
    middle: int = 0

    def fitted_to(self, rows: DataFrame, id_column: str) -> IdRanges:
        """Fit the ranges to ``rows``, targeting many bounded-size partitions despite outliers."""
        quartiles_expr = percentile_approx(id_column, [0.25, 0.5, 0.75])
        row_count, quartiles = rows.agg(count("*"), quartiles_expr).first()
        q1, median, q3 = quartiles or (0, 0, 0)
        num_ranges = max(_MIN_RANGES, row_count // _MAX_ROWS_PER_RANGE)
        width = self.width or max(_MIN_RANGE_WIDTH, 2 * (q3 - q1) // num_ranges)
        return IdRanges(width, median // width)

    def of(self, id_column: str) -> Column:
        """Return the range number for each id."""
        column, (min_range, max_range) = sql_name(id_column), self._outermost
        range_number = f"{column} div {self.width} - int({column} % {self.width} < 0)"
        return expr(f"least(greatest({range_number}, {min_range}L), {max_range}L)")

    @property
    def _outermost(self) -> tuple[int, int]:
        return max(self.middle - _REACH, _LEAST_ID), min(
            self.middle + _REACH, _GREATEST_ID
        )

    def assign(self, rows: DataFrame, id_column: str) -> DataFrame:
        """Add the partition column, storing these settings in its metadata."""
        return rows.withColumn(_ID_RANGE, self.of(id_column)).withMetadata(
            _ID_RANGE, asdict(self)
        )

    def covering(self, id_column: str, range_numbers: Collection[int]) -> Column:
        """Build a compact id predicate covering these ranges, for data skipping on sorted files."""
        sorted_ranges = sorted(range_numbers)
        gaps = [(a, b) for a, b in zip(sorted_ranges, sorted_ranges[1:]) if b > a + 1]
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_SPANS - 1]
        bounds = sorted(
            [
                *sorted_ranges[:1],
                *(end for gap in widest_gaps for end in gap),
                *sorted_ranges[-1:],
            ]
        )
        min_range, max_range = self._outermost
        predicates = []
        for first, last in zip(bounds[::2], bounds[1::2]):
            start = (
                _LEAST_ID if first == min_range else max(first * self.width, _LEAST_ID)
            )
            end = _GREATEST_ID if last == max_range else (last + 1) * self.width - 1
            predicates.append(
                f"{sql_name(id_column)} BETWEEN {start}L AND {min(end, _GREATEST_ID)}L"
            )
        return expr(" OR ".join(predicates) or "false")


class KeyedTable:
    """A table with one row per ``key``, range-partitioned by the key's first column, an id."""

    def __init__(
        self,
        zone: Zone,
        name: str,
        key: Sequence[str],
        resolve: Resolver | None = None,
        ranges: IdRanges = IdRanges(),
    ) -> None:
        self._table = PartitionedTable(zone, name, _ID_RANGE)
        self._key = list(key)
        self._resolve = resolve
        self._ranges = ranges

    def exists(self) -> bool:
        return self._table.exists()

    def create(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must have unique keys."""
        self._table.create(
            self._ranges.fitted_to(rows, self._key[0]).assign(rows, self._key[0])
        )

    def ranges(self) -> IdRanges:
        """Return the range settings the table was created with."""
        schema = self._table.zone.definition(self._table.name).schema
        return IdRanges(**schema[_ID_RANGE].metadata)

    def read(self, id_ranges: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally limited to the given range numbers."""
        return self._table.read(id_ranges).drop(_ID_RANGE)

    def upsert(self, changes: DataFrame) -> None:
        """Insert new keys and update existing ones, creating the table if needed.

        Without a resolver, ``changes`` must have unique keys. Changes superseded by or identical to
        the existing row are dropped before partitions are selected, so a replay rewrites nothing.
        """
        if self._resolve:
            changes = self._resolve(changes)
        metric_exprs = {"ranges": collect_set(_ID_RANGE)}
        with workspace.temporary_folder(changes.sparkSession) as folder:
            if not self.exists():
                return self.create(workspace.store(changes, folder)[0])
            changes = self.ranges().assign(changes, self._key[0])
            changes, metrics = workspace.store(
                changes, f"{folder}/changes", **metric_exprs
            )
            existing = self._table.read(metrics["ranges"]).join(
                changes, self._key, "left_semi"
            )
            if self._resolve:
                existing, _ = workspace.store(existing, f"{folder}/rivals")
                changes = self._resolve(changes.unionByName(existing))
            upserts = changes.subtract(existing.select(*changes.columns))
            upserts, metrics = workspace.store(
                upserts, f"{folder}/news", **metric_exprs
            )
            self._table.merge(upserts, self._key, metrics["ranges"])
