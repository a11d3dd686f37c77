"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints are deduplicated first. A vantage-point tree, fitted on a bounded sample, assigns each
one a primary shard and finds the other shards within its search radius. Each shard builds a local
tree, which is queried by its members and by fingerprints replicated from other shards (flagged
``is_visitor``). The search is exact: the sample only affects partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallylake.llm.columns import document_key, unique_column_name
from tallylake.llm.vantage_tree import VantageTree, hamming_distance
from tallylake.llm.workers import map_partitions, apply_row_udf, ship_library
from tallylake.operators.components import connected_components
from tallylake.operators.joins import join_dimension
from tallylake.workspace import materialize, materialize_and_measure

Pair = tuple[int, int]

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_536
_QUERY_BATCH_SIZE = 32_768
_LEAF_SIZE = 128
_MIN_SHARD_SIZE = 2_000
_SAMPLE_PER_SHARD = 64
_FOREST_NODES = 1_000_000


@dataclass(frozen=True)
class SimHash:
    """Match documents whose word-shingle fingerprints differ in at most ``max_bits`` bits.

    A task holds about ``shard_size`` fingerprints, and at most ``max_sample`` are sampled to choose
    the shard boundaries. Neither setting affects the result.

    Texts are not truncated. Null, empty and blank texts have fingerprint zero, which is matched
    like any other. An empty table gives an empty result.
    """

    shingle_words: int = 3
    max_bits: int = 2
    shard_size: int = 1_000_000
    max_sample: int = 2_000_000

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each row.

        ``component_id`` is the smallest id in the connected component, or null if all its ids are
        null. Duplicate rows are preserved, and other columns are ignored.
        """
        fingerprints, leaders = self._grouped(docs)
        rows = join_dimension(fingerprints, leaders, "fingerprint", "left")
        leader = coalesce("leader", "key")
        return rows.select(
            "key.doc_id", "fingerprint", leader.doc_id.alias("component_id")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per group, the one with the smallest id, with all its columns.

        The texts go through a single anti join against the keys to drop. If a retained row is
        itself duplicated, a second scan restores one copy.
        """
        fingerprints, leaders = self._grouped(docs)
        key_col = unique_column_name(docs, "key")
        row_num_col = unique_column_name(docs, "copy")
        members = (
            join_dimension(fingerprints, leaders, "fingerprint")
            .groupBy("key", "leader")
            .count()
        )
        is_leader = col("key") == col("leader")
        duplicate_keys, metrics = materialize_and_measure(
            members.filter(~is_leader | (col("count") > 1))
            .select("key", is_leader)
            .toDF(key_col, "leads"),
            repeated=count_if("leads"),
        )
        keyed = docs.withColumn(key_col, document_key())
        deduplicated = keyed.join(duplicate_keys, key_col, "left_anti").drop(key_col)
        if not metrics["repeated"]:
            return deduplicated
        # Spark keeps only each task's first row per key before the window's shuffle.
        row_num = row_number().over(Window.partitionBy(key_col).orderBy(key_col))
        copies = keyed.join(
            duplicate_keys.filter("leads"), key_col, "left_semi"
        ).withColumn(row_num_col, row_num)
        return deduplicated.union(
            copies.filter(col(row_num_col) == 1).drop(key_col, row_num_col)
        )

    def pairs(self, fingerprints: DataFrame) -> DataFrame:
        """Return all matching pairs ``a < b`` of distinct values in the ``fingerprint`` column."""
        distinct_df = materialize(
            fingerprints.select("fingerprint").dropna().distinct()
        )
        return self._search(distinct_df, iter)

    def fingerprint(self, text: str | None) -> int:
        """Compute the SimHash fingerprint of ``text``.

        A bit is set if it is set in the XXH64 of more than half the shingles, including duplicates.
        Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a
        shingle is treated as one shingle.
        """
        words = (text or "").encode().lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(self.shingle_words, len(words))))
        )
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.int32)
            )
            num_shingles += len(batch)
        return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()

    def _grouped(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's ``key`` and ``fingerprint``, and the canonical key (``leader``) for
        each fingerprint that has exact or near duplicates."""
        fingerprint = apply_row_udf(docs.sparkSession, self.fingerprint, "long", "text")
        fingerprints = materialize(
            docs.select(document_key(), fingerprint).toDF("key", "fingerprint")
        )

        def min_key(key_col: str) -> Column:
            return F.min(
                struct(col(key_col).doc_id.isNull(), col(key_col).alias("key"))
            )["key"]

        by_fingerprint = fingerprints.groupBy("fingerprint")
        row_count = F.count("*").alias("rows")
        distinct_df = materialize(
            by_fingerprint.agg(min_key("key").alias("first"), row_count)
        )
        components = connected_components(
            self._search(distinct_df, _reduce_to_star_edges)
        )
        labelled = distinct_df.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        duplicates = labelled.filter(col("component").isNotNull() | (col("rows") > 1))
        duplicates = materialize(
            duplicates.withColumn("component", coalesce("component", "fingerprint"))
        )
        leaders = duplicates.groupBy("component").agg(min_key("first").alias("leader"))
        with_leaders = join_dimension(duplicates, leaders, "component")
        return fingerprints, with_leaders.select("fingerprint", "leader")

    def _search(
        self,
        distinct_df: DataFrame,
        reduce_pairs: Callable[[Iterable[Pair]], Iterable[Pair]],
    ) -> DataFrame:
        """Find matching pairs in the materialized ``distinct_df`` and reduce them per partition."""
        ship_library(distinct_df.sparkSession)
        points = distinct_df.select("fingerprint")
        boundaries = self._boundaries(points)
        boundaries_bc = distinct_df.sparkSession.sparkContext.broadcast(boundaries)

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield _route_to_shards(
                    batch[0].to_numpy(), boundaries_bc.value, self.max_bits
                )

        routed = points.mapInArrow(
            route_batches, "shard int, is_visitor int, fingerprint long"
        )
        shards = routed.repartitionById(boundaries.leaves, "shard")
        search = partial(_find_pairs_in_shards, reach=self.max_bits)
        sorted_df = shards.sortWithinPartitions(*routed.columns)
        return map_partitions(
            sorted_df, lambda rows: reduce_pairs(search(rows)), "a long, b long"
        )

    def _boundaries(self, points: DataFrame) -> VantageTree:
        count = points.count()
        cores = points.sparkSession.sparkContext.defaultParallelism
        num_shards = max(
            1, math.ceil(count / self.shard_size), min(cores, count // _MIN_SHARD_SIZE)
        )
        sample_size = min(self.max_sample, (num_shards - 1) * _SAMPLE_PER_SHARD)
        sampled = points.filter(
            pmod(xxhash64("fingerprint"), lit(max(count, 1))) < sample_size
        )
        sample = sampled.limit(sample_size).toArrow()[0].to_numpy()
        return VantageTree(sample, leaf_size=max(1, len(sample) // num_shards))


def _route_to_shards(
    points: np.ndarray, boundaries: VantageTree, reach: int
) -> pa.RecordBatch:
    """Route each point to its primary shard and to lower-numbered shards within ``reach``.

    Higher-numbered shards are skipped because their nearby points are replicated to its shard.
    """
    primary_shards = np.empty(len(points), np.int32)
    for shard, positions in boundaries.route(points, 0):
        primary_shards[positions] = shard
    routes = [
        (shard, idx[primary_shards[idx] >= shard])
        for shard, idx in boundaries.route(points, reach)
    ]
    shards = np.concatenate(
        [np.full(len(idx), shard, np.int32) for shard, idx in routes]
    )
    positions = np.concatenate([idx for _, idx in routes])
    is_replica = (primary_shards[positions] != shards).astype(np.int32)
    columns = {
        "shard": shards,
        "is_visitor": is_replica,
        "fingerprint": points[positions],
    }
    return pa.record_batch(columns)


def _find_pairs_in_shards(rows: Iterator[tuple], reach: int) -> Iterator[Pair]:
    """Match each shard's members against each other, then against streamed, unindexed replicas."""
    indexed_shard = None
    for (shard, is_replica), group in groupby(rows, itemgetter(0, 1)):
        queries = map(itemgetter(2), group)
        if not is_replica:
            indexed_shard, members = shard, np.fromiter(queries, np.int64)
            tree = VantageTree(members, _LEAF_SIZE)
            leaves = {
                leaf: members[positions] for leaf, positions in tree.route(members, 0)
            }
            queries = iter(members)
        if shard != indexed_shard:
            continue
        while len(batch := np.fromiter(islice(queries, _QUERY_BATCH_SIZE), np.int64)):
            for leaf, positions in tree.route(batch, reach):
                query, member = np.nonzero(
                    hamming_distance(batch[positions, None], leaves[leaf]) <= reach
                )
                for a, b in zip(
                    batch[positions[query]].tolist(), leaves[leaf][member].tolist()
                ):
                    if a < b or is_replica:
                        yield min(a, b), max(a, b)


def _reduce_to_star_edges(pairs: Iterable[Pair]) -> Iterator[Pair]:
    """Reduce ``pairs`` to ``(root, node)`` edges with the same connectivity, using union-find.

    The forest is flushed whenever it fills up, yielding one edge per non-root node.
    """
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parent = parents[node]
            parents[node] = node = parents.get(parent, parent)
        return node

    for pair in pairs:
        low, high = sorted(map(find_root, pair))
        if low != high:
            parents[high] = low
        if len(parents) >= _FOREST_NODES:
            yield from [(find_root(node), node) for node in parents]
            parents.clear()
    yield from [(find_root(node), node) for node in parents]
