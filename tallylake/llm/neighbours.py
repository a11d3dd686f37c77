"""Approximate nearest neighbour search by Euclidean distance, using one pruned graph per shard.

Vectors are hash-partitioned into shards, so clustered vectors do not cause skew. Queries are sent
in blocks to every shard, where a beam search finds candidates that are ranked by exact distance.

Vectors that are null, empty or zero, contain a null or non-finite component, or lack an id are
dropped. Vectors of different dimensions are never compared. Rows are deduplicated, and an id with
several vectors is scored by the nearest one. Other columns are ignored, and the result is empty if
there are no vectors or no queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tallylake.llm.pruned_graph import BATCH_SIZE, NO_NODE, PrunedGraph
from tallylake.llm.workers import ship_library
from tallylake.workspace import materialize

_MIN_SHARD_SIZE = 8192
_MIN_BEAM_WIDTH = 128
_NODE_SCHEMA = (
    "shard int, node int, vec_ids array<long>, embedding {vector_type}, edges array<int>,"
    " is_entry boolean"
)
_MATCH_TYPE = pa.struct(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class GraphIndex:
    """A materialized table of graph ``nodes``. Identical vectors within a shard share one node.

    Vectors are stored in their input precision.
    """

    nodes: DataFrame
    shards: int
    shard_size: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_components: int = 2**22,
        degree: int = 32,
        beam: int = 64,
        alpha: float = 1.2,
    ) -> GraphIndex:
        """Index every row of ``vectors`` (``vec_id``, ``embedding``).

        Each shard holds about ``shard_components`` vector components in total, or fewer if that
        would leave cores idle. Every query searches every shard, so use the largest size that fits
        in worker memory.
        """
        ship_library(vectors.sparkSession)
        vectors = _filter_valid_vectors(vectors)
        stats_df = vectors.agg(
            count("*"), count_distinct("vec_id"), F.sum(size("embedding"))
        )
        num_vectors, num_ids, num_components = stats_df.first()
        # Deduplication costs an extra shuffle, so skip it when all ids are unique.
        if num_ids < num_vectors:
            vectors = vectors.distinct()
        num_cores = vectors.sparkSession.sparkContext.defaultParallelism
        min_shards = min(num_cores, math.ceil(num_vectors / _MIN_SHARD_SIZE))
        num_shards = max(
            min_shards, math.ceil((num_components or 1) / shard_components)
        )

        def build_shard(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id")
            points, row_to_node = np.unique(
                _to_matrix(rows["embedding"]), axis=0, return_inverse=True
            )
            graph = PrunedGraph.build(
                _rescale_vectors(points, points), degree, beam, alpha
            )
            grouped_vec_ids = rows["vec_id"].to_numpy()[
                row_to_node.argsort(kind="stable")
            ]
            offsets = np.append(0, np.bincount(row_to_node).cumsum()).astype(np.int32)
            node_ids = np.arange(len(points), dtype=np.int32)
            return pa.table(
                {
                    "shard": rows["shard"][: len(points)],
                    "node": node_ids,
                    "vec_ids": pa.ListArray.from_arrays(offsets, grouped_vec_ids),
                    "embedding": list(points),
                    "edges": list(graph.edges),
                    "is_entry": np.isin(node_ids, graph.entries),
                }
            )

        sharded_df = vectors.withColumn("shard", _hash_partition_id(num_shards))
        schema = _NODE_SCHEMA.format(vector_type=dict(vectors.dtypes)["embedding"])
        nodes_df = _group_by_task_and_dimension(
            sharded_df, "shard", num_shards
        ).applyInArrow(build_shard, schema)
        return cls(materialize(nodes_df), num_shards, num_vectors // num_shards)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GraphIndex:
        """Load an index that :meth:`save` wrote to ``path``."""
        nodes_df = spark.read.parquet(path)
        max_shard_id, num_vectors = nodes_df.agg(
            F.max("shard"), F.sum(size("vec_ids"))
        ).first()
        num_shards = (max_shard_id or 0) + 1
        return cls(nodes_df, num_shards, (num_vectors or 0) // num_shards)

    def save(self, path: str) -> None:
        """Write the index as Parquet for reuse by later jobs. ``path`` must not already exist."""
        self.nodes.write.parquet(path)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        beam: int | None = None,
        block_size: int = 50_000,
        exclude_own_id: bool = True,
    ) -> DataFrame:
        """Find ``k`` approximate nearest neighbours per row of ``queries`` (``vec_id``, ``embedding``).

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the distance in double
        precision. Ties are broken by ascending id. A query returns fewer rows only if there are
        fewer candidates. Each task holds one shard and about ``block_size`` queries. By default
        ``beam`` grows with the square root of the shard size, which keeps recall stable.
        """
        ship_library(queries.sparkSession)
        beam = max(2 * k, beam or max(_MIN_BEAM_WIDTH, 2 * math.isqrt(self.shard_size)))
        queries = _filter_valid_vectors(queries)
        num_blocks = max(1, math.ceil(queries.count() / block_size))
        query_blocks_df = queries.distinct().select(
            col("vec_id").alias("query_id"),
            "embedding",
            _hash_partition_id(num_blocks).alias("block"),
        )
        replicated_df = self.nodes.withColumn(
            "block", _explode_partition_ids(num_blocks)
        ).unionByName(
            query_blocks_df.withColumn("shard", _explode_partition_ids(self.shards)),
            allowMissingColumns=True,
        )
        tasks_df = replicated_df.withColumn(
            "task", col("shard") * num_blocks + col("block")
        )

        def search_shard(rows: pa.Table) -> pa.Table:
            matches = _search_shard(rows, k, beam, exclude_own_id)
            return pa.Table.from_struct_array(pa.array(list(matches), _MATCH_TYPE))

        matches_df = _group_by_task_and_dimension(
            tasks_df, "task", self.shards * num_blocks
        ).applyInArrow(search_shard, "query_id long, vec_id long, score double")
        partitioned_df = matches_df.repartition("query_id")
        deduplicated_df = partitioned_df.groupBy("query_id", "vec_id").agg(
            F.min("score").alias("score")
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked_df = deduplicated_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return ranked_df.filter(col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_nonzero = exists("embedding", lambda x: x != 0)
    non_null_df = vectors.select(col("vec_id").cast("long"), "embedding").dropna()
    return non_null_df.filter(is_finite & is_nonzero)


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _group_by_task_and_dimension(
    df: DataFrame, task_col: str, num_tasks: int
) -> GroupedData:
    """Repartition ``df`` by task id, then group by task and vector dimension."""
    partitioned_df = df.repartitionById(num_tasks, task_col)
    return partitioned_df.withColumn("dimensions", size("embedding")).groupBy(
        task_col, "dimensions"
    )


def _to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_column).to_numpy().reshape(len(list_column), -1)


def _rescale_vectors(vectors: np.ndarray, shard_vectors: np.ndarray) -> np.ndarray:
    """Divide ``vectors`` by the shard's median magnitude so float32 distances do not overflow."""
    scale = np.median(np.abs(shard_vectors).max(axis=1).astype(np.float64))
    return np.clip(vectors.astype(np.float64) / scale, -1e15, 1e15).astype(np.float32)


def _search_shard(
    rows: pa.Table, k: int, beam: int, exclude_own_id: bool
) -> Iterator[tuple]:
    """Yield the top-k ``(query_id, vec_id, score)`` per query. ``rows`` holds queries and nodes."""
    is_query = pc.is_valid(rows["query_id"])
    queries = rows.filter(is_query)
    nodes = rows.filter(pc.invert(is_query)).sort_by("node")
    if not len(nodes):
        return
    points = _to_matrix(nodes["embedding"])
    vec_ids = nodes["vec_ids"].to_numpy()
    entry_nodes = np.flatnonzero(nodes["is_entry"].to_numpy())
    graph = PrunedGraph(
        _rescale_vectors(points, points), _to_matrix(nodes["edges"]), entry_nodes
    )
    for batch_start in range(0, len(queries), BATCH_SIZE):
        batch = queries.slice(batch_start, BATCH_SIZE)
        vectors = _to_matrix(batch["embedding"]).astype(np.float64)
        beams = graph.search(_rescale_vectors(vectors, points), beam)
        for query_id, vector, node_ids in zip(
            batch["query_id"].to_pylist(), vectors, beams
        ):
            node_ids = node_ids[node_ids != NO_NODE]
            scores = np.sqrt(np.square(points[node_ids] - vector).sum(axis=1))
            # A node's ids are sorted and share a score, so only the first k + 1 can be in the top k.
            candidates = sorted(
                (score, vec_id)
                for score, node in zip(scores.tolist(), node_ids)
                for vec_id in vec_ids[node][: k + 1].tolist()
                if not (exclude_own_id and vec_id == query_id)
            )
            top_k: dict[int, float] = {}
            for score, vec_id in candidates:
                if len(top_k) < k:
                    top_k.setdefault(vec_id, score)
            yield from ((query_id, vec_id, score) for vec_id, score in top_k.items())
