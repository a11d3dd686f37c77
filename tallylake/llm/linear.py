"""Sparse multinomial logistic regression, trained by follow-the-regularised-leader.

The update is FTRL-Proximal with elastic-net penalties (McMahan et al., "Ad click prediction", KDD
2013). Training runs in parallel on shards of the sample, and Spark averages their updates after
each epoch (McDonald et al., "Distributed training strategies for the structured perceptron", NAACL
2010).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from tallylake.llm.workers import iter_arrow_rows, ship_library
from tallylake.workspace import materialize_and_measure

# Sparse feature vector of a text: distinct bucket indices and their values.
Features = tuple[np.ndarray, np.ndarray]
# Maps a text and its stratum to the text's features and the target class probabilities.
ExampleBuilder = Callable[[str, str], tuple[Features, np.ndarray]]

# Maximum of buckets times classes, which limits how much is collected and broadcast.
MAX_WEIGHTS = 2**26

_SAMPLE_KEY_RANGE = 2**40
_SHARD_ROWS = 1_000
_SHARD_BYTES = 32 * 1024 * 1024


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def logits(weights: np.ndarray, features: Features) -> np.ndarray:
    buckets, values = features
    return values @ weights.take(buckets, axis=0)


@dataclass(frozen=True)
class TrainingSample:
    """Materialized ``rows`` of ``text``, ``stratum``, sampling key ``lot`` and its rank ``place``."""

    rows: DataFrame
    shards: int

    @classmethod
    def draw(
        cls, texts: DataFrame, stratum_sizes: Mapping[str, int], per_stratum: int
    ) -> TrainingSample:
        """Sample at most ``per_stratum`` distinct texts from each stratum, given ``stratum_sizes``.

        Sampling is hash-based, so the result does not depend on how ``texts`` is partitioned, and
        duplicate texts carry no extra weight.
        """
        thresholds = [
            lit(x)
            for s, n in stratum_sizes.items()
            for x in (s, _SAMPLE_KEY_RANGE * per_stratum / max(n, 1))
        ]
        sample_key = pmod(xxhash64("text"), lit(_SAMPLE_KEY_RANGE))
        keyed_df = texts.select("text", "stratum", sample_key.alias("lot"))
        candidates_df = keyed_df.filter(
            col("lot") < create_map(*thresholds)[col("stratum")]
        ).distinct()
        rank = row_number().over(Window.partitionBy("stratum").orderBy("lot", "text"))
        sample_df, metrics = materialize_and_measure(
            candidates_df.withColumn("place", rank).filter(col("place") <= per_stratum),
            rows_drawn=count("*"),
            bytes_drawn=coalesce(F.sum(octet_length("text")), lit(0)),
        )
        shards_needed = max(
            metrics["rows_drawn"] / _SHARD_ROWS, metrics["bytes_drawn"] / _SHARD_BYTES
        )
        return cls(sample_df, max(1, math.ceil(shards_needed)))


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with per-weight step size ``rate / (smoothing + sqrt(sum(gradient**2)))``."""

    rate: float = 1.0
    smoothing: float = 0.05
    l1: float = 0.002
    l2: float = 0.001
    epochs: int = 3

    def fit(
        self,
        sample: TrainingSample,
        build_example: ExampleBuilder,
        num_buckets: int,
        num_classes: int,
    ) -> np.ndarray:
        """Fit a float32 weight per bucket and class. Most are zero; all are for an empty sample."""
        if num_buckets * num_classes > MAX_WEIGHTS:
            raise ValueError(
                f"{num_classes} times {num_buckets} weights are too many to broadcast"
            )
        spark = sample.rows.sparkSession
        ship_library(spark)
        shard_id = pmod("lot", lit(sample.shards)).cast("int")
        sharded_df = sample.rows.withColumn("shard", shard_id).repartitionById(
            sample.shards, "shard"
        )
        state = np.zeros((num_buckets, 2, num_classes), np.float32)
        for _ in range(self.epochs):
            broadcast_state = spark.sparkContext.broadcast(state)
            deltas_df = sharded_df.groupBy("shard").applyInArrow(
                self._learner(broadcast_state, build_example), "cell int, change double"
            )
            delta_sums = deltas_df.groupBy("cell").sum("change").toArrow()
            state.flat[delta_sums[0].to_numpy()] += (
                delta_sums[1].to_numpy() / sample.shards
            )
            broadcast_state.destroy()
        return self.weights(state)

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus the penalties."""
        grad_sums = state[:, 0]
        squared_grad_sums = state[:, 1]
        soft_thresholded = np.clip(grad_sums, -self.l1, self.l1) - grad_sums
        return soft_thresholded / (
            (self.smoothing + np.sqrt(squared_grad_sums)) / self.rate + self.l2
        )

    def learn(self, state: np.ndarray, features: Features, target: np.ndarray) -> None:
        """Update the adjusted gradient sums and squared gradient sums in place for one example."""
        buckets, values = features
        active_state = state.take(buckets, axis=0)
        weights = self.weights(active_state)
        gradient = np.outer(values, softmax(values @ weights) - target)
        squared_grad_sums = active_state[:, 1] + np.square(gradient)
        active_state[:, 0] += (
            gradient
            - weights
            * (np.sqrt(squared_grad_sums) - np.sqrt(active_state[:, 1]))
            / self.rate
        )
        active_state[:, 1] = squared_grad_sums
        state[buckets] = active_state

    def _learner(
        self, broadcast_state: Broadcast, build_example: ExampleBuilder
    ) -> Callable[[pa.Table], pa.Table]:
        def train_shard(rows: pa.Table) -> pa.Table:
            state = broadcast_state.value.copy()
            for text, stratum in iter_arrow_rows(
                rows.sort_by("lot").select(["text", "stratum"]).columns
            ):
                self.learn(state, *build_example(text, stratum))
            deltas = (state - broadcast_state.value).ravel()
            changed_indices = np.flatnonzero(deltas).astype(np.int32)
            return pa.table(
                {
                    "cell": changed_indices,
                    "change": deltas[changed_indices].astype(np.float64),
                }
            )

        return train_shard
