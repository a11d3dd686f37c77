"""Cluster paying customers by recency, frequency and monetary value (RFM) with k-means."""

from __future__ import annotations

from collections.abc import Sequence
from math import dist

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tallylake.analytics.customers import compute_rfm_metrics
from tallylake.functions.money import as_double
from tallylake.workspace import materialize_and_measure

Point = Sequence[float]

_FEATURE_COLUMNS = ("recency_days", "frequency", "monetary")
# Centroids have converged when none moves by more than this many standard deviations.
_TOLERANCE = 0.01
_MAX_STEPS = 100


def customer_segments(payments: DataFrame, segments: int = 5) -> DataFrame:
    """Assign each paying customer to a segment, numbered from 0 by ascending monetary value.

    The RFM features are heavy-tailed, so they are log-transformed and standardised.
    """
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _FEATURE_COLUMNS
    ]
    customers, metrics = materialize_and_measure(
        compute_rfm_metrics(payments).withColumn("monetary", as_double("monetary")),
        count=count("*"),
        means=array(*map(avg, log_features)),
        spreads=array(
            *(when(F.min(x) < F.max(x), stddev_pop(x)) for x in log_features)
        ),
    )
    if metrics["count"] == 0:
        return customers.withColumn("segment", lit(0))

    scaled_features = [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, mean, stddev in zip(log_features, metrics["means"], metrics["spreads"])
    ]
    points = customers.withColumn("point", array(*scaled_features))
    model = KMeans(k=segments, seed=0, tol=_TOLERANCE / 2, maxIter=_MAX_STEPS).fit(
        points.select(array_to_vector("point").alias("features"))
    )
    centroids = _refine_centroids(
        points, [centroid.tolist() for centroid in model.clusterCenters()], segments
    )
    sorted_centroids = sorted(centroids, key=lambda centroid: centroid[::-1])
    return points.withColumn(
        "segment", _find_nearest_centroid(sorted_centroids)["segment"]
    ).drop("point")


def _find_nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return the squared ``distance`` and ``segment`` of the centroid nearest to ``point``."""
    candidates = []
    for segment, centroid in enumerate(centroids):
        distance_sql = " + ".join(
            f"pow(point[{i}] - ({x!r}d), 2)" for i, x in enumerate(centroid)
        )
        candidates.append(f"struct({distance_sql} AS distance, {segment} AS segment)")
    return expr(f"array_min(array({', '.join(candidates)}))")


def _refine_centroids(
    points: DataFrame, centroids: list[Point], segments: int
) -> list[Point]:
    """Run k-means steps until the centroids converge with no empty clusters; usually one pass.

    With few distinct points, MLlib can leave a cluster empty. An empty cluster is reseeded with the
    point farthest from its assigned centroid.
    """
    for _ in range(_MAX_STEPS):
        farthest_point = F.max(struct("nearest.distance", "point"))
        clusters = (
            points.withColumn("nearest", _find_nearest_centroid(centroids))
            .groupBy("nearest.segment")
            .agg(
                array(
                    *(avg(col("point")[i]) for i in range(len(_FEATURE_COLUMNS)))
                ).alias("mean"),
                when(F.min("point") < F.max("point"), farthest_point).alias("worst"),
            )
            .collect()
        )
        seed_candidates = (
            [row.worst for row in clusters if row.worst]
            if len(clusters) < segments
            else []
        )
        if not seed_candidates and all(
            dist(row.mean, centroids[row.segment]) <= _TOLERANCE for row in clusters
        ):
            return [centroids[row.segment] for row in clusters]
        centroids = [row.mean for row in clusters] + (
            [max(seed_candidates).point] if seed_candidates else []
        )
    raise RuntimeError(f"the segments did not settle in {_MAX_STEPS} steps")
