"""Connected components by randomised contraction.

Each iteration maps every node to a leader, the node with the smallest hash among itself and its
neighbours, and rewrites the edges to connect the leaders. The graph shrinks by a constant factor in
expectation regardless of its shape, so the iteration count is logarithmic and the total work is
linear. See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.

The first iteration compares node IDs instead of hashes. Callers usually link each group to its
smallest member, and such a star graph then collapses in a single iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallylake.operators.joins import HotKeys, join_dimension
from tallylake.workspace import materialize, materialize_and_measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected ``(a, b)`` edges; return ``node`` and ``component``.

    The label is an arbitrary member of the component. Nodes with only self-loops are omitted.
    """
    leader_mappings = []
    while True:
        edges, metrics = materialize_and_measure(
            _normalize_edges(edges), edges=count("*")
        )
        if metrics["edges"] == 0:
            break
        leader_mappings.append(
            materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        )
        edges = _contract_edges(edges, leader_mappings[-1])

    if not leader_mappings:
        return edges.toDF("node", "component")
    labels = leader_mappings.pop()
    while leader_mappings:
        labels = _resolve_leaders(leader_mappings.pop(), labels)
    return materialize(labels.withColumnRenamed("leader", "component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def get_priority(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col) if seed else col(node_col)

    min_endpoint = when(get_priority("a") < get_priority("b"), col("a")).otherwise(
        col("b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", get_priority("offer")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    hot_keys = HotKeys(edges, "a", "b")
    with_leader_a = join_dimension(
        edges, leaders.toDF("a", "leader_a"), "a", skewed_like=hot_keys
    )
    with_leaders = join_dimension(
        with_leader_a, leaders.toDF("b", "leader_b"), "b", skewed_like=hot_keys
    )
    return with_leaders.select(col("leader_a").alias("a"), col("leader_b").alias("b"))


def _resolve_leaders(leaders: DataFrame, final_leaders: DataFrame) -> DataFrame:
    """Replace each leader with the final leader it was merged into in later iterations."""
    joined = join_dimension(
        leaders, final_leaders.toDF("leader", "final"), "leader", "left"
    )
    return joined.select("node", coalesce("final", "leader").alias("leader"))
