"""Traverse parent-child hierarchies of any depth in O(log depth) iterations by pointer jumping.

Each iteration points every node at its ancestor's ancestor, doubling the distance covered. The
state is one row per node; the transitive closure is never materialised. The input may contain
dangling parent references or cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallylake.operators.joins import join_dimension
from tallylake.workspace import materialize, materialize_and_measure

TOP = "top"
BROKEN = "broken"
CYCLE = "cycle"


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Follow ``(node, parent)`` edges upward; return ``node``, ``ending``, ``root`` and ``depth``.

    ``root`` is the last existing node on the path. ``ending`` is TOP if that node has no parent,
    BROKEN if its parent does not exist, or CYCLE, with null root and depth, if the path loops.
    """
    existing_nodes = edges.select(
        col("node").alias("parent"), lit(True).alias("linked")
    )
    parent_exists = col("linked").isNotNull()
    state = join_dimension(
        edges.select("node", "parent"), existing_nodes, "parent", "left"
    ).select(
        "node",
        when(col("parent").isNull(), TOP).when(~parent_exists, BROKEN).alias("ending"),
        when(parent_exists, col("parent")).otherwise(col("node")).alias("reached"),
        parent_exists.cast("long").alias("depth"),
    )

    prev_unresolved_count = None
    while True:
        state, metrics = materialize_and_measure(
            state, walking=count_if(isnull("ending"))
        )
        # Depths are contiguous, so if an iteration resolves no nodes, the rest lead into cycles.
        if metrics["walking"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = metrics["walking"]
        state = _jump_to_roots(state)

    is_resolved = isnotnull("ending")
    return state.select(
        "node",
        coalesce("ending", lit(CYCLE)).alias("ending"),
        when(is_resolved, col("reached")).alias("root"),
        when(is_resolved, col("depth")).alias("depth"),
    )


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Roll up ``(node, parent, value)`` rows; return ``node``, ``value``, ``size`` and ``total``.

    ``size`` is the count and ``total`` the sum over the node and its descendants, each included
    once. For a node in a cycle, this covers the whole cycle and every node that leads into it.
    """
    total_type = nodes.agg(F.sum("value")).schema[0].dataType
    state = materialize(
        nodes.select(
            "node",
            "value",
            col("parent").alias("ancestor"),
            lit(1).cast("long").alias("size"),
            col("value").cast(total_type).alias("total"),
            col("node").alias("lowest"),
        )
    )

    prev_metrics = None
    while True:
        state, metrics = materialize_and_measure(
            _double_ancestor_distance(state).withColumn(
                "total", col("total").cast(total_type)
            ),
            climbing=count("ancestor"),
            landed_on=count_if("landed_on"),
            unsettled=count_if("unsettled"),
        )
        if metrics["climbing"] == 0:
            return state.select("node", "value", "size", "total")
        # All remaining active nodes lead into cycles and point only at cycle members, and each
        # cycle has converged on its minimum node ID.
        if prev_metrics and metrics == {**prev_metrics, "unsettled": 0}:
            return _with_cycle_totals(state)
        prev_metrics = metrics


def _jump_to_roots(state: DataFrame) -> DataFrame:
    ancestor_lookup = state.select(
        col("node").alias("reached"),
        struct("ending", "reached", "depth").alias("onward"),
    )
    updated_nodes = join_dimension(
        state.filter(isnull("ending")), ancestor_lookup, "reached"
    ).select(
        "node",
        "onward.ending",
        "onward.reached",
        (col("depth") + col("onward.depth")).alias("depth"),
    )
    return state.filter(isnotnull("ending")).unionByName(updated_nodes)


def _double_ancestor_distance(state: DataFrame) -> DataFrame:
    """Run one pointer-jumping iteration, doubling the ancestor distance from n to 2n.

    ``ancestor`` is the node n levels up, if any. ``size`` and ``total`` cover descendants fewer
    than n levels down. ``lowest`` is the minimum node ID fewer than n levels up, which converges to
    the cycle ID for nodes in a cycle.
    """
    active_nodes = state.filter(isnotnull("ancestor"))
    ancestor_lookup = state.select(
        col("node").alias("ancestor"), struct("ancestor", "lowest").alias("above")
    )
    descendant_totals = active_nodes.groupBy(col("ancestor").alias("node")).agg(
        struct(F.sum("size").alias("size"), F.sum("total").alias("total")).alias(
            "below"
        )
    )
    is_cycle_candidate = isnotnull("below") & isnotnull("above.ancestor")
    return (
        join_dimension(active_nodes, ancestor_lookup, "ancestor", "left")
        .unionByName(state.filter(isnull("ancestor")), allowMissingColumns=True)
        .join(descendant_totals, "node", "left")
        .select(
            "node",
            "value",
            "above.ancestor",
            (col("size") + zeroifnull("below.size")).alias("size"),
            (col("total") + zeroifnull("below.total")).alias("total"),
            least("lowest", "above.lowest").alias("lowest"),
            when(isnotnull("above.ancestor"), col("above.lowest")).alias("ring"),
            is_cycle_candidate.alias("landed_on"),
            (is_cycle_candidate & (col("above.lowest") < col("lowest"))).alias(
                "unsettled"
            ),
        )
    )


def _with_cycle_totals(state: DataFrame) -> DataFrame:
    """Recompute totals for nodes in cycles, where pointer jumping counts members repeatedly."""
    cycle_totals = state.groupBy("ring").agg(
        count("*").alias("size"), F.sum("value").alias("total")
    )
    cycle_nodes = join_dimension(
        state.filter("landed_on").select("node", "value", "ring"), cycle_totals, "ring"
    )
    non_cycle_nodes = state.filter("NOT landed_on").select(
        "node", "value", "size", "total"
    )
    return non_cycle_nodes.unionByName(cycle_nodes.drop("ring"))
