"""Test skew-resistant operators against standard joins, windows and brute-force results."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col, collect_list, desc, spark_partition_id, when

from tallylake.operators import hierarchy
from tallylake.operators.components import connected_components
from tallylake.operators.constraints import find_key_violations
from tallylake.operators.joins import HotKeys, join_dimension
from tallylake.operators.ordered import Scan, SlicedScan, scan_groups
from tallylake.operators.pairs import find_frequent_pairs
from tests.support import LARGE_DATA_SETTINGS, bag, create_df, physical_plan, settings

ROW_COUNT = 30_000


@pytest.fixture
def large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield spark


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN id % 1000 END AS key"
    value_expr = "nullif(pmod(hash(id), 5), 0) AS value"
    return spark.range(ROW_COUNT).selectExpr("id", key_expr, value_expr)


def largest_partition_share(df) -> float:
    row_counts = bag(df.withColumn("task", spark_partition_id()))
    return (
        max(Counter(row[-1] for row in row_counts.elements()).values())
        / row_counts.total()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(large, skewed, how):
    dim_df = create_df(
        large, "key int, name string", [(k, "x") for k in [None, 7, *range(500)]]
    )
    unsalted_df = skewed.join(dim_df, "key", how)
    salted_df = join_dimension(skewed, dim_df, "key", how)

    assert (salted_df.columns, bag(salted_df)) == (
        unsalted_df.columns,
        bag(unsalted_df),
    )
    assert (
        largest_partition_share(salted_df) < 0.22
        and largest_partition_share(unsalted_df) > 0.33
    )


def test_detects_hot_keys_for_multiple_columns(spark):
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 7, id) AS a", "7 + id % 2 AS b"
    )
    hot_keys = HotKeys(df, "id", "a", "b")

    assert hot_keys.test(["id"]) is None
    assert set(bag(df.filter(hot_keys.test(["a"])).select("a"))) == {(7,)}
    assert df.filter(~hot_keys.test(["b"])).isEmpty()


def test_small_dimension_is_broadcast_without_salting(spark, skewed):
    plan = physical_plan(join_dimension(skewed, spark.range(500).toDF("key"), "key"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


SCAN_OPERATIONS = {
    "running_totals": lambda df, scan: scan.running_totals(
        df, [desc("id")], x=col("value")
    ),
    "with_previous": lambda df, scan: scan.with_previous(df, ["id"], x=col("value")),
    "fill_forward": lambda df, scan: scan.fill_forward(
        df, ["id"], x=when(col("id").isin(300, 24_000), col("id"))
    ),
    "rank": lambda df, scan: scan.rank_descending(df, "x", "value", row_id="id"),
}


@pytest.mark.parametrize("group_by", [[], ["key"]], ids=["whole", "grouped"])
@pytest.mark.parametrize("name", SCAN_OPERATIONS)
def test_sliced_scan_matches_standard_window(large, skewed, name, group_by):
    operation = SCAN_OPERATIONS[name]
    assert bag(operation(skewed, SlicedScan(group_by))) == bag(
        operation(skewed, Scan(group_by))
    )


def test_only_large_groups_use_sliced_scan(large, skewed):
    keys_by_scan_type = {}

    def run_scan(df, scan):
        keys_by_scan_type[type(scan)] = {key for (key,) in bag(df.select("key"))}
        return SCAN_OPERATIONS["running_totals"](df, scan)

    with settings(large, {"spark.sql.shuffle.partitions": "32"}):
        result_df = scan_groups(skewed, ["key"], run_scan)
        assert largest_partition_share(result_df) < 0.1
    assert keys_by_scan_type[SlicedScan] == {7, None}
    assert bag(result_df) == bag(run_scan(skewed, Scan(["key"])))


def random_parents() -> dict:
    rng = Random(0)
    return {node: rng.choice([None, -1, *range(300)]) for node in range(300)}


PARENTS = {
    "deep chain": {node: node - 1 if node else None for node in range(70)},
    "ring with a long tail": {
        n: (n * 7 + 7) % 32 if n < 32 else n - 1 for n in range(70)
    },
    "one long ring": {node: (node + 11) % 37 for node in range(37)},
    "random": random_parents(),
}


@pytest.mark.parametrize("shape", PARENTS)
def test_hierarchy_operators_match_brute_force_traversal(spark, shape):
    parents = PARENTS[shape]
    expected_roots = set()
    sizes = Counter()
    totals = Counter()
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        next_parent = parents[path[-1]]
        status = hierarchy.TOP if next_parent is None else hierarchy.BROKEN
        root_info = (status, path[-1], len(path) - 1)
        if next_parent in path:
            root_info = (hierarchy.CYCLE, None, None)
        expected_roots.add((node, *root_info))
        sizes.update(path)
        totals.update(dict.fromkeys(path, node - 20))

    rows = [(node, parent, node - 20) for node, parent in parents.items()]
    nodes_df = create_df(spark, "node long, parent long, value long", rows)
    expected_totals = [
        (node, value, sizes[node], totals[node]) for node, _, value in rows
    ]
    assert bag(hierarchy.resolve_roots(nodes_df)) == Counter(expected_roots)
    assert bag(hierarchy.subtree_totals(nodes_df)) == Counter(expected_totals)


def test_connected_components_match_brute_force(spark):
    rng = Random(0)
    path = [(i, i + 1) for i in range(300)]
    star = [(1000, 1001 + i) for i in range(300)]
    random_edges = [
        (-rng.randrange(1, 500), -rng.randrange(500, 999)) for _ in range(450)
    ]
    edges = path + star + random_edges + [(5, 5), (6, 5)]
    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}

    components_df = connected_components(create_df(spark, "a long, b long", edges))
    actual = components_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(
        map(sorted, components)
    )


@pytest.mark.parametrize(
    "tile_size, min_baskets", [(500, 3), (150, 3), (6, 3), (6, 1), (1, 2)]
)
def test_frequent_pairs_match_brute_force(spark, tile_size, min_baskets):
    rng = Random(0)
    baskets = [
        rng.sample(range(60), rng.choice([1, 2, 4, 6, 7, 25])) for _ in range(40)
    ]
    baskets += [range(200), range(30, 150)]
    # Add hot items with too many baskets for a single list. Two of them co-occur only three times.
    baskets += [[-1, -2]] * 5000 + [[-3]] * 5000 + [[-1, -3, 5]] * 3
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    item_counts = Counter(item for _, item in rows)

    pairs_df = find_frequent_pairs(
        create_df(spark, "basket long, item long", rows), min_baskets, tile_size
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    assert bag(pairs_df) == Counter(expected)


def test_frequent_pairs_avoid_pair_explosion_for_large_baskets(spark):
    """Enumerating all pairs in the two large baskets would produce 40 billion rows."""
    large_df = spark.range(400_000).selectExpr("id % 2 AS basket", "id div 2 AS item")
    small_df = create_df(spark, "basket long, item long", [(5, 10), (5, 20), (5, -1)])
    assert bag(find_frequent_pairs(large_df.union(small_df), min_baskets=3)) == {
        (10, 20, 3, 3, 3): 1
    }


def test_detects_null_and_duplicate_composite_keys(spark):
    df = create_df(spark, "a int, b string", [(1, "x"), (1, "x"), (1, "x "), (2, None)])
    expected = {(1, "x", 2, "duplicate"), (2, None, 1, "null_key")}
    assert set(bag(find_key_violations(df, ["a", "b"]))) == expected
