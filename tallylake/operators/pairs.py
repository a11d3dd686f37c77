"""Compute exact co-occurrence counts for item pairs that share a minimum number of baskets.

Most pairs occur only once, so enumerating all of them would shuffle far more data than the input.
Instead, each pair is assigned to its less frequent item. That item's partners (co-occurring items)
are collected into a sorted list, and only those that repeat often enough are emitted.

Very large baskets go through a prefix filter (Bayardo, Ma and Srikant, "Scaling up all pairs
similarity search", WWW 2007): a pair that shares k baskets must share one that is not among the k-1
largest of either item. Each item is therefore withheld from its k-1 largest baskets. This empties
the largest baskets, which are then only checked for candidate pairs found elsewhere. The remaining
items of a large basket are split into tiles, limiting the work per row to one tile's worth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallylake.operators.joins import HotKeys, join_dimension
from tallylake.session import get_shuffle_partitions
from tallylake.workspace import materialize, materialize_and_measure

_ENTRY_COLUMNS = ["basket", "item"]
_PAIR_COLUMNS = ["item_a", "item_b"]
# Items are encoded as numeric IDs. The bits from this position up store the base-2 logarithm of the
# item's basket count, so less frequent items sort first.
_FREQUENCY_BIT = 56
# To bound list size, an item in more than 2**this baskets is split across multiple partner lists.
_LOG_BASKETS_PER_LIST = 11


def find_frequent_pairs(
    entries: DataFrame, min_baskets: int, tile_size: int = 500
) -> DataFrame:
    """Return frequent pairs (``item_a < item_b``) from distinct ``(basket, item)`` rows, with the
    co-occurrence count ``baskets`` and the per-item counts ``baskets_a`` and ``baskets_b``.
    """
    items = materialize(_index_frequent_items(entries, min_baskets))
    encoded = (
        join_dimension(entries, items.drop("count"), "item")
        .select("basket", "number")
        .toDF(*_ENTRY_COLUMNS)
    )

    sizes = entries.groupBy("basket").agg(count("*").alias("size"))
    large_baskets, metrics = materialize_and_measure(
        sizes.filter(col("size") > tile_size), n=count("*")
    )
    if metrics["n"] == 0:
        pair_counts = _count_partners(_build_partner_lists(encoded), lit(min_baskets))
    else:
        pair_counts = _count_with_large_baskets(
            materialize(encoded), large_baskets, min_baskets, tile_size
        )
    return _decode_item_pairs(
        materialize(pair_counts.filter(col("baskets") >= min_baskets)), items
    )


def _index_frequent_items(entries: DataFrame, min_baskets: int) -> DataFrame:
    """Return each frequent ``item`` with its basket ``count`` and a unique ID in ``number``."""
    frequent_items = entries.groupBy("item").count().filter(col("count") >= min_baskets)
    frequency_bits = shiftleft(ceil(log2("count")), _FREQUENCY_BIT)
    return frequent_items.withColumn(
        "number", frequency_bits + monotonically_increasing_id()
    )


def _decode_item_pairs(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Map numeric IDs back to items, ordering each pair so that ``item_a < item_b``."""
    lookup = items.select("number", struct("item", "count"))
    hot_keys = HotKeys(pairs, "item_a", "item_b")
    joined_a = join_dimension(
        pairs, lookup.toDF("item_a", "one"), "item_a", skewed_like=hot_keys
    )
    joined = join_dimension(
        joined_a, lookup.toDF("item_b", "other"), "item_b", skewed_like=hot_keys
    )
    a = least("one", "other")
    b = greatest("one", "other")
    decoded = joined.select(a["item"], b["item"], "baskets", a["count"], b["count"])
    return decoded.toDF(*_PAIR_COLUMNS, "baskets", "baskets_a", "baskets_b")


def _build_partner_lists(entries: DataFrame) -> DataFrame:
    """Collect the items that follow each ``item_a`` in its baskets into sorted ``partners`` lists.
    The ``lists`` column holds the number of lists for that item."""
    # An explicit count stops Spark from coalescing small partitions that grow after the explode.
    num_partitions = get_shuffle_partitions(entries.sparkSession)
    log_frequency = shiftright("item_a", _FREQUENCY_BIT)
    num_lists = ceil(F.pow(2, log_frequency - _LOG_BASKETS_PER_LIST))
    return (
        entries.repartition(num_partitions, "basket")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("*", posexplode("items").alias("place", "item_a"))
        .filter(col("place") + 1 < size("items"))
        .select(
            "item_a",
            pmod(xxhash64("basket"), num_lists).alias("list"),
            F.slice("items", col("place") + 2, size("items")).alias("later"),
        )
        .repartition(num_partitions, "item_a", "list")
        .groupBy("item_a", "list")
        .agg(sort_array(flatten(collect_list("later"))).alias("partners"))
        .withColumn("lists", num_lists)
    )


def _count_partners(partner_lists: DataFrame, min_count: Column) -> DataFrame:
    """Count the shared ``baskets`` of each pair. Pairs below ``min_count`` may be pruned.

    When an item has a single partner list, the first ``min_count - 1`` occurrences of each partner
    are skipped, then added back to the counts of the partners that remain.
    """
    repeated = expr(
        "filter(partners, (partner, i) -> partner = get(partners, i + skipped))"
    )
    return (
        partner_lists.withColumn(
            "skipped", when(col("lists") == 1, min_count - 1).otherwise(0)
        )
        .select("item_a", explode(repeated).alias("item_b"), "skipped")
        .groupBy(*_PAIR_COLUMNS)
        .agg((count("*") + F.max("skipped")).alias("baskets"))
    )


def _count_with_large_baskets(
    entries: DataFrame, large_baskets: DataFrame, min_baskets: int, tile_size: int
) -> DataFrame:
    large_entries = materialize(join_dimension(entries, large_baskets, "basket"))
    size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    ranked = large_entries.withColumn("place", row_number().over(size_window))
    withheld = materialize(
        ranked.filter(col("place") < min_baskets).select(*_ENTRY_COLUMNS)
    )
    remaining = materialize(
        large_entries.select(*_ENTRY_COLUMNS).join(
            withheld, _ENTRY_COLUMNS, "left_anti"
        )
    )

    # Each large basket containing an item lowers the count its pairs need in small baskets by one.
    large_counts = large_entries.groupBy(
        col("item").alias("item_a"), lit(0).alias("list")
    ).count()
    min_count = greatest(min_baskets - zeroifnull("count"), lit(1)).cast("int")
    partner_lists = _build_partner_lists(
        join_dimension(entries, large_baskets, "basket", "left_anti")
    )
    candidates = materialize(
        _count_partners(
            partner_lists.join(large_counts, ["item_a", "list"], "left"), min_count
        )
        .unionByName(_generate_tiled_pairs(remaining, tile_size))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("baskets").alias("baskets"))
    )
    missed_counts = materialize(_count_withheld(candidates, withheld, large_entries))
    return candidates.join(missed_counts, _PAIR_COLUMNS, "left").select(
        *_PAIR_COLUMNS, (col("baskets") + zeroifnull("missed")).alias("baskets")
    )


def _generate_tiled_pairs(entries: DataFrame, tile_size: int) -> DataFrame:
    """Generate each basket's item pairs by cross joining tiles of about ``tile_size`` items."""
    tile_counts = entries.groupBy("basket").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    tiles = (
        join_dimension(entries, tile_counts, "basket")
        .groupBy("basket", "tiles", pmod(xxhash64("item"), "tiles").alias("tile"))
        .agg(collect_list("item").alias("items"))
        .select("basket", "tile", explode(expr("sequence(0, tiles - 1)")), "items")
    )
    join_keys = ["basket", "tile_a", "tile_b"]
    num_partitions = get_shuffle_partitions(entries.sparkSession)
    left = tiles.toDF("basket", "tile_a", "tile_b", "items_a").repartition(
        num_partitions, *join_keys
    )
    right = tiles.toDF("basket", "tile_b", "tile_a", "items_b").repartition(
        num_partitions, *join_keys
    )
    return (
        left.join(right, join_keys)
        .select(explode("items_a").alias("item_a"), "items_b")
        .select("item_a", explode("items_b").alias("item_b"), lit(1).alias("baskets"))
        .filter(col("item_a") < col("item_b"))
    )


def _count_withheld(
    candidates: DataFrame, withheld: DataFrame, entries: DataFrame
) -> DataFrame:
    """Count the shared baskets ``missed`` for each candidate pair because an item was withheld."""

    def build_probes(withheld_col: str, partner_col: str) -> DataFrame:
        joined = join_dimension(
            candidates, withheld.withColumnRenamed("item", withheld_col), withheld_col
        )
        return joined.select(*_PAIR_COLUMNS, "basket", col(partner_col).alias("item"))

    probes = build_probes("item_a", "item_b").union(build_probes("item_b", "item_a"))
    matched = probes.join(entries, _ENTRY_COLUMNS, "left_semi")
    return matched.groupBy(*_PAIR_COLUMNS).agg(count_distinct("basket").alias("missed"))
