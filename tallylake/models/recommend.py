"""Recommend products that a customer has not ordered yet.

Products are ranked by buyer count within groups (the ``shelf`` column). There is one group per
family (product line, vendor and scale) and one for the whole catalogue. Affinities use absolute
discounting: a customer's first purchase in a family counts towards the catalogue group, and only
later purchases count towards that family. A product's score is the customer's affinity for the
group multiplied by the product's share of the group's buyers.

Scores decrease down each group's ranking, so a customer's top k recommendations are within the
first k + n positions, where n is the number of products already purchased from that group. Scoring
only these candidates is exact, and scales with purchases rather than customers times products.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from tallylake.operators.joins import join_dimension
from tallylake.operators.ordered import SlicedScan
from tallylake.session import get_shuffle_partitions
from tallylake.workspace import materialize

_FAMILY_COLUMNS = ("productline", "productvendor", "productscale")
# Family group IDs are non-negative hashes, so they cannot collide with this ID.
_CATALOGUE_GROUP_ID = -1
# Customers with many purchases in a group have long candidate ranges, so chunk them at this size.
_POSITIONS_PER_ROW = 1024


def recommend_products(
    order_lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    start: date,
    count: int = 10,
) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products, using orders before ``start``."""
    purchases = materialize(_count_purchases(order_lines, orders, products, start))
    ranked_products = materialize(_rank_products_in_groups(purchases))
    candidates = _generate_candidates(
        _compute_group_affinities(purchases), ranked_products, count
    )

    purchased = purchases.select(
        "customernumber", "productcode", lit(True).alias("owned")
    )
    unpurchased = (
        candidates.unionByName(purchased, allowMissingColumns=True)
        .groupBy("customernumber", "productcode")
        .agg(F.max("score").alias("score"), F.max("owned").alias("owned"))
        .filter(isnull("owned"))
    )
    rank_window = Window.partitionBy("customernumber").orderBy(
        desc("score"), "productcode"
    )
    return unpurchased.select(
        "customernumber",
        row_number().over(rank_window).alias("suggestion_rank"),
        "productcode",
    ).filter(col("suggestion_rank") <= count)


def _count_purchases(
    order_lines: DataFrame, orders: DataFrame, products: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return the purchase count (``times``) and ``family`` per customer and known product."""
    lines = order_lines.filter(col("quantityordered") > 0).select(
        "ordernumber", "productcode"
    )
    family_id = shiftrightunsigned(xxhash64(*_FAMILY_COLUMNS), 1)
    matched_lines = join_dimension(
        lines, products.select("productcode", family_id.alias("family")), "productcode"
    )
    past_orders = orders.filter(col("orderdate") < cutoff_date).select(
        "ordernumber", "customernumber"
    )
    return (
        join_dimension(matched_lines, past_orders, "ordernumber", skewed_like=lines)
        .groupBy("customernumber", "productcode", "family")
        .agg(F.count("*").alias("times"))
    )


def _rank_products_in_groups(purchases: DataFrame) -> DataFrame:
    """Rank each product by buyer count in its family group and in the catalogue group.

    ``place`` is a global position that does not reset between groups.
    """
    group_products = (
        purchases.groupBy("productcode", "family")
        .agg(F.count("*").alias("buyers"))
        .withColumn("shelf", explode(array("family", lit(_CATALOGUE_GROUP_ID))))
        .drop("family")
    )
    sort_keys = ["shelf", desc("buyers"), "productcode"]
    return SlicedScan().running_totals(group_products, sort_keys, place=lit(1))


def _compute_group_affinities(purchases: DataFrame) -> DataFrame:
    """Return affinity (``interest``) and purchased product count (``owned``) per customer and
    group.
    """
    family_affinities = purchases.groupBy(
        "customernumber", col("family").alias("shelf")
    ).agg((F.sum("times") - 1).alias("interest"), F.count("*").alias("owned"))
    catalogue_affinities = family_affinities.groupBy(
        "customernumber", lit(_CATALOGUE_GROUP_ID).alias("shelf")
    ).agg(F.count("*").alias("interest"), F.sum("owned").alias("owned"))
    return materialize(
        family_affinities.filter(col("interest") > 0).unionByName(catalogue_affinities)
    )


def _generate_candidates(
    affinities: DataFrame, ranked_products: DataFrame, count: int
) -> DataFrame:
    """Score the top-ranked products in each group for which a customer has an affinity."""
    group_stats = ranked_products.groupBy("shelf").agg(
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.sum("buyers").alias("all_buyers"),
    )
    max_position = least("last", col("first") + col("owned") + count - 1)
    chunks = join_dimension(affinities, group_stats, "shelf").select(
        "customernumber",
        (col("interest") / col("all_buyers")).alias("weight"),
        max_position.alias("reach"),
        explode(sequence("first", max_position, lit(_POSITIONS_PER_ROW))).alias(
            "start"
        ),
    )
    num_partitions = get_shuffle_partitions(affinities.sparkSession)
    chunk_positions = sequence(
        "start", least("reach", col("start") + _POSITIONS_PER_ROW - 1)
    )
    candidate_positions = chunks.repartition(
        num_partitions, "customernumber", "start"
    ).select("customernumber", "weight", explode(chunk_positions).alias("place"))
    return join_dimension(
        candidate_positions, ranked_products.drop("shelf"), "place"
    ).select(
        "customernumber", "productcode", (col("weight") * col("buyers")).alias("score")
    )
