"""Products ranked by revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallylake.functions.money import as_double
from tallylake.operators.ordered import SlicedScan
from tallylake.reports.totals import compute_product_revenue


def product_ranking(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Rank all sold products globally by exact revenue. Ties share a rank and leave a gap."""
    revenue_df = compute_product_revenue(order_lines, products)
    ranked_df = SlicedScan().rank_descending(
        revenue_df, "revenue_rank", "revenue", row_id="productcode"
    )
    return ranked_df.select(
        "productcode",
        "productname",
        as_double("revenue").alias("total_revenue"),
        "revenue_rank",
    )
