"""Product analytics: sales rankings, margins, discounts, market basket analysis and stock cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    quarter,
    regr_r2,
    regr_slope,
    when,
    year,
    zeroifnull,
)

from tallylake.functions.money import as_double, line_value, to_money, safe_divide
from tallylake.model import CANCELLED, OPEN_STATUSES
from tallylake.operators.joins import join_dimension
from tallylake.operators.ordered import SlicedScan
from tallylake.operators.pairs import find_frequent_pairs
from tallylake.reports.totals import compute_product_revenue
from tallylake.workspace import materialize, materialize_and_measure

# Cumulative revenue cutoffs, in percent. A product gets the first class whose cutoff exceeds the
# combined share of all higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}
DEMAND_DAYS = 365


def top_products_by_line_and_year(
    order_lines: DataFrame, orders: DataFrame, products: DataFrame, places: int = 5
) -> DataFrame:
    """Return the top products by revenue per product line and year, with their revenue share.

    Ties are included. Filtering directly on the rank lets Spark apply the limit within each task
    before the shuffle, so a skewed product line is never fully sorted in a single task.
    """
    group_cols = ["productline", "order_year"]
    yearly_revenue = materialize(
        _join_order_dates(order_lines, orders)
        .groupBy("productcode", year("orderdate").alias("order_year"))
        .agg(F.sum(line_value()).alias("revenue"))
        .join(products.select("productcode", "productline"), "productcode")
    )
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(desc("revenue")))
    top_products = yearly_revenue.withColumn("revenue_rank", rank).filter(
        col("revenue_rank") <= places
    )
    product_line_totals = yearly_revenue.groupBy(*group_cols).agg(
        F.sum("revenue").alias("line_revenue")
    )
    return top_products.join(product_line_totals, group_cols).select(
        *group_cols,
        "productcode",
        as_double("revenue").alias("total_revenue"),
        "revenue_rank",
        safe_divide("revenue", "line_revenue").alias("revenue_share"),
    )


def abc_classes(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Assign ABC classes to products with positive revenue by cumulative share, highest first."""
    product_revenue = (
        compute_product_revenue(order_lines, products)
        .filter(col("revenue") > 0)
        .drop("productname")
    )
    product_revenue, stats = materialize_and_measure(
        product_revenue, revenue=F.sum("revenue")
    )
    grand_total = lit(stats["revenue"]).cast(product_revenue.schema["revenue"].dataType)

    sort_order = [desc("revenue"), "productcode"]
    cumulative = SlicedScan().running_totals(
        product_revenue, sort_order, so_far=col("revenue")
    )
    preceding_revenue = col("so_far") - col("revenue")
    class_exprs = [
        when(preceding_revenue * 100 < grand_total * limit, name)
        for name, limit in ABC_LIMITS.items()
    ]
    return cumulative.select(
        "productcode",
        as_double("revenue").alias("total_revenue"),
        safe_divide("so_far", grand_total).alias("cumulative_share"),
        coalesce(*class_exprs, lit("C")).alias("abc_class"),
    )


def product_line_margin(
    order_lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute gross margin and discount from list price per product line and quarter.

    Cost and list price are product attributes, so they are applied after aggregating units by
    product. This avoids joining individual order lines to the products table.
    """
    period_cols = {
        "order_year": year("orderdate"),
        "order_quarter": quarter("orderdate"),
    }
    units = F.sum("quantityordered")
    revenue = F.sum("revenue")
    cost = F.sum(line_value("buyprice"))
    list_value = F.sum(line_value("msrp"))
    return (
        _join_order_dates(order_lines, orders)
        .withColumns(period_cols)
        .groupBy("productcode", *period_cols)
        .agg(units.alias("quantityordered"), F.sum(line_value()).alias("revenue"))
        .join(
            products.select("productcode", "productline", "buyprice", "msrp"),
            "productcode",
        )
        .groupBy("productline", "order_year", "order_quarter")
        .agg(
            units.alias("units"),
            as_double(revenue).alias("revenue"),
            as_double(cost).alias("total_cost"),
            as_double(list_value).alias("list_value"),
            safe_divide(revenue - cost, revenue).alias("margin_rate"),
            safe_divide(list_value - revenue, list_value).alias("discount_rate"),
        )
    )


def price_volume_bridge(
    order_lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Decompose each product line's yearly change in ordered value into price, volume and range.

    For a product with positive units in both years, the volume effect is the change in units at the
    prior year's average price, and the price effect is the remainder. For any other product, the
    entire change is attributed to the range effect. The three effects sum to ``revenue_change``.
    """
    yearly_sales = (
        _join_order_dates(order_lines, orders)
        .groupBy("productcode", year("orderdate").alias("year"))
        .agg(
            F.sum("quantityordered").alias("units"), F.sum(line_value()).alias("value")
        )
        .withColumn("order_year", explode(array("year", col("year") + 1)))
        .filter(col("order_year") <= year(orders.agg(F.max("orderdate")).scalar()))
        .join(products.select("productcode", "productline"), "productcode")
    )

    def sum_for_year(measure: str, years_back: int) -> Column:
        is_target_year = col("year") == col("order_year") - years_back
        return F.sum(when(is_target_year, col(measure)).otherwise(0))

    units = sum_for_year("units", 0)
    prior_units = sum_for_year("units", 1)
    volume_effect = (units - prior_units) * safe_divide(
        sum_for_year("value", 1), prior_units
    )
    by_product = yearly_sales.groupBy("productcode", "productline", "order_year").agg(
        (sum_for_year("value", 0) - sum_for_year("value", 1)).alias("change"),
        when(units > 0, volume_effect).alias("volume"),
    )
    like_for_like_change = as_double(F.sum(when(isnotnull("volume"), col("change"))))
    return by_product.groupBy("productline", "order_year").agg(
        as_double(F.sum("change")).alias("revenue_change"),
        (like_for_like_change - as_double(F.sum("volume"))).alias("price_effect"),
        as_double(F.sum("volume")).alias("volume_effect"),
        as_double(F.sum(when(isnull("volume"), col("change")))).alias("range_effect"),
    )


def stock_cover(
    products: DataFrame, order_lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compare product stock with open orders and trailing-year demand as of the latest order."""
    as_of_date = orders.agg(F.max("orderdate")).scalar()
    is_recent = (col("status") != CANCELLED) & (
        datediff(as_of_date, "orderdate") < DEMAND_DAYS
    )
    flagged_orders = orders.select(
        "ordernumber",
        "orderdate",
        col("status").isin(*OPEN_STATUSES).alias("is_open"),
        is_recent.alias("is_recent"),
    )
    quantity = col("quantityordered")
    demand = (
        join_dimension(
            order_lines.select("ordernumber", "productcode", quantity),
            flagged_orders,
            "ordernumber",
        )
        .groupBy("productcode")
        .agg(
            F.sum(when(col("is_open"), quantity)).alias("open"),
            F.sum(when(col("is_recent"), quantity)).alias("recent"),
            F.max("orderdate").alias("last_ordered"),
        )
    )
    stock = col("quantityinstock")
    open_units = zeroifnull("open")
    return products.join(demand, "productcode", "left").select(
        "productcode",
        "quantityinstock",
        open_units.alias("open_units"),
        zeroifnull("recent").alias("recent_units"),
        greatest(open_units - stock, lit(0)).alias("shortfall"),
        safe_divide(stock.cast("long") * DEMAND_DAYS, "recent").alias("days_of_cover"),
        "last_ordered",
    )


def bought_together(order_lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find product pairs co-occurring in ``min_orders`` or more orders, with confidence and lift."""
    basket_items = order_lines.select("ordernumber", "productcode").toDF(
        "basket", "item"
    )
    basket_count = basket_items.agg(count_distinct("basket")).scalar()
    pairs = find_frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b"
    )
    pair_count = col("pair_orders").cast("double")
    product_of_counts = col("orders_a").cast("double") * col("orders_b")
    return pairs.select(
        "*",
        safe_divide(pair_count, "orders_a").alias("confidence_a_to_b"),
        safe_divide(pair_count, "orders_b").alias("confidence_b_to_a"),
        safe_divide(pair_count * basket_count, product_of_counts).alias("lift"),
    )


def discount_response(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Fit an OLS regression of ordered quantity on discount from list price per product line."""
    quantity = col("quantityordered")
    valid_lines = order_lines.filter((quantity > 0) & (col("priceeach") > 0)).select(
        "ordernumber", "productcode", quantity, _to_cents("priceeach").alias("charged")
    )
    list_prices = products.filter(col("msrp") > 0).select(
        "productcode", "productline", _to_cents("msrp").alias("listed")
    )
    discounts_vary = F.min("discount") < F.max("discount")
    quantities_vary = F.min(quantity) < F.max(quantity)
    slope = when(discounts_vary, regr_slope(quantity, "discount"))
    r_squared = regr_r2(quantity, "discount")
    return (
        join_dimension(valid_lines, list_prices, "productcode")
        .withColumn("discount", 1 - safe_divide("charged", "listed"))
        .groupBy("productline")
        .agg(
            count("*").alias("line_count"),
            slope.alias("slope"),
            (avg(quantity) - slope * avg("discount")).alias("intercept"),
            when(discounts_vary & quantities_vary, r_squared).alias("r_squared"),
        )
    )


def _join_order_dates(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the order date to each order line, dropping lines with no matching order."""
    lines = order_lines.select(
        "ordernumber", "productcode", "quantityordered", "priceeach"
    )
    return join_dimension(
        lines, orders.select("ordernumber", "orderdate"), "ordernumber"
    )


def _to_cents(price_col: str) -> Column:
    """Convert to integer cents, which are exact as doubles, so equal discounts give equal ratios."""
    return (to_money(price_col) * 100).cast("long")
