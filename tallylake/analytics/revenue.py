"""Cash revenue analytics by country, month and sales territory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    explode,
    floor,
    grouping,
    grouping_id,
    lag,
    lead,
    lit,
    sequence,
    stack,
    when,
    zeroifnull,
)

from tallylake.functions.dates import month_label, month_number
from tallylake.functions.money import as_double, to_money, safe_divide
from tallylake.functions.text import normalize_match_key
from tallylake.reports.totals import sum_payments_by_customer
from tallylake.workspace import materialize_and_measure


def sales_by_clean_country(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum payments by normalized country name and count its whitespace and case variants."""
    return (
        sum_payments_by_customer(payments)
        .join(customers.select("customernumber", "country"), "customernumber")
        .groupBy("country")
        .agg(F.sum("paid").alias("paid"))
        .groupBy(normalize_match_key("country").alias("country_key"))
        .agg(
            count("*").alias("spellings"), as_double(F.sum("paid")).alias("total_sales")
        )
    )


def revenue_by_country_and_month(
    payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Sum exact ``revenue`` from known customers by ``country`` and ``month`` number.

    Months with no payments are omitted.
    """
    return (
        payments.groupBy("customernumber", month_number("paymentdate").alias("month"))
        .agg(F.sum(to_money("amount")).alias("revenue"))
        .join(customers.select("customernumber", "country"), "customernumber")
        .groupBy("country", "month")
        .agg(F.sum("revenue").alias("revenue"))
    )


def revenue_trend(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute gap-filled monthly revenue per country over the overall payment date range.

    Month-over-month and year-over-year growth are null unless the prior revenue is positive.
    Windows are partitioned by country, so partition size is bounded by the number of months.
    """
    monthly_revenue, bounds = materialize_and_measure(
        revenue_by_country_and_month(payments, customers),
        first=F.min("month"),
        last=F.max("month"),
    )
    months = sequence(lit(bounds["first"]).cast("int"), lit(bounds["last"]).cast("int"))
    date_spine = (
        monthly_revenue.select("country")
        .distinct()
        .withColumn("month", explode(months))
    )
    gap_filled = (
        monthly_revenue.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("country", "month")
        .agg(zeroifnull(F.sum("revenue")).alias("exact"))
    )

    country_window = Window.partitionBy("country").orderBy("month")
    rolling_window = country_window.rowsBetween(-2, Window.currentRow)
    ytd_window = Window.partitionBy("country", floor(col("month") / 12)).orderBy(
        "month"
    )

    def compute_growth(months_back: int) -> Column:
        prior_revenue = lag("exact", months_back).over(country_window)
        return safe_divide(col("exact") - prior_revenue, prior_revenue)

    return gap_filled.select(
        "country",
        month_label("month").alias("year_month"),
        as_double("exact").alias("revenue"),
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
        safe_divide(
            F.sum("exact").over(rolling_window), count("*").over(rolling_window)
        ).alias("moving_avg_3"),
        as_double(F.sum("exact").over(ytd_window)).alias("year_to_date"),
    )


def revenue_bridge(payments: DataFrame) -> DataFrame:
    """Break down yearly cash revenue change by acquisition, churn, expansion and contraction.

    A customer is ``new`` in the year of its first payment, ``lost`` in the first year of a payment
    gap and ``returned`` when it pays again; otherwise it is labeled ``grew``, ``shrank`` or
    ``steady``. Each year's changes sum to its revenue minus the prior year's.
    """
    year, paid = col("payment_year"), col("paid")
    customer_window = Window.partitionBy("customernumber").orderBy(year)
    year_gap = year - lag(year).over(customer_window)
    change = paid - when(year_gap == 1, lag(paid).over(customer_window)).otherwise(0)
    movement = (
        when(year_gap.isNull(), "new")
        .when(year_gap > 1, "returned")
        .when(change > 0, "grew")
        .when(change < 0, "shrank")
        .otherwise("steady")
    )
    is_retained = lead(year).over(customer_window).eqNullSafe(year + 1)
    customer_years = (
        payments.groupBy("customernumber", F.year("paymentdate").alias("payment_year"))
        .agg(F.sum(to_money("amount")).alias("paid"))
        .withColumns(
            {"movement": movement, "change": change, "then": when(~is_retained, "lost")}
        )
    )
    churn_change = (-paid).cast(customer_years.schema["change"].dataType)
    events = stack(lit(2), year, "movement", "change", year + 1, "then", churn_change)
    return (
        customer_years.select(events.alias("payment_year", "movement", "change"))
        .dropna(subset=["movement"])
        .filter(year <= F.year(payments.agg(F.max("paymentdate")).scalar()))
        .groupBy("payment_year", "movement")
        .agg(
            count("*").alias("customers"),
            as_double(F.sum("change")).alias("revenue_change"),
        )
    )


def sales_rollup_by_territory(
    payments: DataFrame, customers: DataFrame, employees: DataFrame, offices: DataFrame
) -> DataFrame:
    """Roll up payments by territory, office and year, with subtotals and a grand total (level 3).

    Payments with no matching office are grouped under a null territory. Each customer belongs to
    one office, so distinct customer counts are additive across offices, and across years if each
    customer is counted only in its first year. This allows pre-aggregation before every join.
    """
    measures = ["payments", "paid", "customers", "new_customers"]

    def sum_measures(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key, "payment_year").agg(
            *(F.sum(m).alias(m) for m in measures)
        )

    first_year = F.min("payment_year").over(Window.partitionBy("customernumber"))
    by_customer = (
        payments.groupBy("customernumber", F.year("paymentdate").alias("payment_year"))
        .agg(count("*").alias("payments"), F.sum(to_money("amount")).alias("paid"))
        .withColumn("customers", lit(1))
        .withColumn("new_customers", (col("payment_year") == first_year).cast("int"))
    )
    customer_reps = customers.select(
        "customernumber", col("salesrepemployeenumber").alias("rep")
    )
    rep_offices = employees.select("employeenumber", "officecode").toDF("rep", "office")
    office_dim = offices.select(
        col("officecode").alias("office"), "officecode", "territory"
    )
    by_rep = sum_measures(
        by_customer.join(customer_reps, "customernumber", "left"), "rep"
    )
    by_office = sum_measures(by_rep.join(rep_offices, "rep", "left"), "office")

    rollup_cols = ["territory", "officecode", "payment_year"]
    spans_years = grouping("payment_year") == 1
    paying_customers = when(spans_years, F.sum("new_customers")).otherwise(
        F.sum("customers")
    )
    return (
        by_office.join(office_dim, "office", "left")
        .rollup(*rollup_cols)
        .agg(
            bit_count(grouping_id()).alias("rollup_level"),
            F.sum("payments").alias("payment_count"),
            paying_customers.alias("paying_customers"),
            as_double(F.sum("paid")).alias("total_sales"),
        )
        .select(
            "rollup_level",
            *rollup_cols,
            "payment_count",
            "paying_customers",
            "total_sales",
        )
    )
