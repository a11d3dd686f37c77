"""Customer analytics: RFM scoring, cohort analysis and entity resolution for duplicate accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    explode,
    first,
    lead,
    length,
    lit,
    regexp_replace,
    sequence,
    when,
)

from tallylake.functions.dates import month_label, month_number
from tallylake.functions.money import as_double, to_money, safe_divide
from tallylake.functions.text import normalize_match_key
from tallylake.operators.components import connected_components
from tallylake.operators.joins import join_dimension
from tallylake.operators.ordered import SlicedScan
from tallylake.reports.totals import sum_payments_by_customer
from tallylake.workspace import materialize, materialize_and_measure

TOP_SCORE = 5
MIN_PHONE_DIGITS = 7


def compute_rfm_metrics(payments: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and the exact ``monetary`` total per paying customer.
    Recency is relative to the latest payment date in the dataset."""
    as_of_date = payments.agg(F.max("paymentdate")).scalar()
    return (
        payments.groupBy("customernumber")
        .agg(
            F.max("paymentdate").alias("last_paid"),
            count("*").alias("frequency"),
            F.sum(to_money("amount")).alias("monetary"),
        )
        .withColumn("recency_days", datediff(as_of_date, "last_paid"))
        .select("customernumber", "recency_days", "frequency", "monetary")
    )


def rfm_scores(payments: DataFrame) -> DataFrame:
    """Assign each paying customer RFM scores from 1 to 5 using exact quintiles.

    Ties get equal scores, based on the share of customers that rank strictly worse. Only distinct
    values are sorted to find the minimum for each score; customers are then compared against those
    twelve thresholds.
    """
    customers, stats = materialize_and_measure(
        compute_rfm_metrics(payments), n=count("*")
    )
    decimal_type = customers.schema["monetary"].dataType
    metrics = {
        "r_score": -col("recency_days").cast(decimal_type),
        "f_score": col("frequency").cast(decimal_type),
        "m_score": col("monetary"),
    }
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    value_counts = metric_values.groupBy("score", "merit").count()
    ranked = SlicedScan(["score"]).running_totals(
        value_counts, ["merit"], at_most=col("count")
    )

    count_below = col("at_most") - col("count")
    candidates = ranked.withColumn(
        "step", explode(sequence(lit(1), lit(TOP_SCORE - 1)))
    )
    eligible = candidates.filter(
        count_below * TOP_SCORE >= col("step").cast("long") * stats["n"]
    )
    thresholds = eligible.groupBy("score", "step").agg(F.min("merit")).collect()

    def compute_score(name: str) -> Column:
        thresholds_met = [
            (metrics[name] >= cutoff).cast("int")
            for metric, _, cutoff in thresholds
            if metric == name
        ]
        return sum(thresholds_met, lit(1))

    scored = customers.withColumns({name: compute_score(name) for name in metrics})
    return scored.withColumn("monetary", as_double("monetary"))


def cohort_lifetime_value(payments: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative value per customer, by month of first payment.

    Payments are pre-aggregated by customer and month, so the size of every window partition is
    bounded by the number of months.
    """
    first_month = F.min("month").over(Window.partitionBy("customernumber"))
    activity = (
        payments.groupBy("customernumber", month_number("paymentdate").alias("month"))
        .agg(F.sum(to_money("amount")).alias("paid"))
        .withColumn("cohort", first_month)
        .groupBy("cohort", "month")
        .agg(count("*").alias("active"), F.sum("paid").alias("paid"))
    )

    # Fill gaps by expanding each active month to cover the inactive months that follow it.
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    last_month = month_number(payments.agg(F.max("paymentdate")).scalar())
    month_ranges = activity.withColumns(
        {
            "cohort_size": first("active").over(cohort_window),
            "paid_so_far": F.sum("paid").over(cohort_window),
            "until": coalesce(lead("month").over(cohort_window) - 1, last_month),
        }
    )
    is_active = col("shown") == col("month")
    active_customers = when(is_active, col("active")).otherwise(0)
    return month_ranges.withColumn("shown", explode(sequence("month", "until"))).select(
        month_label("cohort").alias("cohort_month"),
        (col("shown") - col("cohort")).alias("months_since"),
        "cohort_size",
        active_customers.alias("active_customers"),
        as_double(when(is_active, col("paid"))).alias("revenue"),
        safe_divide(active_customers, "cohort_size").alias("retention"),
        safe_divide("paid_so_far", "cohort_size").alias("cumulative_value"),
    )


def duplicate_groups(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Group accounts that match, directly or transitively, on phone or on name and city.

    Each account is linked only to the lowest account number with the same match key. This gives the
    same connected components as linking all pairs, with just one edge per account and key.
    """
    match_keys = materialize(_extract_match_keys(customers))
    key_stats = match_keys.groupBy("trait").agg(
        F.min("a").alias("b"), count("*").alias("accounts")
    )
    edges = join_dimension(
        match_keys, key_stats.filter("accounts > 1").drop("accounts"), "trait"
    )
    components = connected_components(edges).toDF("customernumber", "firm")

    accounts = materialize(
        customers.join(components, "customernumber", "left")
        .join(sum_payments_by_customer(payments), "customernumber", "left")
        .select(
            "customernumber", coalesce("firm", "customernumber").alias("firm"), "paid"
        )
    )
    groups = accounts.groupBy("firm").agg(
        F.min("customernumber").alias("group_id"),
        count("*").alias("group_size"),
        as_double(F.sum("paid")).alias("group_lifetime_value"),
    )
    return join_dimension(accounts.drop("paid"), groups, "firm").drop("firm")


def _extract_match_keys(customers: DataFrame) -> DataFrame:
    """Return one row per account (``a``) and match key (``trait``), excluding placeholders."""
    digits = regexp_replace("phone", "[^0-9]", "")
    name = normalize_match_key("customername")
    city = normalize_match_key("city")
    phone_key = when(
        (length(digits) >= MIN_PHONE_DIGITS) & digits.rlike("[1-9]"), digits
    )
    # The length prefix disambiguates name from city; the colons prevent collisions with phone keys.
    name_city_key = when(
        (name != "") & (city != ""), concat_ws(":", length(name), name, city)
    )
    match_key = explode(array(phone_key, name_city_key))
    return customers.select(
        col("customernumber").alias("a"), match_key.alias("trait")
    ).dropna()
