"""Validate delivered payments against source constraints and detect duplicate or mistyped ones."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    datediff,
    explode,
    isnull,
    length,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from tallylake.functions.money import as_double, to_money
from tallylake.functions.parsing import parse_whole
from tallylake.lake import Lake
from tallylake.model import MONEY, PAYMENTS
from tallylake.operators.joins import join_dimension
from tallylake.operators.ordered import Scan, scan_groups
from tallylake.operators.schema import Lineage
from tallylake.operators.versions import get_latest_per_key
from tallylake.quality.screening import (
    curate_or_quarantine,
    cast_records,
    read_validation_results,
)
from tallylake.reports.totals import compute_order_values

# When a payment is redelivered, the version that sorts last by these columns takes precedence.
DELIVERY_ORDER = ("landed_at", "record_id")


def cast_payments(landed_df: DataFrame) -> DataFrame:
    """Cast delivered payments, nulling invalid values and keeping the raw text in ``landed``."""
    typed_df = cast_records(landed_df, PAYMENTS, ["record_id"])
    return typed_df.withColumn("checknumber", nullif("checknumber", lit("")))


def get_latest_payments(versions_df: DataFrame) -> DataFrame:
    """Return the latest delivered version of each payment."""
    return get_latest_per_key(versions_df, PAYMENTS.primary_key, DELIVERY_ORDER)


def validate_payments(landed_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Cast each delivered record and set ``failure`` to the first source constraint it violates."""
    is_valid_check_number = (
        length("checknumber") <= PAYMENTS.field("checknumber").max_length
    )
    is_amount_in_range = parse_whole("amount_text").between(*MONEY.bounds)
    failure = (
        when(isnull("customernumber"), "bad_customer")
        .when(~is_valid_check_number.eqNullSafe(True), "bad_check")
        .when(isnull("paymentdate"), "bad_date")
        .when(~is_amount_in_range.eqNullSafe(True), "bad_amount")
        .when(isnull("known"), "unknown_customer")
    )
    customer_keys_df = (
        customers_df.select("customernumber").distinct().withColumn("known", lit(True))
    )
    return (
        join_dimension(
            cast_payments(landed_df), customer_keys_df, "customernumber", "left"
        )
        .withColumn("amount_text", col("landed.amount"))
        .withColumn("failure", failure)
        .drop("amount_text", "known")
    )


def quarantine_payments(
    lake: Lake, landed_df: DataFrame, customers_df: DataFrame, lineage: Lineage
) -> DataFrame:
    """Curate each payment's latest valid record, quarantine the rest, and return the results."""
    curate_or_quarantine(
        lake,
        PAYMENTS,
        validate_payments(landed_df, customers_df),
        ["record_id"],
        lineage,
    )
    return read_validation_results(lake, PAYMENTS, ["record_id"])


def suspected_double_payments(payments: DataFrame, within_days: int = 3) -> DataFrame:
    """Return positive payments that repeat the same customer and amount within ``within_days``.

    These duplicates have different check numbers, so they pass the primary key check but still
    inflate revenue.
    """
    sort_columns = ["paymentdate", "checknumber"]

    def with_previous_payment(df: DataFrame, scan: Scan) -> DataFrame:
        return scan.with_previous(df, sort_columns, previous=struct(*sort_columns))

    positive_df = payments.filter(col("amount") > 0).select(*PAYMENTS.columns)
    return (
        scan_groups(positive_df, ["customernumber", "amount"], with_previous_payment)
        .select(
            "customernumber",
            "checknumber",
            "paymentdate",
            col("amount").cast("double"),
            col("previous.checknumber").alias("previous_checknumber"),
            datediff("paymentdate", "previous.paymentdate").alias("days_apart"),
        )
        .filter(col("days_apart") <= within_days)
    )


def suspected_mistyped_payments(
    payments: DataFrame,
    orders: DataFrame,
    order_lines: DataFrame,
    slips: Sequence[str] = ("10", "0.1"),
) -> DataFrame:
    """Return payments that match one of the customer's orders only after a decimal point shift.

    ``slips`` lists the scale factors to test. Each payment is returned with the lowest-numbered
    matching order and the ``overpaid`` amount, which is negative for an underpayment.
    """
    factors = [Decimal(factor) for factor in ("1", *slips)]
    candidate_amounts_df = (
        orders.join(
            compute_order_values(order_lines).filter(col("order_value") > 0),
            "ordernumber",
        )
        .withColumn("factor", explode(lit(factors)))
        .withColumn(
            "amount", (col("order_value") * col("factor")).try_cast("decimal(18,2)")
        )
        .groupBy("customernumber", "amount")
        .agg(
            F.min("ordernumber").alias("ordernumber"),
            min_by("order_value", "ordernumber").alias("order_value"),
            bool_and(col("factor") != 1).alias("only_by_a_slip"),
        )
        .filter("only_by_a_slip")
    )
    positive_df = payments.filter(col("amount") > 0).select(*PAYMENTS.columns)
    decimal_payments_df = positive_df.withColumn("amount", to_money("amount"))
    return join_dimension(
        decimal_payments_df, candidate_amounts_df, ["customernumber", "amount"]
    ).select(
        "customernumber",
        "checknumber",
        "paymentdate",
        as_double("amount").alias("amount"),
        "ordernumber",
        as_double("order_value").alias("order_value"),
        as_double(col("amount") - col("order_value")).alias("overpaid"),
    )
