"""Small synthetic test cases with expected results calculated by hand, without SQL."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from tallylake.analytics import customers, products, receivables, revenue, shipping
from tallylake.sources.dataset import SCHEMAS
from tallylake.sources.partitioned import PartitionedTable
from tests.support import bag, create_df

MONEY_COLUMNS = {"amount", "priceeach"}


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


def table(spark, name: str, columns: str, *rows: tuple):
    def to_record(row: tuple) -> dict:
        pairs = zip(columns.split(), row, strict=True)
        return {
            key: Decimal(str(value)) if key in MONEY_COLUMNS else value
            for key, value in pairs
        }

    return create_df(spark, SCHEMAS[f"src_{name}"], list(map(to_record, rows)))


def payments(spark, *rows):
    return table(
        spark, "payments", "customernumber checknumber paymentdate amount", *rows
    )


def orders(spark, *rows):
    return table(spark, "orders", "ordernumber customernumber orderdate status", *rows)


def lines(spark, *rows):
    return table(
        spark,
        "orderdetails",
        "ordernumber productcode quantityordered priceeach",
        *rows,
    )


def assert_rows(result, *expected: tuple) -> None:
    assert bag(result) == dict.fromkeys(expected, 1)


def test_payment_allocation_is_fifo_and_leaves_surplus_unallocated(spark):
    order_rows = [
        (1, 7, day(0), "Shipped"),
        (2, 7, day(1), "Cancelled"),
        (3, 7, day(10), "On Hold"),
    ]
    payment_rows = [(7, "a", day(5), 60), (7, "B", day(5), 70.5), (7, "C", day(6), -20)]
    result = receivables.payment_allocation(
        orders(spark, *order_rows),
        lines(spark, (1, "A", 2, 50), (2, "A", 1, 999), (3, "A", 1, 40)),
        payments(spark, *payment_rows, (7, "D", day(20), 100)),
    )
    assert_rows(
        result,
        (7, "B", 1, 70.5, 5),
        (7, "a", 1, 29.5, 5),
        (7, "a", 3, 30.5, -5),
        (7, "D", 3, 9.5, 10),
    )


def test_aging_buckets_are_inclusive_and_refunds_reduce_paid_amount(spark):
    order_rows = [
        (n, 7, day(-age), "Shipped") for n, age in enumerate([91, 90, 61, 60, 31, 30])
    ]
    order_rows += [(6, 8, day(0), "Shipped"), (7, 9, day(0), "Shipped")]
    payment_rows = [
        (7, "A", day(0), 6),
        (7, "B", day(0), -2),
        (8, "A", day(0), 10),
        (9, "A", day(0), -5),
    ]
    result = receivables.receivables_aging(
        orders(spark, *order_rows),
        lines(spark, *((n, "A", 1, 10) for n in range(8))),
        payments(spark, *payment_rows),
    )
    assert_rows(result, (7, 10, 20, 20, 6, 56), (9, 10, 0, 0, 0, 10))


def test_rfm_scores_count_only_strictly_lower_ranked_customers(spark):
    payment_rows = [
        (1, "A", day(0), 5),
        (2, "A", day(4), 5),
        (3, "A", day(1), 9),
        (3, "B", day(9), -8),
    ]
    assert_rows(
        customers.rfm_scores(payments(spark, *payment_rows)),
        (1, 9, 1, 5, 1, 1, 2),
        (2, 5, 1, 5, 2, 1, 2),
        (3, 0, 2, 1, 4, 4, 1),
    )


def test_abc_class_uses_cumulative_share_of_preceding_products(spark):
    values = {"P": 70, "Q": 10, "R": 10, "S": 5, "T": 5, "U": -3}
    result = products.abc_classes(
        lines(
            spark,
            *((1, code, value, 1) for code, value in values.items()),
            (1, "?", 9, 9),
        ),
        table(spark, "products", "productcode", *((code,) for code in values)),
    )
    assert_rows(
        result,
        ("P", 70, 0.7, "A"),
        ("Q", 10, 0.8, "A"),
        ("R", 10, 0.9, "B"),
        ("S", 5, 0.95, "B"),
        ("T", 5, 1, "C"),
    )


def test_backlog_counts_order_as_open_until_ship_date(spark):
    orders_df = table(
        spark,
        "orders",
        "ordernumber orderdate requireddate shippeddate status",
        (1, day(0), day(0), day(2), "Shipped"),
        (2, day(1), day(9), day(1), "Shipped"),
        (3, day(1), day(1), None, "Cancelled"),
        (4, day(3), day(2), None, "On Hold"),
    )
    result = shipping.daily_backlog(
        orders_df, lines(spark, (1, "A", 3, 5), (3, "A", 1, 99))
    )
    expected = [(1, 0, 15), (1, 1, 15), (0, 0, 0), (1, 1, 0)]
    assert_rows(result, *((day(n), *counts) for n, counts in enumerate(expected)))


def test_rollup_counts_distinct_customers_and_keeps_unmatched_rows(spark):
    result = revenue.sales_rollup_by_territory(
        payments(spark, (1, "A", day(-1), 1), (1, "B", day(0), 2), (2, "A", day(0), 4)),
        table(
            spark,
            "customers",
            "customernumber salesrepemployeenumber",
            (1, 10),
            (2, 99),
        ),
        table(spark, "employees", "employeenumber officecode", (10, "X")),
        table(spark, "offices", "officecode territory", ("X", "NA")),
    )
    assert_rows(
        result,
        (0, "NA", "X", 2023, 1, 1, 1),
        (0, "NA", "X", 2024, 1, 1, 2),
        (0, None, None, 2024, 1, 1, 4),
        (1, "NA", "X", None, 2, 1, 3),
        (1, None, None, None, 1, 1, 4),
        (2, "NA", None, None, 2, 1, 3),
        (2, None, None, None, 1, 1, 4),
        (3, None, None, None, 3, 2, 7),
    )


def test_revenue_bridge_classifies_every_movement_type(spark):
    yearly_amounts = {1: [10, 15, 15, 4], 2: [7, None, 3, None]}
    payment_rows = [
        (customer, str(n), date(2021 + n, 6, 1), amount)
        for customer, amounts in yearly_amounts.items()
        for n, amount in enumerate(amounts)
        if amount
    ]
    assert_rows(
        revenue.revenue_bridge(payments(spark, *payment_rows)),
        (2021, "new", 2, 17),
        (2022, "grew", 1, 5),
        (2022, "lost", 1, -7),
        (2023, "steady", 1, 0),
        (2023, "returned", 1, 3),
        (2024, "shrank", 1, -11),
        (2024, "lost", 1, -3),
    )


def test_price_volume_and_assortment_effects_sum_to_revenue_change(spark):
    result = products.price_volume_bridge(
        lines(spark, (1, "P", 10, 2), (1, "Q", 1, 7), (2, "P", 15, 3), (2, "R", 1, 4)),
        orders(spark, (1, 7, day(-1), "Shipped"), (2, 7, day(0), "Shipped")),
        table(
            spark,
            "products",
            "productcode productline",
            *((code, "Boats") for code in "PQR"),
        ),
    )
    assert_rows(result, ("Boats", 2023, 27, 0, 0, 27), ("Boats", 2024, 22, 15, 10, -3))


def test_matching_and_writes_are_locale_independent(spark, lake):
    customers_df = table(
        spark,
        "customers",
        "customernumber customername city phone country",
        (1, "ÉDITIONS", "Wien", "", "ÖSTERREICH"),
        (2, "Éditions", "Wien", "", "Österreich"),
    )
    payments_df = payments(spark, (1, "A", day(0), 1), (2, "A", day(0), 2))
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert revenue.sales_by_clean_country(payments_df, customers_df).count() == 1
        assert bag(
            customers.duplicate_groups(customers_df, payments_df).select("group_size")
        ) == {(2,): 2}
        target_table = PartitionedTable(lake.curated, "t", "part")
        for part in ("a", "b"):
            target_table.replace(
                ["a", "b"], create_df(spark, "n int, part string", [(1, part)])
            )
        assert_rows(target_table.read(), (1, "b"))
    finally:
        locale.setDefault(original_locale)
