"""Referential integrity and order consistency checks on typed tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from tallylake.model import OPEN_STATUSES, SHIPPED, TABLES, TABLES_BY_NAME, Field, Table
from tallylake.operators.constraints import find_orphan_keys
from tallylake.operators.summary import union_all
from tallylake.sources.dataset import TableReader


def foreign_key_violations(
    read_table: TableReader, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Return each orphaned value of a declared foreign key, with its row count.

    Null keys are allowed. To check curated tables, curate with ``keep_null_numbers``; otherwise
    nulls are coerced to 0 and reported as orphans.
    """
    read_cached = cache(read_table)

    def check_foreign_key(child: Table, foreign_key: Field) -> DataFrame:
        [parent_key] = TABLES_BY_NAME[foreign_key.parent].primary_key
        return find_orphan_keys(
            read_cached(child.name),
            foreign_key.name,
            read_cached(foreign_key.parent),
            parent_key,
        ).select(
            lit(child.name).alias("child_table"),
            lit(foreign_key.name).alias("child_column"),
            col("missing_key").cast("string"),
            lit(foreign_key.parent).alias("parent_table"),
            "orphan_rows",
        )

    return union_all(
        check_foreign_key(child, f)
        for child in tables
        for f in child.fields
        if f.parent
    )


def inconsistent_orders(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return one row per order and inconsistency that would distort the fulfillment report."""
    status = col("status")
    shipped_date = col("shippeddate")
    checks = {
        "shipped_before_ordered": shipped_date < col("orderdate"),
        "required_before_ordered": col("requireddate") < col("orderdate"),
        "shipped_without_date": (status == SHIPPED) & shipped_date.isNull(),
        "open_with_ship_date": status.isin(*OPEN_STATUSES) & shipped_date.isNotNull(),
    }
    violations = array(*(when(condition, name) for name, condition in checks.items()))
    inconsistent_df = orders.select(
        "ordernumber", explode(violations).alias("problem")
    ).dropna()

    with_lines_df = order_lines.select("ordernumber").distinct()
    without_lines_df = orders.join(with_lines_df, "ordernumber", "left_anti")
    return inconsistent_df.union(
        without_lines_df.select("ordernumber", lit("no_lines"))
    )
