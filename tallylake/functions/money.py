"""Money arithmetic whose result does not depend on the order in which rows are summed.

Booked amounts are whole cents, so :func:`to_money` and :func:`line_value` simply use decimals.
Amounts curated from landed text can be any double, including ``0.001`` and ``1e300``. A *money sum*
(``MONEY_SUM_TYPE``) accumulates those without rounding or overflow: whole cents are summed as an
exact decimal, and the remainder, normally zero, as a separate double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

MONEY_SUM_TYPE = "struct<cents: decimal(38,0), rest: double>"

# Below this limit, a double has enough precision to recover the exact number of cents.
_EXACT_AMOUNT_LIMIT = 1e13


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_money(amount: str) -> Column:
    """Cast a booked amount, stored as a decimal or a double, to an exact decimal."""
    return col(amount).cast("decimal(18,2)")


def line_value(unit_price: str = "priceeach") -> Column:
    """Compute the exact value of an order line at ``unit_price``."""
    return col("quantityordered") * to_money(unit_price)


def as_double(amount: Column | str) -> Column:
    """Cast an exact amount to a double for publishing, replacing null with 0."""
    return coalesce(_to_column(amount).cast("double"), lit(0.0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, since decimal division loses precision; null unless the divisor is > 0."""
    divisor = _to_column(denominator).cast("double")
    return when(divisor > 0, try_divide(_to_column(numerator).cast("double"), divisor))


def is_exact(amount: str) -> Column:
    """Check whether an amount is small enough for a money sum to store it in whole cents."""
    return F.abs(col(amount).cast("double")) < _EXACT_AMOUNT_LIMIT


def exceeds_exact_limit(amount: str) -> Column:
    """Negate :func:`is_exact` for a double column, in a form that allows predicate pushdown."""
    return (col(amount) >= _EXACT_AMOUNT_LIMIT) | (col(amount) <= -_EXACT_AMOUNT_LIMIT)


def sum_money(amount: str, times: str | None = None) -> Column:
    """Aggregate ``amount``, optionally multiplied by integer column ``times``, into a money sum."""
    value = col(amount).cast("double")
    cents = when(is_exact(amount), rint(value * 100).cast("long")).otherwise(0)
    exact_cents = cents.cast("decimal(16,0)")
    remainder = value - cents / 100
    if times:
        exact_cents = exact_cents * col(times)
        remainder = remainder * col(times)
    return struct(F.sum(exact_cents).alias("cents"), F.sum(remainder).alias("rest"))


def merge_money_sums(column: str) -> Column:
    """Aggregate a column of money sums into one."""
    sums = col(column)
    return struct(
        F.sum(sums["cents"]).alias("cents"), F.sum(sums["rest"]).alias("rest")
    )


def total(money_sum: Column | str) -> Column:
    """Convert a money sum to a double; return null if no amounts were summed."""
    sum_col = _to_column(money_sum)
    return (sum_col["cents"] * expr("0.01")).cast("double") + sum_col["rest"]
