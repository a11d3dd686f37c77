"""Date and time helpers that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    month,
    unix_micros,
    unix_seconds,
    year,
)

_SECONDS_PER_DAY = 86_400
_MICROS_PER_HOUR = 3_600_000_000


def year_month(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date, "yyyy-MM")


def month_number(date: Column | str) -> Column:
    """Return months since year 0, an index that is cheap to group by and spans year boundaries."""
    return year(date) * 12 + month(date) - 1


def month_label(month_index: Column | str) -> Column:
    """Format a :func:`month_number` as ``yyyy-MM``."""
    return year_month(add_months(expr("DATE '0000-01-01'"), month_index))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_HOUR
