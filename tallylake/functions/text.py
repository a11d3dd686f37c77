"""String key normalization and safe quoting for generated SQL."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import collate, lower, trim


def unicode_lower(text: Column) -> Column:
    """Lowercase using Unicode rules. Plain ``lower`` uses the JVM locale for non-ASCII text."""
    return lower(collate(text, "UNICODE")).cast("binary").cast("string")


def normalize_match_key(column: str) -> Column:
    """Trim and lowercase a string column, preserving inner spaces and accents."""
    return unicode_lower(trim(column))


def sql_name(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_array(elements: Iterable[str]) -> str:
    """Build an array expression from the SQL expressions in ``elements``."""
    return f"array({', '.join(elements)})"


def sql_string(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
