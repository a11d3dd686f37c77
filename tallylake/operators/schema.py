"""Enforce schemas on raw string data and add lineage columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, trim
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallylake.functions import parsing
from tallylake.functions.text import sql_name

DEFAULT_SOURCE = "sales_mysql"
LINEAGE_FIELDS = (
    StructField("ingest_ts", TimestampType()),
    StructField("source", StringType()),
)
LINEAGE_COLUMNS = tuple(column.name for column in LINEAGE_FIELDS)

_PARSED_TYPES = (IntegralType, DoubleType, StringType, DateType, TimestampType)


class MissingColumnsError(ValueError):
    """Raised when the input is missing columns declared in its schema."""

    def __init__(self, columns: Sequence[str]) -> None:
        super().__init__(f"missing declared columns: {', '.join(columns)}")
        self.columns = list(columns)


@dataclass(frozen=True)
class Lineage:
    """Lineage metadata shared by all rows in a run: the run timestamp and a source label."""

    run_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    source: str = DEFAULT_SOURCE

    def __post_init__(self) -> None:
        if self.run_at.tzinfo is None:
            raise ValueError("run_at needs a time zone")


@dataclass(frozen=True)
class Coercion:
    """Options for coercing strings to typed values.

    Attributes:
        keep_null_numbers: Leave missing or malformed numbers null. By default they become 0.
        null_string: Replacement for null strings. By default they stay null.
        trim_strings: Trim leading and trailing spaces. By default strings are left unchanged.
        date_formats: Spark datetime patterns to try, in order, for non-ISO dates.
    """

    keep_null_numbers: bool = False
    null_string: str | None = None
    trim_strings: bool = False
    date_formats: tuple[str, ...] = ()


def enforce_schema(
    df: DataFrame,
    schema: StructType,
    coercion: Coercion = Coercion(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Conform ``df`` to ``schema`` in a single projection, without dropping rows.

    Columns are matched by name, ignoring order and case; a missing column raises an error.
    Undeclared columns are dropped, except those in ``keep``, which come first. Columns not declared
    as integer, double, string, date or timestamp pass through unchanged.
    """
    input_types = {column.name.lower(): column.dataType for column in df.schema}
    if missing := [name for name in schema.names if name.lower() not in input_types]:
        raise MissingColumnsError(missing)

    to_parse = {
        f.name
        for f in schema
        if _needs_parsing(input_types[f.name.lower()], f.dataType)
    }
    string_casts = {
        name: col(sql_name(name)).cast("string")
        for name in to_parse
        if input_types[name.lower()] != StringType()
    }
    typed_columns = [
        (_coerce(f, coercion) if f.name in to_parse else col(sql_name(f.name))).alias(
            f.name
        )
        for f in schema
    ]
    return df.withColumns(string_casts).select(*keep, *typed_columns)


def add_lineage_columns(df: DataFrame, lineage: Lineage) -> DataFrame:
    """Add the run's ``ingest_ts`` and ``source`` to every row."""
    return df.withColumns(
        {"ingest_ts": lit(lineage.run_at), "source": lit(lineage.source)}
    )


def _needs_parsing(actual: DataType, declared: DataType) -> bool:
    # Don't round-trip timestamps through strings: the session time zone would shift them.
    return (
        isinstance(declared, _PARSED_TYPES)
        and not actual == declared == TimestampType()
    )


def _coerce(target_field: StructField, coercion: Coercion) -> Column:
    name = target_field.name
    target_type = target_field.dataType
    if isinstance(target_type, DateType):
        return parsing.parse_date(name, coercion.date_formats)
    if isinstance(target_type, TimestampType):
        return parsing.parse_timestamp(name, coercion.date_formats)
    if isinstance(target_type, StringType):
        text = trim(sql_name(name)) if coercion.trim_strings else col(sql_name(name))
        if coercion.null_string is None:
            return text
        return coalesce(text, lit(coercion.null_string))
    if isinstance(target_type, DoubleType):
        number = parsing.parse_double(name)
    else:
        number = parsing.parse_whole(name).try_cast(target_type)
    return (
        number
        if coercion.keep_null_numbers
        else coalesce(number, lit(0).cast(target_type))
    )
