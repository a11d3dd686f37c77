"""Checks on raw landed data. Run them before curation, which coerces invalid values to 0 or null.

The key and column checks take the *records* of all eight tables together, so they need one scan and
one aggregation. Records come from ``deliveries.records`` or from :func:`read_snapshot_records`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from tallylake import model
from tallylake.functions import csv_text
from tallylake.functions.parsing import is_number, parse_date, parse_whole
from tallylake.functions.text import sql_array, sql_string
from tallylake.model import TABLES, Field, Table
from tallylake.operators.constraints import find_key_violations
from tallylake.operators.summary import union_all
from tallylake.sources.deliveries import (
    get_declared_value,
    lookup_by_table,
    pieces,
    with_headers,
)
from tallylake.sources.landing import LandingZone


def read_snapshot_records(
    landing: LandingZone, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Read the landing zone snapshots into a single DataFrame of records."""
    return union_all(
        landing.read(table.name).select(
            lit(table.name).alias("table_name"),
            array(*map(csv_text.as_field, table.columns)).alias("fields"),
            lit(list(range(len(table.fields)))).alias("positions"),
        )
        for table in tables
    )


def detect_header_drift(
    deliveries_df: DataFrame, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Report each file's missing, extra and reordered columns, and its field count mismatches."""
    in_header_order = array_intersect("header", "declared")
    drift_columns = {
        "missing_columns": array_join("missing", ","),
        "extra_columns": array_join(array_except("header", "declared"), ","),
        "reordered": in_header_order != array_intersect("declared", "header"),
    }
    files_df = with_headers(deliveries_df, tables).withColumns(
        {**drift_columns, "width": size("header")}
    )
    field_counts = transform(
        csv_text.records(col("piece")), lambda r: size(csv_text.fields(r))
    )
    return (
        pieces(files_df, keep=["table_name", *drift_columns, "width"])
        .withColumn("widths", coalesce(field_counts, array()))
        .groupBy("file_id", "table_name", *drift_columns)
        .agg(
            F.sum(size("widths")).alias("record_count"),
            F.sum(size(array_remove("widths", col("width")))).alias("ragged_records"),
        )
    )


def primary_key_violations(
    records: DataFrame, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Return primary keys that are duplicated or contain a null, as ``key_1``, ``key_2``, etc.

    Integer key columns are compared numerically, so ``7`` and ``7.0`` are duplicates and
    unparseable values are null. String key columns are compared exactly.
    """
    key_columns = [
        f"key_{i + 1}" for i in range(max(len(table.primary_key) for table in tables))
    ]
    keyed_df = records.withColumn(
        "key", lookup_by_table(tables, _primary_key_layout_sql)
    )
    for i, column in enumerate(key_columns):
        keyed_df = _with_key_text(keyed_df, column, f"get(key, {i})")

    key_size = lookup_by_table(tables, lambda table: str(len(table.primary_key)))
    has_null = sum(isnotnull(column).cast("int") for column in key_columns) < key_size
    return find_key_violations(keyed_df, ["table_name", *key_columns], has_null)


def foreign_key_violations(records: DataFrame) -> DataFrame:
    """Return each foreign key value missing from its parent table, with its ``orphan_rows`` count.

    Values are compared in the same way as primary keys. Null and unparseable values are left to
    :func:`column_rule_violations`.
    """
    key_roles_df = records.withColumn(
        "role", explode(lookup_by_table(TABLES, _foreign_key_layout_sql))
    )
    key_counts_df = (
        _with_key_text(key_roles_df, "missing_key", "role")
        .groupBy("table_name", "role.child_column", "missing_key", "role.parent_table")
        .agg(count("*").alias("orphan_rows"))
        .withColumnRenamed("table_name", "child_table")
    )
    # After aggregation, a key value has one row for its parent and one per referencing column.
    key_window = Window.partitionBy("parent_table", "missing_key")
    is_parent_or_null = isnull("child_column") | isnull("missing_key")
    flagged_df = key_counts_df.withColumn(
        "settled", bool_or(is_parent_or_null).over(key_window)
    )
    return flagged_df.filter("NOT settled").drop("settled")


def column_rule_violations(
    records: DataFrame, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Count source rule violations by column and rule. Each value violates at most one rule.

    The rules are ``not_null``, ``max_length``, ``bad_type`` for an unparseable number or date,
    and ``out_of_range`` for a valid number that does not fit its type.
    """
    rules = lookup_by_table(
        tables, lambda table: sql_array(map(_column_rules_sql, table.fields))
    )
    values_df = records.select(
        "*", posexplode(rules).alias("position", "rules")
    ).select("table_name", "rules.*", get_declared_value("position").alias("text"))

    is_in_range = coalesce(
        parse_whole("text").between(col("low"), col("high")), lit(False)
    )
    numeric_violation = when(is_number("text"), "out_of_range").otherwise("bad_type")
    violated_rule = (
        when(isnull("text"), when(col("required"), "not_null"))
        .when(isnotnull("low"), when(~is_in_range, numeric_violation))
        .when(col("is_date"), when(parse_date("text").isNull(), "bad_type"))
        .when(length("text") > col("max_length"), "max_length")
    )
    # Drop valid values after aggregating: filtering on the rule would parse each value repeatedly.
    return (
        values_df.withColumn("rule_name", violated_rule)
        .groupBy("table_name", "column_name", "rule_name")
        .agg(count("rule_name").alias("violations"))
        .filter(col("violations") > 0)
    )


def _with_key_text(records: DataFrame, name: str, layout_sql: str) -> DataFrame:
    """Add the key column described by ``layout_sql``, normalizing integers to plain digits."""
    integer_text = parse_whole(name).cast("string")
    normalized = when(expr(f"{layout_sql}.is_text"), col(name)).otherwise(integer_text)
    return records.withColumn(
        name, get_declared_value(f"{layout_sql}.position")
    ).withColumn(name, normalized)


def _column_layout_sql(table: Table, column: str) -> str:
    is_text = table.field(column).kind == model.TEXT
    return f"{table.columns.index(column)} AS position, {is_text} AS is_text"


def _primary_key_layout_sql(table: Table) -> str:
    return sql_array(
        f"struct({_column_layout_sql(table, column)})" for column in table.primary_key
    )


def _foreign_key_layout_sql(table: Table) -> str:
    """Build a SQL array describing a table's foreign keys and any single-column primary key.

    The primary key entry, which foreign keys may reference, has a null ``child_column``.
    """
    key_roles = [
        (f.name, f.parent, sql_string(f.name)) for f in table.fields if f.parent
    ]
    if len(table.primary_key) == 1:
        key_roles.append((table.primary_key[0], table.name, "string(NULL)"))
    return sql_array(
        f"struct({_column_layout_sql(table, column)}, {sql_string(parent)} AS parent_table,"
        f" {child_column_sql} AS child_column)"
        for column, parent, child_column_sql in key_roles
    )


def _column_rules_sql(field: Field) -> str:
    low, high = field.kind.bounds or ("NULL", "NULL")
    return (
        f"struct({sql_string(field.name)} AS column_name, {not field.nullable} AS required,"
        f" int({field.max_length or 'NULL'}) AS max_length, {field.kind == model.DATE} AS is_date,"
        f" bigint({low}) AS low, bigint({high}) AS high)"
    )
