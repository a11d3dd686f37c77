"""Summary statistics for stored tables, used to inspect job output."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from tallylake.functions.text import sql_array, sql_name, sql_string

# Maps a column's quoted name and data type to SQL aggregate expressions, keyed by output name.
Measures = Callable[[str, DataType], Mapping[str, str]]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def describe_columns(tables: Mapping[str, DataFrame], measures: Measures) -> DataFrame:
    """Profile each table in a single scan, returning one row per column even for empty tables.

    Each row has ``table_name``, ``column_name``, ``column_position``, ``row_count``, ``null_count``
    and any aggregates returned by ``measures``.
    """
    return union_all(_describe_table(name, df, measures) for name, df in tables.items())


def _describe_table(table_name: str, df: DataFrame, measures: Measures) -> DataFrame:
    structs = []
    for position, field in enumerate(df.schema, start=1):
        column = sql_name(field.name)
        exprs = {
            "table_name": sql_string(table_name),
            "column_name": sql_string(field.name),
            "column_position": str(position),
            "row_count": "count(*)",
            "null_count": f"count(*) - count({column})",
            **measures(column, field.dataType),
        }
        structs.append(
            f"struct({', '.join(f'{sql} AS {name}' for name, sql in exprs.items())})"
        )
    return df.selectExpr(f"{sql_array(structs)} AS columns").selectExpr(
        "inline(columns)"
    )
