"""Reconcile reports and table copies against their source data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    isnull,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StringType

from tallylake.functions.money import as_double, merge_money_sums, sum_money, total
from tallylake.functions.text import sql_array, sql_name, sql_string
from tallylake.model import TABLES, Table
from tallylake.operators.summary import union_all
from tallylake.reports import standard
from tallylake.sources.dataset import TableReader
from tallylake.sources.deliveries import lookup_by_table

# Sentinels used instead of hashes for the values that curation is expected to change.
_NULL, _EMPTY, _ZERO = 0, 1, 2


def reconcile_reports(read_table: TableReader, read_report: TableReader) -> DataFrame:
    """Reconcile the total of each monetary report against its source table.

    Returns the row count and total of the source and of the rows dropped by the report's join,
    plus ``report_total``. That total is summed from the report's own rows, so it differs from
    ``source_total - dropped_total`` exactly when the report is incorrect or stale.
    """
    by_customer = _aggregate_source_by_key(
        read_table("payments"),
        sum_money("amount"),
        read_table("customers"),
        "customernumber",
    )
    by_product = _aggregate_source_by_key(
        read_table("orderdetails"),
        sum_money("priceeach", times="quantityordered"),
        read_table("products"),
        "productcode",
    )
    unjoined_reports = [standard.MONTHLY_REVENUE, standard.LIFETIME_VALUE]
    source_totals = _compute_source_totals(
        by_customer, standard.SALES_BY_COUNTRY, unjoined_reports
    ).unionByName(_compute_source_totals(by_product, standard.PRODUCT_PERFORMANCE, []))

    measures = union_all(
        read_report(report.name).select(
            lit(report.name).alias("report"), col(report.measure).alias("measure")
        )
        for report in (
            standard.SALES_BY_COUNTRY,
            standard.PRODUCT_PERFORMANCE,
            *unjoined_reports,
        )
    )
    report_totals = measures.groupBy("report").agg(
        total(sum_money("measure")).alias("report_total")
    )
    reconciled_df = source_totals.join(report_totals, "report", "left")
    return reconciled_df.withColumn("report_total", as_double("report_total"))


def compare_copies(
    read_source: TableReader, read_copy: TableReader, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Diff a copy against its source, returning a ``row_count`` per table, column and ``kind``.

    Rows are matched by primary key and compared using their curated types. Column-level kinds are
    ``empty_to_null`` and ``null_to_zero``, which are expected from CSV and the default curation,
    and ``changed`` for any other difference. Row-level kinds have a null ``column_name`` and are
    ``lost``, ``added`` (including duplicate keys) and ``unchanged``. Every table has an
    ``unchanged`` count, even if it is zero; other kinds appear only if they occur.

    Only the key and a 64-bit hash of each value are shuffled.
    """
    hashed_df = union_all(
        _hash_rows(read(table.name), table).withColumn("is_source", lit(is_source))
        for table in tables
        for read, is_source in ((read_source, True), (read_copy, False))
    )
    is_source = col("is_source")
    count_delta = col("surplus")
    matched_df = hashed_df.groupBy("table_name", "key").agg(
        F.sum(when(is_source, -1).otherwise(1)).alias("surplus"),
        F.min(when(is_source, col("cells"))).alias("source"),
        F.min(when(~is_source, col("cells"))).alias("copy"),
    )
    column_names = lookup_by_table(
        tables, lambda table: sql_array(map(sql_string, table.columns))
    )

    def build_diff(column_name: Column, kind: Column, row_count: Column) -> Column:
        count_col = row_count.cast("long").alias("row_count")
        return struct(
            column_name.cast("string").alias("column_name"),
            kind.alias("kind"),
            count_col,
        )

    def compare_column(source_hash: Column, index: Column) -> Column:
        copy_hash = get("copy", index)
        kind = (
            when((source_hash == _EMPTY) & (copy_hash == _NULL), "empty_to_null")
            .when((source_hash == _NULL) & (copy_hash == _ZERO), "null_to_zero")
            .when(source_hash != copy_hash, "changed")
        )
        return build_diff(get(column_names, index), kind, lit(1))

    null_column_name = lit(None)
    unchanged = lit("unchanged")
    unchanged_result = array(build_diff(null_column_name, unchanged, lit(1)))
    value_diffs = when(col("source") == col("copy"), unchanged_result)
    value_diffs = coalesce(value_diffs, transform("source", compare_column), array())
    count_diff_kind = when(count_delta < 0, "lost").when(count_delta > 0, "added")
    count_diff = build_diff(null_column_name, count_diff_kind, F.abs(count_delta))
    diffs_df = matched_df.select(
        "table_name", inline(array_append(value_diffs, count_diff))
    )
    zero_counts_df = hashed_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit([table.name for table in tables])),
        null_column_name,
        unchanged,
        lit(0),
    )
    diffs_df = diffs_df.dropna(subset="kind").union(zero_counts_df)
    by_kind = diffs_df.groupBy("table_name", "column_name", "kind")
    return by_kind.agg(F.sum("row_count").alias("row_count"))


def _hash_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return ``table_name``, ``key`` as strings, and a hash or sentinel per column in ``cells``."""
    hash_exprs = []
    for field in table.curated_schema:
        value = f"CAST({sql_name(field.name)} AS {field.dataType.simpleString()})"
        cases = [f"WHEN {value} IS NULL THEN {_NULL}"]
        if isinstance(field.dataType, StringType):
            cases.append(f"WHEN {value} = '' THEN {_EMPTY}")
        if isinstance(field.dataType, NumericType):
            cases.append(f"WHEN {value} = 0 THEN {_ZERO}")
        hash_exprs.append(f"CASE {' '.join(cases)} ELSE xxhash64({value}) END")
    # Empty strings are loaded as null, including in keys, so normalize keys to keep rows matching.
    key_exprs = (f"nullif(string({sql_name(name)}), '')" for name in table.primary_key)
    return df.selectExpr(
        f"{sql_string(table.name)} AS table_name",
        f"{sql_array(key_exprs)} AS key",
        f"{sql_array(hash_exprs)} AS cells",
    )


def _aggregate_source_by_key(
    source_df: DataFrame, agg_expr: Column, parent_df: DataFrame, join_key: str
) -> DataFrame:
    parent_keys = parent_df.select(join_key).distinct().withColumn("known", lit(True))
    by_key = source_df.groupBy(join_key).agg(
        count("*").alias("rows"), agg_expr.alias("value")
    )
    return by_key.join(parent_keys, join_key, "left")


def _compute_source_totals(
    by_key: DataFrame,
    joined_report: standard.Report,
    unjoined_reports: list[standard.Report],
) -> DataFrame:
    """Compute totals for all reports of a source in one scan. Only ``joined_report`` drops rows."""
    is_orphan = isnull("known")
    totals = by_key.withColumn("orphan_value", when(is_orphan, col("value"))).agg(
        F.sum("rows").alias("source_rows"),
        total(merge_money_sums("value")).alias("source_total"),
        F.sum(when(is_orphan, col("rows"))).alias("dropped_rows"),
        total(merge_money_sums("orphan_value")).alias("dropped_total"),
    )
    drops_orphans = col("report") == joined_report.name
    report_names = [report.name for report in (joined_report, *unjoined_reports)]
    return totals.withColumn("report", explode(lit(report_names))).select(
        "report",
        zeroifnull("source_rows").alias("source_rows"),
        as_double("source_total").alias("source_total"),
        zeroifnull(when(drops_orphans, col("dropped_rows"))).alias("dropped_rows"),
        as_double(when(drops_orphans, col("dropped_total"))).alias("dropped_total"),
    )
