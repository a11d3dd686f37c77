"""Row counts, column profiles and control totals computed from the data stored in a lake."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, NumericType, StringType

from tallylake.concurrency import for_each
from tallylake.functions.money import as_double, line_value, to_money
from tallylake.functions.text import sql_name, sql_string
from tallylake.lake import Lake
from tallylake.model import TABLES, Table
from tallylake.operators.summary import describe_columns, union_all
from tallylake.plans.archive import ARCHIVED_TABLES
from tallylake.plans.refresh import CURATED, LANDING, PRESENTATION, Refresh
from tallylake.reports import standard
from tallylake.session import create_isolated_session
from tallylake.sources.catalog import Zone

# Only Spark's DataSource V2 Parquet reader can push a count down to the file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

# The key column and optional label column of each report.
_ROW_KEYS_AND_LABELS = {
    standard.SALES_BY_COUNTRY: ("country", None),
    standard.MONTHLY_REVENUE: ("year_month", None),
    standard.LIFETIME_VALUE: ("customernumber", None),
    standard.PRODUCT_PERFORMANCE: ("productcode", "productname"),
    standard.ORDER_FULFILLMENT: ("ordernumber", "status"),
}


def profile_landed_columns(lake: Lake, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Return each landed column's record count, null count and total text length.

    Use the result to reconcile the landing zone with the source.
    """

    def profile_table(table: Table) -> DataFrame:
        string_columns = {
            sql_name(f.name) for f in table.source_schema if f.dataType == StringType()
        }

        def text_length_measure(column: str, _: DataType) -> dict[str, str]:
            total_sql = f"coalesce(sum(length({column})), 0)"
            return {
                "text_length": (
                    total_sql if column.lower() in string_columns else "bigint(NULL)"
                )
            }

        return describe_columns(
            {table.name: lake.landing.read(table.name)}, text_length_measure
        )

    profile_df = union_all(for_each(lake.spark, tables, profile_table))
    return profile_df.withColumnRenamed("row_count", "record_count")


def compute_control_totals(lake: Lake, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Return the row count, null count and control total of each curated column."""
    curated_dfs = {
        t.name: lake.curated.table(t.name).select(*t.columns) for t in tables
    }
    return describe_columns(curated_dfs, _control_total_measure).drop("column_position")


def profile_curated_columns(
    lake: Lake, rejected_df: DataFrame, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Return the control totals joined with each table's rejected file count."""
    rejected_counts_df = rejected_df.groupBy("table_name").agg(
        F.count("*").alias("rejected_files")
    )
    totals_df = compute_control_totals(lake, tables).join(
        rejected_counts_df, "table_name", "left"
    )
    return totals_df.fillna(0, ["rejected_files"])


def summarize_archived_tables(lake: Lake) -> DataFrame:
    """Return each archived table's row count and money total in the curated and archive zones."""
    amount_exprs = {
        "customers": to_money("creditlimit"),
        "orderdetails": line_value(),
        "payments": to_money("amount"),
    }

    def summarize_table(layer: str, zone: Zone, table: str) -> DataFrame:
        total = (
            as_double(F.sum(amount_exprs[table]))
            if table in amount_exprs
            else lit(None).cast("double")
        )
        labels = [lit(layer).alias("layer"), lit(table).alias("table_name")]
        aggregates = [F.count("*").alias("row_count"), total.alias("money_total")]
        return zone.table(table).agg(*labels, *aggregates)

    zones = {CURATED: lake.curated, "archive": lake.archive}
    return union_all(
        summarize_table(*layer_zone, t.name)
        for layer_zone in zones.items()
        for t in ARCHIVED_TABLES
    )


def compute_payment_totals(lake: Lake) -> DataFrame:
    """Return row counts and totals for landed payments and each published payment report."""
    reports = [report for report in standard.REPORTS if "payments" in report.inputs]
    datasets = [("payments", lake.landing.read("payments"), "amount")]
    datasets += [(r.name, lake.presentation.table(r.name), r.measure) for r in reports]
    return union_all(
        df.selectExpr(
            f"{sql_string(name)} AS table_name",
            "count(*) AS row_count",
            f"{_exact_sum_sql(amount_column)} AS amount_total",
        )
        for name, df, amount_column in datasets
    )


def profile_typed_columns(zone: Zone, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Return the position, data type, row count and null count of each catalog table column."""
    profile_df = describe_columns(
        {table.name: zone.table(table.name) for table in tables},
        lambda _, data_type: {"data_type": sql_string(data_type.simpleString())},
    )
    return profile_df.select(
        "table_name",
        "column_name",
        "column_position",
        "data_type",
        "row_count",
        "null_count",
    )


def summarize_stored_tables(
    lake: Lake, landed_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Return the row count of each table in the three layers and each report's measure total.

    ``landed_counts`` holds record counts captured on write, as returned by :meth:`Refresh.run`.
    Landed tables missing from it have to be parsed to be counted.
    """

    def get_landed_count(table: str) -> int:
        return (
            landed_counts[table]
            if landed_counts and table in landed_counts
            else lake.landing.read(table).count()
        )

    def summarize_report(report: standard.Report) -> DataFrame:
        total_sql = f"{_exact_sum_sql(report.measure)} AS measure_total"
        return _count_rows(
            lake.presentation.table(report.name), PRESENTATION, report.name, total_sql
        )

    names = [table.name for table in TABLES]
    counts = {
        (LANDING, name): n
        for name, n in zip(names, for_each(lake.spark, names, get_landed_count))
    }
    counts |= _count_rows_from_footers(lake, [(CURATED, name) for name in names])
    rows = [
        f"({sql_string(layer)}, {sql_string(table)}, {count}L, double(NULL))"
        for (layer, table), count in counts.items()
    ]
    columns = "layer, table_name, row_count, measure_total"
    counts_df = lake.spark.sql(f"FROM VALUES {', '.join(rows)} AS t ({columns})")
    return union_all([counts_df, *map(summarize_report, standard.REPORTS)])


def summarize_refresh_attempts(refresh: Refresh) -> DataFrame:
    """Return the row count and attempt number of each completed curated table and report."""
    attempts = refresh.progress().finished
    counts = _count_rows_from_footers(
        refresh.lake, [key for key in attempts if key[0] != LANDING]
    )
    rows = [
        f"({sql_string(layer)}, {sql_string(table)}, {attempts[layer, table]}, {count}L)"
        for (layer, table), count in counts.items()
    ]
    columns = "layer, table_name, attempt, row_count"
    return refresh.lake.spark.sql(f"FROM VALUES {', '.join(rows)} AS t ({columns})")


def union_published_reports(lake: Lake) -> DataFrame:
    """Union the published reports into a common schema: report, key, label and measure."""
    return union_all(
        lake.presentation.table(report.name).selectExpr(
            f"{sql_string(report.name)} AS report",
            f"string({key}) AS row_key",
            f"string({label or 'NULL'}) AS row_label",
            f"double({report.measure}) AS measure",
        )
        for report, (key, label) in _ROW_KEYS_AND_LABELS.items()
    )


def _count_rows_from_footers(
    lake: Lake, tables: Sequence[tuple[str, str]]
) -> dict[tuple[str, str], int]:
    """Count the rows of each ``(layer, table)``, reading only Parquet footers."""
    zones = {CURATED: lake.curated, PRESENTATION: lake.presentation}
    session = create_isolated_session(lake.spark, _AGGREGATE_PUSHDOWN_SETTINGS)

    def count_table_rows(layer: str, table: str) -> DataFrame:
        reader = session.read.schema(zones[layer].table(table).schema)
        return _count_rows(reader.parquet(zones[layer].path(table)), layer, table)

    counts = union_all(count_table_rows(*key) for key in tables).collect()
    # Spark sums the per-file counts, which yields null for an empty table.
    return {(row.layer, row.table_name): row.row_count or 0 for row in counts}


def _count_rows(df: DataFrame, layer: str, table: str, *extra_exprs: str) -> DataFrame:
    labels = [f"{sql_string(layer)} AS layer", f"{sql_string(table)} AS table_name"]
    return df.selectExpr(*labels, "count(*) AS row_count", *extra_exprs)


def _exact_sum_sql(value_sql: str) -> str:
    """Build SQL that sums cents exactly and any remainder as doubles, defaulting to 0."""
    decimal_sql = f"try_cast({value_sql} AS decimal(28,2))"
    remainder_sql = f"double({value_sql}) - coalesce(double({decimal_sql}), 0)"
    return (
        f"coalesce(double(sum({decimal_sql})), 0) + coalesce(sum({remainder_sql}), 0)"
    )


def _control_total_measure(column: str, data_type: DataType) -> dict[str, str]:
    if isinstance(data_type, NumericType):
        return {"column_total": _exact_sum_sql(column)}
    sql_function = "length" if isinstance(data_type, StringType) else "unix_date"
    return {"column_total": f"double(coalesce(sum({sql_function}({column})), 0))"}
