"""Read a single CSV file of any size in parallel, with support for multiline records.

A task that starts mid-file cannot tell whether it is inside a quoted field. In standard CSV that
depends only on the parity of the preceding quotes. The file is therefore read as plain lines,
quotes are counted per part, and the counts of earlier parts determine each part's starting state.

A multiline record runs from one *odd* line (a line with an odd number of quotes) to the next.
Only parts that overlap such a record are shuffled and sorted; elsewhere each line is a record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sort_array,
    struct,
    when,
)

from tallylake.functions import csv_text
from tallylake.workspace import materialize

# A task sorts one part at a time, so this bounds its memory regardless of Spark's split size.
PART_LINES = 250_000

_PART_KEY = ["split", "stretch"]


def read_single_csv(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read the records after the header into string ``columns``. Empty fields become null.

    A part holds at most ``PART_LINES`` lines from one input split, whose size is set by
    ``spark.sql.files.maxPartitionBytes``. Neither setting affects the result.
    """
    text = col("value")
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("line"),
            (quote_count % 2).alias("odd"),
            text,
        )
    )
    records = _assemble_records(
        lines.withColumn("stretch", expr(f"line DIV {PART_LINES}")), path
    )
    stripped_text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    body = records.select(stripped_text.alias("value"))
    # The explode prevents Spark from re-parsing the record for each output column.
    parsed = body.filter(text != "").select(
        explode(array(csv_text.fields(text))).alias("fields")
    )
    values = (csv_text.value(f"get(fields, {index})") for index in range(len(columns)))
    return parsed.select(*values).toDF(*columns)


def _assemble_records(lines: DataFrame, path: str) -> DataFrame:
    """Return the text and starting ``line`` of each record, excluding the header."""
    parts = _collect_part_stats(lines)
    records = lines.select("line", "value")
    if sql_rows := _assign_line_groups(parts, path):
        columns = ", ".join([*_PART_KEY, "home", "head_end", "head_home"])
        groups = broadcast(
            lines.sparkSession.sql(
                f"FROM VALUES {', '.join(sql_rows)} AS t ({columns})"
            )
        )
        group_id = expr("if(line <= head_end, head_home, home)")
        grouped_lines = lines.join(groups, _PART_KEY).select(
            *lines.columns, group_id.alias("home")
        )
        # With a single partition, Spark would run both sides of the union in the same task.
        records = _merge_multiline_records(
            grouped_lines.repartitionById(max(len(sql_rows), 2), "home")
        )
        if len(sql_rows) < len(parts):
            records = records.union(
                lines.join(groups, _PART_KEY, "left_anti").select("line", "value")
            )
    return records.filter(col("line") != parts[0].first_line) if parts else records


def _collect_part_stats(lines: DataFrame) -> list[Row]:
    """Collect one row of statistics per part, in file order."""
    first_odd_line = F.min(when(col("odd") == 1, col("line")))
    part_stats = lines.groupBy(*_PART_KEY).agg(
        F.min("line").alias("first_line"),
        F.sum("odd").alias("odd_lines"),
        coalesce(first_odd_line, F.max("line")).alias("head_end"),
    )
    return sorted(part_stats.collect())


def _assign_line_groups(parts: Sequence[Row], path: str) -> list[str]:
    """Return a SQL ``VALUES`` row for each part that overlaps a multiline record.

    Each row holds the part's key and group id. If the part starts mid-record, the row also holds
    that record's last line within the part and the group id of the part where it began.
    """
    sql_rows, open_group_id = [], None
    for part in parts:
        starts_in_quotes = open_group_id is not None
        group_id = len(sql_rows)
        if starts_in_quotes or part.odd_lines:
            continuation = (
                f"{part.head_end}L, {open_group_id}" if starts_in_quotes else "-1L, -1"
            )
            sql_rows.append(
                f"({part.split}L, {part.stretch}L, {group_id}, {continuation})"
            )
        if part.odd_lines:
            open_group_id = (
                group_id if (starts_in_quotes + part.odd_lines) % 2 else None
            )
    if open_group_id is not None:
        raise ValueError(
            f"{path} is not standard CSV: it has a quote that is never closed"
        )
    return sql_rows


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records within each ``home`` group. No group starts mid-record."""
    window = Window.partitionBy("home").orderBy("split", "line")
    with_counts = lines.withColumn("odd_before", F.sum("odd").over(window) - col("odd"))
    is_single_line = expr("odd = 0 AND odd_before % 2 = 0")
    record_lines = sort_array(collect_list(struct("split", "line", "value")))
    multiline_records = (
        with_counts.filter(~is_single_line)
        .groupBy("home", expr("odd_before DIV 2"))
        .agg(record_lines.alias("own"))
        .select(
            expr("own[0].line AS line"), array_join("own.value", "\n").alias("value")
        )
    )
    return (
        with_counts.filter(is_single_line)
        .select("line", "value")
        .union(multiline_records)
    )
