"""Profile string columns to detect padding and placeholders before they become grouping keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit, min_by, struct, when


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return one row of exact statistics per string column of ``df``, using a single scan.

    Values are pre-aggregated, so a very frequent placeholder does not cause skew. Ties for the
    most frequent value resolve to the smallest value.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    unpivoted_df = df.unpivot([], string_columns, "column_name", "value")
    value_counts_df = unpivoted_df.groupBy("column_name", "value").count()
    # Add a zero count for each column so an empty table still produces one row per column.
    zero_counts_df = df.sparkSession.range(1).select(
        explode(lit(string_columns)), lit(None).cast("string"), lit(0).cast("long")
    )

    value, count = col("value"), col("count")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    return (
        value_counts_df.union(zero_counts_df)
        .groupBy("column_name")
        .agg(
            count_where(value.isNull()).alias("null_count"),
            count_where(value == "").alias("empty_count"),
            count_where(value.startswith(" ") | value.endswith(" ")).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            min_by(value, when(value.isNotNull(), struct(-count, value))).alias(
                "top_value"
            ),
            F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
        )
    )
