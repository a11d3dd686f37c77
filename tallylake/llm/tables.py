"""Read a corpus, stored as a directory with one ``<name>.parquet`` file or directory per table.

``documents``
    The texts to train on.
``benchmark``
    Test items that must be kept out of the training data.
``embeddings``
    Dense vectors.
``conversations``
    Chats, one row per turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators.sizing import repartition_if_small

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return repartition_if_small(
        spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )
