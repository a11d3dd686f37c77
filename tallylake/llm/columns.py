"""Column helpers for operators that must preserve the caller's columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct, xxhash64


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def document_key() -> Column:
    """Return a document key that handles a null or reused ``doc_id``. Duplicates share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def with_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Update ``text``, and ``n_chars`` if present, wherever ``new_text`` is not null."""
    updates = {"text": coalesce(new_text, "text")}
    if "n_chars" in docs.columns:
        length = F.length(new_text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = coalesce(length, "n_chars")
    return docs.withColumns(updates)
