"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallylake.definitions import definition
from tallylake.llm.tables import SCHEMAS
from tests.support import assert_same_table, create_df, supplied

# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "fr": "é è eau ou le ment que ç oi ier".split(),
    "ru": "ст но ов ра ко ни по ре ый щ".split(),
}


def generate_prose(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words, a few of which occur frequently."""
    syllables, sentences = SYLLABLES[lang], []
    while num_words > 0:
        count = min(num_words, rng.randint(5, 14))
        words = (
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)
        )
        sentences.append(" ".join(words).capitalize() + ".")
        num_words -= count
    return " ".join(sentences)


def texts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("mine") for name in names})


def read_supplied_rows(table: str, dataset: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{supplied(dataset)}/{table}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).to_view(name)
    return connection


def assert_matches_definition(
    spark: SparkSession, query, dataset: str = "sf0.01"
) -> None:
    """Assert that ``query`` matches its reference SQL on the columns that the SQL returns."""
    expected = connect_duckdb(supplied(dataset)).sql(definition(query)).to_arrow_table()
    result = query(spark, supplied(dataset)).select(*expected.column_names)
    assert_same_table(result.toArrow(), expected)
